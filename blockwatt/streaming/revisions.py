"""Block version storage for applying corrections to daily totals.

A streaming aggregation cannot retract values. Jobs in which a resent block replaces its old value
keep the blocks in a version store instead, and recompute only the days that a batch affects.
The store has two copies: one bucketed by a hash of the record ID, to look up earlier versions, and
one partitioned by date, to aggregate a day. A batch reads only the buckets and dates of its records.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, unix_date
from pyspark.sql.types import StructType

from blockwatt.operators.versions import latest_per_key
from blockwatt.schemas import BOOLEAN, INT, STRING, struct
from blockwatt.session import concurrently
from blockwatt.sources.tables import ParquetTable, TableSpec
from blockwatt.streaming.runner import Batch, StreamJob


class BlockVersionStore:
    """Tracks the current version of each ``record_id`` and its ``group``, such as a site-day.

    The highest ``version`` is current. A record that moves to another group is retracted from the
    old one by a tombstone (null values, ``is_counted`` false), so that every group can be
    aggregated from its own entries.
    """

    def __init__(
        self,
        job: StreamJob,
        record_schema: StructType,
        group: Sequence[str],
        version: tuple[str, ...],
    ):
        self._job, self._group = job, list(group)
        schema = struct(record_schema, record_id=STRING, is_counted=BOOLEAN, bucket=INT)
        spec = TableSpec(
            "ledger", schema, (*group, "record_id"), version, partition="date"
        )
        self._spec = job.workspace.for_transport(spec)
        self._by_date = ParquetTable(self._spec, job.checkpoint / "ledger")
        self._by_bucket = ParquetTable(
            replace(self._spec, partition="bucket"), job.checkpoint / "ledger-by-record"
        )

    @contextmanager
    def revise(
        self, batch: Batch, records: DataFrame, date_filter: Column | None = None
    ) -> Iterator[DataFrame]:
        """Yield the current entries of every group affected by ``records``, then store the changes.

        Only dates matching ``date_filter`` are read or written.
        """
        date_filter = lit(True) if date_filter is None else date_filter
        existing = batch.cache(self.earlier_entries(records).filter(date_filter))
        changes = batch.cache(
            self._changes(batch, records, existing).filter(date_filter)
        )
        stored = self._by_date.versions().filter(_build_date_filter(changes))
        # The changes are distinct, so only those on dates with stored entries need merging.
        is_stored_date = _build_date_filter(stored)
        upserts = changes.filter(is_stored_date)
        inserts = changes.filter(~is_stored_date)
        affected = stored.join(
            upserts.select(*self._group).distinct(), self._group, "left_semi"
        )
        yield self._spec.winners(affected.unionByName(upserts)).unionByName(
            self._spec.stored(inserts)
        )
        tables = (self._by_date, self._by_bucket)
        concurrently(records.sparkSession, lambda table: table.append(changes), tables)

    def earlier_entries(self, records: DataFrame) -> DataFrame:
        """Return the stored entries for ``records``, scanning only their buckets."""
        buckets = records.agg(collect_set(self._bucket())).first()[0]
        stored = self._by_bucket.versions().filter(col("bucket").isin(buckets))
        ids = records.select("record_id").distinct()
        return stored.join(ids, "record_id", "left_semi")

    def snapshot(self, date_filter: Column | None = None) -> None:
        """Compact the stored batches, retaining only dates matching ``date_filter``."""
        self._by_date.snapshot(date_filter)
        self._by_bucket.snapshot(date_filter)

    def _bucket(self) -> Column:
        # The bucket count is persisted by the job's first batch and never changes afterwards.
        bucket_count_file = self._job.checkpoint / "ledger-buckets"
        bucket_count_file.write_once(
            str(self._job.workspace.config.streaming.ledger_buckets)
        )
        return pmod(F.hash("record_id"), lit(int(bucket_count_file.read_text())))

    def _changes(
        self, batch: Batch, records: DataFrame, existing: DataFrame
    ) -> DataFrame:
        """Return each record's latest version, plus a tombstone for each of its former groups."""
        existing = existing.drop("bucket")
        incoming = records.withColumn("is_counted", lit(True)).select(*existing.columns)
        # Most records arrive only once, so shuffle just the IDs to find the duplicates.
        counts = incoming.unionByName(existing).groupBy("record_id").count()
        duplicate_ids = batch.cache(counts.filter(col("count") > 1).select("record_id"))
        if not duplicate_ids.count():
            return incoming.withColumn("bucket", self._bucket())
        conflicting = incoming.join(duplicate_ids, "record_id", "left_semi")
        versions = conflicting.unionByName(existing.filter("is_counted"))
        latest = latest_per_key(versions, ["record_id"], self._spec.version)

        group = F.struct(*self._group)
        tombstones = (
            existing.select("record_id", *self._group)
            .distinct()
            .join(
                latest.select("record_id", *self._spec.version, group.alias("_now")),
                "record_id",
            )
            .filter(group != col("_now"))
            .drop("_now")
            .withColumn("is_counted", lit(False))
        )
        current = incoming.join(duplicate_ids, "record_id", "left_anti").unionByName(
            latest
        )
        changes = current.unionByName(tombstones, allowMissingColumns=True)
        return changes.withColumn("bucket", self._bucket())


def _build_date_filter(entries: DataFrame) -> Column:
    """Build a predicate matching the dates in ``entries``. Distinct dates are few enough to collect."""
    days = entries.agg(collect_set(unix_date("date"))).first()[0]
    return unix_date("date").isin(days)
