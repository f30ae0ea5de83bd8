"""Keyed tables that expose the latest version of each record.

The Parquet implementation is merge-on-read: upserts append record versions and reads deduplicate
by key. Writes are therefore idempotent, and their cost depends only on the batch size. A
*snapshot* compacts the table to its latest records, so that reads can skip all earlier commits.
"""

import threading
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, max_by, md5, when
from pyspark.sql.types import DataType, StructType

from blockwatt.operators.versions import EVENT_TIME_ORDER, latest_per_key
from blockwatt.schemas import LONG, STRING, struct
from blockwatt.session import session_settings, create_small_dataframe
from blockwatt.sources.storage import SharedPath, materialize

# Spark session settings required to write Apache Hudi tables.
HUDI_SESSION_SETTINGS = {
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryo.registrator": "org.apache.spark.HoodieSparkKryoRegistrar",
    "spark.sql.extensions": "org.apache.spark.sql.hudi.HoodieSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.hudi.catalog.HoodieCatalog",
}

_SAFE_FOLDER_NAME_PATTERN = r"^[A-Za-z0-9-][A-Za-z0-9_.-]{0,99}\z"
_SNAPSHOT_SUFFIX = "-snapshot"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()
# On mounted storage Hadoop writes a checksum file per data file, doubling the file count of a table
# with many site partitions. Parquet pages have their own checksums, which are verified on read.
_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "parquet.page.write-checksum.enabled": "true",
}
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, record key, version ordering columns and partition column."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    version: tuple[str, ...] = EVENT_TIME_ORDER
    partition: str | None = "site_id"
    seq_type: DataType = LONG

    @property
    def stored_schema(self) -> StructType:
        """The record schema plus ``seq``, which breaks ties between versions."""
        return struct(self.schema, seq=self.seq_type)

    def stored(self, rows: DataFrame) -> DataFrame:
        """Project ``rows`` onto the stored columns."""
        return rows.select(*self.schema.names, col("seq").cast(self.seq_type))

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, keeping the latest version of each key."""
        return latest_per_key(self.stored(rows), self.key, self.version)


@dataclass(frozen=True)
class ParquetTable:
    """A keyed Parquet table. Supports one writer and one snapshot job at a time.

    Each write atomically commits a numbered directory of partitioned Parquet files. A snapshot
    takes the number of the last commit that it includes.
    """

    spec: TableSpec
    folder: SharedPath

    def upsert(self, rows: DataFrame) -> None:
        """Insert new records and newer versions; superseded versions are dropped on read."""
        self.append(rows)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Upsert and return all records, with each key's previous ``seq`` (if any) as ``earlier_seq``.

        A single scan finds the latest versions from both before and after the write.
        """
        self.upsert(rows)
        spec, last_commit = self.spec, self._last()
        versions_df = self._versions(self._last(_SNAPSHOT_SUFFIX), last_commit, "write")
        earlier_version = when(
            col("write") != self._name(last_commit), F.struct(*spec.version)
        )
        earlier_seq = max_by("seq", earlier_version)
        merged_df = latest_per_key(
            versions_df, spec.key, spec.version, earlier_seq=earlier_seq
        )
        return merged_df.drop("write")

    def append(self, rows: DataFrame) -> None:
        """Append rows as a new commit. Duplicate keys are allowed within and across commits."""
        self._write(rows, self._path(self._last() + 1))

    def replace(self, rows: DataFrame, is_distinct: bool = False) -> None:
        """Overwrite the table with ``rows``. As with upserts, only the single writer may call this.

        Set ``is_distinct`` if keys are already unique, which saves a shuffle and two sorts.
        """
        records = rows if is_distinct else self.spec.winners(rows)
        self._write(records, self._path(self._last() + 1, _SNAPSHOT_SUFFIX))

    def snapshot(self, predicate: Column | None = None) -> DataFrame:
        """Write a snapshot if there are new commits, and return the snapshot's records.

        Concurrent writes are allowed. Records that fail ``predicate`` are permanently dropped.
        """
        last_snapshot = self._last(_SNAPSHOT_SUFFIX)
        last_commit = self._last()
        if last_commit > last_snapshot:
            self._write(
                self._records(last_snapshot, last_commit, predicate),
                self._path(last_commit, _SNAPSHOT_SUFFIX),
            )
        return self._versions(last_commit, last_commit)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current records, including ``seq``. ``predicate`` may only use key columns."""
        return self._records(self._last(_SNAPSHOT_SUFFIX), self._last(), predicate)

    def versions(self) -> DataFrame:
        """Read the latest snapshot and all versions written since, as of this call."""
        return self._versions(self._last(_SNAPSHOT_SUFFIX), self._last())

    def _records(
        self, last_snapshot: int, last_commit: int, predicate: Column | None
    ) -> DataFrame:
        versions_df = self._versions(last_snapshot, last_commit).filter(
            lit(True) if predicate is None else predicate
        )
        return (
            self.spec.winners(versions_df)
            if last_commit > last_snapshot
            else versions_df
        )

    def _versions(
        self, last_snapshot: int, last_commit: int, *extra_cols: str
    ) -> DataFrame:
        spark = self.folder.spark
        schema = self.spec.stored_schema
        partition_col = self.spec.partition
        if not last_commit:
            return create_small_dataframe(spark, schema)
        paths = [self._path(last_snapshot, _SNAPSHOT_SUFFIX)] if last_snapshot else []
        paths += map(self._path, range(last_snapshot + 1, last_commit + 1))
        reader = spark.read.schema(struct(schema, _unfiled=STRING, write=STRING))
        # By default, Spark launches a listing task for every directory of every commit.
        listing_conf = {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
        with _LISTING_LOCK, session_settings(spark, listing_conf):
            stored_df = reader.options(
                basePath=str(self.folder), **_READ_OPTIONS
            ).parquet(*paths)
        if self._folder_columns():
            stored_df = stored_df.withColumn(
                partition_col, coalesce("_unfiled", partition_col)
            )
        return stored_df.select(*schema.names, *extra_cols)

    def _write(self, rows: DataFrame, path: str) -> None:
        partition_col = self.spec.partition
        output_df = self.spec.stored(rows).withColumns(self._folder_columns())
        if partition_col:
            # Rebalancing gives a small partition one file and splits a skewed one across tasks.
            output_df = output_df.hint("rebalance", partition_col)
        with self.folder.draft_child() as staging_dir:
            writer = output_df.write.options(**_WRITE_OPTIONS)
            writer.parquet(str(staging_dir), mode="append", partitionBy=partition_col)
            staging_dir.rename(SharedPath(self.folder.spark, path))

    def _name(self, commit_number: int, suffix: str = "") -> str:
        return f"{commit_number:010d}{suffix}"

    def _path(self, commit_number: int, suffix: str = "") -> str:
        return f"{self.folder}/write={self._name(commit_number, suffix)}"

    def _last(self, suffix: str = "") -> int:
        name = (self.folder / f"write=*{suffix}").last_name()
        return (
            int(name.removeprefix("write=").removesuffix(_SNAPSHOT_SUFFIX))
            if name
            else 0
        )

    def _folder_columns(self) -> dict[str, Column]:
        """Build columns that hash path-unsafe partition values, keeping originals in ``_unfiled``."""
        partition_col = self.spec.partition
        if partition_col is None or self.spec.schema[partition_col].dataType != STRING:
            return {}
        value = col(partition_col)
        is_safe = value.rlike(_SAFE_FOLDER_NAME_PATTERN)
        return {
            "_unfiled": when(~is_safe, value),
            partition_col: when(is_safe, value).otherwise(concat(lit("~"), md5(value))),
        }


@dataclass(frozen=True)
class HudiTable:
    """A keyed Apache Hudi merge-on-read table. Requires a Hudi 1.1 bundle on the classpath.

    Writes only schedule compaction; ``snapshot`` runs it, off the write path.
    """

    spec: TableSpec
    folder: SharedPath
    compaction_commits: int = 10
    retained_commits: int = 10
    max_file_megabytes: int = 128
    options: Mapping[str, object] = field(default_factory=dict)

    def upsert(self, rows: DataFrame) -> None:
        """Insert new records and update existing ones with newer versions."""
        self._write(self.spec.winners(rows), "upsert")

    def merge(self, rows: DataFrame) -> DataFrame:
        """Upsert and return all records, with each key's previous ``seq`` (if any) as ``earlier_seq``."""
        key_cols = list(self.spec.key)
        earlier_seq_df = materialize(
            self.read().select(*key_cols, col("seq").alias("earlier_seq"))
        )
        self.upsert(rows)
        return self.read().join(earlier_seq_df, key_cols, "left")

    def replace(self, rows: DataFrame, is_distinct: bool = False) -> None:
        """Overwrite the table with ``rows``. If ``is_distinct`` is set, keys must be unique."""
        records = self.spec.stored(rows) if is_distinct else self.spec.winners(rows)
        self._write(records, "insert_overwrite_table")

    def snapshot(self) -> DataFrame:
        """Run the scheduled compactions and return the current records."""
        self.folder.spark.sql(
            f"CALL run_compaction(op => 'run', path => '{self.folder}')"
        )
        return self.read()

    def read(self) -> DataFrame:
        """Read the current records, including ``seq``."""
        return self.spec.stored(
            self.folder.spark.read.format("hudi").load(str(self.folder))
        )

    def write_options(self, operation: str = "upsert") -> dict[str, object]:
        """Build Hudi write options that keep the latest record per key across all partitions."""
        return {
            "hoodie.table.name": self.spec.name,
            "hoodie.datasource.write.table.type": "MERGE_ON_READ",
            "hoodie.datasource.write.operation": operation,
            "hoodie.datasource.write.recordkey.field": ",".join(self.spec.key),
            "hoodie.datasource.write.precombine.field": ",".join(self.spec.version),
            "hoodie.datasource.write.partitionpath.field": self.spec.partition,
            "hoodie.datasource.write.hive_style_partitioning": "true",
            "hoodie.write.record.merge.mode": "EVENT_TIME_ORDERING",
            "hoodie.index.type": "GLOBAL_SIMPLE",
            "hoodie.compact.inline": "false",
            "hoodie.compact.schedule.inline": "true",
            "hoodie.compact.inline.max.delta.commits": str(self.compaction_commits),
            "hoodie.clean.async.enabled": "true",
            "hoodie.clean.commits.retained": str(self.retained_commits),
            "hoodie.parquet.max.file.size": str(self.max_file_megabytes << 20),
            "hoodie.parquet.small.file.limit": str(
                (self.max_file_megabytes << 20) // 2
            ),
            **self.options,
        }

    def _write(self, rows: DataFrame, operation: str) -> None:
        writer = rows.write.options(**self.write_options(operation))
        writer.save(str(self.folder), format="hudi", mode="append")


KeyedTable = ParquetTable | HudiTable
