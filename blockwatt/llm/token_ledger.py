"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Each change batch tokenizes only its own texts. It retracts the previous counts of the changed
documents, adds their new counts, and applies the net delta to the totals. A batch's entries and
totals are published together in a single rename, so commits are atomic, and replaying a committed
batch is a no-op.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.types import StructType

from blockwatt.llm.frames import pin
from blockwatt.llm.token_counts import Tokenizer
from blockwatt.session import create_small_dataframe
from blockwatt.sources.storage import SharedPath, create_scratch_folder

GROUP_COLUMNS = ["source", "lang", "tokenizer_version"]

_GROUP_SCHEMA = "source string, lang string, tokenizer_version string"
_ENTRIES_SCHEMA = f"doc_id long, {_GROUP_SCHEMA}, n_docs long, n_tokens long"
_TOTALS_SCHEMA = f"{_GROUP_SCHEMA}, n_docs long, n_tokens long"
_BATCH_PATTERN = re.compile(r"batch-(\d+)")


class TokenLedger:
    """A token count ledger stored in ``folder``. Requires a single writer and atomic renames."""

    def __init__(self, folder: SharedPath, tokenizers: Sequence[Tokenizer]):
        if not tokenizers or len({tokenizer.version for tokenizer in tokenizers}) < len(
            tokenizers
        ):
            raise ValueError(
                "a ledger needs at least one tokenizer, and each version only once"
            )
        self.folder = folder
        self.tokenizers = tokenizers

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        matches = map(_BATCH_PATTERN.fullmatch, self.folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group as of the latest batch."""
        return self._read("totals", _TOTALS_SCHEMA, self.batches()[-1:])

    def commit(self, changes_df: DataFrame, batch_id: int) -> bool:
        """Apply a batch and return True, or return False if its id is already committed.

        Compatible with ``foreachBatch``. Batch ids must increase. ``changes_df`` has ``doc_id``,
        ``text``, ``source``, ``lang`` and optionally ``deleted``. Each row either upserts a
        document, possibly into another group, or deletes it, which needs only the id. Both retract
        the previous counts for all tokenizer versions, including those this ledger no longer uses.

        A null or empty text counts as a document with zero tokens, and a null source or language
        forms its own group. Rows are deduplicated by id, preferring a deletion, then the highest
        token count, then the greatest source and language. Rows with a null id, deletions of
        unknown ids and empty batches have no effect. Other columns are ignored.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        if batch_id < max(committed_ids, default=0):
            raise ValueError(
                f"batch {batch_id} is negative or older than the last committed one"
            )
        scratch_folder = create_scratch_folder(changes_df.sparkSession, "token-counts")
        try:
            counts_df = pin(self._counted(changes_df), scratch_folder)
            with self.folder.draft_child() as staging_folder:
                self._entries(counts_df, committed_ids).write.parquet(
                    str(staging_folder / "entries")
                )
                entries_df = changes_df.sparkSession.read.schema(
                    _ENTRIES_SCHEMA
                ).parquet(str(staging_folder / "entries"))
                totals_df = _sum_signed_entries(
                    entries_df.drop("doc_id").unionByName(self.totals()), GROUP_COLUMNS
                )
                totals_df.write.parquet(str(staging_folder / "totals"))
                staging_folder.rename(self._path(batch_id))
        finally:
            scratch_folder.remove()
        return True

    def _counted(self, changes_df: DataFrame) -> DataFrame:
        """Count tokens, then deduplicate by ``doc_id``. Counting first avoids shuffling text."""
        deleted_flag = (
            col("deleted").cast("boolean")
            if "deleted" in changes_df.columns
            else lit(None)
        )
        is_deleted = coalesce(deleted_flag, lit(False))
        token_counts = array(
            *(
                tokenizer.count(when(~is_deleted, col("text")))
                for tokenizer in self.tokenizers
            )
        )
        change = struct(
            is_deleted.alias("deleted"), token_counts.alias("counts"), "source", "lang"
        )
        counts_df = changes_df.select(
            col("doc_id").cast("long"), change.alias("change")
        )
        deduplicated_df = (
            counts_df.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(F.max("change").alias("change"))
        )
        return deduplicated_df.select("doc_id", "change.*")

    def _entries(self, counts_df: DataFrame, committed_ids: list[int]) -> DataFrame:
        """Build a batch's signed entries, sorted by ``doc_id`` for data skipping on later reads."""
        counts_by_version = map_from_arrays(
            lit([tokenizer.version for tokenizer in self.tokenizers]), "counts"
        )
        exploded_counts = explode(counts_by_version).alias(
            "tokenizer_version", "n_tokens"
        )
        additions_df = counts_df.filter(~col("deleted")).select(
            "doc_id",
            "source",
            "lang",
            lit(1).cast("long").alias("n_docs"),
            exploded_counts,
        )
        min_doc_id, max_doc_id = counts_df.agg(F.min("doc_id"), F.max("doc_id")).first()
        retractions_df = (
            self._read("entries", _ENTRIES_SCHEMA, committed_ids)
            .filter(col("doc_id").between(lit(min_doc_id), lit(max_doc_id)))
            .join(counts_df.select("doc_id"), "doc_id", "left_semi")
            .withColumns({"n_docs": -col("n_docs"), "n_tokens": -col("n_tokens")})
        )
        return _sum_signed_entries(
            additions_df.unionByName(retractions_df), ["doc_id", *GROUP_COLUMNS]
        ).sortWithinPartitions("doc_id")

    def _path(self, batch_id: int) -> SharedPath:
        return self.folder / f"batch-{batch_id:012d}"

    def _read(self, table_name: str, schema: str, batch_ids: list[int]) -> DataFrame:
        spark = self.folder.spark
        if not batch_ids:
            return create_small_dataframe(spark, StructType.fromDDL(schema))
        paths = (f"{self._path(batch_id)}/{table_name}" for batch_id in batch_ids)
        return spark.read.schema(schema).parquet(*paths)


def _sum_signed_entries(entries_df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Sum signed entries per group and drop groups that net to zero."""
    sums_df = entries_df.groupBy(*group_columns).agg(
        *(F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    )
    return sums_df.filter((col("n_docs") != 0) | (col("n_tokens") != 0))
