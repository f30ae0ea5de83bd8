"""Shared DataFrame helpers for checkpointing, null-safe joins and array aggregation."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from blockwatt.llm.text import iter_batch_slices
from blockwatt.session import session_settings
from blockwatt.sources.storage import ScratchFolder, create_scratch_folder

ROW_COLUMN = "_row"

_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Cap the batch size: several copies of Spark's 10,000-row batches would be held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_NUM_STRIPES = 16


def pin(df: DataFrame, folder: ScratchFolder | None = None) -> DataFrame:
    """Write rows to a scratch table below ``spark.checkpoint.dir`` and return a scan of it.

    The table survives lost executors, so the shuffle files that led to it are dropped at once. An
    aggregate must be pinned before a join on its key, or Spark cannot split a hot key of that join.
    """
    spark = df.sparkSession
    path = str((folder or create_scratch_folder(spark, "corpus")) / "rows")
    with session_settings(spark, _WRITE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """Checkpoints successive DataFrames, deleting each checkpoint once the next is written."""

    def __init__(self) -> None:
        self._folder = None

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` with ``pin``. The previous call's result can no longer be read."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            df.sparkSession, "corpus"
        )
        pinned = pin(df, self._folder)
        if previous_folder:
            previous_folder.remove()
        return pinned


def pack_rows(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack each row into a struct alongside ``working_cols`` to avoid column name collisions."""
    return df.select(struct("*").alias(ROW_COLUMN), *working_cols)


def unpack_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Unpack the row struct and append ``added_cols``, replacing columns of the same name."""
    retained_cols = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in retained_cols), *added_cols
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in on}
    right = right.withColumnsRenamed(aliases)
    condition = reduce(
        and_, (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items())
    )
    return left.join(right, condition, how).drop(*aliases.values())


def sum_over_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to batches of documents and sum the resulting arrays of fixed ``shape``.

    Each task splits its partial sum into stripes, which are shuffled and merged incrementally, so
    the driver collects a single array regardless of the number of tasks.
    """
    schema = "stripe int, cells binary"

    def serialize_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
        cells = pa.array([stripe.tobytes() for stripe in stripes.values()], pa.binary())
        return pa.record_batch(
            {"stripe": pa.array(list(stripes), pa.int32()), "cells": cells}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                total += batch_fn(batch[row_slice])
        if total.any():
            yield serialize_stripes(
                dict(enumerate(np.array_split(total.ravel(), _NUM_STRIPES)))
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["stripe"]] = totals.get(row["stripe"], 0) + np.frombuffer(
                    row["cells"]
                )
        yield serialize_stripes(totals)

    partial_sums = docs.mapInArrow(sum_partition, schema).repartitionById(
        _NUM_STRIPES, "stripe"
    )
    cells = b"".join(
        row.cells
        for row in sorted(partial_sums.mapInArrow(merge_sums, schema).collect())
    )
    return np.frombuffer(cells).reshape(shape) if cells else np.zeros(shape)
