"""Distributed running aggregates and row numbers for data too large to sort in one task.

A plain window sends each group, or the whole table, through a single task. Here the data is range
partitioned: each partition runs its own window and applies an offset from preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    spark_partition_id,
)

from blockwatt.session import shuffle_partitions
from blockwatt.sources.storage import materialize

SortColumns = Sequence[Column | str]
Materializer = Callable[[DataFrame], DataFrame]


def running_sum(
    df: DataFrame, value: Column, order_by: SortColumns, by: Sequence[str] = ()
) -> DataFrame:
    """Add the exclusive running sum (``before``) and total (``overall``) of ``value`` per group.

    The ``by`` columns must not be null.
    """

    def add_offset(offset: Column, local_sum: Column) -> Column:
        return coalesce(offset, lit(0)) + coalesce(local_sum, lit(0))

    return _running_aggregate(df, value, F.sum, add_offset, order_by, by, materialize)


def running_max(
    df: DataFrame, value: Column, order_by: SortColumns, pin: Materializer = materialize
) -> DataFrame:
    """Add the maximum ``value`` over preceding rows (``before``, null if none) and ``overall``.

    ``pin`` materializes the range partitions, which are read twice. Micro-batches use caching.
    """
    return _running_aggregate(df, value, F.max, greatest, order_by, (), pin)


def with_row_number(
    df: DataFrame, name: str, order_by: SortColumns, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group."""
    indexed = running_sum(df, lit(1), order_by, by)
    return indexed.select(*df.columns, (col("before") + 1).alias(name))


def split_in_half(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``n`` rows, ordered by a unique column, into the first ``n // 2`` and the rest."""
    indexed = running_sum(df.select(column), lit(1), [column])
    median_row = indexed.filter(col("before") == floor(col("overall") / 2)).first()
    split_value = lit(median_row[column] if median_row else None)
    return df.filter(col(column) < split_value), df.filter(col(column) >= split_value)


def _running_aggregate(
    df: DataFrame,
    value: Column,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
    order_by: SortColumns,
    by: Sequence[str],
    pin: Materializer,
) -> DataFrame:
    partitioned = pin(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    # These windows see one row per range partition. Only groups that span a partition boundary
    # need an offset, so at most two rows per partition remain, which bounds the broadcast size.
    offset_window = Window.partitionBy(*by).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(agg_fn(value).alias("_total"))
        .withColumn(
            "_carried",
            agg_fn("_total").over(offset_window.rowsBetween(*preceding_frame)),
        )
        .withColumn(
            "_all_slices", agg_fn("_total").over(offset_window.rowsBetween(*full_frame))
        )
        .withColumn("_slices", count("*").over(offset_window.rowsBetween(*full_frame)))
        .filter(col("_slices") > 1)
    )
    local_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    return (
        partitioned.repartitionById(shuffle_partitions(df.sparkSession), "_slice")
        .withColumn(
            "_local", agg_fn(value).over(local_window.rowsBetween(*preceding_frame))
        )
        .withColumn(
            "_this_slice", agg_fn(value).over(local_window.rowsBetween(*full_frame))
        )
        .join(broadcast(offsets), [*by, "_slice"], "left")
        .select(
            *df.columns,
            combine_fn(col("_carried"), col("_local")).alias("before"),
            coalesce("_all_slices", "_this_slice").alias("overall"),
        )
    )
