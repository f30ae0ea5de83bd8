"""Deduplication by key and filtering to recent dates.

Deduplication uses aggregation so that each task combines duplicate keys before the shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    date_sub,
    floor,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    size,
    struct,
)

ARRIVAL_ORDER = ("seq",)
EVENT_TIME_ORDER = ("event_time", "seq")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ARRIVAL_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_by``, with any per-key ``aggregates``."""
    return _deduplicate_by_key(df, keys, order_by, max_by, **aggregates)


def filter_recent_days(df: DataFrame, days: int, newest: str = "date") -> DataFrame:
    """Keep the last ``days`` calendar days, ending at the maximum of the ``newest`` column."""
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    start_date = df.agg(date_sub(F.max(newest), days - 1)).scalar()
    return df.filter(col("date") >= start_date)


def date_cutoff(df: DataFrame, date: Column, fraction: float) -> DataFrame:
    """Return one row with the distinct ``date_count`` and the last date in the first ``fraction``.

    The cutoff never precedes the first date. The collected set is bounded by the calendar range.
    """
    if not 0 < fraction < 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    date_count = size("dates")
    cutoff_rank = greatest(
        floor(date_count * lit(Decimal(str(fraction)))).cast("int"), lit(1)
    )
    return df.agg(array_sort(collect_set(date)).alias("dates")).select(
        date_count.alias("date_count"),
        get("dates", cutoff_rank - 1).alias("cutoff_date"),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    **aggregates: Column,
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_row"), *extra_aggs
    )
    columns = (name if name in keys else f"_row.{name}" for name in df.columns)
    return deduplicated.select(*columns, *aggregates)
