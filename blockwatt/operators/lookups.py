"""Skew-aware join of a large fact table to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from blockwatt.session import shuffle_partitions
from blockwatt.sources.storage import materialize


def join_lookup(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``facts`` to a ``lookup`` whose ``rows`` column holds the fact count for each key.

    Spark detects skew by compressed size, so it misses hot keys with near-identical rows.
    Lookup rows for keys that exceed the average rows per task are broadcast, so their facts are
    not shuffled. There are always fewer such keys than tasks, which bounds the broadcast size.
    """
    keys = list(keys)
    lookup = materialize(lookup)
    total_rows, max_key_rows = (
        lookup.agg(F.sum("rows"), F.max("rows")).fillna(0).first()
    )
    rows_per_task = total_rows / shuffle_partitions(facts.sparkSession)
    if max_key_rows <= rows_per_task:
        return facts.join(lookup, keys).drop("rows")
    hot_lookup = broadcast(lookup.filter(col("rows") > rows_per_task))
    unskewed_facts = facts.join(hot_lookup, keys, "left_anti")
    return (
        facts.join(hot_lookup, keys)
        .unionByName(unskewed_facts.join(lookup, keys))
        .drop("rows")
    )
