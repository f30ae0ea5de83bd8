"""Prepare historical weather for publishing: send scheduling and partition routing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor

from blockwatt.functions.keys import routing_status, site_partition
from blockwatt.operators.lookups import join_lookup
from blockwatt.operators.ordering import with_row_number

FEED_PARTITIONS = 16
TICK_SIZE = 6


def with_ticks(weather: DataFrame, tick_size: int = TICK_SIZE) -> DataFrame:
    """Add a 0-based ``tick`` that batches distinct timestamps across sites in ascending order.

    Rows with a null timestamp are dropped.
    """
    if tick_size < 1:
        raise ValueError(f"tick_size must be at least 1, got {tick_size}")
    timestamp_counts = (
        weather.groupBy("timestamp").agg(count("*").alias("rows")).dropna()
    )
    ticks = with_row_number(timestamp_counts, "place", ["timestamp"]).select(
        "timestamp", "rows", floor((col("place") - 1) / tick_size).alias("tick")
    )
    return join_lookup(weather, ticks, ["timestamp"])


def assign_site_partitions(
    weather: DataFrame, num_partitions: int = FEED_PARTITIONS, strict: bool = False
) -> DataFrame:
    """Return each site's feed partition and message count. Unroutable sites fail if ``strict``."""
    site_id = col("site_id")
    return (
        weather.filter(col("ts").isNotNull())
        .groupBy("site_id")
        .agg(
            routing_status(site_id, num_partitions).alias("status"),
            site_partition(site_id, num_partitions, strict).alias("partition_no"),
            count("*").alias("message_count"),
        )
    )
