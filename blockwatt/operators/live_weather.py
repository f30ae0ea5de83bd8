"""Aggregate valid weather messages into six-hour blocks, for both batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    sequence,
    struct,
    window,
)

from blockwatt.functions.calendar import (
    block_columns,
    block_floor,
    hour_bit,
    utc_hour,
    format_utc_timestamp,
)
from blockwatt.functions.keys import record_key
from blockwatt.operators.versions import first_per_key
from blockwatt.schemas import (
    BLOCK_HOURS,
    BLOCK_MEANS,
    MEASURES,
    OBSERVATION_KEY,
    SITE_BLOCK_KEY,
)


def observation_columns() -> dict[str, Column]:
    """Return an observation's date, hour, block and record key expressions for ``withColumns``."""
    return {
        **block_columns("timestamp"),
        "hour": utc_hour("timestamp"),
        "weather_record_key": record_key("site_id", format_utc_timestamp("timestamp")),
    }


def aggregate_weather_blocks(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Average deduplicated observations per site and six-hour ``window``, adding ``extra_aggs``."""
    return (
        observations.groupBy("site_id", window("timestamp", f"{BLOCK_HOURS} hours"))
        .agg(
            *(
                avg(measure).alias(mean_column)
                for measure, mean_column in BLOCK_MEANS.items()
            ),
            F.max("season_peak").alias("season_peak"),
            F.max("event_time").alias("event_time"),
            count("*").alias("weather_rows_in_block"),
            *extra_aggs,
        )
        .withColumns(block_columns("window.start"))
    )


def filter_complete_blocks(blocks: DataFrame, min_rows: int = BLOCK_HOURS) -> DataFrame:
    """Keep blocks with enough distinct timestamps for forecasting."""
    return blocks.filter(col("weather_rows_in_block") >= min_rows)


def build_serving_blocks(valid_messages: DataFrame) -> DataFrame:
    """Build complete blocks from a stored log, keeping the first message per observation."""
    observations = first_per_key(valid_messages, OBSERVATION_KEY)
    return filter_complete_blocks(aggregate_weather_blocks(observations)).drop("window")


def build_corrected_blocks(valid_messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Build blocks like ``build_serving_blocks``, counting observations that differ in ``stored``."""
    values = struct(*MEASURES, "season_peak")
    latest = stored.select(*OBSERVATION_KEY, values.alias("_stored"))
    joined = first_per_key(valid_messages, OBSERVATION_KEY).join(
        latest, list(OBSERVATION_KEY)
    )
    corrected_count = count_if(values != col("_stored")).alias("corrected_observations")
    return filter_complete_blocks(
        aggregate_weather_blocks(joined, corrected_count)
    ).drop("window")


def find_incomplete_blocks(
    valid_messages: DataFrame, min_rows: int = BLOCK_HOURS
) -> DataFrame:
    """Return blocks with fewer than ``min_rows`` distinct timestamps, listing the missing hours."""
    hour_bitmask = bit_or(hour_bit("timestamp"))
    first_hour = utc_hour("_start")
    expected_hours = sequence(first_hour, first_hour + (BLOCK_HOURS - 1))
    missing_hours = F.filter(expected_hours, lambda hour: bit_get("_hours", hour) == 0)
    return (
        valid_messages.select(*OBSERVATION_KEY)
        .distinct()
        .groupBy("site_id", block_floor("timestamp").alias("_start"))
        .agg(count("*").alias("weather_rows_in_block"), hour_bitmask.alias("_hours"))
        .filter(col("weather_rows_in_block") < min_rows)
        .withColumns(block_columns("_start"))
        .withColumn(
            "missing_hours", array_join(missing_hours.cast("array<string>"), ",")
        )
        .select(*SITE_BLOCK_KEY, "weather_rows_in_block", "missing_hours")
    )
