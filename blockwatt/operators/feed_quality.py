"""Data quality checks on message logs: invalid records, redeliveries and feed mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from blockwatt.functions.calendar import from_epoch, utc_date
from blockwatt.operators.rollups import ENERGY
from blockwatt.operators.versions import EVENT_TIME_ORDER, union_all
from blockwatt.sources.messages import (
    BUILDING_BLOCKS,
    PREDICTIONS,
    WEATHER,
    FeedSpec,
    decode,
    first_missing,
    decode_valid_records,
)

# The theta sketch keeps the 2 ** 14 lowest key hashes. It is exact up to that many keys, has a
# standard error below 1% beyond that, and does not depend on message order.
_SKETCH_SIZE_LOG2 = 14


def validate_weather_messages(messages: DataFrame) -> DataFrame:
    """Decode each weather message, adding a validity flag and its first missing required field."""
    missing_field = first_missing(WEATHER.required)
    return decode(messages, WEATHER).select(
        "seq",
        *WEATHER.schema.names,
        from_epoch(col("weather_ts")).alias("event_time"),
        missing_field.isNull().alias("is_valid"),
        missing_field.alias("first_missing"),
    )


def count_by_validation_status(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Count a feed's messages by status: the first missing required field, or ``valid``."""
    status = coalesce(first_missing(feed.required), lit("valid"))
    return (
        decode(messages, feed, feed.required)
        .groupBy(lit(feed.archive).alias("feed"), status.alias("verdict"))
        .agg(
            count("*").alias("message_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def estimate_daily_distinct_keys(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Count messages and estimate their distinct keys per arrival date."""
    # Add a prefix because the sketch ignores empty strings, which are valid keys here.
    key = concat(lit("key:"), col("msg_key"))
    return messages.groupBy(
        lit(feed.archive).alias("feed"), utc_date("broker_ts").alias("arrival_date")
    ).agg(
        count("*").alias("received"),
        count("msg_key").alias("keyed"),
        theta_sketch_estimate(theta_sketch_agg(key, _SKETCH_SIZE_LOG2)).alias(
            "distinct_keys"
        ),
    )


def find_forecast_mismatches(
    predictions: DataFrame, building_blocks: DataFrame
) -> DataFrame:
    """Return record keys that are missing from one forecast feed or whose latest values differ.

    A single aggregation over both feeds selects each feed's latest version without a join.
    """
    feeds = {
        "prediction": (predictions, PREDICTIONS),
        ENERGY: (building_blocks, BUILDING_BLOCKS),
    }
    versions = union_all(
        decode_valid_records(messages, feed, optional=[side]).select(
            "record_key",
            lit(side).alias("side"),
            struct(*EVENT_TIME_ORDER, col(side).alias("value")).alias("version"),
        )
        for side, (messages, feed) in feeds.items()
    )
    latest_versions = versions.groupBy("record_key").agg(
        *(
            F.max(when(col("side") == side, col("version"))).alias(side)
            for side in feeds
        )
    )
    prediction = col("prediction")
    block = col(ENERGY)
    status = (
        when(block.isNull(), "only_prediction")
        .when(prediction.isNull(), "only_building_block")
        .when(~prediction["value"].eqNullSafe(block["value"]), "value_differs")
    )
    return latest_versions.filter(status.isNotNull()).select(
        "record_key",
        status.alias("status"),
        *(col(side)["value"].alias(side) for side in feeds),
    )
