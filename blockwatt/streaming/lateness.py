"""Detect late messages, whose event time lags that of messages that arrived earlier.

Spark's watermark only advances between batches, so its notion of lateness depends on batch
boundaries. Here each message is compared with the exact running maximum of preceding event times.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, greatest, lit, unix_micros

from blockwatt.functions.calendar import day_start
from blockwatt.operators.ordering import running_max
from blockwatt.operators.versions import ARRIVAL_ORDER
from blockwatt.schemas import (
    BOOLEAN,
    DOUBLE,
    OBSERVATION_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from blockwatt.sources.messages import (
    BUILDING_BLOCKS,
    BLOCK_AGGREGATION_REQUIRED_FIELDS,
    WEATHER,
    FeedSpec,
    decode_valid_records,
    decode_valid_weather,
)
from blockwatt.sources.tables import ParquetTable, TableSpec
from blockwatt.streaming.runner import (
    Batch,
    HighWaterMark,
    StreamJob,
    observe_message_count,
)
from blockwatt.workspace import Workspace

ON_TIME_BLOCKS = replace(BUILDING_BLOCKS, name="on_time_building_blocks")

_REPORT_SCHEMA = struct(
    site_id=STRING, event_time=TIMESTAMP, seconds_behind=DOUBLE, is_repeat=BOOLEAN
)


@dataclass(frozen=True)
class LatenessRule:
    """A feed's valid-message decoder, record key, record end time and lateness threshold."""

    feed: FeedSpec
    usable: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    record_end: Callable[[], Column]
    limit_seconds: float


def _decode_valid_blocks(messages: DataFrame) -> DataFrame:
    return decode_valid_records(
        messages, BUILDING_BLOCKS, BLOCK_AGGREGATION_REQUIRED_FIELDS
    )


def _observed_at() -> Column:
    return col("timestamp")


def _end_of_day() -> Column:
    return day_start(date_add("date", 1))


WEATHER_LATENESS_RULE = LatenessRule(
    WEATHER, decode_valid_weather, OBSERVATION_KEY, _observed_at, limit_seconds=5
)
FORECAST_LATENESS_RULE = LatenessRule(
    BUILDING_BLOCKS,
    _decode_valid_blocks,
    ("record_key",),
    _end_of_day,
    limit_seconds=120,
)
LATENESS_RULES = (WEATHER_LATENESS_RULE, FORECAST_LATENESS_RULE)


def start_late_report(workspace: Workspace, rule: LatenessRule) -> StreamJob:
    """Start a job that records each late message, its lag and whether it is a duplicate.

    If a horizon is set, older records are evicted from state and their messages count as duplicates.
    """
    job = StreamJob(workspace, f"late_{rule.feed.name}")

    def write_late_messages(batch: Batch) -> None:
        rows = batch.cache(batch.rows)
        messages = rows.filter(col("is_repeat").isNull()).drop("is_repeat")
        first_arrivals = rows.filter(col("is_repeat").isNotNull()).select(
            "seq", "is_repeat"
        )
        is_late = col("seconds_behind") >= rule.limit_seconds
        late = _with_seconds_behind(job, batch, messages).filter(is_late)
        flagged = late.join(first_arrivals, "seq", "left").fillna({"is_repeat": True})
        get_late_messages_table(workspace, rule).append(flagged)

    # Each batch contains its messages and, from state, the first ``seq`` of each record key.
    # Joining the two on ``seq`` rather than on the record key avoids a hot join key.
    received = job.messages(rule.feed)
    records, key = rule.usable(received), rule.key
    if hours := workspace.config.streaming.horizon_hours:
        with_end_time = records.withColumn("_end", rule.record_end())
        records = with_end_time.withWatermark("_end", f"{hours} hours")
        key = (*key, "_end")
    first_arrivals = records.groupBy(*key).agg(F.min("seq").alias("seq"))
    first_arrival_flags = first_arrivals.select("seq", lit(False).alias("is_repeat"))
    arrivals = rule.usable(observe_message_count(received)).select(
        "seq", "site_id", "event_time"
    )
    return job.start(
        arrivals.unionByName(first_arrival_flags, allowMissingColumns=True),
        write_late_messages,
    )


def get_late_messages_table(workspace: Workspace, rule: LatenessRule) -> ParquetTable:
    """Return the table that stores a feed's late messages."""
    spec = TableSpec(
        f"late_{rule.feed.name}",
        _REPORT_SCHEMA,
        ARRIVAL_ORDER,
        ARRIVAL_ORDER,
        partition=None,
    )
    return workspace.parquet_table(spec)


def start_late_forecast_filter(
    workspace: Workspace, rule: LatenessRule = FORECAST_LATENESS_RULE
) -> StreamJob:
    """Start a job that publishes only on-time building forecasts to ``ON_TIME_BLOCKS``."""
    job = StreamJob(workspace, "forecast_gate")

    def publish_on_time(batch: Batch) -> dict[str, int]:
        blocks = batch.cache(batch.rows)
        lag_seconds = coalesce("seconds_behind", lit(0.0))
        on_time = _with_seconds_behind(job, batch, blocks).filter(
            lag_seconds < rule.limit_seconds
        )
        ordered = workspace.feed(ON_TIME_BLOCKS).arrange(
            batch.cache(on_time), rule.key, "seq"
        )
        published_count = batch.publish(ordered, ON_TIME_BLOCKS)
        return {
            "rows_out": published_count,
            "late_messages": blocks.count() - published_count,
        }

    return job.start(rule.usable(job.subscribe(rule.feed)), publish_on_time)


def _with_seconds_behind(
    job: StreamJob, batch: Batch, messages: DataFrame
) -> DataFrame:
    event_micros = unix_micros("event_time")
    high_water_mark = HighWaterMark(job)
    high_water_mark.advance(batch, messages.agg(F.max(event_micros)).first()[0])
    previous_max = greatest("before", lit(high_water_mark.before(batch)).cast("long"))
    ordered = running_max(messages, event_micros, ["seq"], pin=batch.cache)
    return ordered.withColumn("seconds_behind", (previous_max - event_micros) / 1e6)
