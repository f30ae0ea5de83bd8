"""Ingest the five feeds into bronze, silver and gold tables that keep each record's latest version.

Late data is always accepted: the version with the latest send time is kept, and ties go to the
last arrival.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from blockwatt.operators.live_weather import observation_columns
from blockwatt.operators.versions import ARRIVAL_ORDER
from blockwatt.schemas import BRONZE_WEATHER
from blockwatt.sources import messages as feeds
from blockwatt.sources.messages import (
    FeedSpec,
    decode_valid_records,
    decode_valid_weather,
)
from blockwatt.sources.storage import materialize
from blockwatt.sources.tables import KeyedTable, TableSpec
from blockwatt.streaming.runner import StreamJob
from blockwatt.workspace import Workspace


def _table_spec_from_feed(name: str, feed: FeedSpec) -> TableSpec:
    return TableSpec(name, feed.schema, feed.key)


TABLES = {
    feeds.WEATHER: TableSpec(
        "bronze_weather_hourly",
        BRONZE_WEATHER,
        ("weather_record_key",),
        ("weather_ts", "seq"),
    ),
    feeds.WEATHER_BLOCKS: _table_spec_from_feed(
        "silver_weather_6h", feeds.WEATHER_BLOCKS
    ),
    feeds.PREDICTIONS: _table_spec_from_feed("gold_predictions", feeds.PREDICTIONS),
    feeds.BUILDING_BLOCKS: _table_spec_from_feed(
        "gold_building_6h", feeds.BUILDING_BLOCKS
    ),
    feeds.SITE_DAILY: _table_spec_from_feed("gold_site_daily", feeds.SITE_DAILY),
}


def get_feed_table(workspace: Workspace, feed: FeedSpec) -> KeyedTable:
    """Return the target table for a feed."""
    spec = TABLES[feed]
    if feed is feeds.SITE_DAILY and workspace.config.streaming.corrections == "apply":
        # Order by arrival: retracting a day's last-sent block gives the newer total an older send time.
        spec = replace(spec, version=ARRIVAL_ORDER)
    return workspace.table(spec)


def to_table_records(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Decode a feed's valid messages into records with its target table's columns."""
    if feed is not feeds.WEATHER:
        return decode_valid_records(messages, feed)
    observations = decode_valid_weather(
        messages, envelope=("seq", "msg_key", "broker_ts")
    )
    return observations.withColumns(observation_columns())


def upsert_records(workspace: Workspace, feed: FeedSpec, records: DataFrame) -> None:
    """Upsert records into the feed's table, unless table writes are disabled."""
    if workspace.config.tables.enabled:
        get_feed_table(workspace, feed).upsert(records)


def merge_records(
    workspace: Workspace, feed: FeedSpec, records: DataFrame
) -> DataFrame:
    """Upsert records and return all table rows, labeled ``inserted``, ``updated`` or ``kept``."""
    table = get_feed_table(workspace, feed)
    if workspace.config.tables.enabled:
        merged_df = table.merge(records)
    else:
        merged_df = table.read().withColumn("earlier_seq", col("seq"))
    outcome = (
        when(col("earlier_seq").isNull(), "inserted")
        .when(col("earlier_seq") == col("seq"), "kept")
        .otherwise("updated")
    )
    return merged_df.select(*table.spec.schema.names, outcome.alias("outcome"))


def start_table_sink(workspace: Workspace, feed: FeedSpec) -> StreamJob:
    """Start a job that upserts a feed into its table, with its own offsets and trigger settings."""
    stream_settings = workspace.config.tables.pace(workspace.config.streaming)
    job = StreamJob(workspace, TABLES[feed].name, stream_settings)
    records = to_table_records(job.subscribe(feed), feed)
    return job.start(records, lambda batch: upsert_records(workspace, feed, batch.rows))


def read_stored_records(workspace: Workspace, feed: FeedSpec) -> DataFrame:
    """Read the current records from a feed's table."""
    return get_feed_table(workspace, feed).read().drop("seq")
