"""Queries that load archived feed logs into bronze, silver and gold tables and read them back."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blockwatt.functions.keys import record_key
from blockwatt.jobs import maintenance, serving
from blockwatt.operators import meters
from blockwatt.operators.live_weather import build_corrected_blocks
from blockwatt.operators.ordering import split_in_half
from blockwatt.operators.rollups import format_label_columns
from blockwatt.operators.scoring import formula_model, score_blocks, scoring_register
from blockwatt.operators.versions import union_all
from blockwatt.plans.replay import Replay
from blockwatt.schemas import SITE_BLOCK_KEY, SITE_DAY_KEY
from blockwatt.session import concurrently
from blockwatt.sources import messages as feeds
from blockwatt.sources.datasets import load_messages
from blockwatt.streaming.lakehouse import (
    TABLES,
    merge_records,
    start_table_sink,
    upsert_records,
    read_stored_records,
    to_table_records,
)
from blockwatt.streaming.runner import supervise
from blockwatt.workspace import Workspace


def ingest_feed_table(
    spark: SparkSession, data_dir: str, feed: feeds.FeedSpec
) -> DataFrame:
    """Stream one feed's log into its table and return the table's records."""
    workspace = Replay(spark, data_dir, feed).deliver_all()
    supervise([start_table_sink(workspace, feed)])
    return read_stored_records(workspace, feed)


def bronze_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the latest version of each hourly observation, including late arrivals."""
    return ingest_feed_table(spark, data_dir, feeds.WEATHER)


def silver_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the latest version of each six-hour weather block."""
    return ingest_feed_table(spark, data_dir, feeds.WEATHER_BLOCKS)


def gold_predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the latest forecast for each building and block."""
    return ingest_feed_table(spark, data_dir, feeds.PREDICTIONS)


def gold_site_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the latest running total for each site-day."""
    return format_label_columns(ingest_feed_table(spark, data_dir, feeds.SITE_DAILY))


def gold_building_blocks_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the building forecasts, merge in the rest and return each record's outcome."""
    feed = feeds.BUILDING_BLOCKS
    workspace = Workspace.temporary(spark, data_dir)
    first_half, second_half = split_in_half(load_messages(spark, data_dir, feed), "seq")
    upsert_records(workspace, feed, to_table_records(first_half, feed))
    return merge_records(workspace, feed, to_table_records(second_half, feed))


def lakehouse_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all five feeds and return every stored record with its key and main value."""
    workspace = Replay(spark, data_dir, *feeds.FEEDS).deliver_all()
    serving.run_table_sink(workspace)
    return union_all(
        read_stored_records(workspace, feed).select(
            lit(table.name).alias("table_name"),
            record_key(*table.key).alias("record_key"),
            *SITE_DAY_KEY,
            "event_time",
            col(feed.main_value).alias("main_value"),
        )
        for feed, table in TABLES.items()
    )


def lakehouse_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-site record counts and totals in mid-replay snapshots with the final tables."""
    replay = Replay(spark, data_dir, *feeds.FEEDS)
    halves = concurrently(
        spark, lambda log: split_in_half(log, "seq"), replay.logs.values()
    )
    first_halves, second_halves = (
        dict(zip(replay.logs, parts)) for parts in zip(*halves)
    )
    serving.run_table_sink(replay.deliver_all(first_halves))
    snapshot_stats = maintenance.snapshot_tables(replay.workspace)
    serving.run_table_sink(replay.deliver_all(second_halves))
    final_stats = union_all(
        maintenance.summarize_by_site(read_stored_records(replay.workspace, feed), feed)
        for feed in TABLES
    )
    join_keys = ["table_name", "site_id"]
    snapshot_stats = snapshot_stats.toDF(
        *join_keys, "snapshot_records", "snapshot_total"
    )
    joined = snapshot_stats.join(
        final_stats.toDF(*join_keys, "final_records", "final_total"), join_keys, "full"
    )
    return joined.fillna(0, ["snapshot_records", "final_records"])


def bronze_restatement_job(
    spark: SparkSession, data_dir: str, model: Transformer | None = None
) -> DataFrame:
    """Compare site-day forecasts from the original weather with those restated from the latest.

    ``model`` defaults to the fixed formula.
    """
    model = model or formula_model()
    workspace = Replay(spark, data_dir, feeds.WEATHER).deliver_all()
    supervise([start_table_sink(workspace, feeds.WEATHER)])
    restated = maintenance.restate_tables(workspace, model)

    messages = feeds.decode_valid_weather(workspace.feed(feeds.WEATHER).read())
    blocks = build_corrected_blocks(
        messages, read_stored_records(workspace, feeds.WEATHER)
    )
    corrections_column = "corrected_observations"
    original = (
        score_blocks(blocks, scoring_register(workspace.input("live_buildings")), model)
        .groupBy(*SITE_BLOCK_KEY, corrections_column)
        .agg(F.sum("prediction").alias("total"))
        .groupBy(*SITE_DAY_KEY)
        .agg(
            F.sum(corrections_column).alias(corrections_column),
            F.sum("total").alias("original_daily"),
        )
    )
    restated_total = col("daily_consumption_site").alias("restated_daily")
    return restated.join(original, list(SITE_DAY_KEY)).select(
        *SITE_DAY_KEY,
        "building_block_count",
        corrections_column,
        "original_daily",
        restated_total,
    )


def serving_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all serving jobs on the weather feed and join stored site-day forecasts to actuals.

    Forecasts use the fixed formula. If a block is republished, its latest value is used.
    """
    replay_workspace = Replay(spark, data_dir, feeds.WEATHER).deliver_all()
    workspace = replay_workspace.with_settings("model", serve="formula")
    serving.run_serving_chain(workspace)
    forecasts = read_stored_records(workspace, feeds.SITE_DAILY).select(
        *SITE_DAY_KEY,
        col("daily_consumption_site").alias("predicted_daily"),
        "building_block_count",
        "hour_block_count",
        "is_complete_day",
    )
    actuals = meters.site_days(
        workspace.input("live_meters"), workspace.input("live_buildings")
    )
    return forecasts.join(actuals, list(SITE_DAY_KEY), "left")
