"""Table maintenance: snapshot compaction to keep reads cheap, and restatement from bronze."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from blockwatt.jobs.serving import served_model
from blockwatt.operators.buildings import site_counts
from blockwatt.operators.live_weather import (
    aggregate_weather_blocks,
    filter_complete_blocks,
)
from blockwatt.operators.rollups import site_day_totals, with_completeness
from blockwatt.operators.scoring import score_blocks, scoring_register
from blockwatt.operators.versions import union_all
from blockwatt.session import concurrently
from blockwatt.sources import messages as feeds
from blockwatt.sources.storage import materialize
from blockwatt.streaming.building_daily import snapshot_building_daily
from blockwatt.streaming.lakehouse import TABLES, get_feed_table, read_stored_records
from blockwatt.streaming.site_daily import compact_site_version_store
from blockwatt.workspace import Workspace


def snapshot_tables(workspace: Workspace) -> DataFrame:
    """Compact the accumulated versions in all tables and version stores into snapshots.

    Safe to run alongside the streaming jobs. Returns per-site summaries of the five table
    snapshots.
    """

    def snapshot_and_summarize(feed: feeds.FeedSpec) -> DataFrame:
        return summarize_by_site(get_feed_table(workspace, feed).snapshot(), feed)

    compact_site_version_store(workspace)
    snapshot_building_daily(workspace)
    return union_all(concurrently(workspace.spark, snapshot_and_summarize, TABLES))


def summarize_by_site(df: DataFrame, feed: feeds.FeedSpec) -> DataFrame:
    """Count records and sum the feed's main value column for each site."""
    return df.groupBy(lit(TABLES[feed].name).alias("table_name"), "site_id").agg(
        count("*").alias("records"), F.sum(feed.main_value).alias("total")
    )


def restate_tables(workspace: Workspace, model: Transformer | None = None) -> DataFrame:
    """Rebuild the silver and gold tables from the corrected weather in bronze.

    Inference scores an observation's first version, while bronze keeps the latest. This job
    overwrites the other four tables, so the sink must not write to them concurrently. ``model``
    defaults to the served model. Returns the stored daily site totals.
    """
    buildings_df = workspace.input("live_buildings")
    observations_df = read_stored_records(workspace, feeds.WEATHER)
    blocks_df = materialize(
        filter_complete_blocks(aggregate_weather_blocks(observations_df)).drop("window")
    )
    model = model or served_model(workspace)
    forecasts_df = materialize(
        score_blocks(blocks_df, scoring_register(buildings_df), model)
    )
    restated_by_feed = {
        feeds.WEATHER_BLOCKS: blocks_df,
        feeds.PREDICTIONS: forecasts_df,
        feeds.BUILDING_BLOCKS: forecasts_df,
        feeds.SITE_DAILY: with_completeness(
            site_day_totals(forecasts_df), site_counts(buildings_df)
        ),
    }

    def overwrite_table(feed: feeds.FeedSpec) -> None:
        # Restated records have no feed sequence number. Using -1 gives precedence to a later
        # message with the same send time.
        records_df = restated_by_feed[feed].withColumn("seq", lit(-1))
        # Keys are already unique: blocks and daily site totals are aggregates, and the building
        # register has one row per building.
        get_feed_table(workspace, feed).replace(records_df, is_distinct=True)

    concurrently(workspace.spark, overwrite_table, restated_by_feed)
    return read_stored_records(workspace, feeds.SITE_DAILY)
