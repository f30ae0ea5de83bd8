"""Batch jobs on historical data: weather export and backfill, feature building and profiling."""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blockwatt.functions.keys import site_partition
from blockwatt.operators import profiling
from blockwatt.operators.features import (
    build_feature_table,
    rank_outliers,
    drop_outliers,
)
from blockwatt.operators.publishing import with_ticks
from blockwatt.operators.weather_history import prepare_weather
from blockwatt.schemas import INT, LONG, PREPARED_WEATHER, STRING, struct
from blockwatt.session import concurrently, create_small_dataframe
from blockwatt.sources.csv_files import read_export, write_export
from blockwatt.sources.datasets import read_table, save_table
from blockwatt.sources.messages import WEATHER, encode
from blockwatt.workspace import Workspace

logger = logging.getLogger(__name__)

_WEATHER_EXPORT_NAME = "weather_export"
_FEATURE_TABLE_NAME = "features"


def export_weather(workspace: Workspace) -> DataFrame:
    """Fill the gaps in hourly weather, flag peak months and export the result as CSV."""
    write_export(
        prepare_weather(workspace.input("weather")),
        workspace.path(_WEATHER_EXPORT_NAME),
    )
    return read_export(workspace.path(_WEATHER_EXPORT_NAME), PREPARED_WEATHER)


def publish_weather(workspace: Workspace, first_send_time: int | None = None) -> None:
    """Backfill the weather feed from the export, in observation order.

    The send time starts at ``first_send_time`` (epoch seconds, defaulting to the current time)
    and increases by one second per tick.
    """
    settings = workspace.config.feeds
    send_time = col("tick") + (first_send_time or int(time.time()))
    weather_df = read_export(workspace.path(_WEATHER_EXPORT_NAME), PREPARED_WEATHER)
    records_df = with_ticks(weather_df, settings.tick_size).withColumn(
        "weather_ts", send_time
    )
    feed = workspace.feed(WEATHER)
    ordered_df = feed.arrange(records_df, WEATHER.key, "timestamp")
    routing_cols = []
    if settings.routing == "site_number":
        routing_cols = [
            site_partition(col("site_id"), settings.partitions, True).alias("partition")
        ]
    messages_df = encode(ordered_df, WEATHER, *routing_cols)
    sent_count = feed.publish(
        messages_df, segment_messages=settings.backfill_segment_messages
    )
    logger.info("published %d weather messages", sent_count)


def build_features(workspace: Workspace) -> DataFrame:
    """Build the feature table from meters, buildings and weather, and save it."""
    inputs = (workspace.input(name) for name in ("meters", "buildings", "weather"))
    return save_table(build_feature_table(*inputs), workspace.path(_FEATURE_TABLE_NAME))


def load_or_build_features(workspace: Workspace) -> DataFrame:
    """Load the feature table if it exists and ``reuse_features`` is set; otherwise build it."""
    if workspace.config.reuse_features and workspace.path(_FEATURE_TABLE_NAME).exists():
        return read_table(workspace.path(_FEATURE_TABLE_NAME))
    return build_features(workspace)


def profile_features(workspace: Workspace) -> DataFrame:
    """Save ten feature profiling reports and return each saved table's row and column counts."""
    settings = workspace.config.model
    features_df = load_or_build_features(workspace)
    inliers_df = drop_outliers(
        features_df, settings.excluded_buildings, settings.outlier_threshold
    )
    report_builders = {
        "energy_by_temperature": lambda: profiling.temperature_box_plots(features_df),
        "feature_quartiles": lambda: profiling.exact_quartiles(features_df),
        "feature_correlations": lambda: profiling.correlation_matrix(features_df),
        "outlier_buildings": lambda: rank_outliers(
            features_df, settings.outlier_threshold
        ),
        "feature_summary_stats": lambda: profiling.compute_summary_stats(features_df),
        "feature_top_categories": lambda: profiling.top_categories(features_df),
        "monthly_energy_profile": lambda: profiling.monthly_profile(features_df),
        "site_energy_series": lambda: profiling.site_series(features_df),
        "total_energy_series": lambda: profiling.total_series(inliers_df),
        "weekday_energy_profile": lambda: profiling.weekday_profile(inliers_df),
    }

    def save_and_get_shape(name: str) -> tuple[str, int, int]:
        if name == _FEATURE_TABLE_NAME:
            df = features_df
        else:
            df = save_table(report_builders[name](), workspace.path("profile", name))
        return name, df.count(), len(df.columns)

    shapes = concurrently(
        workspace.spark, save_and_get_shape, [*report_builders, _FEATURE_TABLE_NAME]
    )
    schema = struct(report=STRING, row_count=LONG, column_count=INT)
    return create_small_dataframe(workspace.spark, schema, shapes)
