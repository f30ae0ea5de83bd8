"""Build the dashboard datasets from the result feeds."""

from pyspark.sql import DataFrame

from blockwatt.operators import reports
from blockwatt.operators.reports import RecentResults
from blockwatt.session import concurrently, create_small_dataframe
from blockwatt.sources.datasets import SCHEMAS, save_table
from blockwatt.workspace import Workspace


def load_recent_results(workspace: Workspace) -> RecentResults:
    """Load the workspace's result feeds, applying the dashboard's retention limits."""
    settings = workspace.config.reports
    return RecentResults(
        lambda feed: workspace.feed(feed).read(),
        settings.retention_days,
        settings.max_predictions,
    )


def build_forecast_report(workspace: Workspace, results: RecentResults) -> DataFrame:
    """Compare predicted and metered daily energy; empty if meter or building input is missing."""
    return reports.comparison_report(
        results.site_days, results.building_days, *_load_ground_truth(workspace)
    )


def build_selected_charts(workspace: Workspace, results: RecentResults) -> DataFrame:
    """Build the chart data for the configured site and building."""
    settings = workspace.config.reports
    return reports.comparison_charts(
        results, *_load_ground_truth(workspace), settings.site_id, settings.building_id
    )


def build_report(workspace: Workspace) -> DataFrame:
    """Save the meter comparison, charts, recent forecasts, feed counts and entity catalog."""
    results = load_recent_results(workspace)
    tables = {
        "comparison": build_forecast_report(workspace, results),
        "charts": build_selected_charts(workspace, results),
        "recent_predictions": results.predictions,
        "feed_counts": results.feed_counts(),
        "entity_catalog": results.entity_catalog(),
    }

    def save_report_table(name: str) -> DataFrame:
        return save_table(tables[name], workspace.path("report", name))

    return concurrently(workspace.spark, save_report_table, tables)[0]


def _load_ground_truth(workspace: Workspace) -> list[DataFrame]:
    input_names = ("live_meters", "live_buildings")
    if all(map(workspace.has_input, input_names)):
        return [workspace.input(name) for name in input_names]
    return [
        create_small_dataframe(workspace.spark, SCHEMAS[name]) for name in input_names
    ]
