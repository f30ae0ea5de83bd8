"""Plans that build the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from blockwatt.jobs.reporting import build_forecast_report, build_selected_charts
from blockwatt.operators import meters, reports
from blockwatt.plans.lakehouse import ingest_feed_table
from blockwatt.schemas import SITE_DAY_KEY
from blockwatt.sources.datasets import load, load_messages
from blockwatt.sources.messages import BUILDING_BLOCKS, SITE_DAILY
from blockwatt.workspace import Workspace


def forecast_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and metered daily energy per site and building over the last 30 days."""
    return build_forecast_report(
        Workspace.temporary(spark, data_dir), _load_recent_results(spark, data_dir)
    )


def metered_site_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metered consumption per site, counting only registered buildings."""
    readings = load(spark, data_dir, "live_meters")
    return meters.site_days(readings, load(spark, data_dir, "live_buildings"))


def metered_building_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metered consumption per building, including unregistered buildings."""
    return meters.building_days(load(spark, data_dir, "live_meters"))


def site_daily_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast in the site-day table to its metered total, including partial days."""
    comparison = reports.compare_site_days(
        ingest_feed_table(spark, data_dir, SITE_DAILY),
        load(spark, data_dir, "live_meters"),
        load(spark, data_dir, "live_buildings"),
    )
    return comparison.select(
        "record_key", *SITE_DAY_KEY, "predicted_daily", "real_daily", "is_complete_day"
    )


def selected_comparison_charts(
    spark: SparkSession,
    data_dir: str,
    site_id: str | None = None,
    building_id: str | None = None,
) -> DataFrame:
    """Return chart data for a site and one of its buildings (default: the first in the catalog)."""
    workspace = Workspace.temporary(spark, data_dir)
    report_workspace = workspace.with_settings(
        "reports", site_id=site_id, building_id=building_id
    )
    return build_selected_charts(
        report_workspace, _load_recent_results(spark, data_dir)
    )


def last_matched_days(
    spark: SparkSession,
    data_dir: str,
    site_id: str | None = None,
    building_id: str | None = None,
) -> DataFrame:
    """Return each building's chart series: its last 30 days with both a forecast and readings."""
    messages = load_messages(spark, data_dir, BUILDING_BLOCKS)
    readings = load(spark, data_dir, "live_meters")
    return reports.building_series(messages, readings, site_id, building_id)


def site_last_matched_days(
    spark: SparkSession, data_dir: str, site_id: str | None = None
) -> DataFrame:
    """Return each site's chart series: its last 30 days with both a forecast and readings."""
    actuals_tables = (
        load(spark, data_dir, name) for name in ("live_meters", "live_buildings")
    )
    return reports.site_series(
        load_messages(spark, data_dir, SITE_DAILY), *actuals_tables, site_id
    )


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most recently inserted or updated forecasts."""
    return _load_recent_results(spark, data_dir).predictions


def recent_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last received total for each site-day in the latest 30 days."""
    return _load_recent_results(spark, data_dir).site_days


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages received and records retained for each of the three result feeds."""
    return _load_recent_results(spark, data_dir).feed_counts()


def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites and buildings in the recent results, in natural sort order by ID."""
    return _load_recent_results(spark, data_dir).entity_catalog()


def _load_recent_results(spark: SparkSession, data_dir: str) -> reports.RecentResults:
    return reports.RecentResults(lambda feed: load_messages(spark, data_dir, feed))
