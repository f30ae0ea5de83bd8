"""Queries for building and profiling the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blockwatt.jobs.history import build_features, profile_features
from blockwatt.operators import features, meters, profiling
from blockwatt.sources.datasets import load
from blockwatt.workspace import Workspace


def build_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table without saving it, so each report computes only what it needs."""
    return features.build_feature_table(*_load_history(spark, data_dir))


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the feature table, with one row per building and six-hour block."""
    return build_features(Workspace.temporary(spark, data_dir))


def feature_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feature table and ten profiling reports, and return the shape of each."""
    return profile_features(Workspace.temporary(spark, data_dir))


def meter_block_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metered energy and the reading count per building and block."""
    return meters.aggregate_meter_blocks(load(spark, data_dir, "meters"))


def zero_reading_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days of all-zero readings per building (meter failure or closure)."""
    return meters.find_zero_reading_periods(load(spark, data_dir, "meters"))


def feature_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize metered blocks and energy dropped from the feature table, by building and cause."""
    return features.summarize_join_losses(*_load_history(spark, data_dir))


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and range of every numeric column."""
    return profiling.compute_summary_stats(build_feature_rows(spark, data_dir))


def feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles for every numeric column."""
    return profiling.exact_quartiles(build_feature_rows(spark, data_dir))


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every numeric column using a single-pass sketch."""
    return profiling.approx_quartiles(build_feature_rows(spark, data_dir))


def feature_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of hour block, building use and season flag."""
    return profiling.top_categories(build_feature_rows(spark, data_dir))


def feature_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct building uses, sites and dates in the feature table."""
    return profiling.distinct_values(build_feature_rows(spark, data_dir))


def energy_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact energy box plots per temperature band for the five most common uses."""
    return profiling.temperature_box_plots(build_feature_rows(spark, data_dir))


def energy_by_temperature_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate energy quartiles per temperature band for the five most common uses."""
    return profiling.approx_quartiles_by_temperature(
        build_feature_rows(spark, data_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the predictors, energy and log energy."""
    return profiling.correlation_matrix(build_feature_rows(spark, data_dir))


def feature_correlations_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the correlation matrix from a reproducible 10% sample."""
    sample = features.sample_rows(
        build_feature_rows(spark, data_dir), fraction=0.1, seed=42
    )
    return profiling.correlation_matrix(sample)


def monthly_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean block energy per calendar month."""
    return profiling.monthly_profile(build_feature_rows(spark, data_dir))


def weekday_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean block energy per day of the week, excluding outlier buildings."""
    return profiling.weekday_profile(
        features.drop_outliers(build_feature_rows(spark, data_dir))
    )


def site_energy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily energy time series for each site."""
    return profiling.site_series(build_feature_rows(spark, data_dir))


def total_energy_series(
    spark: SparkSession, data_dir: str, exclude: Sequence[str] | None = None
) -> DataFrame:
    """Sum daily energy across sites, omitting the buildings in ``exclude`` (default: outliers)."""
    return profiling.total_series(
        features.drop_outliers(build_feature_rows(spark, data_dir), exclude)
    )


def outlier_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buildings with implausibly high daily energy, most extreme first."""
    return features.rank_outliers(build_feature_rows(spark, data_dir))


def site_drilldown(
    spark: SparkSession,
    data_dir: str,
    site_id: str | None = None,
    building_id: str | None = None,
) -> DataFrame:
    """Return a site's daily energy by building. Defaults to the site with the most extreme day."""
    return profiling.drilldown(
        build_feature_rows(spark, data_dir), site_id, building_id
    )


def _load_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in ("meters", "buildings", "weather")]
