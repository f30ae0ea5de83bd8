"""Data profiling reports for exploring the feature table before model training."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    log1p,
    month,
    row_number,
    weekday,
)

from blockwatt.functions.calendar import month_name, weekday_name
from blockwatt.functions.numbers import numeric_bin
from blockwatt.operators import statistics
from blockwatt.operators.features import NUMERIC_COLUMNS, daily_energy
from blockwatt.schemas import BUILDING_DAY_KEY, LABEL, SITE_DAY_KEY
from blockwatt.sources.storage import materialize

_TEMPERATURE_GROUP = ("primary_use", "temp_bin")


def compute_summary_stats(features: DataFrame) -> DataFrame:
    """Compute the count, mean, spread and range of each numeric column."""
    return statistics.describe_columns(features, NUMERIC_COLUMNS)


def exact_quartiles(features: DataFrame) -> DataFrame:
    """Compute exact quartiles for each numeric column."""
    stacked = statistics.stack_columns(features, NUMERIC_COLUMNS)
    quartiles = statistics.exact_quartiles(stacked, ["column_name"], "value")
    return statistics.for_every_column(quartiles, NUMERIC_COLUMNS).drop("value_count")


def approx_quartiles(features: DataFrame) -> DataFrame:
    """Compute approximate quartiles for each numeric column without sorting."""
    stacked = statistics.stack_columns(features, NUMERIC_COLUMNS)
    quartiles = statistics.approximate_quartiles(stacked, ["column_name"], "value")
    return statistics.for_every_column(quartiles, NUMERIC_COLUMNS).fillna(
        0, ["value_count"]
    )


def correlation_matrix(features: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the numeric columns and log-transformed energy."""
    with_log_energy = features.withColumn("log_energy_6h", log1p(LABEL))
    return statistics.correlation_matrix(
        with_log_energy, (*NUMERIC_COLUMNS, "log_energy_6h")
    )


def top_categories(
    features: DataFrame,
    columns: Sequence[str] = ("hour_block", "primary_use", "season_peak"),
    limit: int = 5,
) -> DataFrame:
    """Return each column's most frequent values. Null counts as a value and sorts last in ties."""
    frequency_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), asc_nulls_last("category")
    )
    return (
        _unpivot_categories(features, columns)
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= limit)
        .select("column_name", "place", "category", "row_count")
    )


def distinct_values(
    features: DataFrame, columns: Sequence[str] = ("primary_use", "site_id", "date")
) -> DataFrame:
    """Return each column's distinct non-null values with their row and building counts."""
    return (
        _unpivot_categories(features, columns, "building_id")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(
            count("*").alias("row_count"),
            count_distinct("building_id").alias("building_count"),
        )
    )


def temperature_box_plots(features: DataFrame, max_uses: int = 5) -> DataFrame:
    """Compute energy box plot statistics per ten-degree bin for the most common building uses."""
    stats = statistics.box_plot(
        _temperature_bands(features, max_uses), _TEMPERATURE_GROUP, LABEL
    )
    return stats.withColumnRenamed("value_count", "row_count")


def approx_quartiles_by_temperature(
    features: DataFrame, max_uses: int = 5
) -> DataFrame:
    """Estimate energy quartiles per ten-degree bin for the most common building uses."""
    binned = _temperature_bands(features, max_uses)
    quartiles = statistics.approximate_quartiles(binned, _TEMPERATURE_GROUP, LABEL)
    return quartiles.withColumnRenamed("value_count", "row_count")


def monthly_profile(features: DataFrame) -> DataFrame:
    """Compute mean block energy per calendar month across all years."""
    return _calendar_profile(features, "month", month("date"), month_name)


def weekday_profile(features: DataFrame) -> DataFrame:
    """Compute mean block energy per weekday, where Monday is 1."""
    return _calendar_profile(features, "weekday", weekday("date") + 1, weekday_name)


def site_series(features: DataFrame) -> DataFrame:
    """Sum energy per site and date."""
    return daily_energy(features, SITE_DAY_KEY)


def total_series(features: DataFrame) -> DataFrame:
    """Sum energy and count distinct buildings per date across all sites."""
    return features.groupBy("date").agg(
        F.sum(LABEL).alias("daily_energy"),
        count_distinct("building_id").alias("building_count"),
    )


def drilldown(
    features: DataFrame, site_id: str | None = None, building_id: str | None = None
) -> DataFrame:
    """Return daily energy series for one site's buildings or for a single building.

    If neither ID is given, default to the site with the highest single-day total.
    """
    if site_id is not None or building_id is not None:
        return daily_energy(
            filter_series(features, site_id, building_id), BUILDING_DAY_KEY
        )
    series = materialize(daily_energy(features, BUILDING_DAY_KEY))
    site_totals = (
        series.groupBy(*SITE_DAY_KEY).agg(F.sum("daily_energy").alias("total")).dropna()
    )
    peak_site = site_totals.orderBy(desc("total"), "site_id").limit(1).select("site_id")
    return series.filter(col("site_id") == peak_site.scalar())


def filter_series(
    df: DataFrame, site_id: str | None = None, building_id: str | None = None
) -> DataFrame:
    """Filter rows by site, building, or both. IDs are compared as strings."""
    for column, entity_id in (("site_id", site_id), ("building_id", building_id)):
        if entity_id is not None:
            df = df.filter(col(column) == str(entity_id))
    return df


def _unpivot_categories(
    features: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    as_strings = features.select(
        *id_columns, *(col(name).cast("string") for name in columns)
    )
    return as_strings.unpivot(
        list(id_columns), list(columns), "column_name", "category"
    )


def _temperature_bands(features: DataFrame, max_uses: int) -> DataFrame:
    binned = materialize(
        features.filter(col("primary_use").isNotNull()).select(
            "primary_use",
            numeric_bin("avg_air_temperature_6h").alias("temp_bin"),
            LABEL,
        )
    )
    use_counts = binned.groupBy("primary_use").count()
    top_uses = use_counts.orderBy(desc("count"), "primary_use").limit(max_uses)
    return binned.dropna().join(broadcast(top_uses), "primary_use", "left_semi")


def _calendar_profile(
    features: DataFrame,
    unit: str,
    period_number: Column,
    name_fn: Callable[[Column], Column],
) -> DataFrame:
    return (
        features.groupBy(period_number.alias(f"{unit}_no"))
        .agg(
            name_fn(F.min("date")).alias(f"{unit}_name"),
            count(LABEL).alias("block_count"),
            avg(LABEL).alias("avg_energy_6h"),
        )
        .orderBy(f"{unit}_no")
    )
