"""The training feature table: meter blocks joined to building attributes and weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, pmod, when, xxhash64

from blockwatt.functions.calendar import block_columns
from blockwatt.operators.buildings import building_sites, deduplicate_buildings
from blockwatt.operators.meters import aggregate_meter_blocks
from blockwatt.operators.ordering import Materializer, with_row_number
from blockwatt.operators.weather_history import aggregate_history_blocks
from blockwatt.schemas import (
    BLOCK_MEANS,
    BUILDING_BLOCK_KEY,
    BUILDING_DAY_KEY,
    BUILDING_NUMERIC_COLUMNS,
    LABEL,
    SITE_BLOCK_KEY,
)
from blockwatt.session import shuffle_partitions

NUMERIC_COLUMNS = (
    *BUILDING_NUMERIC_COLUMNS,
    *BLOCK_MEANS.values(),
    "season_peak",
    LABEL,
)

# Daily consumption this high means one of the building's meters reports in the wrong unit.
OUTLIER_DAILY_ENERGY = 1e8


def build_feature_table(
    meters: DataFrame, buildings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build one row per building and block that has readings, building attributes and weather.

    Readings are aggregated before joining so a building with many meters does not cause skew.
    """
    return (
        aggregate_meter_blocks(meters)
        .join(deduplicate_buildings(buildings.drop("row_id")), "building_id")
        .join(aggregate_history_blocks(weather), list(SITE_BLOCK_KEY))
        .select(*BUILDING_BLOCK_KEY, "site_id", "primary_use", *NUMERIC_COLUMNS)
    )


def summarize_join_losses(
    meters: DataFrame, buildings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Summarize blocks and energy kept or dropped by the feature joins, per building and reason."""
    weather_blocks = (
        weather.filter(col("ts").isNotNull())
        .withColumns(block_columns("ts"))
        .select(*SITE_BLOCK_KEY)
        .distinct()
    )
    # Salt the weather station join so a large site does not become a hot key.
    salt = pmod(
        xxhash64("building_id"), lit(shuffle_partitions(buildings.sparkSession))
    )
    salted_buildings = building_sites(buildings).withColumn("lot", salt)
    site_salts = salted_buildings.select("site_id", "lot").distinct()
    stations = site_salts.join(weather_blocks.select("site_id").distinct(), "site_id")
    outcome = (
        when(col("site_id").isNull(), "no_building")
        .when(col("has_station").isNull(), "no_site_weather")
        .when(col("has_weather").isNull(), "no_block_weather")
        .otherwise("kept")
    )
    return (
        aggregate_meter_blocks(meters)
        .join(salted_buildings, "building_id", "left")
        .join(
            weather_blocks.withColumn("has_weather", lit(True)),
            list(SITE_BLOCK_KEY),
            "left",
        )
        .groupBy("building_id", "site_id", "lot", "has_weather")
        .agg(count("*").alias("block_count"), F.sum(LABEL).alias("energy"))
        .join(stations.withColumn("has_station", lit(True)), ["site_id", "lot"], "left")
        .select(
            "building_id", outcome.alias("outcome"), "site_id", "block_count", "energy"
        )
    )


def daily_energy(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum energy by ``keys``, which must include the date. The sum is null if all blocks are."""
    return features.groupBy(*keys).agg(F.sum(LABEL).alias("daily_energy"))


def outliers(features: DataFrame, threshold: float = OUTLIER_DAILY_ENERGY) -> DataFrame:
    """Return buildings with a day at or above ``threshold``, with stats over those days only."""
    return (
        daily_energy(features, BUILDING_DAY_KEY)
        .filter(col("daily_energy") >= threshold)
        .groupBy("building_id", "site_id")
        .agg(
            count("*").alias("days_above_threshold"),
            F.max("daily_energy").alias("max_daily_energy"),
            avg("daily_energy").alias("avg_daily_energy"),
        )
    )


def rank_outliers(
    features: DataFrame, threshold: float = OUTLIER_DAILY_ENERGY
) -> DataFrame:
    """Rank outlier buildings by descending peak daily energy, adding the rank as ``place``."""
    sort_keys = [desc("max_daily_energy"), "building_id"]
    return with_row_number(outliers(features, threshold), "place", sort_keys)


def drop_outliers(
    features: DataFrame,
    building_ids: Sequence[str] | None = None,
    threshold: float = OUTLIER_DAILY_ENERGY,
    pin: Materializer | None = None,
) -> DataFrame:
    """Drop all rows for ``building_ids``, or for the detected outlier buildings if it is None.

    ``pin`` materializes the outliers so detection runs once however often the result is read.
    It is meant for stored features, as it adds a scan to limit daily aggregation to candidates.
    """
    if building_ids is not None:
        return features.filter(~col("building_id").isin(list(building_ids)))
    candidates = features
    if pin:
        candidates = features.join(
            pin(_outlier_candidates(features, threshold)), "building_id", "left_semi"
        )
    outlier_ids = outliers(candidates, threshold).select("building_id")
    return features.join(
        pin(outlier_ids) if pin else outlier_ids, "building_id", "left_anti"
    )


def sample_rows(
    df: DataFrame, fraction: float, seed: int, keys: Sequence[str] = BUILDING_BLOCK_KEY
) -> DataFrame:
    """Sample each row with probability ``fraction``, based on a hash of its unique ``keys``.

    Unlike ``DataFrame.sample``, the result does not depend on partitioning, so reruns and
    retried tasks keep the same rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    num_buckets = 1 << 32
    bucket = pmod(xxhash64(lit(seed), *keys), lit(num_buckets))
    return df.filter(bucket < round(fraction * num_buckets))


def _outlier_candidates(features: DataFrame, threshold: float) -> DataFrame:
    """Find candidate outliers, using total absolute energy as an upper bound on any daily sum."""
    totals = features.groupBy("building_id").agg(F.sum(F.abs(LABEL)).alias("magnitude"))
    # Halve the threshold to allow for floating-point differences between the sums.
    return totals.filter(col("magnitude") >= threshold / 2).select("building_id")
