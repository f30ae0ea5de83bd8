"""Aggregate raw meter readings by block and day. Readings with a null timestamp are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, unix_date

from blockwatt.functions.calendar import block_columns, block_floor, utc_date
from blockwatt.functions.numbers import nan_to_null, sum_or_zero
from blockwatt.operators.buildings import building_sites
from blockwatt.schemas import BUILDING_BLOCK_KEY, SITE_DAY_KEY


def aggregate_meter_blocks(meters: DataFrame) -> DataFrame:
    """Sum energy across meter types per building and block; null if all values are missing."""
    return (
        meters.filter(col("ts").isNotNull())
        .groupBy("building_id", block_floor("ts").alias("_start"))
        .agg(
            F.sum(nan_to_null("meter_value")).alias("energy_6h"),
            count("*").alias("reading_count"),
        )
        .withColumns(block_columns("_start"))
        .select(*BUILDING_BLOCK_KEY, "energy_6h", "reading_count")
    )


def building_days(meters: DataFrame) -> DataFrame:
    """Sum readings into ``real_daily`` per building and date; 0 if all values are missing."""
    return (
        meters.filter(col("ts").isNotNull())
        .groupBy("building_id", utc_date("ts").alias("date"))
        .agg(sum_or_zero("meter_value").alias("real_daily"))
    )


def site_days(meters: DataFrame, buildings: DataFrame) -> DataFrame:
    """Sum ``real_daily`` per site and date over the buildings listed in ``buildings``."""
    return (
        building_days(meters)
        .join(building_sites(buildings), "building_id")
        .groupBy(*SITE_DAY_KEY)
        .agg(F.sum("real_daily").alias("real_daily"))
    )


def find_zero_reading_periods(meters: DataFrame) -> DataFrame:
    """Find each maximal run of consecutive days on which all of a building's readings are 0."""
    value = nan_to_null("meter_value")
    zero_days = (
        meters.filter(col("ts").isNotNull() & value.isNotNull())
        .groupBy("building_id", utc_date("ts").alias("date"))
        .agg(bool_and(value == 0).alias("is_zero"))
        .filter("is_zero")
    )
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(Window.partitionBy("building_id").orderBy("date"))
    return (
        zero_days.withColumn("_run", unix_date("date") - row_number)
        .groupBy("building_id", "_run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
        )
        .drop("_run")
    )
