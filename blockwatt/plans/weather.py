"""Plans for preparing, profiling and publishing historical weather data."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blockwatt.jobs.history import export_weather, publish_weather
from blockwatt.operators import weather_history
from blockwatt.operators.publishing import assign_site_partitions
from blockwatt.schemas import PREPARED_WEATHER
from blockwatt.sources.datasets import load
from blockwatt.sources.messages import WEATHER, decode
from blockwatt.workspace import Workspace


def weather_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export imputed weather data with peak-season flags to CSV and read it back."""
    return export_weather(Workspace.temporary(spark, data_dir))


def weather_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weather history, publish it as keyed JSON and return the decoded messages."""
    workspace = Workspace.temporary(spark, data_dir)
    export_weather(workspace)
    first_send_time = int(time.time())
    publish_weather(workspace, first_send_time)
    return decode(workspace.feed(WEATHER).read(), WEATHER).select(
        (col("weather_ts") - first_send_time).alias("tick"),
        "msg_key",
        *(col(field.name).cast(field.dataType) for field in PREPARED_WEATHER),
        "weather_ts",
    )


def weather_partition_routing(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each site's feed partition or routing error. ``strict`` fails on the first error."""
    return assign_site_partitions(load(spark, data_dir, "weather"), strict=strict)


def weather_fill_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's observed weather values and those imputed by each fallback mean."""
    return weather_history.count_fill_sources(load(spark, data_dir, "weather"))


def site_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's months by temperature; the three hottest and three coldest are peak season."""
    return weather_history.rank_months_by_temperature(load(spark, data_dir, "weather"))


def training_weather_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-hour means of the imputed weather history, including partial blocks."""
    return weather_history.aggregate_history_blocks(load(spark, data_dir, "weather"))


def weather_prepare_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the last 20% of dates using only statistics from earlier dates, to avoid leakage."""
    prepared = weather_history.prepare_held_out_weather(
        load(spark, data_dir, "weather")
    )
    return prepared.drop("month").withColumnRenamed("timestamp", "ts")
