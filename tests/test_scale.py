"""Tests for query plan properties that determine scalability on a large cluster."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from blockwatt.operators.buildings import SaltedRegister
from blockwatt.operators.publishing import with_ticks
from blockwatt.operators.weather_history import prepare_weather
from blockwatt.plans import features, reports, weather
from blockwatt.schemas import WEATHER
from blockwatt.session import concurrently, session_settings
from blockwatt.sources.storage import materialize
from tests.support import at, create_df, make_observation, physical_plan, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df) -> float:
    partition_sizes = [
        count for _, count in rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "query",
    [
        features.build_feature_rows,
        features.feature_join_losses,
        features.feature_correlations,
        features.total_energy_series,
        weather.weather_fill_sources,
        reports.last_matched_days,
        reports.metered_site_daily,
    ],
)
def test_plan_avoids_broadcasts_cross_joins_python_udfs_and_collect_list(
    spark, sample_data, query
):
    plan = physical_plan(query(spark, sample_data))
    for operator in ("Broadcast", "Cartesian", "Python", "InPandas", "collect_list"):
        assert operator not in plan


def test_readings_are_pruned_and_partially_aggregated_before_shuffle(
    spark, sample_data
):
    plan = physical_plan(features.meter_block_energy(spark, sample_data))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")
    assert "IsNotNull(ts)" in plan
    assert "row_id" not in plan and "meter_type" not in plan


def test_correlations_do_not_explode_feature_rows(spark, sample_data):
    plan = physical_plan(features.feature_correlations(spark, sample_data))
    assert "Generate" not in plan and plan.count("MapInArrow") == 1


def test_building_filter_is_pushed_down_to_meter_scan(spark, sample_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        series_plan = physical_plan(
            reports.last_matched_days(spark, sample_data, building_id="42")
        )
        charts_plan = physical_plan(
            reports.selected_comparison_charts(spark, sample_data)
        )
    assert (
        "EqualTo(building_id,42)" in series_plan
        and "EqualTo(building_id," in charts_plan
    )


def test_site_energy_series_prunes_unused_weather_columns(spark, sample_data):
    plan = physical_plan(features.site_energy_series(spark, sample_data))
    assert "Window" not in plan and "air_temperature" not in plan


def test_salted_join_spreads_skewed_site_across_partitions(spark):
    site_id = when(col("id") < 1800, "hot").otherwise((col("id") % 50).cast("string"))
    buildings = spark.range(2000).select(
        site_id.alias("site_id"), col("id").alias("building_id")
    )
    sites = buildings.select("site_id").distinct()
    site_days = sites.withColumn("day", explode(sequence(lit(1), lit(5))))

    joined = SaltedRegister.of(buildings).fan_out(site_days)
    assert rows(joined) == rows(site_days.join(buildings, "site_id"))
    assert largest_task_share(joined) < 1 / 3


def test_duplicate_observations_do_not_cause_partition_skew(spark):
    unique = [
        make_observation("1", at(day), None if day == 2 else 1.0)
        for day in range(2, 402)
    ]
    duplicates = [make_observation("1", at(), 3.0)] * 399
    prepared = prepare_weather(
        materialize(create_df(spark, WEATHER, unique + duplicates).repartition(8))
    )
    assert rows(prepared.groupBy("air_temperature").count()) == [
        (1.0, 399),
        (2.0, 1),
        (3.0, 399),
    ]
    assert largest_task_share(prepared) < 1 / 4
    assert largest_task_share(with_ticks(prepared)) < 1 / 4


def test_failed_action_cancels_concurrent_jobs(spark):
    def run_action(is_long_running):
        if not is_long_running:
            raise ValueError("gave up")
        spark.range(10**15).agg(F.max(xxhash64("id"))).collect()

    with pytest.raises(ValueError, match="gave up"):
        concurrently(spark, run_action, [True, False])
