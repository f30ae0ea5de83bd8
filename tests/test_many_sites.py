"""Tests for tree models on synthetic data with too many sites for one-hot encoding."""

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    floor,
    lit,
    pmod,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)
from blockwatt.ml import trees
from blockwatt.schemas import BUILDING_BLOCK_KEY, NUMERIC_FEATURES
from blockwatt.sources.storage import SharedPath, materialize
from tests.support import january_date, rows

NUM_SITES = 200


def site_rows(spark, num_rows):
    """Generate daily rows for one building per site. Only sites 77 and 130 have high energy use."""
    site = col("id") % NUM_SITES
    day = floor(col("id") / NUM_SITES).cast("int")
    columns = {
        **dict.fromkeys(NUMERIC_FEATURES, lit(1.0)),
        **dict.fromkeys(("building_id", "site_id"), site.cast("string")),
        "avg_air_temperature_6h": pmod(xxhash64("id"), lit(3000)) / 100,
        "date": date_add(lit(january_date(1)), day),
        "hour_block": lit("00-06"),
        "primary_use": lit("Office"),
        "energy_6h": when(site == 77, 900.0).when(site == 130, 500.0).otherwise(10.0),
    }
    return spark.range(num_rows).withColumns(columns).drop("id")


@pytest.fixture(scope="module")
def train(spark):
    return materialize(site_rows(spark, 12 * NUM_SITES))


@pytest.fixture(scope="module")
def model(train):
    return trees.fit_model(train, trees.build_gbt_regressor(2, 2, max_bins=8))


def test_compact_feature_vector_distinguishes_individual_sites(train, model):
    assert model.stages[-1].numFeatures == 12
    predictions = rows(
        model.transform(train).select("energy_6h", "prediction").distinct()
    )
    assert predictions == [(10, 10), (500, 500), (900, 900)]


def test_reloaded_model_handles_null_and_unseen_sites(spark, train, model, tmp_path):
    test_df = train.replace({"1": "unseen", "2": None}, subset="site_id")
    trees.save_model(model, SharedPath(spark, tmp_path))
    before, after = (
        rows(pipeline_model.transform(test_df), *BUILDING_BLOCK_KEY, "prediction")
        for pipeline_model in (model, trees.load_model(SharedPath(spark, tmp_path)))
    )
    assert before == after and len(after) == 12 * NUM_SITES
    assert all(10 <= row[-1] <= 900 for row in after)


def test_training_partition_count_scales_with_row_count(spark):
    partitioned_dfs = (
        trees.repartition_for_training(site_rows(spark, num_rows))
        for num_rows in (1000, 1_000_001)
    )
    assert [
        df.select(*BUILDING_BLOCK_KEY).rdd.getNumPartitions() for df in partitioned_dfs
    ] == [4, 6]


def test_large_training_set_is_partitioned_by_building_and_month(spark):
    partitioned_df = trees.repartition_for_training(site_rows(spark, 1_000_001))
    month = trunc("date", "month").alias("month")
    partition_id = spark_partition_id().alias("task")
    assignments_df = materialize(
        partitioned_df.select("building_id", month, partition_id)
    )
    partition_counts = assignments_df.groupBy("building_id", "month").agg(
        count_distinct("task").alias("tasks")
    )
    assert rows(partition_counts.select("tasks").distinct()) == [(1,)]
    partition_sizes = [size for _, size in rows(assignments_df.groupBy("task").count())]
    assert sum(partition_sizes) == 1_000_001 and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )


def test_feature_importance_counts_every_site(spark, model):
    ranked = rows(
        trees.feature_importance(spark, model), "place", "feature", "slot_count"
    )
    assert ranked[0] == (1, "site_id", NUM_SITES) and len(ranked) == 12
    importances = rows(trees.feature_importance(spark, model), "importance")
    assert [importance for (importance,) in importances] == pytest.approx(
        [0] * 11 + [1]
    )


def test_slot_importance_identifies_predictive_sites(spark, train, model):
    report = trees.slot_importance(spark, model, limit=300, train=train)
    ranked = rows(report, "place", "slot", "importance")
    assert {row[1] for row in ranked if row[2] > 0.01} == {"site_id=77", "site_id=130"}
    assert len(ranked) == 11 + NUM_SITES and sum(
        row[2] for row in ranked
    ) == pytest.approx(1)
    with pytest.raises(ValueError, match="training rows"):
        trees.slot_importance(spark, model)
