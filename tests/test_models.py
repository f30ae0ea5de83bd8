"""Tests for splitting, encoding, fitting and tuning, using synthetic data with a known signal."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from blockwatt.config import ModelSettings
from blockwatt.ml import trees
from blockwatt.ml.split import split_by_date
from blockwatt.schemas import (
    BUILDING_BLOCK_KEY,
    CATEGORY_FEATURES,
    DATE,
    DOUBLE,
    HOUR_BLOCKS,
    NUMERIC_FEATURES,
    STRING,
    struct,
)
from blockwatt.session import concurrently, session_settings
from tests.support import create_df, january_date, physical_plan, rows

FEATURES_SCHEMA = struct(
    **dict.fromkeys(("building_id", *CATEGORY_FEATURES), STRING),
    **dict.fromkeys((*NUMERIC_FEATURES, "energy_6h"), DOUBLE),
    date=DATE,
)
ENERGY_BY_USE = {"Office": 20.0, "": 200.0, "Lab": 900.0, None: 60.0}


def feature_row(day, building_id="b", **overrides) -> dict:
    ids = {
        "building_id": building_id,
        "date": january_date(day),
        "hour_block": "00-06",
        "site_id": "1",
    }
    numeric_defaults = dict.fromkeys((*NUMERIC_FEATURES, "energy_6h"), 1.0)
    return {**ids, **numeric_defaults, "primary_use": "Office", **overrides}


@pytest.fixture(scope="module")
def split(spark):
    """Split ten days of data where energy depends strongly on primary use and weakly on temperature."""
    rng = np.random.default_rng(3)
    records = [feature_row(10, "new", primary_use="Unseen", site_id="unseen")]
    for day, hour_block, use, site in product(
        range(1, 11), HOUR_BLOCKS, ENERGY_BY_USE, "12"
    ):
        temperature = rng.uniform(0, 30)
        values = {
            "avg_air_temperature_6h": temperature,
            "energy_6h": ENERGY_BY_USE[use] + temperature,
        }
        categories = {"hour_block": hour_block, "primary_use": use, "site_id": site}
        records.append(feature_row(day, f"{site}-{use}", **categories, **values))
    return split_by_date(create_df(spark, FEATURES_SCHEMA, records))


@pytest.fixture(scope="module")
def models(split):
    estimators = {
        "random_forest": trees.random_forest(),
        "gbt": trees.build_gbt_regressor(6, 3),
    }
    return trees.fit_models(split.train, estimators)


@pytest.fixture
def overlaps(spark, monkeypatch):
    """How many fits of each group may overlap, on a cluster with memory for 300 training rows."""
    concurrency_levels = []

    def spy_run_concurrently(session, action, items, limit=8):
        concurrency_levels.append(min(len(items), limit))
        return concurrently(session, action, items, limit)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(trees, "_CACHED_ROWS_PER_CORE", 150, raising=False)
    for module in ("evaluation", "trees", "tuning"):
        monkeypatch.setattr(f"blockwatt.ml.{module}.concurrently", spy_run_concurrently)
    return concurrency_levels


def predictions(model, df):
    return rows(model.transform(df), *BUILDING_BLOCK_KEY, "prediction")


@pytest.mark.parametrize(("dates", "last_train_day"), [(2, 1), (5, 4), (14, 11)])
def test_split_uses_first_80_percent_of_dates_for_training(
    spark, dates, last_train_day
):
    features_df = create_df(
        spark, FEATURES_SCHEMA, (feature_row(day) for day in range(1, dates + 1))
    )
    assert split_by_date(features_df).cutoff_date == january_date(last_train_day)


def test_split_requires_two_dates_with_valid_rows(spark):
    invalid_rows = [
        feature_row(2, latent_s=math.nan),
        feature_row(3, "wrong unit", energy_6h=1e8),
    ]
    with pytest.raises(ValueError, match="at least two dates, found 1"):
        split_by_date(
            create_df(spark, FEATURES_SCHEMA, [feature_row(1), *invalid_rows])
        )


def test_split_computes_each_feature_row_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    # The row that flags this building as an outlier is itself invalid (null feature).
    outlier_rows = [
        feature_row(1, "x", energy_6h=1e8, latent_s=None),
        feature_row(2, "x"),
    ]
    features_df = create_df(
        spark, FEATURES_SCHEMA, [feature_row(1), feature_row(2), *outlier_rows]
    )
    split = split_by_date(features_df.mapInArrow(count_rows, FEATURES_SCHEMA))
    assert (
        rows(split.train, "building_id") == rows(split.test, "building_id") == [("b",)]
    )
    assert row_counter.value == 4
    assert "Aggregate" not in physical_plan(split.train)


def test_sampling_is_applied_after_split(split):
    sampled = split_by_date(split.rows, ModelSettings(sample_fraction=0.4))
    assert sampled.cutoff_date == split.cutoff_date == january_date(8)
    assert sampled.totals.train_rows == pytest.approx(
        0.4 * split.totals.train_rows, rel=0.3
    )


def test_memory_limited_fits_run_sequentially_with_same_predictions(
    split, models, overlaps
):
    estimators = {
        "random_forest": trees.random_forest(),
        "gbt": trees.build_gbt_regressor(6, 3),
    }
    sequential_models = trees.fit_models(split.train, estimators)
    assert overlaps == [1]
    for name, model in models.items():
        assert predictions(sequential_models[name], split.test) == predictions(
            model, split.test
        )


def test_fit_is_independent_of_row_order(split, models):
    refitted = trees.fit_model(split.train.repartition(5), trees.random_forest())
    assert predictions(refitted, split.test) == predictions(
        models["random_forest"], split.test
    )


@pytest.mark.parametrize(
    "estimator", [trees.random_forest, lambda: trees.build_gbt_regressor(3, 3)]
)
def test_fit_is_independent_of_core_count(spark, split, monkeypatch, estimator):
    def fit_and_predict(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_cores}):
            model = trees.fit_model(split.train.repartition(num_cores), estimator())
        return predictions(model, split.test)

    assert fit_and_predict(2) == fit_and_predict(7)


def test_feature_importance_ranks_predictive_category_first(spark, models):
    report = trees.feature_importance(spark, models["gbt"])
    ranked = rows(report, "place", "feature", "slot_count", "importance")
    assert [row[1:3] for row in ranked[:2]] == [
        ("primary_use", 3),
        ("avg_air_temperature_6h", 1),
    ]
    assert len(ranked) == 12
    assert sum(row[3] for row in ranked) == pytest.approx(1)
    top_slot = trees.slot_importance(spark, models["gbt"], limit=1)
    assert rows(top_slot, "slot") == [("primary_use=Lab",)]


@pytest.mark.parametrize(
    ("settings", "last_day"),
    [
        ({"stepSize": 0.7}, 8),
        ({"maxIter": 1}, 8),
        ({"lossType": "absolute"}, 8),
        ({"subsamplingRate": 0.5}, 8),
        ({}, 5),
    ],
)
def test_training_mse_matches_evaluate_each_iteration(split, settings, last_day):
    estimator = trees.build_gbt_regressor(3, 2).setParams(**settings)
    model = trees.fit_model(
        split.train.filter(col("date") <= january_date(last_day)), estimator
    )
    vectors_df = PipelineModel(model.stages[:-1]).transform(split.train)
    expected = model.stages[-1].evaluateEachIteration(vectors_df, "squared")
    assert trees.training_mse(model, split) == pytest.approx(expected, rel=1e-9)


def test_max_concurrent_fits_decreases_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    row_counts = (0, 1000, 4_000_000, 15_000_000)
    assert [trees.max_concurrent_fits(spark, num_rows) for num_rows in row_counts] == [
        8,
        8,
        3,
        1,
    ]
