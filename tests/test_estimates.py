"""Tests that sketches and samples match the exact results within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from blockwatt.operators.feed_quality import estimate_daily_distinct_keys
from blockwatt.plans import models, models_sql
from blockwatt.sources.messages import WEATHER
from tests.support import at, run_sql


def assert_near_quartiles(estimate, values):
    sorted_values = np.sort(values)
    count = len(sorted_values)
    for quantile, value in (
        (0.25, estimate.p25),
        (0.5, estimate.p50),
        (0.75, estimate.p75),
    ):
        min_rank = max(math.floor((quantile - 0.01) * count), 1)
        max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
        assert (
            sorted_values[min_rank - 1] - 1e-9
            <= value
            <= sorted_values[max_rank - 1] + 1e-9
        )


def test_samples_40_percent_of_each_site_in_train_and_test_splits(spark, sample_data):
    split = run_sql(sample_data, models_sql.TIME_SPLIT).to_pandas()
    sample = models.train_test_sample(spark, sample_data).toArrow().to_pandas()
    join_keys = ["building_id", "date", "hour_block", "split_name"]
    joined = split.merge(
        sample, on=join_keys, how="left", suffixes=("", "_kept"), validate="1:1"
    )
    matched = joined.dropna(subset="energy_6h_kept")
    assert len(matched) == len(sample)
    assert np.allclose(matched.energy_6h, matched.energy_6h_kept)
    for group_keys in (["split_name"], ["split_name", "site_id"]):
        groups = joined.groupby(group_keys).energy_6h_kept
        assert (
            (groups.count() - 0.4 * groups.size()).abs() <= 3 * np.sqrt(groups.size())
        ).all()


def test_high_cardinality_estimate_is_unaffected_by_redelivery_and_order(spark):
    key = when(col("id") == 0, "").otherwise(col("id").cast("string"))
    unique_messages = spark.range(100_000).select(
        key.alias("msg_key"), lit(at()).alias("broker_ts")
    )
    with_duplicates = unique_messages.union(unique_messages.limit(30_000)).repartition(
        3
    )
    baseline_estimate, redelivery_estimate, small_estimate = (
        estimate_daily_distinct_keys(messages, WEATHER).first().distinct_keys
        for messages in (
            unique_messages.coalesce(1),
            with_duplicates,
            unique_messages.limit(2),
        )
    )
    assert baseline_estimate == redelivery_estimate == pytest.approx(100_000, rel=0.05)
    assert small_estimate == 2
