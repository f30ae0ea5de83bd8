import math

import pytest
from pyspark.sql.functions import col

from blockwatt.operators import features, meters, profiling
from blockwatt.schemas import BUILDINGS, DATE, DOUBLE, METERS, STRING, WEATHER, struct
from blockwatt.sources.storage import materialize
from tests.support import (
    at,
    make_building,
    create_df,
    make_observation,
    january_date,
    make_reading,
    rows,
)


@pytest.fixture
def history(spark):
    readings = [
        make_reading("kept", at(1, 0), 2.0),
        make_reading("kept", at(1, 0), 2.0),
        make_reading("kept", at(1, 5), -1.0, meter_type=None),
        make_reading("kept", at(1, 6), math.nan),
        make_reading("kept", at(1, 12), 7.0),
        make_reading("kept", None, 100.0),
        make_reading("no station", at(1, 0), 5.0),
        make_reading("unknown", at(1, 0), 6.0),
    ]
    buildings = [
        make_building("1", "kept"),
        make_building("1", "kept"),
        make_building("2", "no station"),
    ]
    weather = [
        make_observation("1", at(1, 1)),
        make_observation("1", at(1, 7)),
        make_observation("2", None),
    ]
    tables = ((METERS, readings), (BUILDINGS, buildings), (WEATHER, weather))
    return [create_df(spark, schema, records) for schema, records in tables]


@pytest.fixture
def energy(spark):
    schema = struct(site_id=STRING, building_id=STRING, date=DATE, energy_6h=DOUBLE)
    blocks = [
        ("7", "wrong unit", january_date(1), 6e7),
        ("7", "wrong unit", january_date(1), 4e7),
        ("7", "wrong unit", january_date(2), 3e8),
        ("7", "wrong unit", january_date(3), 1.0),
        ("7", "large", january_date(1), 9e7),
        ("07", "small", january_date(1), 1.0),
        ("07", "small", january_date(2), None),
    ]
    return create_df(
        spark, schema, (dict(zip(schema.names, block)) for block in blocks)
    )


def test_feature_rows_require_readings_building_and_weather(history):
    assert rows(
        features.build_feature_table(*history), "building_id", "hour_block", "energy_6h"
    ) == [
        ("kept", "00-06", 3.0),
        ("kept", "06-12", None),
    ]


def test_join_loss_summary_reports_reason_for_dropped_blocks(history):
    assert rows(features.summarize_join_losses(*history)) == [
        ("kept", "kept", "1", 2, 3.0),
        ("kept", "no_block_weather", "1", 1, 7.0),
        ("no station", "no_site_weather", "2", 1, 5.0),
        ("unknown", "no_building", None, 1, 6.0),
    ]


def test_rank_outliers_aggregates_only_outlier_days(energy):
    assert rows(features.rank_outliers(energy)) == [("wrong unit", "7", 2, 3e8, 2e8, 1)]
    assert rows(features.rank_outliers(energy, threshold=1e9)) == []


@pytest.mark.parametrize(
    ("listed", "left"),
    [
        (None, {"large", "small"}),
        (["small"], {"large", "wrong unit"}),
        ([], {"large", "small", "wrong unit"}),
    ],
)
def test_drop_outliers_uses_exclusion_list_or_threshold(energy, listed, left):
    assert {
        row.building_id for row in features.drop_outliers(energy, listed).collect()
    } == left


@pytest.mark.parametrize(
    ("choice", "buildings"),
    [
        ({}, {"large", "wrong unit"}),
        ({"site_id": "07"}, {"small"}),
        ({"site_id": 7, "building_id": "large"}, {"large"}),
    ],
)
def test_drilldown_defaults_to_highest_consumption_site(energy, choice, buildings):
    assert {
        row.building_id for row in profiling.drilldown(energy, **choice).collect()
    } == buildings


def test_day_without_readings_ends_zero_reading_period(spark):
    values = [
        (1, 0.0),
        (2, 0.0),
        (2, None),
        (4, -0.0),
        (5, 0.0),
        (5, 1.0),
        (6, math.nan),
        (7, 0.0),
    ]
    readings = create_df(
        spark, METERS, (make_reading("b", at(day), value) for day, value in values)
    )
    assert rows(meters.find_zero_reading_periods(readings)) == [
        ("b", january_date(1), january_date(2), 2),
        ("b", january_date(4), january_date(4), 1),
        ("b", january_date(7), january_date(7), 1),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample(df, seed):
        return rows(features.sample_rows(df, 0.4, seed, keys=["id"]))

    ids_df = spark.range(2000)
    first_sample = sample(ids_df, seed=1)
    assert len(first_sample) == pytest.approx(800, abs=80)
    assert sample(ids_df.repartition(3, -col("id")), seed=1) == first_sample
    assert len(set(sample(ids_df, seed=2)) & set(first_sample)) == pytest.approx(
        320, abs=60
    )


def test_materialized_outlier_detection_aggregates_only_candidate_buildings(
    spark, monkeypatch
):
    blocks_by_building = {
        "small": [(1, 1.0), (2, 2.0)],
        "silent": [(1, None)],
        "steady": [(1, 60.0), (2, 60.0)],
        "on the limit": [(1, 25.0)] * 4,
        "refunded later": [(1, 100.0), (2, -100.0)],
        "endless": [(1, math.inf), (1, -math.inf)],
    }
    records = (
        {
            "site_id": "1",
            "building_id": building_id,
            "date": january_date(day),
            "energy_6h": value,
        }
        for building_id, blocks in blocks_by_building.items()
        for day, value in blocks
    )
    schema = struct(site_id=STRING, building_id=STRING, date=DATE, energy_6h=DOUBLE)
    energy_df = create_df(spark, schema, records)
    expected = rows(features.drop_outliers(energy_df, threshold=100))
    aggregated_ids = set()
    daily_energy = features.daily_energy

    def spy_daily_energy(df, keys):
        aggregated_ids.update(building_id for (building_id,) in rows(df, "building_id"))
        return daily_energy(df, keys)

    monkeypatch.setattr(features, "daily_energy", spy_daily_energy)
    filtered_df = features.drop_outliers(energy_df, threshold=100, pin=materialize)
    assert rows(filtered_df) == expected
    assert {row.building_id for row in filtered_df.collect()} == {
        "small",
        "silent",
        "steady",
    }
    assert aggregated_ids == set(blocks_by_building) - {"small", "silent"}
