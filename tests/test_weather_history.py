import math

import pytest

from blockwatt.operators import weather_history
from blockwatt.operators.publishing import with_ticks
from blockwatt.schemas import PREPARED_WEATHER, WEATHER
from tests.support import at, create_df, make_observation, january_date, rows


@pytest.fixture
def with_gaps(spark):
    temperatures = [
        ("a", at(1, 0), 1.0),
        ("a", at(1, 1), 2.01),
        ("a", at(1, 2), math.nan),
        ("a", at(2, 0), None),
        ("a", None, 9.0),
        ("a", None, None),
        ("b", at(1, 0), None),
        ("c", at(1, 0), 20.005),
    ]
    return create_df(
        spark,
        WEATHER,
        (make_observation(*row, wind_speed=None) for row in temperatures),
    )


def test_imputes_missing_values_with_daily_then_site_then_global_mean(with_gaps):
    prepared = weather_history.prepare_weather(with_gaps)
    columns = (
        "site_id",
        "timestamp",
        "air_temperature",
        "wind_speed",
        "month",
        "season_peak",
    )
    assert rows(prepared, *columns) == [
        ("a", at(1, 0), 1.0, None, 1, 1),
        ("a", at(1, 1), 2.01, None, 1, 1),
        ("a", at(1, 2), 1.51, None, 1, 1),
        ("a", at(2, 0), 4.0, None, 1, 1),
        ("a", None, 9.0, None, None, 0),
        ("a", None, 9.0, None, None, 0),
        ("b", at(1, 0), 8.0, None, 1, 1),
        ("c", at(1, 0), 20.01, None, 1, 1),
    ]


def test_fill_sources_account_for_every_row(with_gaps):
    counts = {
        row[:2]: row[2:] for row in rows(weather_history.count_fill_sources(with_gaps))
    }
    assert counts["a", "air_temperature"] == (3, 2, 1, 0, 0)
    assert counts["b", "air_temperature"] == (0, 0, 0, 1, 0)
    assert counts["a", "wind_speed"] == (0, 0, 0, 0, 6)


def test_ranking_breaks_ties_by_earlier_month_and_marks_short_histories_all_peak(spark):
    tied = [make_observation("tied", at(month=month), 0.1) for month in range(1, 9)]
    duplicates = [make_observation("tied", at(month=8), 0.1)] * 2
    short_history = [
        make_observation("short", at(month=month), float(month))
        for month in range(1, 6)
    ]
    ranked_months = weather_history.rank_months_by_temperature(
        create_df(spark, WEATHER, tied + duplicates + short_history)
    )
    assert rows(ranked_months.filter("season_peak = 1"), "site_id", "month") == [
        *(("short", month) for month in range(1, 6)),
        *(("tied", month) for month in range(1, 4)),
    ]


def test_blocks_include_duplicates_in_average_but_count_distinct_timestamps(spark):
    directions = [(0, 350.0), (1, 10.0), (1, 30.0), (6, 90.0)]
    observations = (
        make_observation("a", at(1, hour), wind_direction=value)
        for hour, value in directions
    )
    blocks = weather_history.aggregate_history_blocks(
        create_df(spark, WEATHER, observations)
    )
    assert rows(
        blocks, "date", "hour_block", "avg_wind_direction_6h", "weather_rows_in_block"
    ) == [
        (january_date(1), "00-06", 130.0, 2),
        (january_date(1), "06-12", 90.0, 1),
    ]


def test_no_data_leakage_between_held_out_dates(spark):
    training = [make_observation("a", at(day), 4.0) for day in range(1, 9)]
    held_out = [
        make_observation("a", at(9), None),
        make_observation("a", at(month=2), 1000.0),
        make_observation("new", at(9), None),
    ]
    prepared = weather_history.prepare_held_out_weather(
        create_df(spark, WEATHER, training + held_out)
    )
    assert rows(prepared, "site_id", "timestamp", "air_temperature", "season_peak") == [
        ("a", at(9), 4.0, 1),
        ("a", at(month=2), 1000.0, 0),
        ("new", at(9), 4.0, 0),
    ]


def test_ticks_group_distinct_timestamps_across_sites(spark, as_if_large):
    site_hours = [
        ("a", 0),
        ("b", 0),
        ("b", 0.5),
        ("a", 1),
        ("a", 1),
        ("b", 9),
        ("a", 10),
    ]
    records = [{"site_id": site, "timestamp": at(1, hour)} for site, hour in site_hours]
    prepared = create_df(spark, PREPARED_WEATHER, [*records, {"site_id": "a"}])
    ticks = rows(with_ticks(prepared, tick_size=2), "timestamp", "tick")
    assert [tick for _, tick in ticks] == [0, 0, 0, 1, 1, 1, 2]
    with pytest.raises(ValueError, match="at least 1"):
        with_ticks(prepared, tick_size=0)
