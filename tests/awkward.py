"""Edge-case rows missing from the sample tables. All are synthetic, including the malformed ones."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from blockwatt.sources.datasets import SCHEMAS
from tests.support import (
    block_message,
    make_building,
    message_log,
    make_observation,
    make_reading,
    site_day_message,
    weather_message,
)

EDGE_CASE_SITE_IDS = (
    "",
    " 7 ",
    "007",
    "-0",
    "9" * 30,
    "süd/ost=1",
    'a,"b"\nc',
    "x" * 300,
    "_hidden",
)

_HISTORY_START = datetime(2023, 3, 12, tzinfo=UTC)
_LIVE_START = datetime(2024, 7, 28, 6, tzinfo=UTC)
_RECENT_DAY = (date(2024, 8, 30) - date(2021, 12, 31)).days
_LAST_SEQ = 10**15


def _hourly_timestamps(start: datetime, count: int) -> list[datetime]:
    return [start + timedelta(hours=hour) for hour in range(count)]


def _boundary_messages(first: list, last: list) -> list[dict]:
    """Build messages that arrive before and after all others, so they land in different batches."""
    return message_log(first, first_seq=-len(first)) + message_log(
        last, first_seq=_LAST_SEQ
    )


def _malformed_payloads() -> list:
    return [
        None,
        "",
        "null",
        "7",
        "{}",
        '[{"site_id": "1"}]',
        '{"site_id": "1"} tail',
        '{"a": 1',
    ]


def _weather_feed() -> list[dict]:
    first, last = (
        [
            weather_message(site, ts, float(ts.hour))
            for site in EDGE_CASE_SITE_IDS
            for ts in timestamps
        ]
        for timestamps in (
            _hourly_timestamps(_LIVE_START, 4),
            _hourly_timestamps(_LIVE_START, 6)[2:],
        )
    )
    full_block = [weather_message("7", ts) for ts in _hourly_timestamps(_LIVE_START, 6)]
    extra = weather_message("7", _LIVE_START + timedelta(minutes=30), 24.0)
    type_mismatches = [
        weather_message("1", _LIVE_START, **overrides)
        for overrides in (
            {"weather_ts": "1722146400"},
            {"weather_ts": 1722146400.5},
            {"weather_ts": 4_102_444_800, "month": 6.5},
            {"timestamp": "2024-07-28T08:00:00+02:00", "month": "7.0"},
            {"timestamp": "12:30"},
            {"wind_speed": [1]},
            {"wind_speed": True},
        )
    ]
    return _boundary_messages(
        first + full_block, [*last, extra, *_malformed_payloads(), *type_mismatches]
    )


def _forecast_feed() -> list[dict]:
    def make_block(key, energy, site="1", day=_RECENT_DAY, **overrides):
        return block_message(
            site, "odd", day, "00-06", energy, record_key=key, **overrides
        )

    first = [make_block(key, 1.0) for key in ("moves", "leaves", "emptied", "", None)]
    last = [
        make_block("moves", 2.0, site="2"),
        make_block("leaves", 2.0, day=5),
        make_block("emptied", None),
        make_block("", 4.0),
        make_block(None, 8.0),
        make_block("text", "12.5", weather_rows_in_block="6"),
        make_block("true", 1.0, site=True),
        make_block("[bracketed]", 1.0, site=7),
        *(
            make_block(f"odd-{i}", 3.0, site)
            for i, site in enumerate(EDGE_CASE_SITE_IDS)
        ),
    ]
    return _boundary_messages(first, last + _malformed_payloads())


def _site_daily_feed() -> list[dict]:
    day = _RECENT_DAY - 35
    array_fields = {
        "observed_hour_blocks": ["18-24", None, "00-06"],
        "missing_hour_blocks": "06-12",
    }
    first = [site_day_message(site, day, 1.0) for site in EDGE_CASE_SITE_IDS]
    last = [
        site_day_message("007", day, None, is_complete_day="yes", **array_fields),
        *_malformed_payloads(),
    ]
    return _boundary_messages(first, last)


def _edge_case_rows() -> dict[str, list[dict]]:
    primary_uses = (
        "",
        "Office",
        "office",
        "\U0001f3ed",
        "Ａ",
        None,
        "a=b",
        "__unknown",
        "Office",
    )
    buildings = [
        make_building(site, f"odd-{i}", primary_use=use)
        for i, (site, use) in enumerate(zip(EDGE_CASE_SITE_IDS, primary_uses))
    ]
    values = (0.0, -0.0, -5.5, math.nan, None, 1.25)

    def make_readings(start):
        timestamps = [None, *_hourly_timestamps(start, 30)[::5]]
        pairs = list(zip(timestamps, (1.0, *values)))
        return [
            make_reading(row["building_id"], ts, value)
            for row in buildings
            for ts, value in pairs
        ]

    temperatures = (1.005, -1.005, math.nan, None, 2.675, -0.1, 30.0, 30.0)
    weather = [
        make_observation(site, ts, temperature, wind_speed=None)
        for site in EDGE_CASE_SITE_IDS
        for ts, temperature in zip(
            [*_hourly_timestamps(_HISTORY_START, 7), None], temperatures
        )
    ]
    return {
        "meters": make_readings(_HISTORY_START),
        "buildings": buildings * 2,
        "weather": weather,
        "live_buildings": [*buildings * 2, make_building("7", "seven")],
        "live_meters": make_readings(_LIVE_START),
        "weather_feed": _weather_feed(),
        "weather_block_feed": message_log(_malformed_payloads(), _LAST_SEQ),
        "prediction_feed": _forecast_feed(),
        "building_block_feed": _forecast_feed(),
        "site_daily_feed": _site_daily_feed(),
    }


def write_with_edge_case_rows(source: Path, target: Path) -> str:
    """Copy the tables from ``source`` to ``target``, adding edge-case rows and shuffling row order."""
    extra_rows = _edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows.get(name, []), table.schema)]
        )
        order = np.random.default_rng(1).permutation(table.num_rows)
        pq.write_table(table.take(order), target / f"{name}.parquet")
    return str(target)
