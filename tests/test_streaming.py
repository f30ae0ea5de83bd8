"""Tests for streaming jobs on synthetic messages: batch boundaries, restarts, retries, failures."""

import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from blockwatt.plans.replay import read_latest_published
from blockwatt.schemas import MESSAGE
from blockwatt.session import cache_scope
from blockwatt.sources.messages import (
    BUILDING_BLOCKS,
    FEEDS,
    PREDICTIONS,
    SITE_DAILY,
    WEATHER,
    WEATHER_BLOCKS,
    decode,
)
from blockwatt.sources.storage import materialize
from blockwatt.sources.tables import ParquetTable
from blockwatt.streaming import dedupe, lakehouse, lateness
from blockwatt.streaming.building_daily import building_ledger
from blockwatt.streaming.runner import Batch, StreamFailure, read_batch_log, supervise
from blockwatt.workspace import Workspace
from tests.support import (
    at,
    block_message,
    make_building,
    create_df,
    message_log,
    january_date,
    physical_plan,
    rows,
    weather_message,
    write_tables,
)


@pytest.fixture
def workspace(spark, tmp_path):
    """Create a one-site, one-building workspace with one micro-batch per ``publish_messages`` call."""
    data_dir = write_tables(tmp_path, live_buildings=[make_building("1", "10")])
    temp_workspace = Workspace.temporary(spark, data_dir).with_settings(
        "model", serve="formula"
    )
    configured = temp_workspace.with_settings(
        "feeds", segment_files={feed.name: 2 for feed in FEEDS}
    )
    return configured.with_settings(
        "streaming", max_segments_per_trigger=1, state_partitions=2
    )


def publish_messages(workspace, feed, *payloads):
    workspace.feed(feed).publish(
        create_df(workspace.spark, MESSAGE, message_log(payloads)).coalesce(1)
    )


def hourly_weather_messages(*hours, day=1, temperature=10.0):
    return [weather_message("1", at(day, hour), temperature) for hour in hours]


def read_published_messages(workspace, feed, *fields):
    """Return the given fields of every message in the feed, in publish order."""
    return [
        row[1:]
        for row in rows(decode(workspace.feed(feed).read(), feed), "seq", *fields)
    ]


def fail_once(
    monkeypatch,
    sink_class: type,
    method_name: str,
    folder_name: str,
    after_writing: bool = False,
):
    """Make the next write to ``folder_name`` raise, either before or after the write completes."""
    original_method = getattr(sink_class, method_name)
    pending_failures = [folder_name]

    def flaky_write(self, *args):
        if Path(str(self.folder)).name not in pending_failures:
            return original_method(self, *args)
        pending_failures.clear()
        if after_writing:
            original_method(self, *args)
        raise OSError("simulated outage")

    monkeypatch.setattr(sink_class, method_name, flaky_write)


def test_retried_batch_does_not_duplicate_observations(workspace, monkeypatch):
    publish_messages(workspace, WEATHER, *hourly_weather_messages(0, 1))
    publish_messages(
        workspace, WEATHER, *hourly_weather_messages(1, 2, temperature=5.0)
    )
    fail_once(
        monkeypatch,
        ParquetTable,
        "append",
        dedupe.OBSERVATIONS_TABLE.name,
        after_writing=True,
    )
    with pytest.raises(StreamFailure):
        supervise([dedupe.start_weather_dedupe(workspace)])
    supervise([dedupe.start_weather_dedupe(workspace)])
    observations = workspace.parquet_table(dedupe.OBSERVATIONS_TABLE).read()
    assert rows(observations, "weather_record_key", "air_temperature") == [
        ("1|2022-01-01 00:00:00", 10.0),
        ("1|2022-01-01 01:00:00", 10.0),
        ("1|2022-01-01 02:00:00", 5.0),
    ]


def test_publish_reuses_cache_and_read_parses_json_before_shuffle(
    spark, workspace, monkeypatch
):
    blocks = [block_message("1", str(i), 1, "00-06", float(i)) for i in range(9)]
    with cache_scope() as cache:
        records = cache(create_df(spark, PREDICTIONS.schema, blocks).repartition(3))
        monkeypatch.setattr(
            type(records), "persist", lambda _: pytest.fail("cached again")
        )
        assert (
            Batch(records, 0, "first", cache, workspace).publish(records, PREDICTIONS)
            == 9
        )
    assert rows(workspace.feed(PREDICTIONS).read(), "seq") == [
        (seq,) for seq in range(9)
    ]

    latest_records = read_latest_published(workspace, PREDICTIONS, ["prediction"])
    assert rows(latest_records) == [
        (block["record_key"], block["prediction"]) for block in blocks
    ]
    plan = physical_plan(latest_records)
    assert plan.index("Exchange") < plan.index("from_json")


def test_blocks_for_new_dates_skip_ledger_merge(spark, workspace):
    ledger = building_ledger(workspace)
    block = create_df(
        spark, BUILDING_BLOCKS.schema, [block_message("1", "10", 1, "00-06", 2.0)]
    )
    records = block.withColumns({"record_id": col("record_key"), "seq": lit(1)})
    with ledger.revise(
        Batch(records, 0, "first", materialize, workspace), records
    ) as entries:
        assert "Exchange" not in physical_plan(entries)
        assert rows(entries, "date", "energy_consumption_6h") == [
            (january_date(1), 2.0)
        ]


def test_lateness_is_measured_against_all_earlier_messages(workspace):
    def make_message(offset_seconds, hour):
        return weather_message("1", at(1, hour), weather_ts=1000 + offset_seconds)

    def run_late_report():
        supervise(
            [lateness.start_late_report(workspace, lateness.WEATHER_LATENESS_RULE)]
        )
        late_messages = lateness.get_late_messages_table(
            workspace, lateness.WEATHER_LATENESS_RULE
        ).read()
        return [
            row[1:] for row in rows(late_messages, "seq", "seconds_behind", "is_repeat")
        ]

    invalid_message = {**make_message(500, 9), "wind_speed": None}
    publish_messages(
        workspace,
        WEATHER,
        make_message(20, 0),
        invalid_message,
        make_message(16, 1),
        make_message(15, 2),
    )
    assert run_late_report() == [(5.0, False)]
    publish_messages(
        workspace,
        WEATHER,
        make_message(10, 1),
        make_message(30, 3),
        make_message(21, 3),
    )
    assert run_late_report() == [(5.0, False), (10.0, True), (9.0, True)]


def test_late_report_evicts_state_older_than_horizon(workspace):
    for day in (1, 3, 5):
        publish_messages(workspace, WEATHER, *hourly_weather_messages(0, 1, 0, day=day))
    bounded_workspace = workspace.with_settings("streaming", horizon_hours=24)
    job = lateness.start_late_report(bounded_workspace, lateness.WEATHER_LATENESS_RULE)
    supervise([job])
    late_messages = lateness.get_late_messages_table(
        workspace, lateness.WEATHER_LATENESS_RULE
    ).read()
    assert rows(late_messages, "seconds_behind", "is_repeat") == [(3600.0, True)] * 3
    assert (
        rows(read_batch_log(workspace, job.name), "batch_id", "state_rows")[-1][1] == 2
    )


def test_table_sink_uses_its_own_max_segments_per_trigger(workspace):
    for hour in range(4):
        publish_messages(workspace, WEATHER, *hourly_weather_messages(hour))
    sink_workspace = workspace.with_settings("tables", max_segments_per_trigger=3)
    sink = lakehouse.start_table_sink(sink_workspace, WEATHER)
    supervise([sink])
    batch_log = read_batch_log(workspace, sink.name)
    assert rows(batch_log, "batch_id", "messages_read") == [(0, 3), (1, 1)]
