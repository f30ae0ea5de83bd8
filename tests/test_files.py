"""Tests for CSV I/O, saved outputs and temporary storage, using synthetic malformed lines."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from blockwatt.schemas import CSV_LINES, METERS, PREPARED_WEATHER
from blockwatt.sources import storage
from blockwatt.sources.csv_files import (
    read_csv,
    read_export,
    restore_csv_files,
    write_export,
)
from blockwatt.sources.datasets import load, read_table, save_table
from blockwatt.sources.storage import SharedPath
from tests.support import at, create_df, rows

HEADER = "building_id,meter_type,ts,value,row_id"
LINES = [
    "007,heat,2022-01-01 06:00:00,1.5,r1",
    "",
    '" îlot, 5 ","a ""b"" \\",2022-01-01T06:00:00,"12,5",r2,surplus',
    ",gas,2022-02-30 00:00:00,n/a,r3",
    "   ",
    "9 , power",
]
EXPECTED_READINGS = [
    (" îlot, 5 ", 'a "b" \\', at(1, 6), None, "r2"),
    ("007", "heat", at(1, 6), 1.5, "r1"),
    ("9 ", " power", None, None, None),
    (None, "gas", None, None, "r3"),
]


def test_read_csv_nulls_malformed_values_and_keeps_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *LINES[:3]]), encoding="utf-8")
    (tmp_path / "b.csv").write_text("\r\n".join([HEADER, *LINES[3:]]), encoding="utf-8")
    assert rows(read_csv(spark, str(tmp_path), METERS)) == EXPECTED_READINGS


def test_restored_csv_files_yield_original_rows(spark, tmp_path):
    lines = [
        {"dataset": "meters", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([HEADER, *LINES], 1)
    ]
    weather_line = {"dataset": "weather", "line_no": 2, "line_text": "1,2"}
    output_dir = str(tmp_path / "meters")
    restore_csv_files(
        create_df(spark, CSV_LINES, [*lines, weather_line]),
        "meters",
        METERS,
        output_dir,
    )
    assert rows(read_csv(spark, output_dir, METERS)) == EXPECTED_READINGS


def test_load_reads_csv_and_drops_only_rows_without_id(spark, tmp_path):
    (tmp_path / "meters.csv").write_text("\n".join([HEADER, *LINES]), encoding="utf-8")
    assert rows(load(spark, str(tmp_path), "meters")) == EXPECTED_READINGS[:3]


def test_export_overwrites_previous_output_and_round_trips(spark, tmp_path):
    output_dir = SharedPath(spark, tmp_path)
    sites = ["", " 7 ", 'a,"b"\nc', "#1", "back\\slash", "温室"]
    timestamp = at().replace(microsecond=1)
    records = [
        {"site_id": site, "timestamp": timestamp, "wind_speed": 1e-7} for site in sites
    ]
    weather_df = create_df(spark, PREPARED_WEATHER, [*records, {"site_id": "no time"}])
    write_export(
        create_df(spark, PREPARED_WEATHER, [{"site_id": "earlier"}]), output_dir
    )
    write_export(weather_df, output_dir)
    assert rows(read_export(output_dir, PREPARED_WEATHER)) == rows(weather_df)


def test_failed_overwrite_preserves_previous_table_and_unrelated_files(spark, tmp_path):
    output_dir = SharedPath(spark, tmp_path)
    (tmp_path / "notes.txt").write_text("keep me")
    save_table(spark.range(2), output_dir)

    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        storage.replace_output(output_dir, write_then_fail)
    assert read_table(output_dir).count() == 2
    assert save_table(spark.range(3), output_dir).count() == 3
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_once_does_not_overwrite_marker(spark, tmp_path):
    marker = SharedPath(spark, tmp_path / "new" / "marker")
    marker.write_once("first")
    marker.write_once("second")
    assert marker.read_text() == "first"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = storage.materialize(spark.range(3))
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert rows(df) == [(0,), (1,), (2,)]
    assert all(file.startswith(checkpoint_uri) for file in df.inputFiles())


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
