from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from blockwatt.config import Config, FeedSettings, TableSettings
from blockwatt.sources.messages import PREDICTIONS
from blockwatt.sources.storage import SharedPath
from blockwatt.sources.tables import ParquetTable
from blockwatt.streaming.lakehouse import TABLES, merge_records
from blockwatt.workspace import Workspace, spark_settings
from tests.support import at, create_df, physical_plan, rows

PREDICTIONS_SPEC = TABLES[PREDICTIONS]


def versions(spark, *records):
    columns = ("record_key", "site_id", "prediction", "event_time", "seq")
    return create_df(
        spark,
        PREDICTIONS_SPEC.stored_schema,
        (dict(zip(columns, record)) for record in records),
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to a ``ParquetTable``."""
    plans, original_write = [], ParquetTable._write

    def capture_plan_and_write(table, records, path):
        plans.append(physical_plan(records))
        original_write(table, records, path)

    monkeypatch.setattr(ParquetTable, "_write", capture_plan_and_write)
    return plans


def test_upsert_defers_deduplication_until_read(spark, tmp_path, written_plans):
    table = ParquetTable(PREDICTIONS_SPEC, SharedPath(spark, tmp_path))
    table.upsert(versions(spark, ("a", "1", 1.0, at(2), 1), ("a", "2", 2.0, at(1), 2)))
    assert "Exchange" not in written_plans[0]
    assert (
        rows(table.read(), "site_id") == rows(table.snapshot(), "site_id") == [("1",)]
    )


def test_merge_keeps_latest_version_by_event_time_then_seq(spark, tmp_path):
    workspace = Workspace(spark, Config(str(tmp_path)))
    table = workspace.table(PREDICTIONS_SPEC)
    first_batch = versions(
        spark, *((key, "1", 1.0, at(2), seq) for seq, key in enumerate("abc"))
    )
    second_batch = versions(
        spark,
        ("a", "2", None, at(2), 4),
        ("b", "1", 5.0, at(1), 5),
        ("d", "1", 7.0, at(2), 6),
        ("d", "1", 8.0, at(1), 7),
    )
    assert table.read().count() == 0
    table.upsert(first_batch)
    merged = merge_records(workspace, PREDICTIONS, second_batch)
    assert rows(merged, "record_key", "site_id", "prediction", "outcome") == [
        ("a", "2", None, "updated"),
        ("b", "1", 1.0, "kept"),
        ("c", "1", 1.0, "kept"),
        ("d", "1", 7.0, "inserted"),
    ]

    stored_rows = rows(table.read())
    table.upsert(second_batch)
    table.upsert(first_batch)
    assert rows(table.read()) == stored_rows


def test_merge_reports_all_outcomes_in_single_table_scan(spark, tmp_path):
    workspace = Workspace(spark, Config(str(tmp_path)))
    table = workspace.table(PREDICTIONS_SPEC)
    duplicate = ("a", "1", 1.0, at(2), 1)
    table.replace(
        versions(spark, duplicate, ("b", "1", 1.0, at(2), 2), ("c", "1", 1.0, at(2), 3))
    )
    table.upsert(versions(spark, ("b", "2", 2.0, at(1), 4)))
    batch = versions(
        spark, duplicate, ("c", "2", 3.0, at(3), 0), ("d", "1", 4.0, at(1), 5)
    )
    merged = merge_records(workspace, PREDICTIONS, batch)
    plan = physical_plan(merged)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert rows(merged, "record_key", "prediction", "outcome") == [
        ("a", 1.0, "kept"),
        ("b", 1.0, "kept"),
        ("c", 3.0, "updated"),
        ("d", 4.0, "inserted"),
    ]

    read_only = workspace.with_settings("tables", enabled=False)
    unchanged = merge_records(
        read_only, PREDICTIONS, versions(spark, ("e", "1", 5.0, at(), 6))
    )
    assert rows(unchanged, "record_key", "outcome") == [(key, "kept") for key in "abcd"]


def test_site_ids_round_trip_regardless_of_partition_path(spark, tmp_path):
    table = ParquetTable(PREDICTIONS_SPEC, SharedPath(spark, tmp_path / "table"))
    sites = sorted(
        ["007", "7", "", "a/b", "..", "é", "x" * 300, "__HIVE_DEFAULT_PARTITION__"]
    )
    table.upsert(versions(spark, *((site, site, 1.0, at(), 1) for site in sites)))
    assert rows(table.read(), "site_id") == [(site,) for site in sites]
    files = list((tmp_path / "table").rglob("*.parquet"))
    assert all(file.parents[2].name == "table" for file in files)
    assert {"site_id=007", "site_id=7"} < {file.parent.name for file in files}


def test_snapshot_compacts_files_and_preserves_records(spark, tmp_path, monkeypatch):
    table = ParquetTable(PREDICTIONS_SPEC, SharedPath(spark, tmp_path))
    for seq in range(6):
        table.upsert(
            versions(
                spark, ("a", "1", seq, at(2), seq), ("b", str(seq), 0.0, at(2), seq)
            )
        )
    expected_rows = rows(table.read())
    assert len(table.read().inputFiles()) == 11

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "rename", lambda *_: 1 / 0)
        table.snapshot()
    assert rows(table.read()) == expected_rows
    assert (
        rows(table.snapshot())
        == rows(table.snapshot())
        == rows(table.read())
        == expected_rows
    )
    assert len(table.read().inputFiles()) == 2

    table.upsert(versions(spark, ("a", "1", 9.0, at(1), 7), ("b", "1", 9.0, at(3), 7)))
    assert rows(table.read(), "record_key", "prediction") == [("a", 5.0), ("b", 9.0)]
    assert len(table.read().inputFiles()) == 3


def test_writes_one_file_per_site_and_caps_listing_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    table = ParquetTable(PREDICTIONS_SPEC, SharedPath(spark, tmp_path))
    sites = [str(i) for i in range(sc.defaultParallelism + 33)]
    table.upsert(versions(spark, *((site, site, 1.0, at(), 1) for site in sites)))
    assert len(list(tmp_path.glob("write=*/site_id=*/*"))) == len(sites)

    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    records = table.read()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert records.count() == len(sites)
    [job_id] = tracker.getJobIdsForGroup("listing")
    [stage_id] = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism


def test_corrupted_file_raises_checksum_error(spark, tmp_path):
    table = ParquetTable(PREDICTIONS_SPEC, SharedPath(spark, tmp_path))
    table.upsert(versions(spark, ("intact-key", "1", 1.0, at(), 1)))
    [file] = tmp_path.rglob("*.parquet")
    # Deliberately corrupted for this test.
    file.write_bytes(file.read_bytes().replace(b"intact-key", b"broken-key"))
    with pytest.raises(Exception, match="(?i)checksum"):
        table.read().collect()


def test_replace_drops_existing_records(spark, tmp_path):
    table = ParquetTable(PREDICTIONS_SPEC, SharedPath(spark, tmp_path))
    table.upsert(versions(spark, ("a", "1", 1.0, at(9), 1), ("b", "1", 1.0, at(9), 2)))
    table.replace(versions(spark, ("a", "1", 2.0, at(1), -1)))
    table.upsert(versions(spark))
    assert rows(table.read(), "record_key", "prediction") == [("a", 2.0)]


def test_replace_with_distinct_records_avoids_shuffle_by_key(
    spark, tmp_path, written_plans
):
    table = ParquetTable(PREDICTIONS_SPEC, SharedPath(spark, tmp_path))
    records = versions(spark, ("a", "1", 1.0, at(), -1), ("b", "2", 2.0, at(), -1))
    table.replace(records, is_distinct=True)
    assert "Exchange" not in written_plans[0]
    assert rows(table.read()) == rows(records)


def test_table_preserves_kafka_seq_precision(spark, tmp_path):
    kafka_settings = FeedSettings(
        transport="kafka", bootstrap_servers="broker.example:9092"
    )
    table = Workspace(spark, Config(str(tmp_path), feeds=kafka_settings)).table(
        PREDICTIONS_SPEC
    )
    for seq in (10**36 + 2, 10**36 + 1):
        record = versions(spark, ("a", "1", seq % 10, at(), None))
        table.upsert(record.withColumn("seq", lit(Decimal(seq))))
    assert rows(table.read(), "prediction", "seq") == [(2.0, 10**36 + 2)]


def test_all_five_tables_are_partitioned_by_site():
    assert [spec.partition for spec in TABLES.values()] == ["site_id"] * 5


def test_hudi_tables_use_merge_on_read_and_configured_compaction(spark, tmp_path):
    overrides = {"hoodie.metadata.enable": "false"}
    table_settings = TableSettings(
        format="hudi", compaction_commits=7, max_file_megabytes=2, options=overrides
    )
    config = Config(str(tmp_path), tables=table_settings)
    options = Workspace(spark, config).table(PREDICTIONS_SPEC).write_options()
    assert "Hoodie" in spark_settings(config)["spark.sql.extensions"]
    assert (
        options["hoodie.compact.inline"] == options["hoodie.metadata.enable"] == "false"
    )
    assert options["hoodie.parquet.max.file.size"] == str(2 << 20)
    assert options["hoodie.datasource.write.table.type"] == "MERGE_ON_READ"
    assert options["hoodie.datasource.write.recordkey.field"] == "record_key"
    assert options["hoodie.compact.inline.max.delta.commits"] == "7"
