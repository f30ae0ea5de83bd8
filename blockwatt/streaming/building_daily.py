"""Predicted daily totals per building within the retention window, updated as corrections arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    lit,
    unix_date,
)

from blockwatt.functions.keys import record_identity
from blockwatt.functions.numbers import sum_or_zero
from blockwatt.operators.reports import valid_building_blocks
from blockwatt.operators.rollups import ENERGY
from blockwatt.operators.versions import ARRIVAL_ORDER
from blockwatt.schemas import BUILDING_DAY_KEY, DATE, DOUBLE, LONG, STRING, struct
from blockwatt.sources.messages import BUILDING_BLOCKS
from blockwatt.sources.tables import TableSpec
from blockwatt.streaming.revisions import BlockVersionStore
from blockwatt.streaming.runner import Batch, HighWaterMark, StreamJob
from blockwatt.workspace import Workspace

_NAME = "building_daily"
_BUILDING_DAY_SCHEMA = struct(site_id=STRING, building_id=STRING, date=DATE)
_TOTALS_TABLE = TableSpec(
    _NAME,
    struct(_BUILDING_DAY_SCHEMA, predicted_daily=DOUBLE, block_count=LONG),
    BUILDING_DAY_KEY,
    ARRIVAL_ORDER,
    "date",
)


def start_building_daily(workspace: Workspace) -> StreamJob:
    """Start a job that updates the totals each batch; a resent block replaces its previous value."""
    job = StreamJob(workspace, _NAME)
    version_store = building_ledger(workspace)
    high_water_mark = HighWaterMark(job)

    def update_totals(batch: Batch) -> None:
        blocks = batch.cache(batch.rows)
        batch_max_day = blocks.agg(F.max(unix_date("date"))).first()[0]
        latest_day = high_water_mark.advance(batch, batch_max_day)
        if batch_max_day is None:
            return
        with version_store.revise(
            batch, blocks, _in_retention_window(workspace, latest_day)
        ) as revised_df:
            totals_df = revised_df.groupBy(*BUILDING_DAY_KEY).agg(
                sum_or_zero(ENERGY).alias("predicted_daily"),
                count_if("is_counted").alias("block_count"),
                lit(batch.number).cast("long").alias("seq"),
            )
            workspace.parquet_table(_TOTALS_TABLE).append(totals_df)

    blocks = valid_building_blocks(job.subscribe(BUILDING_BLOCKS))
    record_id = record_identity(col("record_key"), col("seq"))
    return job.start(blocks.withColumn("record_id", record_id), update_totals)


def read_building_daily(workspace: Workspace) -> DataFrame:
    """Read the current totals, excluding expired days and days with no remaining blocks."""
    latest_day = HighWaterMark(StreamJob(workspace, _NAME)).latest()
    totals_df = workspace.parquet_table(_TOTALS_TABLE).read(
        _in_retention_window(workspace, latest_day)
    )
    return totals_df.filter(col("block_count") > 0).drop("seq")


def snapshot_building_daily(workspace: Workspace) -> None:
    """Compact the version store and totals table, dropping days outside the retention window."""
    in_window = _in_retention_window(
        workspace, HighWaterMark(StreamJob(workspace, _NAME)).latest() or 0
    )
    building_ledger(workspace).snapshot(in_window)
    workspace.parquet_table(_TOTALS_TABLE).snapshot(in_window)


def building_ledger(workspace: Workspace) -> BlockVersionStore:
    """Return the version store for the blocks that are aggregated into the daily totals."""
    record_schema = struct(_BUILDING_DAY_SCHEMA, **{ENERGY: DOUBLE})
    return BlockVersionStore(
        StreamJob(workspace, _NAME), record_schema, BUILDING_DAY_KEY, ARRIVAL_ORDER
    )


def _in_retention_window(workspace: Workspace, latest_day: int | None) -> Column:
    latest_date = date_from_unix_date(lit(latest_day).cast("int"))
    return col("date") > date_sub(latest_date, workspace.config.reports.retention_days)
