"""Aggregate building forecasts into running site-day totals, published whenever they change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatt.functions.calendar import day_start
from blockwatt.operators.buildings import site_counts
from blockwatt.operators.rollups import ENERGY, site_day_totals, with_completeness
from blockwatt.operators.versions import EVENT_TIME_ORDER
from blockwatt.schemas import SITE_BLOCK_KEY, SITE_DAY_KEY, struct
from blockwatt.sources.messages import (
    BUILDING_BLOCKS,
    BLOCK_AGGREGATION_REQUIRED_FIELDS,
    SITE_DAILY,
    FeedSpec,
    decode_valid_records,
)
from blockwatt.sources.storage import materialize
from blockwatt.streaming.revisions import BlockVersionStore
from blockwatt.streaming.runner import Batch, StreamJob
from blockwatt.streaming.state import (
    CHAINED_AGGREGATION_SETTINGS,
    drop_late,
    deduplicate_by_first_arrival,
)
from blockwatt.workspace import Workspace

_CORRECTED_JOB_NAME = "site_daily_corrected"
# The only block columns that the rollup needs.
_ROLLUP_INPUT_COLUMNS = (*SITE_BLOCK_KEY, ENERGY, "event_time", "wdw_start", "wdw_end")


def read_deduplicated_blocks(
    job: StreamJob, feed: FeedSpec = BUILDING_BLOCKS
) -> DataFrame:
    """Subscribe a job to ``feed``, keeping the first valid version of each building block.

    If a horizon is set, ``day`` is part of the deduplication key, so state expires by day.
    """
    horizon = job.workspace.config.streaming.horizon_hours
    blocks = decode_valid_records(
        job.subscribe(feed), feed, BLOCK_AGGREGATION_REQUIRED_FIELDS
    )
    with_day = blocks.withColumn("day", day_start("date"))
    if horizon is None:
        return deduplicate_by_first_arrival(with_day, ["record_key"])
    # A day starts up to 24 hours before the oldest observation that inference still accepts.
    return deduplicate_by_first_arrival(
        drop_late(with_day, "day", horizon + 24), ["record_key", "day"]
    )


def start_site_daily(
    workspace: Workspace, buildings: DataFrame, feed: FeedSpec = BUILDING_BLOCKS
) -> StreamJob:
    """Start the rollup of ``feed``; ``buildings`` determines the expected forecasts per day.

    The ``corrections`` setting selects either a block's first arrival or the version that the gold
    table keeps: the latest by event time, even if it moves the block to another site or day.
    """
    building_counts = materialize(site_counts(buildings))
    if workspace.config.streaming.corrections == "apply":
        return _start_with_corrections(
            StreamJob(workspace, _CORRECTED_JOB_NAME), building_counts, feed
        )
    job = StreamJob(workspace, "site_daily")

    def publish(batch: Batch) -> dict[str, int]:
        return {
            "rows_out": batch.publish(
                with_completeness(batch.rows, building_counts), SITE_DAILY
            )
        }

    return job.start(
        site_day_totals(read_deduplicated_blocks(job, feed), "day"),
        publish,
        CHAINED_AGGREGATION_SETTINGS,
    )


def compact_site_version_store(workspace: Workspace) -> None:
    """Compact the version store that backs the corrected totals."""
    _create_version_store(StreamJob(workspace, _CORRECTED_JOB_NAME)).snapshot()


def _create_version_store(job: StreamJob) -> BlockVersionStore:
    record_schema = struct(
        **{
            name: BUILDING_BLOCKS.schema[name].dataType
            for name in _ROLLUP_INPUT_COLUMNS
        }
    )
    return BlockVersionStore(job, record_schema, SITE_DAY_KEY, EVENT_TIME_ORDER)


def _start_with_corrections(
    job: StreamJob, building_counts: DataFrame, feed: FeedSpec
) -> StreamJob:
    version_store = _create_version_store(job)

    def upsert_and_publish(batch: Batch) -> dict[str, int]:
        blocks = batch.cache(batch.rows)
        if not blocks.count():
            return {"rows_out": 0}
        with version_store.revise(batch, blocks) as entries:
            site_days = with_completeness(site_day_totals(entries), building_counts)
            return {"rows_out": batch.publish(site_days, SITE_DAILY)}

    blocks = decode_valid_records(
        job.subscribe(feed), feed, optional=_ROLLUP_INPUT_COLUMNS
    )
    return job.start(
        blocks.withColumnRenamed("record_key", "record_id"), upsert_and_publish
    )
