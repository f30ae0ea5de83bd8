"""Deduplicate the two input streams and write their typed records to Parquet tables."""

from pyspark.sql import DataFrame

from blockwatt.operators.live_weather import observation_columns
from blockwatt.operators.versions import ARRIVAL_ORDER
from blockwatt.schemas import (
    BUILDING_BLOCK_RECORD,
    DATE,
    DOUBLE,
    MEASURES,
    STRING,
    TIMESTAMP,
    struct,
)
from blockwatt.sources.messages import WEATHER
from blockwatt.sources.tables import TableSpec
from blockwatt.streaming.inference import new_observations
from blockwatt.streaming.runner import StreamJob
from blockwatt.streaming.site_daily import read_deduplicated_blocks
from blockwatt.streaming.state import CHAINED_AGGREGATION_SETTINGS
from blockwatt.workspace import Workspace

_OBSERVATION_SCHEMA = struct(
    site_id=STRING,
    timestamp=TIMESTAMP,
    **dict.fromkeys(MEASURES, DOUBLE),
    season_peak=DOUBLE,
    event_time=TIMESTAMP,
    date=DATE,
    hour_block=STRING,
    weather_record_key=STRING,
)

# Keyed by message rather than by record, so the tables themselves only deduplicate batch retries.
OBSERVATIONS_TABLE = TableSpec(
    "observations", _OBSERVATION_SCHEMA, ARRIVAL_ORDER, ARRIVAL_ORDER, partition=None
)
FIRST_BLOCKS_TABLE = TableSpec(
    "first_blocks", BUILDING_BLOCK_RECORD, ARRIVAL_ORDER, ARRIVAL_ORDER, partition=None
)


def start_weather_dedupe(workspace: Workspace) -> StreamJob:
    """Write the first valid message for each site and timestamp to ``OBSERVATIONS_TABLE``."""
    job = StreamJob(workspace, OBSERVATIONS_TABLE.name)
    observations = new_observations(workspace, job.subscribe(WEATHER))
    return _start_append_sink(
        job, observations.withColumns(observation_columns()), OBSERVATIONS_TABLE
    )


def start_block_dedupe(workspace: Workspace) -> StreamJob:
    """Write the first valid message for each building block to ``FIRST_BLOCKS_TABLE``."""
    job = StreamJob(workspace, FIRST_BLOCKS_TABLE.name)
    return _start_append_sink(job, read_deduplicated_blocks(job), FIRST_BLOCKS_TABLE)


def _start_append_sink(
    job: StreamJob, records: DataFrame, spec: TableSpec
) -> StreamJob:
    table = job.workspace.parquet_table(spec)
    return job.start(
        records, lambda batch: table.append(batch.rows), CHAINED_AGGREGATION_SETTINGS
    )
