"""Helpers for creating a Spark session and safely sharing a caller-owned one."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are small but expensive to process, so preserve parallelism even after a small shuffle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Several streams in one application would otherwise evict each other's compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column slows down planning in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CANCEL_SECONDS = 0.1


def start_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``settings``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame with size statistics available to the optimizer."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pyarrow.table(columns), schema)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cache_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames, and unpersist them on exit."""
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield cache


def concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    If an action fails or the caller is interrupted, the other actions' Spark jobs are cancelled.
    """
    tag = f"blockwatt-{uuid.uuid4().hex}"

    def run_with_tag(item: Item) -> Result:
        spark.sparkContext.addJobTag(tag)
        return action(item)

    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item: threads must not share the same Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), item)
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            running = [future for future in futures if not future.cancel()]
            while wait(running, _CANCEL_SECONDS).not_done:
                spark.sparkContext.cancelJobsWithTag(tag)
    return [future.result() for future in futures]
