"""Start, supervise and log streaming queries.

Every query has its own checkpoint and writes one log record per batch. With a trigger interval it
runs until stopped; without one it processes all available messages and terminates.
"""

import json
import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blockwatt.config import StreamSettings
from blockwatt.schemas import DOUBLE, LONG, struct
from blockwatt.session import cache_scope, session_settings, create_small_dataframe
from blockwatt.sources.messages import FeedSpec, encode
from blockwatt.sources.storage import SharedPath
from blockwatt.workspace import Workspace

logger = logging.getLogger(__name__)

# State is stored off-heap and backed by the checkpoint, unless the session overrides these settings.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.5
_STATE_LOG_SUFFIX = "-state"
_START_LOCK = threading.Lock()


class StreamFailure(RuntimeError):
    """At least one streaming query ended with an error."""


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``token`` is an idempotency key: unique per batch and stable across retries."""

    rows: DataFrame
    number: int
    token: str
    cache: Callable[[DataFrame], DataFrame]
    workspace: Workspace

    def publish(self, records: DataFrame, feed: FeedSpec) -> int:
        """Publish records as keyed JSON and return their count. Empty input publishes nothing."""
        messages = encode(records, feed)
        return self.workspace.feed(feed).publish(
            messages, self.token, None, records.is_cached
        )


BatchHandler = Callable[[Batch], Mapping[str, int] | None]


class StreamJob:
    """A named streaming query with a checkpoint, a batch log and optional per-job stream settings."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        stream_settings: StreamSettings | None = None,
    ):
        self.workspace = workspace
        self.name = name
        self.pace = stream_settings or workspace.config.streaming
        self.checkpoint = workspace.path("checkpoints", name)
        self.query: StreamingQuery | None = None
        self._unreported: list[int] = []

    def messages(self, feed: FeedSpec) -> DataFrame:
        """Read a feed as a streaming DataFrame."""
        return self.workspace.feed(feed).stream(self.pace, self.checkpoint)

    def subscribe(self, feed: FeedSpec) -> DataFrame:
        """Read a feed as a streaming DataFrame, counting its messages for the batch log."""
        return observe_message_count(self.messages(feed))

    def start(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        settings: Mapping[str, str] | None = None,
    ) -> "StreamJob":
        """Start the query. ``handler`` takes each batch of updated rows and returns counts to log."""
        writer_id_file = self.checkpoint / "writer"
        writer_id_file.write_once(uuid.uuid4().hex)
        writer_id = writer_id_file.read_text()

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            with cache_scope() as cache:
                counts = handler(
                    Batch(
                        batch_df,
                        batch_id,
                        f"{writer_id}-{batch_id}",
                        cache,
                        self.workspace,
                    )
                )
            record = {
                "batch_id": batch_id,
                "messages_read": 0,
                **self.observed(),
                **(counts or {}),
            }
            # Log before the commit so that every batch has a record. A retry keeps the first one.
            self._log(
                self.name, {**record, "elapsed_seconds": time.monotonic() - start_time}
            )
            self._unreported.append(batch_id)

        interval = self.pace.trigger_interval
        writer = (
            stream.writeStream.queryName(f"{self.name}-{writer_id[:8]}")
            .outputMode("update")
            .option("checkpointLocation", str(self.checkpoint / "query"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(run_batch)
        )
        # The query copies the session's settings at startup.
        query_settings = {**self._state_settings(), **(settings or {})}
        with _START_LOCK, session_settings(stream.sparkSession, query_settings):
            self.query = writer.start()
        return self

    def observed(self) -> dict[str, int]:
        """Return the ``observe`` metrics collected so far in the current batch."""
        # The first batch can begin before ``start`` has returned the query.
        with _START_LOCK:
            execution = self.query._jsq.streamingQuery().lastExecution()
        rows = execution.observedMetrics().valuesIterator()
        metrics = {}
        while rows.hasNext():
            metrics.update(json.loads(rows.next().json()))
        return metrics

    def log_state(self) -> None:
        """Log state size and rows dropped by the watermark, which Spark reports only after a commit."""
        if not self._unreported:
            return
        last_progress = self.query.lastProgress
        has_backlog = (
            last_progress is None or self._unreported[0] < last_progress.batchId
        )
        for progress in self.query.recentProgress if has_backlog else [last_progress]:
            if (
                progress.batchId in self._unreported
                and "addBatch" in progress.durationMs
            ):
                del self._unreported[: self._unreported.index(progress.batchId) + 1]
                dropped_rows = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                state_rows = sum(
                    state.numRowsTotal for state in progress.stateOperators
                )
                record = {
                    "batch_id": progress.batchId,
                    "dropped_rows": dropped_rows,
                    "state_rows": state_rows,
                }
                self._log(f"{self.name}{_STATE_LOG_SUFFIX}", record)

    def _log(self, folder: str, record: Mapping[str, float]) -> None:
        line = json.dumps(record)
        logger.info("%s %s", folder, line)
        self.workspace.path(
            "logs", folder, _batch_file_name(record["batch_id"])
        ).write_once(line)

    def _state_settings(self) -> dict[str, object]:
        conf = self.workspace.spark.conf
        settings = {
            key: conf.get(key, value) for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if partitions := self.pace.state_partitions:
            settings["spark.sql.shuffle.partitions"] = partitions
        return settings


class HighWaterMark:
    """The maximum value a job has seen, persisted after each batch.

    A retried batch sees the mark as it was before its first attempt.
    """

    def __init__(self, job: StreamJob):
        self._folder = job.checkpoint / "high-water"

    def before(self, batch: Batch) -> int | None:
        """Return the high-water mark across all earlier batches."""
        return (
            json.loads(self._file(batch.number - 1).read_text())
            if batch.number
            else None
        )

    def advance(self, batch: Batch, batch_max: int | None) -> int | None:
        """Advance the mark to ``batch_max`` if higher and return it. Must be called in every batch."""
        mark = max(
            (v for v in (self.before(batch), batch_max) if v is not None), default=None
        )
        self._file(batch.number).write_once(json.dumps(mark))
        return mark

    def latest(self) -> int | None:
        """Return the high-water mark after the latest batch."""
        name = (self._folder / "[0-9]*").last_name()
        return json.loads((self._folder / name).read_text()) if name else None

    def _file(self, batch_id: int) -> SharedPath:
        return self._folder / _batch_file_name(batch_id)


def observe_message_count(messages: DataFrame) -> DataFrame:
    """Attach the ``messages_read`` row count metric to a stream for the batch log."""
    return messages.observe("received", count("*").alias("messages_read"))


def supervise(stream_jobs: Iterable[StreamJob]) -> None:
    """Wait for streaming jobs, logging their batches, and stop all of them together.

    Jobs are stopped when one fails, when one with a trigger interval terminates, or when all have
    drained their feeds. Failures raise a ``StreamFailure`` that names each failed job.
    """
    jobs: list[StreamJob] = []
    try:
        jobs.extend(stream_jobs)
        while active := [job for job in jobs if job.query.isActive]:
            if any(_terminated_unexpectedly(job) for job in jobs):
                break
            with suppress(StreamingQueryException):
                active[0].query.awaitTermination(_POLL_SECONDS)
            for job in jobs:
                job.log_state()
    finally:
        for job in jobs:
            job.query.stop()
        for job in jobs:
            job.log_state()
    errors = {job.name: job.query.exception() for job in jobs if job.query.exception()}
    if errors:
        summary = "; ".join(
            f"{name}: {str(e).splitlines()[0]}" for name, e in errors.items()
        )
        raise StreamFailure(summary) from next(iter(errors.values()))


def read_batch_log(
    workspace: Workspace, name: str, metric_names: Sequence[str] = ()
) -> DataFrame:
    """Read a job's log, one row per batch, including the job-specific ``metric_names``."""
    long_fields = dict.fromkeys(
        ("batch_id", "messages_read", "late_messages", *metric_names), LONG
    )
    batches = _read_log(workspace, name, struct(**long_fields, elapsed_seconds=DOUBLE))
    state_schema = struct(batch_id=LONG, dropped_rows=LONG, state_rows=LONG)
    joined = batches.join(
        _read_log(workspace, f"{name}{_STATE_LOG_SUFFIX}", state_schema),
        "batch_id",
        "left",
    )
    late_count = coalesce("late_messages", "dropped_rows")
    return joined.withColumn("late_messages", late_count).drop("dropped_rows")


def _read_log(workspace: Workspace, name: str, schema: StructType) -> DataFrame:
    folder = workspace.path("logs", name)
    if not folder.exists():
        return create_small_dataframe(workspace.spark, schema)
    return workspace.spark.read.schema(schema).json(str(folder))


def _batch_file_name(batch_id: int) -> str:
    return f"{batch_id:010d}.json"


def _terminated_unexpectedly(job: StreamJob) -> bool:
    is_long_running = job.pace.trigger_interval is not None
    return not job.query.isActive and (
        is_long_running or job.query.exception() is not None
    )
