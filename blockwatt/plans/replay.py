"""Replay archived message logs through the streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blockwatt.operators.versions import latest_per_key
from blockwatt.session import concurrently, shuffle_partitions
from blockwatt.sources.datasets import load, table_size_bytes
from blockwatt.sources.messages import FeedSpec, decode_trusted
from blockwatt.workspace import Workspace

# Target on-disk log bytes per task and state store partition.
_TASK_BYTES = 256 << 10


class Replay:
    """A temporary workspace whose feeds are populated from the logs in a data folder.

    Logs are replayed in ``seq`` order, in at least ``batches`` micro-batches. Batch boundaries
    depend only on the messages; a log's on-disk size affects only the number of tasks.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, *feeds: FeedSpec, batches: int = 2
    ):
        self.logs = {feed: load(spark, data_dir, feed.archive) for feed in feeds}
        self._batches = batches
        log_sizes = {
            feed.name: table_size_bytes(spark, data_dir, feed.archive) for feed in feeds
        }
        max_tasks = shuffle_partitions(spark)
        task_counts = {
            name: min(size // _TASK_BYTES + 1, max_tasks)
            for name, size in log_sizes.items()
        }
        streaming_settings = {
            "max_segments_per_trigger": 1,
            "state_partitions": max(task_counts.values()),
        }
        workspace = Workspace.temporary(spark, data_dir).with_settings(
            "streaming", **streaming_settings
        )
        self.workspace = workspace.with_settings("feeds", segment_files=task_counts)

    def deliver(self, feed: FeedSpec, messages: DataFrame, batches: int = 1) -> None:
        """Append a subset of a log's messages to its feed."""
        segment_messages = self.workspace.config.feeds.backfill_segment_messages
        self.workspace.feed(feed).replay(messages, batches, segment_messages)

    def deliver_all(
        self, messages_by_feed: dict[FeedSpec, DataFrame] | None = None
    ) -> Workspace:
        """Append every log, or the given subset of each, to its feed and return the workspace."""
        messages_by_feed = messages_by_feed or self.logs
        concurrently(
            self.workspace.spark,
            lambda feed: self.deliver(feed, messages_by_feed[feed], self._batches),
            messages_by_feed,
        )
        return self.workspace


def read_latest_published(
    workspace: Workspace, feed: FeedSpec, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return ``msg_key`` and ``fields`` (default: all) for the latest message per key in a feed.

    The feed must have been written by the workspace's jobs. Messages are decoded first because
    their fields are much cheaper to sort and shuffle than raw JSON.
    """
    fields = fields or feed.schema.names
    records = decode_trusted(workspace.feed(feed).read(), feed, fields)
    # Keys are unique within a batch, so a sort before the shuffle would find almost no duplicates.
    partitioned = records.select("msg_key", *fields, "seq").repartition("msg_key")
    return latest_per_key(partitioned, ["msg_key"]).drop("seq")
