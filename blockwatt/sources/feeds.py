"""Feeds: ordered logs of keyed messages, backed by shared storage or a Kafka topic.

Both backends return ``schemas.MESSAGE`` rows on read and take ``msg_key`` and ``msg_value`` on write.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    format_string,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from blockwatt.config import ConfigError, StreamSettings
from blockwatt.schemas import MESSAGE
from blockwatt.session import cache_scope, create_small_dataframe
from blockwatt.sources.storage import SharedPath

# For Kafka, ``seq`` concatenates the broker timestamp (ms), the partition and the offset.
KAFKA_SEQ = DecimalType(38, 0)
_KAFKA_SEQ_FORMAT = "%d%05d%019d"

_NUMBER_WIDTH = 10
_ALL_SEGMENTS_GLOB = "[0-9]*"
# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
# JSON messages repeat their field names, which Zstandard compresses far better than Snappy.
_SEGMENT_OPTIONS = {"maxRecordsPerFile": 0, "compression": "zstd"}


class _Segment(NamedTuple):
    number: int
    last_seq: int
    token: str

    @classmethod
    def parse(cls, name: str) -> "_Segment":
        number, last_seq, token = name.split("_", 2)
        return cls(int(number), int(last_seq), token)

    @property
    def name(self) -> str:
        return f"{self.number:0{_NUMBER_WIDTH}d}_{self.last_seq}_{self.token}"


_SENTINEL_SEGMENT = _Segment(number=0, last_seq=-1, token="")


@dataclass(frozen=True)
class FileFeed:
    """A feed backed by a shared directory. Supports one writer at a time.

    Each write atomically commits a *segment*: a directory of Parquet files named
    ``<number>_<last seq>_<token>``. Segments are written in ``seq`` order and micro-batches read
    whole segments, so file order within a segment is irrelevant. Spark limits batches by file
    count, so rate limiting requires a fixed number of ``segment_files``.
    """

    folder: SharedPath
    segment_files: int | None = None

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        spark = self.folder.spark
        latest_number = self._newest().number
        if not latest_number:
            return create_small_dataframe(spark, MESSAGE)
        # Spark treats scans of the same paths as identical, so the glob includes an upper bound.
        df = spark.read.schema(MESSAGE).parquet(
            f"{self.folder}/{_segments_before_glob(latest_number + 1)}"
        )
        return _drop_placeholder_rows(df)

    def stream(self, settings: StreamSettings, checkpoint: SharedPath) -> DataFrame:
        """Read messages as a stream. The starting position is fixed on the first run."""
        marker = checkpoint / "skipped-segments"
        marker.write_once(
            str(self._newest().number if settings.start == "latest" else 0)
        )
        reader = self.folder.spark.readStream.schema(MESSAGE)
        if settings.max_segments_per_trigger and self.segment_files:
            self._require_same_segment_files()
            max_files = settings.max_segments_per_trigger * self.segment_files
            reader = reader.option("maxFilesPerTrigger", max_files)
        df = reader.parquet(
            f"{self.folder}/{_segments_after_glob(int(marker.read_text()))}"
        )
        return _drop_placeholder_rows(df)

    def arrange(
        self, records: DataFrame, key_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        """Sort records globally so that they are delivered in ``order_col`` order."""
        # The extra sort key mitigates skew by spreading heavily duplicated records across tasks.
        tagged_df = records.withColumn("_origin", spark_partition_id())
        return tagged_df.orderBy(order_col, *key_cols, "_origin").drop("_origin")

    def publish(
        self,
        messages: DataFrame,
        token: str | None = None,
        segment_messages: int | None = None,
        is_cached: bool = False,
    ) -> int:
        """Append messages in partition and row order, and return the message count.

        Messages get consecutive sequence numbers. ``token`` is an idempotency token: a write that
        repeats the latest segment's token is a retry and appends nothing. A write without a token
        can be split into segments of at most ``segment_messages`` messages.
        The input is scanned twice, to count and to write, so it is cached unless ``is_cached``
        indicates that it is a row-wise transformation of cached records.
        """
        latest_segment = self._newest()
        if latest_segment.token == token:
            return messages.count()
        with cache_scope() as cache:
            indexed_df = messages.withColumn("_place", monotonically_increasing_id())
            indexed_df = indexed_df if is_cached else cache(indexed_df)
            partition_id = shiftright("_place", _ROW_BITS)
            row_index = col("_place") % (1 << _ROW_BITS)
            row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
            if not row_counts:
                return 0
            partition_sizes = (row_counts.get(i, 0) for i in range(max(row_counts) + 1))
            offsets = list(
                accumulate(partition_sizes, initial=latest_segment.last_seq + 1)
            )
            seq = (
                from_json(lit(json.dumps(offsets)), "array<long>")[
                    partition_id.cast("int")
                ]
                + row_index
            )
            sequenced_df = indexed_df.withColumns(
                {"seq": seq, "broker_ts": current_timestamp()}
            )
            message_count = offsets[-1] - offsets[0]
            segment_size = (
                message_count if token or not segment_messages else segment_messages
            )
            self._append(
                sequenced_df,
                [*range(offsets[0], offsets[-1], segment_size), offsets[-1]],
                latest_segment,
                token,
            )
        return message_count

    def replay(
        self, log_df: DataFrame, min_segments: int, segment_messages: int
    ) -> None:
        """Append an archived log unchanged, split into at least ``min_segments`` equal ``seq`` ranges.

        A large log gets one range per ``segment_messages`` messages. No other setting affects the
        range boundaries.
        """
        message_count, min_seq, max_seq = log_df.agg(
            count("*"), F.min("seq"), F.max("seq")
        ).first()
        if message_count:
            num_ranges = max(min_segments, -(-message_count // segment_messages))
            boundaries = [
                min_seq + (max_seq + 1 - min_seq) * i // num_ranges
                for i in range(num_ranges + 1)
            ]
            self._append(log_df, boundaries, self._newest(), None)

    def _append(
        self,
        messages: DataFrame,
        boundaries: Sequence[int],
        latest_segment: _Segment,
        token: str | None,
    ) -> None:
        """Write a segment for each non-empty ``seq`` range between consecutive boundaries."""
        self._require_same_segment_files()
        for start, end in pairwise(boundaries):
            write_metrics = Observation()
            segment_df = messages.select(*MESSAGE.names).filter(
                col("seq").between(start, end - 1)
            )
            observed_df = self._in_files(segment_df).observe(
                write_metrics, F.max("seq").alias("last")
            )
            with self.folder.draft_child() as staging_dir:
                observed_df.write.options(**_SEGMENT_OPTIONS).parquet(
                    str(staging_dir), mode="append"
                )
                if (last_seq := write_metrics.get["last"]) is not None:
                    latest_segment = _Segment(
                        latest_segment.number + 1, last_seq, token or uuid.uuid4().hex
                    )
                    staging_dir.rename(self.folder / latest_segment.name)

    def _in_files(self, messages: DataFrame) -> DataFrame:
        """Hash-partition messages into ``segment_files`` files, each kept non-empty by a placeholder."""
        if not self.segment_files:
            return messages
        placeholder_df = messages.sparkSession.range(
            self.segment_files, numPartitions=1
        ).toDF("_file")
        bucketed_df = messages.withColumn(
            "_file", pmod(xxhash64("seq"), lit(self.segment_files))
        )
        padded_df = bucketed_df.unionByName(placeholder_df, allowMissingColumns=True)
        return padded_df.repartitionById(
            self.segment_files, col("_file").cast("int")
        ).drop("_file")

    def _require_same_segment_files(self) -> None:
        marker = self.folder / "_segment-files"
        marker.write_once(json.dumps(self.segment_files))
        if json.loads(marker.read_text()) != self.segment_files:
            raise ConfigError(
                f"segment_files of {self.folder} cannot change once it is in use"
            )

    def _newest(self) -> _Segment:
        name = (self.folder / _ALL_SEGMENTS_GLOB).last_name()
        return _Segment.parse(name) if name else _SENTINEL_SEGMENT


@dataclass(frozen=True)
class KafkaFeed:
    """A feed backed by a Kafka topic. Requires the Spark Kafka connector on the classpath.

    Delivery is at-least-once; every consumer in this library tolerates duplicates. Messages are
    ordered by timestamp first, so the topic's timestamp type should be ``LogAppendTime``.
    """

    spark: SparkSession
    servers: str
    topic: str

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        options = self.source_options(StreamSettings())
        return from_kafka(self.spark.read.format("kafka").options(**options).load())

    def stream(self, settings: StreamSettings, checkpoint: SharedPath) -> DataFrame:
        """Read messages as a stream. Spark checkpoints the starting offsets itself."""
        options = self.source_options(settings)
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def arrange(
        self, records: DataFrame, key_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        """Repartition and sort so that one task sends each key's records in ``order_col`` order."""
        return records.repartition(*key_cols).sortWithinPartitions(order_col)

    def publish(
        self,
        messages: DataFrame,
        token: str | None = None,
        segment_messages: int | None = None,
        is_cached: bool = False,
    ) -> int:
        """Publish messages, routed by key or by a ``partition`` column, and return the count."""
        write_metrics = Observation()
        records = to_kafka(messages).observe(write_metrics, count("*").alias("rows"))
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        records.write.format("kafka").options(**options).save()
        return write_metrics.get["rows"]

    def source_options(self, settings: StreamSettings) -> dict[str, object]:
        """Build the Kafka source options for the given settings."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": settings.start,
            "maxOffsetsPerTrigger": settings.max_offsets_per_trigger,
            "minPartitions": settings.min_partitions,
        }
        return {name: value for name, value in options.items() if value is not None}


Feed = FileFeed | KafkaFeed


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with ``seq`` ordered by broker time, partition and offset."""
    seq_string = format_string(
        _KAFKA_SEQ_FORMAT, unix_millis("timestamp"), "partition", "offset"
    )
    return records.select(
        seq_string.cast(KAFKA_SEQ).alias("seq"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("broker_ts"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    partition_cols = [name for name in messages.columns if name == "partition"]
    return messages.select("msg_key", "msg_value", *partition_cols).toDF(
        "key", "value", *partition_cols
    )


def _drop_placeholder_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("seq").isNotNull())


def _segments_after_glob(number: int) -> str:
    """Build a glob for segments numbered above ``number``: a shared prefix, then a higher digit."""
    if number == 0:
        return _ALL_SEGMENTS_GLOB
    digits = f"{number:0{_NUMBER_WIDTH}d}"
    patterns = [
        f"{digits[:i]}[{int(d) + 1}-9]*" for i, d in enumerate(digits) if d != "9"
    ]
    return "{" + ",".join(patterns) + "}"


def _segments_before_glob(number: int) -> str:
    digits = f"{number:0{_NUMBER_WIDTH}d}"
    patterns = [
        f"{digits[:i]}[0-{int(d) - 1}]*" for i, d in enumerate(digits) if d != "0"
    ]
    return "{" + ",".join(patterns) + "}"
