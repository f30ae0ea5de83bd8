from fnmatch import fnmatch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from blockwatt.config import ConfigError, StreamSettings
from blockwatt.schemas import MESSAGE
from blockwatt.sources import feeds
from blockwatt.sources.feeds import FileFeed, KafkaFeed
from blockwatt.sources.storage import SharedPath
from tests.support import at, create_df, message_log, rows


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(SharedPath(spark, tmp_path))


def messages(spark, *values):
    return create_df(spark, MESSAGE, message_log(values))


def test_seq_follows_publish_order(spark, feed):
    assert feed.publish(messages(spark, "c", "a", "b")) == 3
    assert feed.publish(messages(spark, "e", "d")) == 2
    assert rows(feed.read(), "seq", "msg_value") == list(enumerate("cabed"))


def test_seq_is_contiguous_regardless_of_partition_count(spark, feed, tmp_path):
    repartitioned_df = messages(spark, *"abcde").repartition(20, "msg_value")
    feed.publish(repartitioned_df)
    feed.publish(repartitioned_df, segment_messages=2)
    assert rows(feed.read(), "seq") == [(seq,) for seq in range(10)]
    assert len(list(tmp_path.glob("0*"))) == 4


def test_reads_keep_separate_snapshots_in_same_query(spark, feed):
    feed.publish(messages(spark, "a"))
    earlier_counts = feed.read().groupBy("msg_key").count()
    feed.publish(messages(spark, "b"))
    later_counts = feed.read().groupBy("msg_key").count()
    assert rows(earlier_counts.union(later_counts)) == [("key", 1), ("key", 2)]


def test_publish_is_idempotent_per_token(spark, feed):
    for token in ("job-0", "job-0", "job-1"):
        assert feed.publish(messages(spark, token), token) == 1
    assert rows(feed.read(), "msg_value") == [("job-0",), ("job-1",)]


def test_empty_publish_leaves_no_files(spark, feed, tmp_path):
    shuffled_df = messages(spark, "a", "b").repartition(2)
    empty_join_df = shuffled_df.join(
        spark.range(5, 7).withColumnRenamed("id", "seq"), "seq"
    )
    assert feed.publish(messages(spark)) == 0
    assert feed.publish(empty_join_df.orderBy("seq")) == 0
    assert feed.read().count() == 0
    assert list(tmp_path.iterdir()) == []


def test_replay_writes_ordered_segments_with_fixed_file_count(spark, tmp_path):
    log = messages(spark, *map(str, range(20))).orderBy(xxhash64("seq"))
    FileFeed(SharedPath(spark, tmp_path), segment_files=12).replay(
        log, 2, segment_messages=7
    )
    segments = [
        list(segment_dir.glob("part-*")) for segment_dir in sorted(tmp_path.glob("0*"))
    ]
    assert [len(files) for files in segments] == [12, 12, 12]
    segment_seqs = (
        pq.read_table(files)["seq"].drop_null().to_pylist() for files in segments
    )
    assert [seq for seqs in segment_seqs for seq in sorted(seqs)] == list(range(1, 21))
    with pytest.raises(ConfigError, match="cannot change"):
        FileFeed(SharedPath(spark, tmp_path), segment_files=3).publish(log)


@pytest.mark.parametrize("skipped", [0, 1, 9, 10, 99, 109, 990])
def test_segment_globs_match_exact_ranges(skipped):
    patterns = feeds._segments_after_glob(skipped).strip("{}").split(",")
    matched = [
        n for n in range(1, 1200) if any(fnmatch(f"{n:010d}_5_x", p) for p in patterns)
    ]
    assert matched == list(range(skipped + 1, 1200))
    patterns = feeds._segments_before_glob(skipped + 1).strip("{}").split(",")
    matched = [
        n for n in range(1, 1200) if any(fnmatch(f"{n:010d}_5_x", p) for p in patterns)
    ]
    assert matched == list(range(1, skipped + 1))


def test_kafka_source_options_match_stream_settings(spark):
    kafka_feed = KafkaFeed(spark, "broker.example:9092", "weather")
    settings = StreamSettings(start="latest", max_offsets_per_trigger=1152)
    assert kafka_feed.source_options(settings) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "weather",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 1152,
    }


def test_kafka_records_convert_to_messages_in_offset_order(spark):
    producer_df = feeds.to_kafka(
        messages(spark, "a", "b", "c").withColumn("partition", col("seq") % 2)
    )
    assert producer_df.columns == ["key", "value", "partition"]
    consumer_df = producer_df.select(
        col("key").cast("binary"),
        col("value").cast("binary"),
        "partition",
        (col("value") == "c").cast("long").alias("offset"),
        lit(at()).alias("timestamp"),
    )
    received = rows(feeds.from_kafka(consumer_df))
    assert [message[1:] for message in received] == [
        ("key", value, at()) for value in "bac"
    ]
    assert len({message[0] for message in received}) == 3


def test_broker_timestamp_orders_messages_across_kafka_partitions(spark):
    records = [
        (b"older", 0, 2**62, at(1)),
        (b"newer", 1, 5, at(1, 1)),
        (b"last", 1, 6, at(1, 1)),
    ]
    schema = "value binary, partition int, offset long, timestamp timestamp"
    consumer_df = spark.createDataFrame(records, schema).withColumn("key", lit(b"k"))
    received = feeds.from_kafka(consumer_df)
    assert [value for _, value in rows(received, "seq", "msg_value")] == [
        "older",
        "newer",
        "last",
    ]
