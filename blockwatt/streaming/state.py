"""Stateful operators built on Spark's native streaming aggregations.

``dropDuplicates`` keeps whichever duplicate a task sees first, so its result would depend on batch
boundaries and shuffle order, and it sends every duplicate of a key to one task. An aggregation
picks the lowest ``seq`` and combines duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, reflect, struct, xxhash64

# Spark rejects chained aggregations in update mode, because a re-emitted row would be double-counted
# downstream. That cannot happen here: ``deduplicate_by_first_arrival`` emits each key once.
CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def drop_late(stream: DataFrame, time_column: str, hours: int | None) -> DataFrame:
    """Drop messages ``hours`` or more behind the latest ``time_column``; no-op if ``hours`` is None.

    Downstream operators that group by that column evict keys behind the watermark, bounding state.
    """
    if hours is None:
        return stream
    # ``seq`` is unique, so this step only drops late messages. Doing so before any aggregation
    # makes Spark's dropped-row metric a count of messages.
    return stream.withWatermark(time_column, f"{hours} hours").dropDuplicates(
        ["seq", time_column]
    )


def deduplicate_by_first_arrival(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the row with the lowest ``seq`` once per key, in the batch where it arrives.

    Adds ``batch_mark``, a number that is unique to the batch and shared by all of its rows.
    """
    # The subquery runs once per batch. A retry gets a new random mark, but also restarts from the
    # previous state. Only updated keys are emitted, so a key with a single mark is new in this batch.
    random_id = xxhash64(reflect(lit("java.util.UUID"), lit("randomUUID")))
    batch_mark = (
        stream.sparkSession.range(1, numPartitions=1).select(random_id).scalar()
    )
    return (
        stream.withColumn("_mark", batch_mark)
        .groupBy(*keys)
        .agg(
            min_by(_non_key_struct(stream, keys), "seq").alias("_row"),
            F.min("_mark").alias("batch_mark"),
            F.max("_mark").alias("_other_mark"),
        )
        .filter(col("batch_mark") == col("_other_mark"))
        .select(*keys, "_row.*", "batch_mark")
    )


def _non_key_struct(stream: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in stream.columns if name not in keys))
