"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes a Spark session, the previous stage's output and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from blockwatt.llm import decontamination, jaccard, mixing, quality, sharding
from blockwatt.llm.frames import RollingCheckpoint, pin
from blockwatt.llm.queries import SHARDS, read


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null or empty text or fail their language and source quality rules."""
    return quality.filter_by_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2 and 3. Each document appears up to three times, unchanged."""
    size = mixing.word_count(col("text")).alias("size")
    sized_docs = pin(
        docs.select(struct("*").alias("document"), "doc_id", "source", size)
    )
    targets = mixing.compute_source_targets(
        sized_docs, mixing.assign_cyclic_weights(sized_docs), budget=1.0, max_epochs=3
    )
    return mixing.repeat_rows(mixing.plan_mix(sized_docs, targets)).select("document.*")


def assign_document_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Shard row counts differ by at most one."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("source_mixing", mix_sources),
    ("sharding", assign_document_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, checkpointing each output to Parquet."""
    docs = read(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.pin(stage(spark, docs, sf_dir))
    return docs
