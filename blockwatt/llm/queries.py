"""Predefined corpus queries. Each takes a session and a directory of ``NAME.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, crc32, length, lit, sha2

from blockwatt.llm import mixing, quality
from blockwatt.llm.decontamination import flag_leaks
from blockwatt.llm.frames import pin
from blockwatt.llm.html_extraction import extract_main_text
from blockwatt.llm.jaccard import find_similar_groups
from blockwatt.llm.sharding import assign_shards
from blockwatt.llm.substring_dedup import remove_repeated_windows
from blockwatt.llm.suffix_dedup import remove_repeated_bytes
from blockwatt.llm.toxicity import fit_toxicity

SHARDS = 40
TOXIC_FROM = 0.7
# Storage overhead per document, in addition to its text.
RECORD_BYTES = 16


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 over four-word shingles."""
    return find_similar_groups(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the items it contains."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return flag_leaks(docs, read(spark, data_dir, "benchmark")).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with round-robin source weights 1, 2, 3."""
    size = mixing.word_count(col("text")).alias("size")
    docs = pin(read(spark, data_dir, "documents").select("doc_id", "source", size))
    targets = mixing.compute_source_targets(
        docs, mixing.assign_cyclic_weights(docs), budget=1.0, max_epochs=3
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.plan_mix(docs, targets).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document; return counts and a result digest."""
    deduplicated = remove_repeated_bytes(
        read(spark, data_dir, "documents"), min_length=50
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shards whose row counts differ by at most one."""
    content = coalesce("text", lit("")).cast("binary")
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + RECORD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    # With bounded loads, a key alone does not determine its shard, so grown_shard is left null.
    return assign_shards(pin(docs), SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality flags, using thresholds per language and source."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", *quality.GROUP_COLUMNS, "text"
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    flagged = quality.flag_quality(quality.with_counts(docs).drop("text"))
    outliers = array_join("outliers", ",").alias("outliers")
    return flagged.select("doc_id", *count_columns, "base_failed", "kept", outliers)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document; return counts and a result digest."""
    deduplicated = remove_repeated_windows(
        read(spark, data_dir, "documents"), window=13
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
