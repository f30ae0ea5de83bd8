"""Score text toxicity with gradient-boosted trees on dense features and isotonic calibration.

The features use a lexicon made of a short seed list plus toxic words and stems learned from the
labels, so it works for any language with labelled data. Training rows use an out-of-fold lexicon
to prevent target leakage, which would make the trees over-rely on the lexicon. The calibration
is fitted on a holdout set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from blockwatt.llm.arrays import GOLDEN_RATIO_64, lookup_indices, offsets_to_segment_ids
from blockwatt.llm.frames import pin, unpack_rows, pack_rows
from blockwatt.llm.text import valid_window_starts, iter_batch_slices, window_hashes
from blockwatt.llm.toxicity_features import (
    SEED_WORDS,
    TIER_THRESHOLDS,
    Lexicon,
    extract_features,
    hash_word_list,
    normalize_words,
    extract_terms,
)

# Lexicon variant ``k`` is learned without fold ``k``; variant ``_NUM_FOLDS`` uses all rows.
_NUM_FOLDS = 8
_CALIBRATION_FOLDS = 2
_MIN_CLASS_ROWS = 3
# Z-score for the Wilson lower bound on a term's toxic document rate.
_WILSON_Z = 2.5
# Fixed for reproducibility, because Spark ML samples split candidates per partition.
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If training lacked a class, it has no trees and predicts ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic, without a shuffle.

        The score depends only on the full ``text``, so identical texts get identical scores. A null
        text is scored as an empty string, and an empty input returns no rows.
        """
        if self.trees is None:
            return unpack_rows(
                pack_rows(docs_df, lit(self.prior).alias("score")), "score"
            )
        features_df = pack_rows(docs_df, _feature_vector(self.lexicon, lit(_NUM_FOLDS)))
        return unpack_rows(
            self.calibration.transform(_with_margin(self.trees, features_df)), "score"
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = 50_000,
    rounds: int = 20,
    max_depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``max_training_rows`` labelled ids by seeded hash, then removes exact and near
    duplicates. Null ids and other label values are skipped, and conflicting labels resolve to
    toxic. If a class has too few rows for a holdout set, the calibration uses the training rows.
    If a class has no rows, every text is scored with the smoothed toxic rate.
    """
    sample_df = _sample_training_data(docs_df, labels_df, max_training_rows, seed)
    is_holdout = col("fold") < _CALIBRATION_FOLDS
    class_counts = np.zeros((_NUM_FOLDS, 2))
    for fold, label, count in sample_df.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    prior = float((class_counts[:, 1].sum() + 1) / (class_counts.sum() + 2))
    if not class_counts.sum(axis=0).all():
        return ToxicityModel(prior)

    lexicon = _learn_lexicon(sample_df, class_counts)
    features_df = pin(
        sample_df.select(
            "family", "fold", "label", _feature_vector(lexicon, col("fold"))
        )
    )
    partition_id = pmod(F.hash("family"), lit(_TRAINING_PARTITIONS))
    features_df = features_df.repartitionById(
        _TRAINING_PARTITIONS, partition_id
    ).sortWithinPartitions("family", "label")
    can_split = (
        np.add.reduceat(class_counts, [0, _CALIBRATION_FOLDS]).min() >= _MIN_CLASS_ROWS
    )
    classifier = GBTClassifier(
        maxIter=rounds, maxDepth=max_depth, stepSize=0.2, maxBins=64, seed=seed
    )
    gbt_model = classifier.fit(
        features_df.filter(~is_holdout) if can_split else features_df
    )
    margins_df = _with_margin(
        gbt_model, features_df.filter(is_holdout) if can_split else features_df
    )
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score")
    return ToxicityModel(prior, lexicon, gbt_model, isotonic.fit(margins_df))


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample one text per near-duplicate cluster and label, assigning folds by cluster."""

    @arrow_udf("long")
    def compute_cluster_ids(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _near_duplicate_hash(column[batch_slice])
                    for batch_slice in iter_batch_slices(column)
                ]
            )
        )

    label = col("toxic").try_cast("int")
    valid_labels_df = labels_df.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.groupBy("doc_id").agg(
        F.max(label).alias("label")
    )
    sampled_labels_df = pin(
        sampled_labels_df.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(limit)
    )
    texts_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    clusters = texts_df.withColumn("family", compute_cluster_ids("text")).groupBy(
        "family", "label"
    )
    deduplicated_df = clusters.agg(F.min("text").alias("text"))
    return pin(deduplicated_df.withColumn("fold", pmod("family", lit(_NUM_FOLDS))))


def _near_duplicate_hash(column: pa.Array) -> np.ndarray:
    """Compute a hash likely to match for near duplicates, but not for texts sharing just a line."""
    words, _ = normalize_words(column)
    shingles = np.where(
        valid_window_starts(words.bounds, 3),
        window_hashes(words.hashes, 3),
        words.hashes,
    )
    min_hashes = np.full(len(column), ~np.uint64(0))
    max_hashes = np.zeros(len(column), np.uint64)
    np.minimum.at(min_hashes, offsets_to_segment_ids(words.bounds), shingles)
    np.maximum.at(max_hashes, offsets_to_segment_ids(words.bounds), shingles)
    return (min_hashes * GOLDEN_RATIO_64 + max_hashes).view(np.int64) >> 8


def _distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term hash) pairs as parallel arrays."""
    words, _ = normalize_words(column)
    word_indices, terms = extract_terms(words)
    row_indices = offsets_to_segment_ids(words.bounds)[word_indices]
    pair_hashes = terms + row_indices.view(np.uint64) * GOLDEN_RATIO_64
    distinct_mask = lookup_indices(pair_hashes, pair_hashes) == np.arange(
        len(pair_hashes)
    )
    return row_indices[distinct_mask], terms[distinct_mask]


def _term_document_counts(sample_df: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts containing each term, as arrays indexed by fold."""
    count_columns = [
        f"{class_name}_{fold}"
        for class_name in ("clean", "toxic")
        for fold in range(_NUM_FOLDS)
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_indices = (
                batch["label"].to_numpy() * _NUM_FOLDS + batch["fold"].to_numpy()
            )
            for batch_slice in iter_batch_slices(batch["text"]):
                row_indices, terms = _distinct_terms(batch["text"][batch_slice])
                unique_terms, term_indices = np.unique(
                    terms.view(np.int64), return_inverse=True
                )
                counts = np.zeros((len(count_columns), len(unique_terms)), np.int32)
                np.add.at(
                    counts, (column_indices[batch_slice][row_indices], term_indices), 1
                )
                yield pa.record_batch([unique_terms, *counts], ["term", *count_columns])

    partial_counts_df = sample_df.mapInArrow(
        count_terms,
        ", ".join(["term long", *(f"{name} int" for name in count_columns)]),
    )
    sums = [F.sum(name) for name in count_columns]
    return partial_counts_df.groupBy("term").agg(
        array(*sums[:_NUM_FOLDS]).alias("clean"),
        array(*sums[_NUM_FOLDS:]).alias("toxic"),
    )


def _learn_lexicon(sample_df: DataFrame, class_counts: np.ndarray) -> Lexicon:
    """Build a lexicon of the seed words and all terms that reach the weak tier in any variant."""

    def build_variant_stats(excluded_fold: int) -> Column:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != excluded_fold]
        clean_count, toxic_count = (
            sum(col(class_name)[fold] for fold in folds)
            for class_name in ("clean", "toxic")
        )
        base_rate = float(
            (class_counts[folds, 1].sum() + 1) / (class_counts[folds].sum() + 2)
        )
        return struct(
            clean_count.alias("clean"),
            toxic_count.alias("toxic"),
            lit(base_rate).alias("overall"),
        )

    variant_stats = array(*map(build_variant_stats, range(_NUM_FOLDS + 1)))
    strengths = transform(
        variant_stats,
        lambda stats: _term_strength(stats.clean, stats.toxic, stats.overall),
    )
    # Skip the many terms found in only one toxic text: their strength is at most 0.14.
    candidates_df = _term_document_counts(sample_df).filter(
        sum(col("toxic")[fold] for fold in range(_NUM_FOLDS)) > 1
    )
    scored_df = candidates_df.select("term", strengths.alias("strengths"))
    learned_terms = (
        pin(scored_df.filter(array_max("strengths") >= TIER_THRESHOLDS["weak"]))
        .toArrow()
        .sort_by("term")
    )
    learned_strengths = learned_terms["strengths"].combine_chunks().flatten().to_numpy()
    seed_hashes = hash_word_list(SEED_WORDS)
    return Lexicon(
        np.concatenate([seed_hashes, learned_terms["term"].to_numpy().view(np.uint64)]),
        np.concatenate(
            [
                np.ones((len(seed_hashes), _NUM_FOLDS + 1)),
                learned_strengths.reshape(-1, _NUM_FOLDS + 1),
            ]
        ),
    )


def _term_strength(
    clean_count: Column, toxic_count: Column, base_rate: Column
) -> Column:
    """Rescale the Wilson lower bound of a term's toxic rate from [``base_rate``, 1] to [0, 1]."""
    total = greatest(clean_count + toxic_count, lit(1))
    error_margin = _WILSON_Z * sqrt(
        clean_count * toxic_count / total + _WILSON_Z**2 / 4
    )
    lower_bound = (toxic_count + _WILSON_Z**2 / 2 - error_margin) / (
        total + _WILSON_Z**2
    )
    return (lower_bound - base_rate) / (1 - base_rate)


def _feature_vector(lexicon: Lexicon, variant_id: Column) -> Column:
    @arrow_udf("array<double>")
    def featurize(column: pa.Array, variant_ids: pa.Array) -> pa.Array:
        chunks = [
            extract_features(
                column[batch_slice], lexicon, variant_ids[batch_slice].to_numpy()
            )
            for batch_slice in iter_batch_slices(column)
        ]
        matrix = np.concatenate(chunks)
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    return array_to_vector(featurize("text", variant_id)).alias("features")


def _with_margin(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "margin", vector_to_array("rawPrediction")[1]
    )
