"""Quality rules whose thresholds adapt to each language and source.

Distributions vary by group: German has long words, and a code forum has many symbols. Each signal is
therefore sketched per language and source, and a document is rejected if it falls outside its
group's interquartile range (IQR) fences. Unlike a fixed percentile, these reject nothing from a
clean group.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from blockwatt.llm import quantiles
from blockwatt.llm.arrays import (
    GOLDEN_RATIO_64,
    spans_to_mask,
    lookup_indices,
    offsets_to_segment_ids,
    segment_sums,
)
from blockwatt.llm.frames import ROW_COLUMN, join_null_safe, pin, unpack_rows, pack_rows
from blockwatt.llm.text import (
    Texts,
    Words,
    valid_window_starts,
    iter_batch_slices,
    window_hashes,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

GROUP_COLUMNS = ["lang", "source"]


class QualitySignal(NamedTuple):
    """A quality signal defined as the ratio of two counts.

    ``least_spread`` is a lower bound on the IQR. Without it, a single symbol would be an outlier
    in a group where most documents have none.
    """

    count: str
    per: str
    least_spread: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 1.0, can_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "punctuation": QualitySignal("n_punctuation", "word_chars", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.06),
    "digits": QualitySignal("n_digits", "word_chars", 0.08),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
    "stutter": QualitySignal("n_stutters", "n_words", 0.05),
}

# Byte values matched by each count. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        [*range(0x09), *range(0x0E, 0x20), *range(0x21, 0x80), *range(0xC0, 256)]
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNT_COLUMNS = [
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
]


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over each full text. Null or empty texts get zeros.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by any
    ``REPEAT_WINDOW``-word n-gram that repeats within the text, including its first occurrence.
    ``n_stutters`` counts the words that equal the next word.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_counts(Texts.of(column[rows])) for rows in iter_batch_slices(column)]
        )

    return unpack_rows(
        pack_rows(docs, compute_counts("text").alias("counts")).select(
            ROW_COLUMN, "counts.*"
        ),
        *COUNT_COLUMNS,
    )


def build_signal_sketches(doc_stats: DataFrame) -> DataFrame:
    """Build a quantile sketch of each signal per language and source, over all documents."""
    ratios = doc_stats.select(
        *GROUP_COLUMNS, *(_signal_ratio(name).alias(name) for name in SIGNALS)
    )
    values = ratios.unpivot(GROUP_COLUMNS, list(SIGNALS), "signal", "value")
    return quantiles.build_sketches(values, col("value"), [*GROUP_COLUMNS, "signal"])


def compute_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_group_size: int = 100
) -> DataFrame:
    """Compute each signal's ``limits`` per language and source.

    Limits lie ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than
    ``min_group_size`` values falls back to its language's merged sketch, or to the corpus sketch if
    that is also too small. ``sketches`` may be the union of several batches.
    """
    sketches = pin(sketches)
    group_quartiles = sketches.select(*GROUP_COLUMNS, "signal").distinct()
    levels = {
        "group": [*GROUP_COLUMNS, "signal"],
        "language": ["lang", "signal"],
        "corpus": ["signal"],
    }
    for level, keys in levels.items():
        estimates = quantiles.estimate_quantiles(
            quantiles.merge(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        estimates = (
            estimates
            if level == "corpus"
            else estimates.filter(col("count") >= min_group_size)
        )
        quartiles = estimates.select(*keys, struct("q1", "q3").alias(level))
        group_quartiles = join_null_safe(group_quartiles, quartiles, keys, "left")

    q1, q3 = (coalesce(*levels)[name] for name in ("q1", "q3"))

    def build_limits(name: str, signal: QualitySignal) -> Column:
        margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
        low = q1 - margin if signal.can_be_too_low else lit(0.0)
        bounds = struct(low.alias("low"), (q3 + margin).alias("high"))
        return F.max(when(col("signal") == name, bounds)).alias(name)

    limits = struct(*(build_limits(name, signal) for name, signal in SIGNALS.items()))
    return group_quartiles.groupBy(*GROUP_COLUMNS).agg(limits.alias("limits"))


def flag_quality(
    doc_stats: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (the names of out-of-range signals) and ``kept``.

    ``doc_stats`` comes from ``with_counts`` and ``thresholds`` from ``compute_thresholds``; by
    default, thresholds are fitted on the input. A document fails the base rules if it has fewer
    than ``MIN_WORDS`` words, as null and empty texts do, or if more than ``MAX_REPEAT_PERCENT``
    percent of its words are in repeated n-grams.

    A null language or source forms its own group. Limits are inclusive, and a group without limits
    has no outliers. Duplicate rows each count and get the same flags. Ids are ignored, and empty
    input returns no rows.
    """
    if thresholds is None:
        doc_stats = pin(doc_stats)
        thresholds = pin(compute_thresholds(build_signal_sketches(doc_stats)))

    def label_outlier(name: str) -> Column:
        bounds = col("limits")[name]
        return when(~_signal_ratio(name).between(bounds["low"], bounds["high"]), name)

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    outliers = array_compact(array(*map(label_outlier, SIGNALS)))
    passed = ~base_failed & (size(outliers) == 0)
    flags = {"base_failed": base_failed, "outliers": outliers, "kept": passed}
    joined = join_null_safe(
        pack_rows(doc_stats, *GROUP_COLUMNS, *COUNT_COLUMNS),
        thresholds,
        GROUP_COLUMNS,
        "left",
    )
    return unpack_rows(joined.withColumns(flags), *flags)


def filter_by_quality(docs: DataFrame) -> DataFrame:
    """Return the documents that pass ``flag_quality``, with only their original columns."""
    rows = pack_rows(docs, *GROUP_COLUMNS, "text").withColumnRenamed(
        ROW_COLUMN, "document"
    )
    return (
        flag_quality(with_counts(rows).drop("text")).filter("kept").select("document.*")
    )


def _signal_ratio(name: str) -> Column:
    return try_divide(SIGNALS[name].count, SIGNALS[name].per)


def _counts(texts: Texts) -> pa.Array:
    words = Words(texts)
    lines_per_text = [
        [line for line in text.tobytes().split(b"\n") if line.strip()] for text in texts
    ]
    columns = [
        np.diff(words.bounds),
        *texts.count_bytes(list(_BYTE_CLASSES.values())),
        [len(lines) for lines in lines_per_text],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        segment_sums(
            (words.hashes == np.roll(words.hashes, -1))
            & valid_window_starts(words.bounds, 2),
            words.bounds,
        ),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in columns], COUNT_COLUMNS
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(valid_window_starts(words.bounds, REPEAT_WINDOW))
    text_salts = offsets_to_segment_ids(words.bounds).view(np.uint64) * GOLDEN_RATIO_64
    hashes = (window_hashes(words.hashes, REPEAT_WINDOW) + text_salts)[starts]
    sorted_hashes = np.sort(hashes)
    starts = starts[
        lookup_indices(
            hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        >= 0
    ]
    return segment_sums(
        spans_to_mask(len(words), starts, starts + REPEAT_WINDOW), words.bounds
    )
