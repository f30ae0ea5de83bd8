"""Deduplicate word sequences across documents using level-wise window doubling.

A window can only repeat if both its halves do. The first level counts all short windows. Each
later level doubles the length and counts only windows whose halves repeated at the previous level.
In typical text the first level prunes most candidates, so most long windows are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blockwatt.llm.arrays import (
    spans_to_mask,
    lookup_indices,
    group_reduce,
    mix64,
    offsets_to_segment_ids,
    hash_to_bucket,
    segment_sums,
    mask_to_spans,
)
from blockwatt.llm.bundles import (
    BUNDLE_BYTES,
    NULL_ID_RANK,
    Bundle,
    Corpus,
    RepeatedKeyCounts,
    unpack_field,
    unpack_field_with_senders,
    pack_messages,
)
from blockwatt.llm.frames import RollingCheckpoint
from blockwatt.llm.text import (
    SPANS_TYPE,
    Texts,
    Words,
    valid_window_starts,
    build_span_column,
    window_hashes,
)

_CLAIMS_SCHEMA = "address long, sender long, keys binary, firsts binary"
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    zero-based word offsets, and ``kept_text``, the remaining words joined by single spaces. Windows
    are matched against the original input and never cross documents. They are identified by a
    64-bit fingerprint within a bounded-size bucket, so the collision probability per window stays
    near 1e-13 at any scale. ``first_length`` and ``bundle_bytes`` affect only performance.

    Null or empty text has no words, and long text is processed in full. Duplicates within one
    document, or between rows with the same id, are not removed. Null ids sort last. Other columns
    are ignored, and empty input returns no rows.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.pack(docs, bundle_bytes)
    checkpoint = RollingCheckpoint()
    for length, repeats_df in iter_doubling_levels(
        corpus, min(first_length, window), checkpoint
    ):
        if 2 * length >= window:
            break
    min_ids_df = checkpoint.pin(_find_min_doc_ids(corpus, repeats_df, length, window))
    return corpus.each_bundle(
        lambda bundle, messages: _cut(bundle, messages, window),
        _RESULT_SCHEMA,
        min_ids_df,
    )


def iter_doubling_levels(
    corpus: Corpus, length: int, checkpoint: RollingCheckpoint
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its repeated windows, doubling the length until none repeat."""
    repeats_df = None
    while repeats_df is None or not repeats_df.isEmpty():
        repeats_df = checkpoint.pin(_find_repeated_windows(corpus, repeats_df, length))
        yield length, repeats_df
        length *= 2


def _find_repeated_windows(
    corpus: Corpus, repeated_halves_df: DataFrame | None, length: int
) -> DataFrame:
    num_buckets = corpus.buckets

    def hash_candidates(bundle: Bundle, messages: pa.Table | None) -> list[np.ndarray]:
        words = Words(bundle.texts)
        if messages is None:
            is_candidate = valid_window_starts(words.bounds, length)
        else:
            is_candidate = _extend_candidates(
                words, RepeatedKeyCounts(messages, num_buckets), length // 2, length
            )
        return [window_hashes(words.hashes, length)[is_candidate]]

    return corpus.repeats(hash_candidates, repeated_halves_df)


def _extend_candidates(
    words: Words, repeat_counts: RepeatedKeyCounts, sub_length: int, length: int
) -> np.ndarray:
    """Return a mask of window starts whose prefix and suffix of ``sub_length`` words both repeat."""
    is_repeated = repeat_counts.counts(window_hashes(words.hashes, sub_length))[0] > 0
    return (
        is_repeated
        & np.roll(is_repeated, sub_length - length)
        & valid_window_starts(words.bounds, length)
    )


def _find_min_doc_ids(
    corpus: Corpus, repeats_df: DataFrame, sub_length: int, window: int
) -> DataFrame:
    """Run the final level: send each bundle the minimum document id for each candidate window."""
    num_buckets = corpus.buckets

    def emit_local_min_ids(bundle: Bundle, messages: pa.Table) -> pa.Table:
        words = Words(bundle.texts)
        starts = np.flatnonzero(
            _extend_candidates(
                words, RepeatedKeyCounts(messages, num_buckets), sub_length, window
            )
        )
        keys = window_hashes(words.hashes, window)[starts]
        min_ids = group_reduce(
            np.minimum, keys, bundle.ranks[offsets_to_segment_ids(words.bounds)[starts]]
        )
        distinct_mask = lookup_indices(keys, keys) == np.arange(len(keys))
        # Bucket by a second hash, so that adding buckets lengthens the effective fingerprint.
        bucket_hashes = window_hashes(mix64(~words.hashes), window)[
            starts[distinct_mask]
        ]
        return pack_messages(
            hash_to_bucket(bucket_hashes, num_buckets),
            bundle.number,
            keys=keys[distinct_mask],
            firsts=min_ids[distinct_mask],
        )

    def reduce_min_ids(messages: pa.Table) -> pa.Table:
        keys, senders = unpack_field_with_senders(messages, "keys", np.uint64)
        min_ids = group_reduce(
            np.minimum, keys, unpack_field(messages, "firsts", np.int64)
        )
        return pack_messages(
            senders, messages["address"][0].as_py(), keys=keys, firsts=min_ids
        )

    local_min_ids_df = corpus.each_bundle(
        emit_local_min_ids, _CLAIMS_SCHEMA, repeats_df
    )
    return local_min_ids_df.groupBy("address").applyInArrow(
        reduce_min_ids, _CLAIMS_SCHEMA
    )


def _cut(bundle: Bundle, messages: pa.Table, window: int) -> pa.Table:
    words = Words(bundle.texts)
    min_ids = np.append(unpack_field(messages, "firsts", np.int64), NULL_ID_RANK)
    window_min_ids = min_ids[
        lookup_indices(
            window_hashes(words.hashes, window),
            unpack_field(messages, "keys", np.uint64),
        )
    ]
    is_duplicate = window_min_ids < np.repeat(bundle.ranks, np.diff(words.bounds))
    starts = np.flatnonzero(is_duplicate & valid_window_starts(words.bounds, window))
    remove_mask = spans_to_mask(len(words), starts, starts + window)
    return pa.table(
        {
            "doc_id": bundle.ids,
            "n_words": np.diff(words.bounds),
            "n_removed": segment_sums(remove_mask, words.bounds),
            "spans": build_span_column(
                *mask_to_spans(remove_mask, words.bounds), words.bounds
            ),
            "kept_text": _join_kept_words(words, ~remove_mask),
        }
    )


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Join each text's retained words with single spaces."""
    byte_offsets = np.column_stack(
        [words.starts[keep_mask], (words.starts + words.lengths)[keep_mask]]
    ).ravel()
    words_and_gaps = Texts(
        words.texts.data, np.append(byte_offsets, len(words.texts.data))
    )
    values = words_and_gaps.to_arrow().take(np.arange(0, len(byte_offsets), 2))
    list_offsets = np.searchsorted(np.flatnonzero(keep_mask), words.bounds).astype(
        np.int32
    )
    return pc.binary_join(pa.ListArray.from_arrays(list_offsets, values), b" ").view(
        pa.string()
    )
