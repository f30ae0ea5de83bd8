"""Deduplicate byte strings across documents using a distributed merge sort of suffixes.

1. Each bundle finds its anchored suffixes. A corpus-wide count of their leading bytes filters out
   those that cannot share a window with any other.
2. It sorts the rest, partitions the run at sampled splitters and shuffles the front-coded segments.
3. Each partition of the global order merges its segments with a loser tree. This produces a suffix
   array with longest common prefix (LCP) lengths, which identifies the duplicate windows.
4. The matches are sent back to the bundles, which remove the duplicate spans from their texts.

Partition size does not grow with the corpus. Each run is deduplicated before the shuffle. The
windows of a hot anchor are sorted individually, which spreads them across partitions. A run is
split into at most ``fan_out`` segments; more partitions than that require additional merge passes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blockwatt.llm.arrays import (
    lengths_to_offsets,
    spans_to_mask,
    group_reduce,
    concat_ranges,
    run_offsets,
    hash_to_bucket,
    mask_to_spans,
)
from blockwatt.llm.bundles import (
    BUNDLE_BYTES,
    MAX_COUNT,
    Bundle,
    Corpus,
    RepeatedKeyCounts,
    unpack_field,
    pack_messages,
)
from blockwatt.llm.frames import RollingCheckpoint
from blockwatt.llm.suffix_anchors import Anchors, AnchoredWindows
from blockwatt.llm.suffix_runs import as_byte_strings, front_code, merge
from blockwatt.llm.text import SPANS_TYPE, Texts, build_span_column

# Each row holds either a sorted run for a partition or matches for a bundle. A match covers
# ``count`` windows starting from byte ``first``. They are duplicates if ``like`` is the sentinel;
# otherwise they inherit the duplicate status of the windows starting from byte ``like``.
_MESSAGE_SCHEMA = "is_run boolean, address long, content binary"
_MATCH_DTYPE = np.dtype([("first", "i4"), ("count", "u2"), ("like", "i4")])
_REPEAT_SENTINEL = -1
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary"
)

_MAX_RANGES = 1024
_SAMPLES_PER_RANGE = 64
_RUN_SUFFIXES = 1 << 18


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    bundle_bytes: int = BUNDLE_BYTES,
    fan_out: int = 256,
    crowd: int = 1 << 14,
) -> DataFrame:
    """Remove every ``min_length``-byte string that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as UTF-8 byte offsets, and the remaining bytes as ``kept_bytes``. That column is
    binary because a span boundary may split a character. Strings are matched byte for byte against
    the original input and never cross documents. ``bundle_bytes``, ``fan_out`` and ``crowd`` (the
    count at which an anchor is treated as a hot key) affect only performance.

    Null text is treated as empty, and long text is processed in full. Duplicates within one
    document, or between rows with the same id, are not removed. Null ids sort last. Other columns
    are ignored, and empty input returns no rows.
    """
    if fan_out < 2 or not 2 <= crowd <= MAX_COUNT:
        raise ValueError(f"fan_out must be at least 2, and crowd from 2 to {MAX_COUNT}")
    windows = AnchoredWindows(min_length)
    corpus = Corpus.pack(docs, bundle_bytes)
    sorter = _SuffixMergeSort(
        windows, _sample_splitters(corpus, windows), corpus.buckets, crowd
    )
    strides = [1]
    while strides[0] * fan_out < sorter.parts:
        strides.insert(0, strides[0] * fan_out)

    checkpoint = RollingCheckpoint()
    repeated_keys_df = checkpoint.pin(corpus.repeats(sorter.anchor_keys))
    messages_df = corpus.each_bundle(
        lambda bundle, key_counts: sorter.first_runs(bundle, key_counts, strides[0]),
        _MESSAGE_SCHEMA,
        repeated_keys_df,
    )
    for stride in [*strides[1:], None]:
        messages_df = _merge_pass(messages_df, sorter, stride)
    matches_df = checkpoint.pin(messages_df)
    return corpus.each_bundle(
        lambda bundle, messages: _cut(bundle, messages, min_length),
        _RESULT_SCHEMA,
        matches_df,
    )


class _SuffixMergeSort:
    """Executor-side steps of the sort. Each splitter range is hashed into ``lots`` partitions."""

    def __init__(
        self,
        windows: AnchoredWindows,
        splitters: np.ndarray,
        num_buckets: int,
        crowd: int,
    ):
        self.windows = windows
        self.splitters = splitters
        self.buckets = num_buckets
        self.crowd = crowd
        self.lots = -(-num_buckets // _MAX_RANGES)
        self.parts = (len(splitters) + 1) * self.lots

    def anchor_keys(self, bundle: Bundle, _: None) -> list[np.ndarray]:
        anchor_offsets = self.windows.anchors(bundle.texts).at
        return [bundle.texts.hash_spans(anchor_offsets, self.windows.key)]

    def first_runs(self, bundle: Bundle, key_counts: pa.Table, stride: int) -> pa.Table:
        runs = (
            self._sorted_run(bundle, *batch)
            for batch in self._shared_anchors(bundle, key_counts)
        )
        return pa.concat_tables(
            [
                _build_messages(True, [], []),
                *(_partition_run(run, stride) for run in runs),
            ]
        )

    def merged(self, messages: pa.Table, stride: int | None) -> pa.Table:
        """Merge a partition's runs, then repartition them or, in the final pass, emit matches."""
        # Runs arrive in arbitrary order. Sort them so that a retried task breaks ties the same way.
        run, lcps = merge(sorted(messages["content"].to_pylist()), self.windows.dtype)
        if stride:
            return _partition_run(run, stride)
        is_duplicate = self.windows.seen_earlier(run, lcps)
        starts, ends = mask_to_spans(
            is_duplicate.ravel(), np.arange(len(run) + 1) * is_duplicate.shape[1]
        )
        rows, columns = np.divmod(starts, is_duplicate.shape[1])
        window_starts = run["at"][rows] - self.windows.context + columns
        return _build_match_messages(
            run["bundle"][rows], window_starts, ends - starts, _REPEAT_SENTINEL
        )

    def _shared_anchors(
        self, bundle: Bundle, key_counts: pa.Table
    ) -> Iterator[tuple[Anchors, int]]:
        """Yield bounded batches of anchors whose keys repeat, with the partition key's byte length."""
        windows = self.windows
        anchors = windows.anchors(bundle.texts)
        keys = bundle.texts.hash_spans(anchors.at, windows.key)
        (frequencies,) = RepeatedKeyCounts(key_counts, self.buckets).counts(keys)
        regular_anchors = anchors.select((frequencies > 0) & (frequencies < self.crowd))
        for start in range(0, len(regular_anchors.at), _RUN_SUFFIXES):
            yield regular_anchors.select(
                slice(start, start + _RUN_SUFFIXES)
            ), windows.key
        hot_anchors = anchors.select(frequencies >= self.crowd)
        batch_bounds = run_offsets(
            lengths_to_offsets(hot_anchors.count)[:-1] // _RUN_SUFFIXES
        )
        for start, end in pairwise(batch_bounds):
            yield hot_anchors.select(slice(start, end)).one_per_window(), windows.width

    def _sorted_run(
        self, bundle: Bundle, anchors: Anchors, key_length: int
    ) -> np.ndarray:
        run = self.windows.suffixes(bundle.texts, anchors)
        run["bundle"] = bundle.number
        run["rank"] = bundle.ranks[
            np.searchsorted(bundle.texts.bounds, anchors.at, "right") - 1
        ]
        key_range = np.searchsorted(
            self.splitters, as_byte_strings(run["text"][:, :key_length])
        )
        subpartition = hash_to_bucket(
            bundle.texts.hash_spans(anchors.at, key_length), self.lots
        )
        run["group"] = key_range * self.lots + subpartition
        return run.take(np.argsort(run.view(f"S{run.itemsize}")))


def _sample_splitters(corpus: Corpus, windows: AnchoredWindows) -> np.ndarray:
    """Estimate boundaries that split the suffixes into even ranges, using a bounded-size sample."""
    num_ranges = min(corpus.buckets, _MAX_RANGES)
    sample_rate = num_ranges * _SAMPLES_PER_RANGE / max(corpus.text_bytes, 1)

    def sample_keys(bundle: Bundle, _: None) -> pa.Table:
        rng = np.random.default_rng(bundle.number)
        num_windows = max(len(bundle.texts.data) - windows.width + 1, 0)
        starts = (
            rng.random(int(sample_rate * num_windows + rng.random())) * num_windows
        ).astype(np.int64)
        widths = np.full(len(starts), windows.width)
        samples = Texts(
            bundle.texts.data[concat_ranges(starts, widths)], lengths_to_offsets(widths)
        )
        keys = [
            bytes(samples.data[offset : offset + windows.key])
            for offset in windows.anchors(samples).at
        ]
        return pa.table({"key": pa.array(keys, pa.binary())})

    keys = sorted(
        bytes(row.key)
        for row in corpus.each_bundle(sample_keys, "key binary").collect()
    )
    return np.unique(
        np.array(keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE], f"S{windows.key}")
    )


def _merge_pass(
    messages_df: DataFrame, sorter: _SuffixMergeSort, stride: int | None
) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        return sorter.merged(group, stride) if group["is_run"][0].as_py() else group

    return messages_df.groupBy("is_run", "address").applyInArrow(
        merge_group, _MESSAGE_SCHEMA
    )


def _partition_run(run: np.ndarray, stride: int) -> pa.Table:
    """Split a sorted run into one front-coded segment per ``stride`` partitions.

    A segment that will be merged again can go to any of those partitions, so senders salt the
    address to spread the load.
    """
    run, match_messages = _deduplicate_suffixes(run)
    run = run.take(np.argsort(run["group"] // stride, kind="stable"))
    segments = np.split(run, run_offsets(run["group"] // stride)[1:-1])
    salt = np.random.default_rng([run["bundle"][0], run["at"][0]]).integers(stride)
    addresses = [segment["group"][0] // stride * stride + salt for segment in segments]
    return pa.concat_tables(
        [
            match_messages,
            _build_messages(True, addresses, list(map(front_code, segments))),
        ]
    )


def _deduplicate_suffixes(run: np.ndarray) -> tuple[np.ndarray, pa.Table]:
    """Deduplicate adjacent suffixes covering identical bytes, keeping a minimum-rank canonical one."""
    content = run.view(np.uint8).reshape(len(run), -1)[:, : run.dtype.fields["rank"][1]]
    bounds = run_offsets(as_byte_strings(content))
    group_ids = np.repeat(bounds[:-1], np.diff(bounds))
    is_duplicate = run["rank"] > group_reduce(np.minimum, group_ids, run["rank"])
    indices = np.arange(len(run))
    canonical_indices = group_reduce(
        np.minimum, group_ids, np.where(is_duplicate, len(run), indices)
    )
    remove_mask = is_duplicate | (canonical_indices != indices) & (
        run["bundle"] == run["bundle"][canonical_indices]
    )
    starts = run["at"] - run["reach"]
    counts = run["reach"] + run["length"] + 1 - run["text"].shape[1]
    canonical_starts = np.where(
        is_duplicate, _REPEAT_SENTINEL, starts[canonical_indices]
    )
    match_messages = _build_match_messages(
        run["bundle"][remove_mask],
        starts[remove_mask],
        counts[remove_mask],
        canonical_starts[remove_mask],
    )
    return run.take(np.flatnonzero(~remove_mask)), match_messages


def _build_match_messages(
    bundle_ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    canonical_starts: np.ndarray | int,
) -> pa.Table:
    matches = np.empty(len(bundle_ids), _MATCH_DTYPE)
    matches["first"], matches["count"], matches["like"] = (
        starts,
        counts,
        canonical_starts,
    )
    packed = pack_messages(bundle_ids, 0, content=matches)
    return _build_messages(
        False, packed["address"].to_numpy(), packed["content"].to_pylist()
    )


def _build_messages(
    is_run: bool, addresses: list[int] | np.ndarray, payloads: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "is_run": np.full(len(addresses), is_run),
            "address": pa.array(addresses, pa.int64()),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _cut(bundle: Bundle, messages: pa.Table, width: int) -> pa.Table:
    data = bundle.texts.data
    bounds = bundle.texts.bounds
    is_duplicate = _resolve_repeated_starts(
        unpack_field(messages, "content", _MATCH_DTYPE), len(data)
    )
    match_starts, match_ends = mask_to_spans(is_duplicate, bounds)
    remove_mask = spans_to_mask(len(data), match_starts, match_ends + width - 1)
    starts, ends = mask_to_spans(remove_mask, bounds)
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, bounds)
    ]
    return pa.table(
        {
            "doc_id": bundle.ids,
            "n_bytes": np.diff(bounds),
            "n_removed": np.diff(cumulative_removed),
            "spans": build_span_column(starts, ends, bounds),
            "kept_bytes": Texts(
                data[~remove_mask], bounds - cumulative_removed
            ).to_arrow(),
        }
    )


def _resolve_repeated_starts(matches: np.ndarray, num_bytes: int) -> np.ndarray:
    direct = matches[matches["like"] == _REPEAT_SENTINEL]
    indirect = matches[matches["like"] != _REPEAT_SENTINEL]
    is_duplicate = np.zeros(num_bytes, bool)
    is_duplicate[concat_ranges(direct["first"], direct["count"])] = True
    copy_starts, canonical_starts = (
        concat_ranges(indirect[name], indirect["count"]) for name in ("first", "like")
    )
    # A later merge pass can deduplicate a canonical suffix too, so propagate until convergence.
    while (
        needs_update := is_duplicate[canonical_starts] > is_duplicate[copy_starts]
    ).any():
        is_duplicate[copy_starts[needs_update]] = True
    return is_duplicate
