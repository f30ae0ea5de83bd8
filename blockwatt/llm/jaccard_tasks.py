"""Executor-side tasks of the similarity join: prefiltering, signature selection and verification."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import attrgetter, or_

import numpy as np
import pyarrow as pa
import xxhash

from blockwatt.llm.arrays import lengths_to_offsets, mix64, segment_sums
from blockwatt.llm.bundles import Bundle, RepeatedKeyCounts
from blockwatt.llm.pigeonhole import Segments, ShingleSets, JaccardThreshold

TILE_COLUMNS = ("pivot", "left", "right")
SCREENED_SCHEMA = "doc_id long, n_shingles long, digest binary, text binary"
SIGNATURES_SCHEMA = (
    "doc_id long, size long, largest_partner long, typicality long, "
    "entries array<long>, probes array<long>, text binary"
)
LINKS_SCHEMA = "doc_id long, other long"
PAIRS_SCHEMA = f"{LINKS_SCHEMA}, similarity double"


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Self-join of ``shingle_words``-word shingle sets at the Jaccard threshold ``similarity``."""

    shingle_words: int
    similarity: JaccardThreshold

    def whole_signatures(self, bundle: Bundle, _: None) -> list[np.ndarray]:
        """Return the whole-segment signatures whose frequencies ``screen`` needs."""
        return [self._cut(bundle)[1].whole]

    def all_signatures(self, bundle: Bundle, _: None) -> list[np.ndarray]:
        """Return the keys to count for ``sign``: segments and shingles, then one-deletion variants."""
        sets, segments = self._cut(bundle)
        return [np.concatenate([segments.whole, sets.hashes]), segments.one_deleted()]

    def screen(self, num_buckets: int, bundle: Bundle, messages: pa.Table) -> pa.Table:
        """Return each document's set size, plus its set digest and text if it may have a match."""
        sets, segments = self._cut(bundle)
        is_unique = (
            RepeatedKeyCounts(messages, num_buckets).counts(segments.whole)[0] == 0
        )
        required_effort = segments.effort_needed(
            self.similarity.largest_partner(sets.sizes, sets.sizes)
        )
        is_candidate = np.zeros(len(sets.sizes), bool)
        is_candidate[
            segments.set_of_layout[
                segment_sums(is_unique, segments.bounds) < required_effort
            ]
        ] = True
        is_candidate &= bundle.ids.is_valid().to_numpy(zero_copy_only=False)
        digests = [
            xxhash.xxh3_128_digest(sets.hashes[start:end]) if selected else None
            for selected, (start, end) in zip(is_candidate, pairwise(sets.bounds))
        ]
        texts = bundle.texts.to_arrow().take(
            pa.array(np.arange(len(is_candidate)), mask=~is_candidate)
        )
        columns = [bundle.ids, sets.sizes, pa.array(digests, pa.binary()), texts]
        return pa.table(columns, ["doc_id", "n_shingles", "digest", "text"])

    def sign(self, num_buckets: int, bundle: Bundle, messages: pa.Table) -> pa.Table:
        """Select each set's index signatures (``entries``) and lookup signatures (``probes``)."""
        sets, segments = self._cut(bundle)
        key_counts = RepeatedKeyCounts(messages, num_buckets, kinds=2)
        doc_freqs = key_counts.counts(sets.hashes)[0]
        max_match_sizes = self.similarity.largest_partner(
            sets.sizes, segment_sums(doc_freqs > 1, sets.bounds)
        )
        can_match = max_match_sizes >= self.similarity.smallest_partner(sets.sizes)

        segment_keys = segments.whole
        deletion_keys = segments.one_deleted()
        segment_ids = segments.segment_of_shingle
        segment_freqs, n_supersets = key_counts.counts(segment_keys)
        n_equal = np.maximum(segment_freqs - 1, 0)
        n_subsets = key_counts.counts(deletion_keys)[0]
        posting_lengths = (
            n_equal,
            n_supersets,
            np.bincount(segment_ids, n_subsets, len(segment_keys)),
        )
        set_ids = segments.set_of_layout[segments.layout_of_segment]
        effort = (
            segments.allocate(segments.effort_needed(max_match_sizes), *posting_lengths)
            * can_match[set_ids]
        )

        # Index one-deletion variants by bitwise complement to separate them from whole segments.
        # Skip signatures that cannot match any other set.
        entries = [
            (set_ids, segment_keys, n_equal + n_supersets > 0),
            (set_ids[segment_ids], ~deletion_keys, n_subsets > 0),
        ]
        probes = [
            (set_ids, segment_keys, (effort > 0) & (n_equal > 0)),
            (set_ids, ~segment_keys, (effort == 2) & (n_supersets > 0)),
            (
                set_ids[segment_ids],
                deletion_keys,
                (effort[segment_ids] == 2) & (n_subsets > 0),
            ),
        ]
        scaled_mean_freq = (
            64 * segment_sums(doc_freqs, sets.bounds) // np.maximum(sets.sizes, 1)
        )
        tie_break = (mix64(bundle.ranks.view(np.uint64)) >> 24).view(np.int64)
        return pa.table(
            {
                "doc_id": bundle.ids,
                "size": sets.sizes,
                "largest_partner": max_match_sizes,
                "typicality": scaled_mean_freq << 40 | tie_break,
                "entries": _build_key_lists(entries, len(sets.sizes)),
                "probes": _build_key_lists(probes, len(sets.sizes)),
                "text": bundle.texts.to_arrow(),
            }
        )

    def spanning_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spanning forest edges that merge matching components within each tile."""
        for tile in self._tiles(batches):
            if edges := tile.spanning_links():
                yield pa.record_batch(
                    [*map(pa.array, zip(*edges))], ["doc_id", "other"]
                )

    def all_links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every matching pair between the two chunks of each tile, with its similarity."""
        names = ["doc_id", "other", "similarity"]
        for tile in self._tiles(batches):
            if pairs := list(tile.all_links()):
                yield pa.record_batch([*map(pa.array, zip(*pairs))], names)

    def _cut(self, bundle: Bundle) -> tuple[ShingleSets, Segments]:
        sets = ShingleSets(bundle.texts, self.shingle_words)
        return sets, Segments(sets, self.similarity)

    def _tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator["_Tile"]:
        rows = (
            row
            for batch in batches
            for row in batch.to_pandas().itertuples(index=False)
        )
        return (
            _Tile(self, list(tile_rows))
            for _, tile_rows in groupby(rows, attrgetter(*TILE_COLUMNS))
        )


class _Tile:
    """A block of signature rows, verified against their actual words. Sets are stored as bitmasks."""

    def __init__(self, join: SetSimilarityJoin, rows: list[tuple]):
        self._join, self._rows = join, rows
        self._numbers, self._masks = {}, {}

    def spanning_links(self) -> list[tuple[int, int]]:
        components = [row.component_id for row in self._rows]
        component_masks = defaultdict(int)
        for idx, component in enumerate(components):
            component_masks[component] |= 1 << idx
        for idx, candidates in self._candidates():
            while candidates := candidates & ~component_masks[components[idx]]:
                other_idx = candidates.bit_length() - 1
                candidates ^= 1 << other_idx
                if self._similarity_if_linked(idx, other_idx):
                    target, source = sorted((components[idx], components[other_idx]))
                    component_masks[target] |= component_masks.pop(source)
                    components = [
                        target if component == source else component
                        for component in components
                    ]
        relabels = {
            (row.component_id, component)
            for row, component in zip(self._rows, components)
        }
        return [(old, new) for old, new in relabels if old != new]

    def all_links(self) -> Iterator[tuple[int, int, float]]:
        for idx, candidates in self._candidates():
            row = self._rows[idx]
            for other_idx, other_row in enumerate(self._rows[:idx]):
                should_verify = (
                    candidates >> other_idx & 1
                    and row.own + other_row.own == row.left + row.right
                )
                if should_verify and (
                    similarity := self._similarity_if_linked(idx, other_idx)
                ):
                    yield *sorted(
                        (row.doc_id, other_row.doc_id), reverse=True
                    ), similarity

    def _candidates(self) -> Iterator[tuple[int, int]]:
        """Yield each row index with a bitmask of earlier rows indexed under any of its probes."""
        probe_keys = {key for row in self._rows for key in row.probes.tolist()}
        inverted_index = defaultdict(int)
        for idx, row in enumerate(self._rows):
            yield idx, reduce(
                or_, (inverted_index.get(key, 0) for key in row.probes.tolist())
            )
            for key in probe_keys.intersection(row.entries.tolist()):
                inverted_index[key] |= 1 << idx

    def _similarity_if_linked(self, idx: int, other_idx: int) -> float | None:
        row = self._rows[idx]
        other_row = self._rows[other_idx]
        if row.size > other_row.largest_partner or other_row.size > row.largest_partner:
            return None
        overlap = (self._shingles(idx) & self._shingles(other_idx)).bit_count()
        if not self._join.similarity.links(overlap, row.size, other_row.size):
            return None
        return overlap / (row.size + other_row.size - overlap)

    def _shingles(self, idx: int) -> int:
        if idx not in self._masks:
            words = self._rows[idx].text.lower().split()
            vocabulary = self._numbers
            shingles = zip(
                *(
                    words[offset:]
                    for offset in range(min(self._join.shingle_words, len(words)))
                )
            )
            shingle_ids = [
                vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingles
            ]
            is_member = np.zeros(len(vocabulary), bool)
            is_member[shingle_ids] = True
            self._masks[idx] = int.from_bytes(
                np.packbits(is_member, bitorder="little"), "little"
            )
        return self._masks[idx]


def _build_key_lists(
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rows: int
) -> pa.Array:
    """Build one key list per row from ``(row indices, keys, selection mask)`` triples."""
    row_indices = np.concatenate([indices[mask] for indices, _, mask in parts])
    keys = np.concatenate([values[mask] for _, values, mask in parts]).view(np.int64)
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, keys[np.argsort(row_indices, kind="stable")]
    )
