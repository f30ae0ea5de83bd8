"""Pigeonhole signatures: any two similar shingle sets are guaranteed to share at least one.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Sets in a size band hash their shingles into the same segments. Each segment is probed
with an *effort* of 0, 1 or 2: 1 finds sets with an identical segment, and 2 also finds those whose
segment has one extra or missing shingle. A set that is not found differs in at least as many
shingles as the total effort, so the total need only exceed the maximum symmetric difference that
the threshold allows.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from blockwatt.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    hash_to_bucket,
    segment_sums,
)
from blockwatt.llm.text import Texts, Words, between, valid_window_starts, window_hashes

# Each shared shingle, up to the limit below, scales the odds of a chance match by this factor.
_MAX_MATCH_PROBABILITY = 1 / 16
_MIN_SELECTIVE_SHINGLES = 4


class ShingleSets:
    """The distinct shingles of each text as sorted hashes: set ``i`` starts at ``bounds[i]``."""

    def __init__(self, texts: Texts, shingle_words: int):
        lowercased = texts.data | between(texts.data, b"AZ").view(np.uint8) * np.uint8(
            0x20
        )
        words = Words(Texts(lowercased, texts.bounds))
        counts = np.diff(words.bounds)
        padding = np.where(counts > 0, np.maximum(shingle_words - counts, 0), 0)
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
        hashes = window_hashes(padded, shingle_words)[
            valid_window_starts(lengths_to_offsets(counts + padding), shingle_words)
        ]
        offsets = lengths_to_offsets(
            np.maximum(counts + padding - shingle_words + 1, 0)
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        self.hashes = hashes[is_first[:-1]]
        self.sizes = segment_sums(is_first[:-1], offsets)
        self.bounds = lengths_to_offsets(self.sizes)


class JaccardThreshold:
    """A Jaccard threshold as the exact fraction ``part / whole``, with its derived size bounds."""

    def __init__(self, threshold: float):
        if not 0.01 <= threshold <= 1:
            raise ValueError("the threshold must lie between 0.01 and 1")
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        # Maximum set size per band. Matching sets fall in the same band or in adjacent bands.
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                max(
                    upper_bounds[-1] * self.whole // self.part,
                    upper_bounds[-1] * 3 // 2,
                )
                + 1
            )
        self.band_tops = np.array(upper_bounds)

    def links(self, overlap: int, size: int, other_size: int) -> bool:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return overlap * self.whole >= (size + other_size - overlap) * self.part

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a match for each set."""
        return -(-sizes * self.part // self.whole)

    def largest_partner(self, sizes: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match for each set, given its maximum possible overlap."""
        return max_overlap * (self.whole + self.part) // self.part - sizes

    def greatest_difference(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum symmetric difference between matching sets of the given sizes."""
        return (
            (sizes + other_sizes) * (self.whole - self.part) // (self.whole + self.part)
        )


class Segments:
    """Sets hash-partitioned into segments, with each segment's signature in ``whole``.

    A pair is compared in the size band of its smaller set. Each set therefore has a *layout* (a
    partitioning) for its own band, and a second one for the band below if it can match a set there.
    """

    def __init__(self, sets: ShingleSets, similarity: JaccardThreshold):
        upper_bounds = similarity.band_tops
        max_band = np.searchsorted(upper_bounds, sets.sizes)
        min_band = np.searchsorted(
            upper_bounds, similarity.smallest_partner(sets.sizes)
        )
        layout_counts = np.where(sets.sizes > 0, max_band - min_band + 1, 0)
        band = concat_ranges(min_band, layout_counts)
        self.similarity = similarity
        self.set_of_layout = offsets_to_segment_ids(lengths_to_offsets(layout_counts))
        self._sizes = sets.sizes[self.set_of_layout]
        self._tops = upper_bounds[band]

        # Create 50% more segments than required so that frequent ones can be skipped.
        max_match_sizes = similarity.largest_partner(self._tops, self._tops)
        segment_counts = (
            similarity.greatest_difference(self._tops, max_match_sizes) * 3 // 2 + 2
        )
        self.bounds = lengths_to_offsets(segment_counts)
        self.layout_of_segment = offsets_to_segment_ids(self.bounds)
        self._shingles = sets.hashes[
            concat_ranges(sets.bounds[self.set_of_layout], self._sizes)
        ]
        self.segment_of_shingle = np.repeat(
            self.bounds[:-1], self._sizes
        ) + hash_to_bucket(self._shingles, np.repeat(segment_counts, self._sizes))
        self._sums = mix64(
            concat_ranges((band + 1) << 40, segment_counts).view(np.uint64)
        )
        np.add.at(self._sums, self.segment_of_shingle, self._shingles)
        self.whole = mix64(self._sums)

    def one_deleted(self) -> np.ndarray:
        """Return, for each shingle of each layout, its segment's signature without that shingle."""
        return mix64(self._sums[self.segment_of_shingle] - self._shingles)

    def effort_needed(self, max_match_sizes: np.ndarray) -> np.ndarray:
        """Return the total effort each layout requires, given each set's maximum match size."""
        other_sizes = max_match_sizes[self.set_of_layout]
        other_sizes = np.where(
            self._sizes > self._tops, np.minimum(other_sizes, self._tops), other_sizes
        )
        return self.similarity.greatest_difference(self._sizes, other_sizes) + 1

    def allocate(
        self,
        required_effort: np.ndarray,
        n_equal: np.ndarray,
        n_supersets: np.ndarray,
        n_subsets: np.ndarray,
    ) -> np.ndarray:
        """Allocate effort to segments greedily, selecting the lowest-cost units first.

        A unit's cost is the length of the posting lists it reads: the sets whose segment is equal,
        has one extra shingle (``n_supersets``) or lacks one (``n_subsets``). Lists are discounted
        by the number of shared shingles, because sets that share more are likely to be true matches
        that any allocation would find, rather than false positives.
        """
        segment_sizes = np.bincount(self.segment_of_shingle, minlength=len(n_equal))
        base_costs = np.column_stack(
            [n_equal, n_equal + n_supersets + n_subsets / _MAX_MATCH_PROBABILITY]
        )
        costs = (
            base_costs
            * _MAX_MATCH_PROBABILITY
            ** np.minimum(segment_sizes, _MIN_SELECTIVE_SHINGLES)[:, None]
        ).ravel()
        cost_order = np.lexsort((costs, np.repeat(self.layout_of_segment, 2)))
        selected_units = cost_order[
            concat_ranges(2 * self.bounds[:-1], required_effort)
        ]
        return np.bincount(selected_units // 2, minlength=len(n_equal))
