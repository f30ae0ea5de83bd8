"""Select a sparse set of suffixes that is sufficient to detect every repeated byte window.

Each window's *anchor* is its minimizer: the position in its first half where the following bytes
have the lowest hash. Equal windows select the same offset, and adjacent windows usually share an
anchor, so only about one suffix in ``window / 4`` has to be sorted. Two windows are equal if and
only if their anchors have the same offset, the same preceding bytes, and suffixes with a common
prefix that extends to the end of the window.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blockwatt.llm.arrays import (
    GOLDEN_RATIO_64,
    group_reduce,
    concat_ranges,
    run_offsets,
)
from blockwatt.llm.suffix_runs import (
    PAD_BYTE,
    as_byte_strings,
    prefix_mask,
    common_prefix_lengths,
    suffix_dtype,
)
from blockwatt.llm.text import Texts, valid_window_starts

_CHUNK_SIZE = 1 << 15
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


class Anchors(NamedTuple):
    """Anchor byte offsets (``at``), each shared by ``count`` windows starting from byte ``first``."""

    at: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Anchors":
        """Return the anchors selected by a mask, index array or slice."""
        return Anchors(*(column[indexer] for column in self))

    def one_per_window(self) -> "Anchors":
        """Expand to one anchor per window, positioned at the window's start."""
        starts = concat_ranges(self.first, self.count)
        return Anchors(starts, starts, np.ones_like(starts))


class AnchoredWindows:
    """Windows of ``width`` bytes, each containing the ``key`` bytes that start at its anchor."""

    def __init__(self, width: int):
        if not 2 <= width <= 1024:
            raise ValueError("a window must have 2 to 1024 bytes")
        self.width = width
        self.key = width // 2
        self.context = width - self.key
        self.dtype = suffix_dtype(width, self.context)

    def anchors(self, texts: Texts) -> Anchors:
        """Return the anchors of all windows that do not cross a text boundary."""
        is_valid_start = valid_window_starts(texts.bounds, self.width)
        num_windows = len(texts.data) - self.width + 1
        anchor_chunks = [np.zeros((3, 0), np.int32)]
        for start in range(0, num_windows, _CHUNK_SIZE):
            end = min(start + _CHUNK_SIZE, num_windows)
            scores = (
                texts.load(slice(start, end + self.context), self.key) * GOLDEN_RATIO_64
            )
            scores = scores & _HIGH_32_BITS_MASK | np.arange(
                start, end + self.context, dtype=np.uint64
            )
            anchor_offsets = _sliding_minimum(scores, self.context + 1).astype(np.int32)
            anchor_offsets[~is_valid_start[start:end]] = -1
            run_bounds = run_offsets(anchor_offsets)
            chunk = np.array(
                [
                    anchor_offsets[run_bounds[:-1]],
                    start + run_bounds[:-1],
                    np.diff(run_bounds),
                ],
                np.int32,
            )
            anchor_chunks.append(chunk[:, chunk[0] >= 0])
        return Anchors(*np.concatenate(anchor_chunks, axis=1))

    def suffixes(self, texts: Texts, anchors: Anchors) -> np.ndarray:
        """Build a suffix record for each anchor, holding only the bytes its windows cover."""
        run = np.zeros(len(anchors.at), self.dtype)
        run["at"] = anchors.at
        run["reach"] = anchors.at - anchors.first
        run["length"] = anchors.first + anchors.count - 1 + self.width - anchors.at
        start = anchors.first.min()
        end = anchors.at.max() + self.width
        padded = np.pad(texts.data[start:end], (self.context, self.width))
        surrounding_bytes = sliding_window_view(padded, self.context + self.width)[
            anchors.at - start
        ]
        text = surrounding_bytes[:, self.context :]
        left_context = surrounding_bytes[:, self.context - 1 :: -1]
        run["text"] = np.where(prefix_mask(run["length"], self.width), text, PAD_BYTE)
        run["before"] = np.where(
            prefix_mask(run["reach"], self.context), left_context, PAD_BYTE
        )
        return run

    def seen_earlier(self, run: np.ndarray, lcps: np.ndarray) -> np.ndarray:
        """Return a mask of the windows in a sorted run that also occur in a document of lower rank.

        The mask has one row per suffix. Column ``c`` is the window starting at ``at - context + c``.
        """
        length, context_length, rank = (
            run[name].copy() for name in ("length", "reach", "rank")
        )
        context_order = np.argsort(as_byte_strings(run["before"]))
        context_lcps = common_prefix_lengths(run["before"][context_order])
        inverse_context_order = np.argsort(context_order)
        is_duplicate = np.zeros((len(run), self.context + 1), bool)
        for offset in range(self.context + 1):
            rows = np.flatnonzero(
                (context_length >= offset) & (length >= self.width - offset)
            )
            suffix_group_ids = np.cumsum(lcps < self.width - offset)[rows]
            context_group_ids = np.cumsum(context_lcps < offset)[
                inverse_context_order[rows]
            ]
            min_rank = group_reduce(
                np.minimum, suffix_group_ids << 32 | context_group_ids, rank[rows]
            )
            is_duplicate[rows, self.context - offset] = min_rank < rank[rows]
        return is_duplicate


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = np.minimum(values[:-step], values[step:])
        current_length += step
    return values
