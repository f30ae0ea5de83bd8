"""Vectorized byte and word operations on batches of text, using NumPy arrays within a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blockwatt.llm.arrays import (
    GOLDEN_RATIO_64,
    spans_to_mask,
    apply_in_chunks,
    mix64,
    run_offsets,
    mask_to_spans,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: long, end: long>>"

_SLICE_BYTES = 1 << 20
_LONG_SPAN = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts:
    """Byte strings in a contiguous buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self._eights = None

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def count_bytes(self, byte_classes: Sequence[bytes]) -> np.ndarray:
        """Return byte counts with one row per byte class and one column per text."""
        membership = np.array(
            [np.isin(np.arange(256), list(values)) for values in byte_classes], np.int64
        )
        counts = [membership @ np.bincount(text, minlength=256) for text in self]
        return np.array(counts, np.int64).reshape(len(self), len(byte_classes)).T

    def load(self, starts: np.ndarray | slice, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each span as a little-endian uint64."""
        if self._eights is None:
            padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
            self._eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return self._eights[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return apply_in_chunks(
            self._hash_some, starts, np.broadcast_to(lengths, starts.shape)
        )

    def _hash_some(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = mix64(
            self.load(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN, 8):
            if not len(pending):
                break
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self.load(starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[starts[i] : starts[i] + lengths[i]]
            )
        return hashes


class Words:
    """Word spans and hashes for a batch of texts. Text ``i`` starts at word index ``bounds[i]``."""

    def __init__(self, texts: Texts, word_mask: np.ndarray | None = None):
        if word_mask is None:
            word_mask = (texts.data != 0x20) & ~between(texts.data, b"\t\r")
        self.texts = texts
        self.starts, ends = mask_to_spans(word_mask, texts.bounds)
        self.lengths = ends - self.starts
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.hashes = texts.hash_spans(self.starts, self.lengths)

    def __len__(self) -> int:
        return len(self.starts)


def between(data: np.ndarray, byte_range: bytes) -> np.ndarray:
    """Return a mask of the bytes between ``byte_range[0]`` and ``byte_range[1]``, inclusive."""
    return data - byte_range[0] <= byte_range[1] - byte_range[0]


def lower_case(column: pa.Array) -> Texts:
    """Lowercase texts using Unicode case mappings, replacing invalid UTF-8 bytes."""
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        column = pa.array(
            [bytes(text).decode(errors="replace") for text in Texts.of(column)]
        )
    return Texts.of(pc.utf8_lower(column))


def tokenize_alphanumeric(lowercase_texts: Texts) -> Words:
    """Split lowercase texts into alphanumeric tokens, ignoring punctuation."""
    data = lowercase_texts.data
    word_mask = between(data, b"az") | between(data, b"09") | (data >= 0x80)
    # Non-ASCII spaces, quotes and dashes are in U+0080 to U+00BF and U+2000 to U+203F.
    latin1_punct_starts = np.flatnonzero(data[:-1] == 0xC2)
    general_punct_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    word_mask[latin1_punct_starts[:, None] + np.arange(2)] = False
    word_mask[general_punct_starts[:, None] + np.arange(3)] = False
    return Words(lowercase_texts, word_mask)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-word window starting at each word. Valid only at ``valid_window_starts``."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = apply_in_chunks(
            lambda a, b: mix64(a * GOLDEN_RATIO_64 + b), hashes, np.roll(hashes, -step)
        )
        current_length += step
    return hashes


def valid_window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of start positions where a window of ``length`` stays within its text."""
    return ~spans_to_mask(
        bounds[-1], np.maximum(bounds[:-1], bounds[1:] - length + 1), bounds[1:]
    )


def build_span_column(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Convert sorted spans to a ``SPANS_TYPE`` column of half-open ranges relative to each text."""
    list_offsets = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


def iter_batch_slices(column: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices of about one megabyte to bound a task's working memory."""
    slice_bounds = run_offsets(Texts.of(column).bounds[:-1] // _SLICE_BYTES)
    return (slice(start, end) for start, end in pairwise(slice_bounds.tolist()))
