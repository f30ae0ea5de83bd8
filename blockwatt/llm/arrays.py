"""NumPy helpers shared by the executor-side code of several operators."""

from collections.abc import Callable

import numpy as np

# The golden ratio and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_CHUNK_SIZE = 1 << 14


def apply_in_chunks(func: Callable[..., np.ndarray], *arrays: np.ndarray) -> np.ndarray:
    """Apply an elementwise function in chunks so that its temporaries fit in the CPU cache."""
    if len(arrays[0]) <= _CHUNK_SIZE:
        return func(*arrays)
    starts = range(0, len(arrays[0]), _CHUNK_SIZE)
    return np.concatenate(
        [
            func(*(array[start : start + _CHUNK_SIZE] for array in arrays))
            for start in starts
        ]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""

    def mix_chunk(chunk: np.ndarray) -> np.ndarray:
        mixed = chunk ^ (chunk >> 30)
        mixed *= _MIX_MULTIPLIERS[0]
        mixed ^= mixed >> 27
        mixed *= _MIX_MULTIPLIERS[1]
        mixed ^= mixed >> 31
        return mixed

    return apply_in_chunks(mix_chunk, values)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to ``[0, num_buckets)`` using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_reduce(ufunc: np.ufunc, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Reduce values by key (e.g. sum or minimum) and return each element's group aggregate."""
    first_indices = lookup_indices(keys, keys)
    aggregates = (
        values.copy()
        if ufunc.identity is None
        else np.full_like(values, ufunc.identity)
    )
    ufunc.at(aggregates, first_indices, values)
    return aggregates.take(first_indices)


def lookup_indices(values: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the index of each integer's first occurrence in ``known_keys``, or -1 if absent.

    Uses a hash table without probing: keys evicted by a collision are recursively rehashed into a
    smaller table.
    """
    if not len(values) or not len(known_keys):
        return np.full(len(values), -1)
    slot_bits = len(known_keys).bit_length() + 1

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * GOLDEN_RATIO_64 >> 64 - slot_bits).view(
            np.int64
        )

    def look_up(keys: np.ndarray) -> np.ndarray:
        candidates = table.take(hash_to_slots(keys)).astype(np.int64)
        return np.where(known_keys.take(candidates) == keys, candidates, -1)

    table = np.full(1 << slot_bits, -1, np.int32)
    table[apply_in_chunks(hash_to_slots, known_keys[::-1])] = np.arange(
        len(known_keys) - 1, -1, -1, dtype=np.int32
    )
    indices = apply_in_chunks(look_up, values)
    evicted_indices = np.flatnonzero(
        (indices if values is known_keys else apply_in_chunks(look_up, known_keys)) < 0
    )
    has_collision = np.zeros(len(table), bool)
    has_collision[hash_to_slots(known_keys[evicted_indices])] = True
    retry_indices = np.flatnonzero(
        apply_in_chunks(lambda keys: has_collision.take(hash_to_slots(keys)), values)
        & (indices < 0)
    )
    retry_matches = lookup_indices(
        mix64(values[retry_indices].astype(np.uint64)),
        mix64(known_keys[evicted_indices].astype(np.uint64)),
    )
    indices[retry_indices] = np.append(evicted_indices, -1)[retry_matches]
    return indices


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Convert spans to a boolean mask of length ``size``. Starts and ends must both be sorted."""
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    boundaries = np.column_stack([starts[is_gap[:-1]], ends[is_gap[1:]]]).ravel()
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])
