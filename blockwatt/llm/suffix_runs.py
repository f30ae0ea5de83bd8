"""Front coding and loser-tree merging for sorted runs of suffixes.

The merge follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
Each suffix stores the length of its longest common prefix (LCP) with its predecessor. LCP lengths
resolve most comparisons in the tree, and the remaining comparisons skip the known prefix.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

from blockwatt.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

# Pads the unused bytes of a suffix or context. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

_HEADER_FIELDS = [
    ("length", "u2"),
    ("reach", "u2"),
    ("rank", "i8"),
    ("bundle", "i8"),
    ("at", "i4"),
    ("group", "i4"),
]
_CODED_HEADER_DTYPE = np.dtype([("shared", "u2"), *_HEADER_FIELDS])
_EXHAUSTED = -1


def suffix_dtype(width: int, context_width: int) -> np.dtype:
    """Return the record dtype for a suffix at byte ``at`` of a ``bundle``, with its document ``rank``.

    ``text`` holds its first ``length`` bytes, and ``before`` holds the preceding ``reach`` bytes in
    reverse order. ``group`` is its partition in the global sort order.
    """
    return np.dtype(
        [("text", "u1", (width,)), ("before", "u1", (context_width,)), *_HEADER_FIELDS]
    )


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert each row of a byte matrix to a fixed-width string that sorts bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each row shares with the previous row."""
    mismatch_mask = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatch_mask[1:, :-1] = rows[1:] != rows[:-1]
    return mismatch_mask.argmax(axis=1)


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask selecting the first ``lengths[i]`` columns of row ``i``."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def front_code(run: np.ndarray) -> bytes:
    """Encode a sorted run, omitting the prefix that each suffix shares with its predecessor."""
    text, left_context = run["text"], run["before"]
    header = np.empty(len(run), _CODED_HEADER_DTYPE)
    header["shared"] = common_prefix_lengths(text)
    for name, _ in _HEADER_FIELDS:
        header[name] = run[name]
    tails = text[
        prefix_mask(run["length"], text.shape[1])
        > prefix_mask(header["shared"], text.shape[1])
    ]
    contexts = left_context[prefix_mask(run["reach"], left_context.shape[1])]
    byte_planes = header.view(np.uint8).reshape(len(run), -1).T.tobytes()
    compressed_header = zstandard.compress(byte_planes, 1)
    compressed_payload = zstandard.compress(tails.tobytes() + contexts.tobytes(), 1)
    return len(compressed_header).to_bytes(4) + compressed_header + compressed_payload


def decode(encoded: bytes, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a front-coded run, returning its suffixes and their LCP lengths."""
    header_end = 4 + int.from_bytes(encoded[:4])
    byte_planes = np.frombuffer(zstandard.decompress(encoded[4:header_end]), np.uint8)
    payload = np.frombuffer(zstandard.decompress(encoded[header_end:]), np.uint8)
    header = (
        byte_planes.reshape(_CODED_HEADER_DTYPE.itemsize, -1)
        .T.ravel()
        .view(_CODED_HEADER_DTYPE)
    )
    run = np.empty(len(header), dtype)
    for name, _ in _HEADER_FIELDS:
        run[name] = header[name]
    text = np.full_like(run["text"], PAD_BYTE)
    left_context = np.full_like(run["before"], PAD_BYTE)
    lcp_mask = prefix_mask(header["shared"], text.shape[1])
    tail_mask = prefix_mask(run["length"], text.shape[1]) > lcp_mask
    tails, contexts = np.split(payload, [np.count_nonzero(tail_mask)])
    text[tail_mask] = tails
    left_context[prefix_mask(run["reach"], left_context.shape[1])] = contexts
    flat_indices = np.arange(text.size, dtype=np.int32).reshape(text.shape)
    run["text"] = text.take(np.maximum.accumulate(flat_indices * ~lcp_mask, axis=0))
    run["before"] = left_context
    return run, header["shared"]


def merge(
    encoded_runs: Sequence[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs, returning a single sorted run and its LCP lengths."""
    runs, run_lcps = zip(*(decode(encoded, dtype) for encoded in encoded_runs))
    suffixes = np.concatenate([run.view(np.uint8) for run in runs]).view(dtype)
    texts = as_byte_strings(suffixes["text"])
    order, merged_lcps = merge_order(
        texts.view(f"V{texts.itemsize}").tolist(),
        np.concatenate(run_lcps).tolist(),
        lengths_to_offsets([len(run) for run in runs]),
    )
    return suffixes.take(order), np.array(merged_lcps)


def merge_order(
    strings: list[bytes], lcps: list[int], bounds: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the merge order and LCP lengths for non-empty sorted runs of equal-length strings.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner.
    Along the path of the last string emitted, all LCPs are relative to that string, so the
    candidate with the longer LCP sorts first and no bytes need to be compared.
    """
    num_leaves = len(bounds) - 1
    width = len(strings[0])
    leaf_ids = offsets_to_segment_ids(bounds).tolist()
    run_ends = bounds[1:].tolist()
    # Until the tree is full, its nodes hold sentinels that win every comparison.
    losers = [0] * num_leaves
    loser_lcps = [width + 1] * num_leaves

    def sift_up(leaf: int, candidate: int, lcp: int) -> tuple[int, int]:
        node = (leaf + num_leaves) >> 1
        while node:
            if loser_lcps[node] > lcp:
                candidate, losers[node] = losers[node], candidate
                lcp, loser_lcps[node] = loser_lcps[node], lcp
            elif loser_lcps[node] == lcp and _EXHAUSTED < lcp < width:
                candidate_tail = int.from_bytes(strings[candidate][lcp:])
                loser_tail = int.from_bytes(strings[losers[node]][lcp:])
                loser_lcps[node] = (
                    width - ((candidate_tail ^ loser_tail).bit_length() + 7) // 8
                )
                if loser_tail < candidate_tail:
                    candidate, losers[node] = losers[node], candidate
            node >>= 1
        return candidate, lcp

    for leaf, start in enumerate(bounds[:-1].tolist()):
        winner, lcp = sift_up(leaf, start, 0)
    order, merged_lcps = [], []
    while lcp != _EXHAUSTED:
        order.append(winner)
        merged_lcps.append(lcp)
        leaf, successor = leaf_ids[winner], winner + 1
        lcp = lcps[successor] if successor < run_ends[leaf] else _EXHAUSTED
        winner, lcp = sift_up(leaf, successor, lcp)
    return order, merged_lcps
