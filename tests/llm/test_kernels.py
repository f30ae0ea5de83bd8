"""Tests for the executor-side array kernels against plain Python references, without Spark."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blockwatt.llm import arrays, suffix_runs
from blockwatt.llm.decontamination import Item
from blockwatt.llm.latent import randomised_svd
from blockwatt.llm.pigeonhole import ShingleSets
from blockwatt.llm.suffix_anchors import AnchoredWindows
from blockwatt.llm.text import Texts, Words, tokenize_alphanumeric, lower_case
from tests.llm import brute_force
from tests.llm.support import text

quick_settings = settings(max_examples=60, deadline=None, database=None)
texts = st.lists(st.none() | st.text("aAb é\t\n\x00\xa0", max_size=90), max_size=6)


@quick_settings
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(values):
    words = Words(Texts.of(pa.array(["skipped", *values], pa.string())[1:]))
    expected = [brute_force.words(value) for value in values]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    flat_words = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes.tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_alphanumeric_tokens_ignore_case_punctuation_and_invalid_utf8():
    variants = pa.array(
        ["ÉTÉ, “it’s”\xa0ok!".encode(), "été it s ok".encode(), b"\xff ok"]
    )
    words = tokenize_alphanumeric(lower_case(variants.view(pa.string())))
    assert words.bounds.tolist() == [0, 4, 8, 10]
    assert words.hashes[:4].tolist() == words.hashes[4:8].tolist()


@quick_settings
@given(texts, st.integers(1, 5))
def test_set_sizes_count_distinct_shingles(values, length):
    sets = ShingleSets(Texts.of(pa.array(values, pa.string())), length)
    assert sets.sizes.tolist() == [
        len(brute_force.shingles(value, length)) for value in values
    ]


def test_lookup_indices_returns_first_occurrence():
    keys, values = np.random.default_rng(1).integers(-30_000, 30_000, (2, 40_000)) << 20
    first_indices = {key: i for i, key in reversed(list(enumerate(keys.tolist())))}
    assert arrays.lookup_indices(values, keys).tolist() == [
        first_indices.get(value, -1) for value in values.tolist()
    ]
    assert arrays.lookup_indices(keys, keys).tolist() == [
        first_indices[key] for key in keys.tolist()
    ]


def common_prefix_lengths(strings) -> list[int]:
    return [len(commonprefix(pair)) for pair in pairwise([b"", *strings])]


def merged(runs):
    strings = [string for run in runs for string in run]
    run_lcps = [
        length
        for run in runs
        for length in common_prefix_lengths(list(map(bytes, run)))
    ]
    order, merged_lcps = suffix_runs.merge_order(
        strings, run_lcps, arrays.lengths_to_offsets([*map(len, runs)])
    )
    return [strings[i] for i in order], merged_lcps


@quick_settings
@given(
    st.lists(
        st.lists(st.text("ab\x00", min_size=5, max_size=5), min_size=1), min_size=1
    )
)
def test_loser_tree_returns_sorted_order_and_lcp_lengths(runs):
    runs = [sorted(string.encode() for string in run) for run in runs]
    expected = sorted(string for run in runs for string in run)
    assert merged(runs) == (expected, common_prefix_lengths(expected))


def test_loser_tree_reads_common_prefix_only_during_initialization():
    read_offsets = []

    class TrackedBytes(bytes):
        def __getitem__(self, key):
            read_offsets.append(key.start)
            return bytes(self)[key]

    merged(
        [
            [TrackedBytes(b"p" * 40 + bytes([n])) for n in range(start, 200, 4)]
            for start in range(4)
        ]
    )
    assert read_offsets[:6] == [0] * 6 and set(read_offsets[6:]) == {40}


def test_front_coding_round_trips_all_suffixes():
    windows = AnchoredWindows(50)
    corpus = Texts.of(pa.array([text(1, 300), text(1, 200) + "\x00" * 60, "a" * 99]))
    run = windows.suffixes(corpus, windows.anchors(corpus))
    run = run.take(np.argsort(suffix_runs.as_byte_strings(run["text"])))
    decoded, lcp_lengths = suffix_runs.decode(
        suffix_runs.front_code(run), windows.dtype
    )
    assert decoded.tobytes() == run.tobytes()
    assert lcp_lengths.tolist() == common_prefix_lengths(
        [bytes(row) for row in run["text"]]
    )


@quick_settings
@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=80), st.lists(st.integers(0, 5))
)
def test_bit_parallel_lcs_matches_dynamic_programming(words, region):
    item = Item(1, words, [], [1.0] * len(words))
    assert item.common_subsequence(region) == brute_force.common_subsequence(
        words, region
    )


def test_randomised_svd_finds_leading_singular_pairs():
    matrix = np.random.default_rng(2).standard_normal((500, 60)) * 0.7 ** np.arange(60)
    values, vectors = randomised_svd(
        lambda basis: matrix.T @ (matrix @ basis), 60, 5, 1, seed=0
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(values, exact_values[:5], rtol=1e-3)
    assert np.allclose(np.abs(exact_vectors[:5] @ vectors), np.eye(5), atol=1e-2)
