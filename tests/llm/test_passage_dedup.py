"""Tests for byte-level and word-window passage deduplication against brute force."""

import random

import pytest

from blockwatt.llm.bundles import Corpus
from blockwatt.llm.frames import RollingCheckpoint
from blockwatt.llm.substring_dedup import iter_doubling_levels, remove_repeated_windows
from blockwatt.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.support import as_multiset, documents, edge_case_documents, records, text


def make_overlapping_documents() -> list[tuple]:
    """Build shuffled documents from overlapping excerpts of one text, plus edge cases."""
    rng = random.Random(5)
    source_text = text("cloth", 400)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_text))
        return source_text[
            start : start + rng.choice([20, 49, 50, 51, 90, 200])
        ] + text(start, 2)

    overlapping_docs = [
        (doc_id, "".join(sample_excerpt() for _ in range(4))) for doc_id in range(70)
    ]
    low_entropy_docs = [
        (100 + n, " ".join(rng.choices("ab", k=120))) for n in range(20)
    ]
    docs = overlapping_docs + low_entropy_docs + edge_case_documents()
    return rng.sample(docs, len(docs))


@pytest.mark.parametrize(
    ("length", "layout"),
    [
        (50, {}),
        (50, {"bundle_bytes": 20_000, "fan_out": 3, "crowd": 6}),
        (7, {"bundle_bytes": 60_000}),
    ],
)
def test_byte_dedup_matches_brute_force_in_any_layout(spark, length, layout):
    result = remove_repeated_bytes(
        documents(spark, make_overlapping_documents()), length, **layout
    )
    assert as_multiset(records(result)) == as_multiset(
        brute_force.remove_repeated_bytes(make_overlapping_documents(), length)
    )


@pytest.mark.parametrize(
    ("window", "layout"),
    [(13, {"bundle_bytes": 30_000}), (16, {"first_length": 2}), (3, {})],
)
def test_window_dedup_matches_brute_force_in_any_layout(spark, window, layout):
    result = remove_repeated_windows(
        documents(spark, make_overlapping_documents()), window, **layout
    )
    expected = brute_force.remove_repeated_windows(make_overlapping_documents(), window)
    assert as_multiset(records(result)) == as_multiset(expected)


def test_ignores_matches_below_min_length_or_spanning_documents(spark):
    passage = "".join(map(chr, range(65, 115)))
    docs = [
        (3, f"<{passage}>"),
        (2, f"({passage[:-1]})"),
        (1, passage),
        (4, passage[:25]),
    ]
    result = remove_repeated_bytes(
        documents(spark, [*docs, (5, passage[25:])]).coalesce(1)
    )
    assert [row for row in records(result) if row[2]] == [
        (3, 52, 50, [{"start": 1, "end": 51}], b"<>")
    ]


def test_doubling_stops_when_no_candidates_remain(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    corpus = Corpus.pack(
        documents(spark, [(n, f"{passage} end{n} " + text(n, 50)) for n in (1, 2)])
    )
    levels = iter_doubling_levels(corpus, 8, RollingCheckpoint())
    candidate_counts = {
        length: sum(len(row[2]) // 4 for row in records(candidates))
        for length, candidates in levels
    }
    assert list(candidate_counts) == [8, 16, 32]
    assert candidate_counts[8] > candidate_counts[16] > candidate_counts[32] == 0


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_empty_input(spark, docs):
    for deduplicate, empty_text in (
        (remove_repeated_bytes, b""),
        (remove_repeated_windows, ""),
    ):
        result = sorted(records(deduplicate(documents(spark, docs))))
        assert result == [(doc_id, 0, 0, [], empty_text) for doc_id, _ in docs]
