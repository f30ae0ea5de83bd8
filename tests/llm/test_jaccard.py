"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from blockwatt.llm.components import connected_components
from blockwatt.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm import brute_force
from tests.llm.support import (
    as_multiset,
    colliding_columns_preserved,
    documents,
    apply_random_edits,
    edge_case_documents,
    generate_words,
    records,
    table,
    text,
)


def make_near_duplicate_clusters() -> list[tuple]:
    """Build near-duplicates of varying length around the similarity threshold.

    Includes a large cluster of edited copies whose original is not in the corpus.
    """
    texts = []
    for size in range(3, 130, 3):
        words = generate_words(size, size)
        texts += [" ".join(words[: size - size // divisor]) for divisor in (99, 7, 4)]
        texts += [
            apply_random_edits(words, num_edits, seed=size + num_edits)
            for num_edits in (1, 2)
        ]
    texts += [
        apply_random_edits(generate_words("large", 110), 1 + seed % 4, seed)
        for seed in range(120)
    ]
    ids = random.Random(1).sample(range(800), len(texts))
    return [*zip(ids, texts), *edge_case_documents()]


@pytest.mark.parametrize(
    ("words", "threshold", "layout"),
    [(4, 0.85, {"bundle_bytes": 100_000, "chunk_shingles": 2000}), (2, 0.5, {})],
)
def test_similar_groups_match_brute_force(spark, words, threshold, layout):
    result = find_similar_groups(
        documents(spark, make_near_duplicate_clusters()), words, threshold, **layout
    )
    expected = brute_force.cluster_near_duplicates(
        make_near_duplicate_clusters(), words, threshold
    )
    assert as_multiset(records(result)) == as_multiset(expected)


def test_lists_each_similar_pair_of_distinct_shingle_sets_once(spark):
    docs = sorted(doc for doc in make_near_duplicate_clusters() if doc[0] in range(800))
    canonical_ids, expected = {}, []
    for doc_id, content in docs:
        if (
            canonical_id := canonical_ids.setdefault(
                frozenset(brute_force.shingles(content, 3)), doc_id
            )
        ) < doc_id:
            expected.append((doc_id, canonical_id, 1.0))
    for left, right in combinations(canonical_ids, 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            expected.append(
                (
                    canonical_ids[right],
                    canonical_ids[left],
                    len(left & right) / len(left | right),
                )
            )
    pairs = find_similar_pairs(documents(spark, docs), 3, 0.8, chunk_shingles=4000)
    assert sorted(records(pairs)) == sorted(expected)


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(24)]
    other_words = [word.upper() + "x" for word in words]
    docs = [
        (2, " ".join(words)),
        (1, " ".join(words[:20]).upper()),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:19])),
        *[(5, text(5, 30)), (6, None), (None, text(5, 30))] * 2,
        (7, ""),
    ]
    deduplicated = drop_near_duplicates(documents(spark, docs))
    assert as_multiset(row[0] for row in records(deduplicated)) == as_multiset(
        [1, 3, 4, 5, 6, 7, None, None]
    )
    assert colliding_columns_preserved(deduplicated)


def test_empty_input_produces_no_groups(spark):
    assert find_similar_groups(documents(spark, [])).count() == 0


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), (51, 50), (50, 51), (60, 60), (None, 61)]
    components = sorted(
        records(connected_components(table(spark, "a long, b long", edges)))
    )
    assert components == [*((node, 0) for node in range(1, 40)), (51, 50)]
