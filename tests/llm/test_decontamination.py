"""Tests for benchmark decontamination, using synthetic items embedded in synthetic documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from blockwatt.llm.arrays import hash_to_bucket
from blockwatt.llm.decontamination import LeakRule, drop_leaks, find_leaks, flag_leaks
from blockwatt.llm.latent import NUM_TERMS, fit_latent_space, tokenize_passages
from tests.llm.support import (
    as_multiset,
    colliding_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
    table,
    text,
)
from tests.support import rows

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = {
    size: generate_words(f"item {size}", size) for size in [*range(8, 70, 2), 130, 400]
}
CLEAN_DOCUMENTS = [(-1 - i, text(i, 300)) for i in range(300)]


def make_contaminated_text(passage: str, seed: int) -> str:
    prefix_length = random.Random(seed).randrange(200)
    return f"{text(f'before {seed}', prefix_length)} {passage} {text(f'after {seed}', seed % 3 * 60)}"


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(
        spark,
        BENCHMARK_SCHEMA,
        [(size, " ".join(words)) for size, words in BENCHMARK_ITEMS.items()],
    )


@pytest.fixture(scope="module")
def space(spark):
    return fit_latent_space(documents(spark, CLEAN_DOCUMENTS), power_iterations=1)


def test_finds_all_copies_ignoring_case_and_punctuation(spark, benchmark, space):
    copies = [
        (size, make_contaminated_text(", ".join(words).upper(), size))
        for size, words in BENCHMARK_ITEMS.items()
    ]
    copies.append((1000, f"{text('long', 60_000)} {' '.join(BENCHMARK_ITEMS[20])}"))
    copies.append(
        (1001, f"{'spam ' * 99} {' '.join(BENCHMARK_ITEMS[24])} {'spam ' * 99}")
    )
    leaks = find_leaks(
        documents(spark, CLEAN_DOCUMENTS + copies),
        benchmark,
        space=space,
        block_bytes=5000,
    )
    assert rows(leaks, "doc_id", "item_id", "lcs_share") == [
        *((size, size, 1.0) for size in BENCHMARK_ITEMS),
        (1000, 20, 1.0),
        (1001, 24, 1.0),
    ]


def test_cosine_similarity_uses_distinct_passage_terms(spark, benchmark, space):
    passage = [*BENCHMARK_ITEMS[26], "again", "again", *BENCHMARK_ITEMS[26][:4]]
    vectors = space.term_vectors()

    def embed_words(words: list[str]) -> np.ndarray:
        terms = hash_to_bucket(
            tokenize_passages(pa.array([" ".join(words)])).hashes, NUM_TERMS
        )
        vector = vectors[np.unique(terms)].sum(axis=0)
        return vector / np.linalg.norm(vector)

    leaks = find_leaks(
        documents(spark, [(1, " ".join(passage))]), benchmark, space=space
    )
    expected = pytest.approx(
        embed_words(passage) @ embed_words(BENCHMARK_ITEMS[26]), abs=1e-5
    )
    assert rows(leaks, "item_id", "cosine") == [(26, expected)]


def test_finds_paraphrases_with_high_recall(spark, benchmark, space):
    docs = [
        (
            1000 * seed + size,
            make_contaminated_text(
                apply_random_edits(words, size // 5, seed), size + seed
            ),
        )
        for size, words in BENCHMARK_ITEMS.items()
        for seed in range(4)
    ]
    matches = rows(
        find_leaks(documents(spark, docs), benchmark, space=space), "doc_id", "item_id"
    )
    assert all(doc_id % 1000 == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.95 * len(docs)


@pytest.mark.parametrize("filler", ["other{}", "again"])
def test_finds_items_by_answer_when_half_the_words_are_replaced(
    spark, benchmark, space, filler
):
    def make_paraphrase(words: list[str]) -> str:
        question = [
            filler.format(i) if i % 2 else word for i, word in enumerate(words[:-3])
        ]
        return " ".join(question + words[-3:])

    docs = [
        (
            1000 * seed + size,
            make_contaminated_text(make_paraphrase(words), size + seed),
        )
        for size, words in BENCHMARK_ITEMS.items()
        for seed in range(4)
    ]
    matches, unfiltered_matches = (
        set(
            rows(
                find_leaks(documents(spark, docs), benchmark, rule, space),
                "doc_id",
                "item_id",
            )
        )
        for rule in (LeakRule(), LeakRule(min_cosine=-1))
    )
    assert len(unfiltered_matches) >= 0.9 * len(docs)
    assert len(matches & unfiltered_matches) >= 0.98 * len(unfiltered_matches)


def test_loose_paraphrase_requires_answer_and_reversed_words_do_not_match(spark, space):
    question = [f"q{i}" for i in range(30)]
    paraphrase = " ".join(
        f"synonym{i}" if i % 5 < 2 else word for i, word in enumerate(question)
    )
    docs = [
        (1, f"{paraphrase}? It is Forty Two."),
        (2, paraphrase),
        (3, " ".join(question[::-1])),
    ]
    items = table(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(9, " ".join(question), "forty-two")],
    )
    leaks = find_leaks(documents(spark, docs), items, space=space)
    assert rows(leaks, "doc_id", "lcs_share", "has_answer") == [(1, 0.6, True)]


def test_finds_excerpts_of_long_items_at_any_offset(spark, benchmark, space):
    excerpts = {1000: BENCHMARK_ITEMS[400][:250], 1001: BENCHMARK_ITEMS[400][100:115]}
    excerpts |= {
        start: BENCHMARK_ITEMS[400][start : start + 80] for start in range(0, 321, 20)
    }
    docs = [(doc_id, " ".join(words)) for doc_id, words in excerpts.items()]
    leaks = find_leaks(documents(spark, CLEAN_DOCUMENTS + docs), benchmark, space=space)
    assert rows(leaks, "doc_id", "item_id", "lcs_share") == [
        *((start, 400, 0.2) for start in range(0, 321, 20)),
        (1000, 400, 0.625),
    ]


@pytest.mark.parametrize(("first", "count"), [("一", 2000), ("ก", 46)])
def test_finds_items_in_scripts_without_spaces(spark, first, count):
    # Generate synthetic text from random Chinese or Thai characters.
    def generate_text(seed, length: int) -> str:
        code_points = random.Random(seed).choices(
            range(ord(first), ord(first) + count), k=length
        )
        return "".join(map(chr, code_points))

    item = generate_text("item", 40)
    passages = [item, item[:20] + generate_text("edit", 3) + item[23:], *[""] * 100]
    docs = [
        (n, generate_text(n, 150) + passage + generate_text(n + 500, 150))
        for n, passage in enumerate(passages)
    ]
    leaks = find_leaks(
        documents(spark, docs), table(spark, BENCHMARK_SCHEMA, [(7, item)])
    )
    assert rows(leaks, "doc_id", "item_id") == [(0, 7), (1, 7)]


def test_handles_null_empty_and_duplicate_rows_in_both_inputs(spark):
    item = " ".join(BENCHMARK_ITEMS[30])
    items = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (2, None), (3, ""), (None, "too short")],
    )
    clean_docs = [(1, "too short"), (2, None), (3, ""), (None, text(1, 50))]
    docs = documents(
        spark, [*clean_docs, (1, item), (4, item), (4, item), (None, item)]
    )
    decontaminated = drop_leaks(docs, items)
    assert as_multiset(rows(decontaminated, "doc_id", "text")) == as_multiset(
        clean_docs
    )
    assert colliding_columns_preserved(decontaminated)


def test_empty_inputs_produce_no_leaks(spark, benchmark):
    flagged = flag_leaks(documents(spark, [(1, None), (2, "x")]), benchmark.limit(0))
    assert rows(flagged, "contaminated", "leaked_items") == [(False, [])] * 2
    assert find_leaks(documents(spark, []), benchmark).count() == 0
