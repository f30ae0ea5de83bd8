"""Tests for the predefined corpus queries on sample tables and the pipeline on synthetic data."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from blockwatt.llm import queries, queries_sql
from blockwatt.llm.frames import pin
from tests.llm import brute_force
from tests.llm.support import (
    colliding_columns_preserved,
    apply_random_edits,
    generate_words,
    records,
    table,
    text,
    with_colliding_columns,
)
from tests.support import assert_same_table, rows


@pytest.fixture(scope="module")
def sample(sample_data):
    return lambda name: pq.read_table(f"{sample_data}/{name}.parquet").to_pandas()


@pytest.fixture
def run(spark, sample_data):
    return lambda query: query(spark, sample_data).toArrow().to_pandas()


@pytest.mark.parametrize("name", ["near_duplicate_groups", "repeated_passage_removal"])
def test_query_matches_reference_sql(spark, sample_data, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample_data).toArrow(), expected)


def test_byte_removal_matches_brute_force(spark, sample_data, sample):
    docs = list(sample("documents")[["doc_id", "text"]].itertuples(index=False))
    expected = [
        (*counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in brute_force.remove_repeated_bytes(
            docs, 50
        )
    ]
    assert rows(queries.repeated_byte_removal(spark, sample_data)) == sorted(expected)


def test_flags_exactly_the_documents_containing_benchmark_items(run, sample):
    items = [" ".join(item.split()) for item in sample("benchmark").text]
    docs = sample("documents").merge(run(queries.benchmark_leaks), on="doc_id")
    expected = [
        any(item in " ".join(content.split()) for item in items)
        for content in docs.text
    ]
    assert any(expected) and list(docs.contaminated) == expected


def test_toxicity_predictions_agree_with_held_out_labels(run, sample):
    held_out = (
        run(queries.toxicity_scores)
        .query("held_out")
        .merge(sample("labels"), on="doc_id")
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in held_out.doc_id)
    num_misclassified = (held_out.predicted != held_out.toxic).sum()
    assert num_misclassified <= held_out.toxic.sum() / 2


def test_quality_flags_agree_with_labels(run, sample):
    flagged = run(queries.quality_flags).merge(sample("labels"), on="doc_id")
    assert not flagged.query("base_failed").kept.any()
    passed_base = flagged.query("not base_failed")
    assert (passed_base.kept == (passed_base.quality == 1)).mean() >= 0.99


def test_each_pipeline_stage_produces_expected_documents(spark, tmp_path):
    item = text("item", 30)
    clean = [(n, text(n, 80), "large" if n < 50 else "small") for n in range(55)]
    low_quality = [
        (100, None, None),
        (101, "", "large"),
        (102, " | ".join(generate_words(1, 80)), "large"),
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1], "small"),
        (201, apply_random_edits(generate_words(2, 80), 1, 0), "large"),
    ]
    contaminated = [(300, f"{text('a', 40)} {item} {text('b', 40)}", "large")]
    docs = table(
        spark,
        "doc_id long, text string, source string",
        clean + low_quality + duplicates + contaminated,
    )
    docs = with_colliding_columns(docs.selectExpr("*", "'en' AS lang"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = table(spark, "item_id long, text string", [(1, item)])
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    ids_by_stage, df = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = pin(stage(spark, df, str(tmp_path)))
        assert df.columns == docs.columns
        ids_by_stage.append(sorted(row[0] for row in records(df)))
    assert ids_by_stage[:3] == [
        [0, *range(55), 200, 201, 300],
        [*range(55), 300],
        [*range(55)],
    ]
    assert (
        ids_by_stage[3][40:] == sorted([*range(50, 55)] * 3)
        and len(set(ids_by_stage[3][:40])) == 40
    )

    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert [doc_id for (doc_id,) in rows(shards, "doc_id")] == ids_by_stage[3]
    assert set(Counter(rows(shards, "shard")).values()) == {1, 2}
    assert colliding_columns_preserved(shards)
