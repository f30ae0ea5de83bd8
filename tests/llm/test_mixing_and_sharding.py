"""Tests for source mixing and sharding.

Water-filling is checked against hand-computed targets, and consistent hashing against a per-key
traversal of the hash ring.
"""

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from blockwatt.llm import mixing, sharding
from tests.llm.support import (
    as_multiset,
    colliding_columns_preserved,
    records,
    table,
    with_colliding_columns,
)
from tests.support import physical_plan, rows

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ("b", None, "😀", "B", "\uffff", "", "b")
    docs = table(spark, "source string", [(name,) for name in names])
    assert [weight for _, weight in rows(mixing.assign_cyclic_weights(docs))] == [
        1,
        2,
        3,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (0.06, [20, 20, 10, 0, 10]),
        (1, [30, 360, 305, 0, 305]),
        (9, [30, 360, 1200, 0, 1200]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, budget, expected):
    sizes = {"a": 10, "b": 120, "c": 400, "unlisted": 70, None: 400}
    docs = table(
        spark, SIZED_DOCUMENTS_SCHEMA, [(1, *entry) for entry in sizes.items()]
    )
    weights = [
        ("a", 2.0),
        ("b", 1.0),
        ("b", 1.0),
        ("c", 1.0),
        ("c", float("nan")),
        (None, 1.0),
    ]
    targets = mixing.compute_source_targets(
        docs, table(spark, WEIGHTS_SCHEMA, weights), budget
    )
    assert [target for _, target in rows(targets, "source", "target")] == pytest.approx(
        expected
    )


def test_each_source_meets_its_target_within_half_a_document(spark):
    sources = ["hot"] * 1500 + ["mid"] * 300 + [None] * 250 + ["tiny"] * 3
    edge_cases = [(None, "mid", 5), (7, "hot", 8), (-1, "empty", 0), (-2, "mid", None)]
    input_rows = [
        (doc_id, source, 1 + doc_id % 20) for doc_id, source in enumerate(sources)
    ] + edge_cases
    docs = with_colliding_columns(table(spark, SIZED_DOCUMENTS_SCHEMA, input_rows))
    targets = mixing.compute_source_targets(docs, mixing.assign_cyclic_weights(docs))
    plan = mixing.plan_mix(docs, targets).cache()

    assert as_multiset(rows(plan, "doc_id", "source", "size")) == as_multiset(
        input_rows
    )
    nonempty_copies = when(col("size") > 0, col("copies"))
    by_source = plan.groupBy("source", "target").agg(
        F.sum(col("size") * col("copies")), F.min(nonempty_copies), F.max("copies")
    )
    for _, target, sampled_size, min_copies, max_copies in rows(by_source):
        assert abs(sampled_size - target) <= 10 and max_copies <= min(
            3, (min_copies or 0) + 1
        )
    assert colliding_columns_preserved(plan)
    assert rows(mixing.plan_mix(docs.repartition(5), targets)) == rows(plan)
    assert rows(mixing.plan_mix(docs, targets, seed=1)) != rows(plan)
    upsampled = mixing.repeat_rows(plan).filter(col("source") == "tiny")
    assert rows(upsampled.groupBy("epoch").count()) == [(0, 3), (1, 3), (2, 3)]
    plan.unpersist()


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = table(
        spark, "text string", [(None,), ("",), (" a\xa0b\vc ",), ("w " * 200_000,)]
    )
    assert rows(texts.select(mixing.word_count(col("text")))) == [
        (0,),
        (0,),
        (2,),
        (200_000,),
    ]


def test_empty_input_produces_empty_mix_and_no_shards(spark):
    docs = table(spark, SIZED_DOCUMENTS_SCHEMA, [])
    targets = mixing.compute_source_targets(docs, mixing.assign_cyclic_weights(docs))
    assert (
        mixing.plan_mix(docs, targets).count()
        == sharding.assign_shards(docs, 4).count()
        == 0
    )


def shard_sizes(sharded) -> list[int]:
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    assignments = rows(sharded, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    return list(sizes.values())


def test_shards_stay_balanced_with_hot_and_null_keys(spark):
    keys = [*range(600), *[7] * 300, None, None, None]
    docs = with_colliding_columns(
        table(spark, "doc_id long, shard string", [(key, "old") for key in keys])
    )
    sharded = sharding.assign_shards(docs, 10)
    assert sorted(shard_sizes(sharded)) == [90] * 7 + [91] * 3
    assert as_multiset(row[0] for row in records(sharded)) == as_multiset(keys)
    assert colliding_columns_preserved(sharded)
    assert not any(
        operator in physical_plan(sharded)
        for operator in ("Python", "Arrow", "RDD", "Nested")
    )


def test_clockwise_ring_probing_skips_only_full_shards(spark):
    docs = spark.range(1000).toDF("doc_id")
    sharded = sharding.assign_shards(docs, 8, virtual_nodes=4, slack=0.1)
    assert max(shard_sizes(sharded)) == 138
    ring = rows(sharding.build_hash_ring(spark, 8, 4, seed=0), "high", "shard")
    assignments = rows(sharded, sharding.ring_position(0, col("doc_id")), "shard")
    loads = Counter(shard for _, shard in assignments)
    for position, shard in assignments:
        ring_index = bisect_left(ring, (position,))
        while (probed_shard := ring[ring_index % len(ring)][1]) != shard:
            assert loads[probed_shard] == 138
            ring_index += 1


def test_adding_a_shard_moves_few_keys_and_repartitioning_moves_none(spark):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        rows(sharding.assign_shards(docs, num_shards)) for num_shards in (20, 21)
    )
    assert sum(old[1] != new[1] for old, new in zip(before, after)) < 0.15 * len(before)
    assert rows(sharding.assign_shards(docs.repartition(3), 20)) == before


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded = sharding.assign_shards(spark.range(50).toDF("doc_id"), 2)
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()]
    assert slots == list(range(25))
