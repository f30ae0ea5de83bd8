"""Cluster documents by Jaccard similarity of word shingles, using an exact pigeonhole join.

1. Count all segment signatures. Prune documents with enough unique segments to rule out a match,
   and deduplicate the rest to one representative per distinct shingle set.
2. Index each representative's segments and one-deletion neighbourhoods, and select its cheapest
   signatures to probe (see ``pigeonhole``).
3. Assign documents that share a signature to the most typical one among them, the *pivot*, and
   verify them on their words in tiles of bounded size. Emit only edges that merge components.

Each document is first compared only within a chunk of its nearest pivot, which connects most of a
large cluster in linear time. Only documents that remain in separate components are then compared
with their other candidates.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_except,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from blockwatt.llm.bundles import BUNDLE_BYTES, Corpus
from blockwatt.llm.components import connected_components
from blockwatt.llm.frames import (
    ROW_COLUMN,
    RollingCheckpoint,
    pin,
    unpack_rows,
    pack_rows,
)
from blockwatt.llm.jaccard_tasks import (
    LINKS_SCHEMA,
    PAIRS_SCHEMA,
    SCREENED_SCHEMA,
    SIGNATURES_SCHEMA,
    TILE_COLUMNS,
    SetSimilarityJoin,
)
from blockwatt.llm.pigeonhole import JaccardThreshold

CHUNK_SHINGLES = 1 << 16
# Per-document overhead, in shingles, so that a chunk cannot hold too many short documents.
_ROW_SHINGLES = 64


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bundle_bytes: int = BUNDLE_BYTES,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    in the component. A document's shingle set is its distinct n-grams of ``shingle_words`` words,
    with A-Z lowercased; a shorter document forms a single shingle. There are no false negatives,
    and the threshold is inclusive. ``bundle_bytes`` and ``chunk_shingles`` only affect performance.

    A null text, or one with no words, has an empty set and never matches. Long texts are not
    truncated. Rows with the same id count as one node, and rows with a null id never match and get
    a null component. Other columns are ignored, and empty input returns no rows.
    """
    join = SetSimilarityJoin(shingle_words, JaccardThreshold(threshold))
    result = _run_similarity_join(join, docs, bundle_bytes, chunk_shingles)
    return result.screened.join(result.groups, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bundle_bytes: int = BUNDLE_BYTES,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return the edges of the similarity graph underlying ``find_similar_groups``.

    Each row has ``doc_id``, a smaller id ``other`` and ``similarity``. Documents with identical
    shingle sets are represented by their smallest id, and each duplicate gets one row with
    similarity 1. All edges between distinct sets are returned, so unlike the groups, the output
    can grow quadratically with the size of a near-duplicate cluster.
    """
    join = SetSimilarityJoin(shingle_words, JaccardThreshold(threshold))
    result = _run_similarity_join(join, docs, bundle_bytes, chunk_shingles)
    sets = _sizes(result.signed).join(result.groups, "doc_id", "left")
    sets = sets.withColumn("pivot", coalesce("component_id", "doc_id"))
    with_chunk_counts = sets.join(_chunk_counts(sets, chunk_shingles), "pivot")
    tiles = _replicate_to_tiles(
        with_chunk_counts, _assign_chunk(col("chunks")), col("chunks")
    )
    verified_edges = _verify_candidates(
        tiles, result.signed, join.all_links, PAIRS_SCHEMA
    )
    all_edges = verified_edges.union(result.copies.withColumn("similarity", lit(1.0)))
    return all_edges.filter(col("doc_id") != col("other"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    If several rows share that id, one with the lexicographically greatest text is kept. Rows with
    a null id are always kept.
    """
    id_counts = (
        find_similar_groups(docs, shingle_words, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_representative = col("doc_id") == col("component_id")
    affected_ids = pin(
        id_counts.filter(
            col("doc_id").isNotNull() & (~is_representative | (col("count") > 1))
        )
    )
    packed = pack_rows(docs, "doc_id")
    unaffected_docs = unpack_rows(packed.join(affected_ids, "doc_id", "left_anti"))
    repeated_ids = affected_ids.filter(is_representative)
    if not repeated_ids.count():
        return unaffected_docs
    max_text_row = max_by(ROW_COLUMN, coalesce(col(ROW_COLUMN)["text"], lit(""))).alias(
        ROW_COLUMN
    )
    deduplicated = (
        packed.join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return unaffected_docs.union(unpack_rows(deduplicated))


class _SimilarityJoinResult(NamedTuple):
    screened: DataFrame
    copies: DataFrame
    signed: DataFrame
    groups: DataFrame


def _run_similarity_join(
    join: SetSimilarityJoin, docs: DataFrame, bundle_bytes: int, chunk_shingles: int
) -> _SimilarityJoinResult:
    if join.shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    screened = _screen_documents(join, Corpus.pack(docs, bundle_bytes))
    candidates = screened.filter(col("digest").isNotNull())
    dedup_aggs = [F.min("doc_id").alias("doc_id"), any_value("text").alias("text")]
    distinct_sets = pin(candidates.groupBy("digest").agg(*dedup_aggs))
    representatives = distinct_sets.select("digest", col("doc_id").alias("other"))
    duplicate_edges = candidates.join(representatives, "digest").select(
        "doc_id", "other"
    )

    signed = _compute_signatures(
        join, Corpus.pack(distinct_sets, max(bundle_bytes // 4, 1))
    )
    members = pin(_assign_pivots(signed))
    find_spanning_edges = partial(
        _verify_candidates,
        signed=signed,
        verify=join.spanning_links,
        schema=LINKS_SCHEMA,
    )
    components = connected_components(
        duplicate_edges.union(
            find_spanning_edges(_build_pivot_tiles(members, chunk_shingles))
        )
    )
    cross_edges = find_spanning_edges(
        _build_cross_tiles(members, components, chunk_shingles)
    )
    if cross_edges.count():
        components = connected_components(components.union(cross_edges))
    return _SimilarityJoinResult(screened, duplicate_edges, signed, components)


def _verify_candidates(
    tiles: DataFrame, signed: DataFrame, verify: Callable, schema: str
) -> DataFrame:
    tile_docs = (
        tiles.join(signed, "doc_id")
        .repartition(*TILE_COLUMNS)
        .sortWithinPartitions(*TILE_COLUMNS)
    )
    return pin(tile_docs.mapInArrow(verify, schema))


def _screen_documents(join: SetSimilarityJoin, corpus: Corpus) -> DataFrame:
    checkpoint = RollingCheckpoint()
    counts = checkpoint.pin(corpus.repeats(join.whole_signatures))
    screened = checkpoint.pin(
        corpus.each_bundle(
            partial(join.screen, corpus.buckets), SCREENED_SCHEMA, counts
        )
    )
    corpus.folder.remove()
    return screened


def _compute_signatures(join: SetSimilarityJoin, corpus: Corpus) -> DataFrame:
    counts = corpus.repeats(join.all_signatures)
    signed = corpus.each_bundle(
        partial(join.sign, corpus.buckets), SIGNATURES_SCHEMA, counts
    )
    signed = pin(signed.filter(size("probes") > 0))
    corpus.folder.remove()
    return signed


def _assign_pivots(signed: DataFrame) -> DataFrame:
    """Map each set to the pivots of its probed signatures, so that candidate pairs share a pivot."""
    signatures = posexplode(concat("probes", array_except("entries", "probes")))
    postings = signed.select(
        "doc_id", "typicality", size("probes").alias("n_probes"), "probes", "entries"
    ).select("doc_id", "typicality", "n_probes", signatures.alias("at", "key"))
    pivots = postings.groupBy("key").agg(
        max_by("doc_id", "typicality").alias("pivot"),
        bool_or(col("at") < col("n_probes")).alias("is_probed"),
    )
    probed = pin(pivots.filter("is_probed").select("key", "pivot"))
    pair_counts = postings.join(probed, "key").groupBy("pivot", "doc_id").count()
    return pair_counts.join(_sizes(signed), "doc_id")


def _sizes(signed: DataFrame) -> DataFrame:
    return signed.groupBy("doc_id").agg(
        F.min("size").alias("size"),
        F.max("largest_partner").alias("largest_partner"),
        F.sum(col("size") + _ROW_SHINGLES).alias("load"),
    )


def _build_pivot_tiles(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Assign each set to one chunk of the pivot with which it shares the most signatures.

    Each pivot is replicated to all of its chunks.
    """
    nearest_pivot = F.max(struct("count", "pivot"))["pivot"].alias("pivot")
    assignments = members.groupBy("doc_id", "load").agg(nearest_pivot)
    assignments = pin(assignments.filter(col("doc_id") != col("pivot")))
    chunk_counts = _chunk_counts(assignments, chunk_shingles)
    member_rows = assignments.join(chunk_counts, "pivot").select(
        "pivot", "doc_id", _assign_chunk(col("chunks"))
    )
    pivot_rows = chunk_counts.select(
        "pivot", "pivot", explode(sequence(lit(0), col("chunks") - 1))
    )
    tiles = member_rows.union(pivot_rows).toDF("pivot", "doc_id", "left")
    return tiles.withColumns({"right": col("left"), "component_id": col("doc_id")})


def _build_cross_tiles(
    members: DataFrame, components: DataFrame, chunk_shingles: int
) -> DataFrame:
    """Build the tiles for comparisons across components.

    Connected pivots are merged into one candidate pool. Sets outside the pool's largest component
    are then paired with every set in the pool.
    """
    pools = members.join(components.toDF("pivot", "pool"), "pivot", "left")
    pool_members = pools.join(components, "doc_id", "left").select(
        coalesce("pool", "pivot").alias("pivot"),
        coalesce("component_id", "doc_id").alias("component_id"),
        *("doc_id", "size", "largest_partner", "load"),
    )
    pool_members = pin(pool_members.distinct())
    pool_stats = pool_members.groupBy("pivot").agg(
        F.min("size").alias("smallest"),
        (F.min("component_id") < F.max("component_id")).alias("is_divided"),
    )
    candidates = pool_members.join(pin(pool_stats.filter("is_divided")), "pivot")
    candidates = candidates.filter(col("largest_partner") >= col("smallest"))
    component_loads = candidates.groupBy("pivot", "component_id").agg(
        F.sum("load").alias("load")
    )
    chunk_plans = component_loads.groupBy("pivot").agg(
        F.max(struct("load", "component_id"))["component_id"].alias("main"),
        ceil(F.max("load") / chunk_shingles).alias("inside"),
        ceil((F.sum("load") - F.max("load")) / chunk_shingles).alias("outside"),
    )
    n_main_chunks = col("inside")
    n_other_chunks = col("outside")
    is_main = col("component_id") == col("main")
    chunk_id = when(is_main, n_other_chunks + _assign_chunk(n_main_chunks)).otherwise(
        _assign_chunk(n_other_chunks)
    )
    n_paired_chunks = when(is_main, n_other_chunks).otherwise(
        n_other_chunks + n_main_chunks
    )
    return _replicate_to_tiles(
        candidates.join(pin(chunk_plans.filter(n_other_chunks > 0)), "pivot"),
        chunk_id,
        n_paired_chunks,
    )


def _replicate_to_tiles(
    sets: DataFrame, chunk_id: Column, n_paired_chunks: Column
) -> DataFrame:
    """Replicate each set to the tiles pairing its chunk with the first ``n_paired_chunks`` chunks."""
    paired = sets.withColumn("own", chunk_id)
    paired = paired.withColumn("other", explode(sequence(lit(0), n_paired_chunks - 1)))
    left = least("own", "other").alias("left")
    right = greatest("own", "other").alias("right")
    return paired.select("pivot", "doc_id", left, right, "own", "component_id")


def _chunk_counts(sets: DataFrame, chunk_shingles: int) -> DataFrame:
    return pin(
        sets.groupBy("pivot").agg(ceil(F.sum("load") / chunk_shingles).alias("chunks"))
    )


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_chunks)
