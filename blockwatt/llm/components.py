"""Distributed connected components for graphs too large for one machine.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Each step is a partial aggregate and a join, so a node may have any degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from blockwatt.llm.frames import RollingCheckpoint, pin


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Find the components of a two-column edge list, returning ``doc_id`` and ``component_id``.

    The component id is the smallest id in the component. That node itself has no output row.
    """
    checkpoint = RollingCheckpoint()
    edges_df = checkpoint.pin(_canonicalize_edges(pairs_df))
    while not _is_star_forest(edges_df):
        edges_df = checkpoint.pin(_small_star(checkpoint.pin(_large_star(edges_df))))
    return edges_df.toDF("doc_id", "component_id")


def _canonicalize_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.toDF("a", "b").filter(col("a") != col("b"))
    return (
        edges_df.select(greatest("a", "b"), least("a", "b"))
        .toDF("high", "low")
        .distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return pin(
        edges_df.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df), col("low") == col("node"), "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), col("high") == col("node"))
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(joined_df.select(source_node, "lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_by_node = edges_df.unpivot([], ["high", "low"], "end", "node").groupBy(
        "node"
    )
    degrees_df = endpoints_by_node.agg(
        bool_or(col("end") == "high").alias("leaf"), count("*").alias("links")
    )
    return degrees_df.filter(col("leaf") & (col("links") > 1)).count() == 0
