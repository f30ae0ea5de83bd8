"""Assign rows to shards using consistent hashing with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each
shard has many virtual nodes on the ring, and a key maps to the first node clockwise from its hash.
If that shard is full, the key overflows clockwise to the next node whose shard has capacity.

All keys in an *arc*, the hash range ending at a node, follow the same probe sequence. Allocation
therefore needs only a count per arc and each row's row number within its arc. All row-level work
uses built-in DataFrame functions.
"""

import json
import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    from_json,
    lag,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from blockwatt.llm.frames import ROW_COLUMN, pin, unpack_rows, pack_rows
from blockwatt.operators.ordering import with_row_number

# Limits the ring size, which also bounds the two broadcast tables and the collected counts.
MAX_NODES = 1 << 20
_RING_BITS = 62


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack,
    shard sizes differ by at most one. Adding a shard moves only its share of the rows, plus some of
    the few overflow rows. The result depends only on the keys, not on their partitioning. The input
    is read more than once, so ``df`` must be deterministic, ideally a stored table.

    Null keys are hashed like any other. Rows with duplicate keys each get a slot, in unspecified
    order, and overflow normally, so a hot key cannot skew the shards. Text content is not
    inspected, and empty input returns no rows.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_NODES
        or slack < 0
    ):
        raise ValueError(
            f"the ring must have 1 to {MAX_NODES} nodes, and slack cannot be negative"
        )
    ring_df = pin(build_hash_ring(df.sparkSession, num_shards, virtual_nodes, seed))
    hashed_df = pack_rows(df, ring_position(seed, col(key_col)).alias("position"))
    with_arc_df = _with_arc(hashed_df, ring_df, num_shards * virtual_nodes)

    arcs = sorted(
        ring_df.join(with_arc_df.groupBy("arc").count(), "arc", "left")
        .fillna(0)
        .collect()
    )
    allocations = allocate_slots(
        [arc.shard for arc in arcs], [arc["count"] for arc in arcs], slack
    )
    return _assign_slots(
        with_row_number(with_arc_df, "place", ["position"], by=["arc"]),
        list(allocations),
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def ring_position(seed: int, *cols: Column) -> Column:
    """Hash a key or virtual node to its position on the ring."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 64 - _RING_BITS)


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int, seed: int
) -> DataFrame:
    """Return the virtual nodes in clockwise order. Each ``arc`` covers the range ``(low, high]``."""
    shard = col("id") % num_shards
    replica = floor(col("id") / num_shards)
    nodes_df = spark.range(num_shards * virtual_nodes, numPartitions=1).select(
        shard.cast("int").alias("shard"),
        ring_position(seed, shard, replica).alias("high"),
    )
    ring_order = Window.orderBy("high", "shard")
    arc = row_number().over(ring_order) - 1
    low = lag("high", 1, -1).over(ring_order)
    return nodes_df.select(arc.alias("arc"), "shard", low.alias("low"), "high")


def allocate_slots(
    arc_shards: list[int], arc_counts: list[int], slack: float
) -> Iterator[list[int]]:
    """Allocate shard slots to each arc's keys, given each arc's shard and key count.

    Yields ``[arc, keys already assigned, keys in this allocation, shard, first slot]``. Every arc
    tries its own shard first, so only the overflow from full shards is reassigned.
    """
    demand = Counter()
    for shard, count in zip(arc_shards, arc_counts):
        demand[shard] += count
    capacity = _shard_capacities(demand, slack)
    loads = Counter()
    assigned_counts = [0] * len(arc_shards)
    for probe_offsets in (range(1), range(1, len(arc_shards))):
        for arc, count in enumerate(arc_counts):
            for offset in probe_offsets:
                if assigned_counts[arc] == count:
                    break
                shard = arc_shards[(arc + offset) % len(arc_shards)]
                if num_slots := min(
                    count - assigned_counts[arc], capacity[shard] - loads[shard]
                ):
                    yield [arc, assigned_counts[arc], num_slots, shard, loads[shard]]
                    assigned_counts[arc] += num_slots
                    loads[shard] += num_slots


def _shard_capacities(demand: Counter, slack: float) -> dict[int, int]:
    """Return each shard's capacity. With zero slack, the highest-demand shards get the remainder."""
    if slack:
        return dict.fromkeys(
            demand, math.ceil((1 + slack) * demand.total() / len(demand))
        )
    base, remainder = divmod(demand.total(), len(demand))
    return {
        shard: base + (rank < remainder)
        for rank, (shard, _) in enumerate(demand.most_common())
    }


def _with_arc(hashed_df: DataFrame, ring_df: DataFrame, num_nodes: int) -> DataFrame:
    """Add each key's arc using a range join on equal-width bins, about one per node."""
    shift = _RING_BITS - num_nodes.bit_length()
    wraparound_df = ring_df.agg(lit(0), F.max("high"), lit((1 << _RING_BITS) - 1))
    arcs_df = ring_df.select("arc", "low", "high").union(wraparound_df)
    overlapping_bins = sequence(shiftright("low", shift), shiftright("high", shift))
    bins_df = broadcast(arcs_df.withColumn("cell", explode(overlapping_bins)))
    position = col("position")
    in_arc = (position > col("low")) & (position <= col("high"))
    joined_df = hashed_df.join(
        bins_df, (shiftright(position, shift) == col("cell")) & in_arc
    )
    return joined_df.select(ROW_COLUMN, "position", "arc")


def _assign_slots(numbered_df: DataFrame, allocations: list[list[int]]) -> DataFrame:
    column_names = ["arc", "seated", "taken", "shard", "first_slot"]
    allocation = explode(from_json(lit(json.dumps(allocations)), "array<array<long>>"))
    lookup_df = numbered_df.sparkSession.range(1, numPartitions=1).select(
        allocation.alias("move")
    )
    lookup_df = pin(
        lookup_df.select(
            *(col("move")[i].alias(name) for i, name in enumerate(column_names))
        )
    )
    offset = col("place") - 1 - col("seated")
    joined_df = numbered_df.join(broadcast(lookup_df), "arc").filter(
        (offset >= 0) & (offset < col("taken"))
    )
    assignment_cols = {
        "shard": col("shard").cast("int"),
        "slot": col("first_slot") + offset,
    }
    return unpack_rows(joined_df.withColumns(assignment_cols), "shard", "slot")
