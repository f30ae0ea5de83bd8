"""Mix sources according to target weights, with a cap on the number of epochs per source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from blockwatt.llm.frames import ROW_COLUMN, join_null_safe, pin, unpack_rows, pack_rows
from blockwatt.llm.text import WORD_PATTERN
from blockwatt.operators.ordering import running_sum, with_row_number

# Documents are sampled by hash bucket, so only one bucket per source needs sorting.
_NUM_BUCKETS = 256


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the ``cycle`` weights to sources round-robin, in code point order with null last."""
    sources = pin(docs.select("source").distinct())
    ranked = with_row_number(sources, "place", [col("source").asc_nulls_last()])
    weight_idx = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), weight_idx).alias("weight")
    )


def compute_source_targets(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Allocate ``budget`` times the total ``size`` across sources by capped water-filling.

    Returns ``source``, ``source_size``, ``weight`` and ``target``. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed until no source exceeds its
    cap. If all sources are capped, the mix falls short of the budget. Null is treated as a regular
    source. Multiple weights for one source are summed, and a source without a positive, finite
    weight gets a target of 0.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    valid_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sizes = docs.groupBy("source").agg(F.sum(_non_negative_size()).alias("source_size"))
    sources = pin(
        join_null_safe(sizes, valid_weights, ["source"], "left").fillna({"weight": 0.0})
    )

    cap = col("source_size") * float(max_epochs)
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count


def plan_mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` of each row in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``size``; ``targets`` comes from
    ``compute_source_targets``. Each document is included once per full epoch of its source. For
    the fractional epoch, documents are sampled in a seeded order until the target is reached, so a
    source misses it by at most half a document. The result is deterministic for any partitioning.

    Rows with a null, zero or negative size count as 0 and are never included. Null ids are sampled
    normally. Duplicate rows are separate documents, and ties between rows that are equal in all
    three columns are broken arbitrarily. Empty input returns no rows.
    """
    # The epsilon stops floating-point error from flooring a whole number of epochs to one fewer.
    epochs = floor(coalesce(try_divide("target", "source_size"), lit(0)) + 1e-12)
    remainder = F.round(col("target") - epochs * col("source_size"), 3)
    sources = targets.withColumns({"epochs": epochs, "remainder": remainder})
    sample_key = xxhash64(lit(seed), "doc_id")
    bucket = pmod(sample_key, lit(_NUM_BUCKETS))
    rows = pack_rows(
        docs,
        "source",
        _non_negative_size().alias("size"),
        sample_key.alias("draw"),
        bucket.alias("lot"),
    )

    buckets = rows.groupBy("source", "lot").agg(F.sum("size").alias("lot_size"))
    cumulative_size = F.sum("lot_size").over(
        Window.partitionBy("source").orderBy("lot")
    )
    preceding_size = cumulative_size - col("lot_size")
    buckets = join_null_safe(buckets, sources, ["source"], "left")
    buckets = pin(
        buckets.withColumn(
            "room", coalesce(col("remainder") - preceding_size, lit(0.0))
        )
    )
    bucketed_rows = join_null_safe(rows, buckets, ["source", "lot"], "inner")

    remaining_budget = col("room")
    size = col("size")
    is_boundary_bucket = (remaining_budget > 0) & (remaining_budget < col("lot_size"))
    boundary_rows = bucketed_rows.filter(is_boundary_bucket).withColumn(
        "key", to_json(array("source"))
    )
    boundary_rows = running_sum(boundary_rows, size, ["draw", "size"], by=["key"])
    boundary_rows = boundary_rows.withColumn(
        "is_drawn", col("before") + size / 2 < remaining_budget
    )
    non_boundary_rows = bucketed_rows.filter(~is_boundary_bucket).withColumn(
        "is_drawn", remaining_budget > 0
    )

    copies = when(size > 0, col("epochs") + col("is_drawn").cast("long"))
    columns = [
        ROW_COLUMN,
        "source_size",
        "target",
        coalesce(copies, lit(0)).alias("copies"),
    ]
    mix_plan = non_boundary_rows.select(columns).union(boundary_rows.select(columns))
    return unpack_rows(mix_plan, "source_size", "target", "copies")


def repeat_rows(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a zero-based ``epoch``."""
    selected_rows = pack_rows(mix_plan.filter(col("copies") > 0), "copies")
    epoch = explode(sequence(lit(0), col("copies") - 1))
    return unpack_rows(selected_rows.withColumn("epoch", epoch), "epoch")


def _non_negative_size() -> Column:
    return greatest(col("size").cast("long"), lit(0))
