"""Building dimension transforms and salted joins from site-level rows to buildings.

The building table grows with the data, so it never gets a broadcast hint: Spark broadcasts it
while its measured size allows and falls back to a shuffle join beyond that.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from blockwatt.functions.numbers import nan_to_null
from blockwatt.schemas import BUILDING_NUMERIC_COLUMNS, HOUR_BLOCKS, NUMERIC_FEATURES
from blockwatt.session import shuffle_partitions
from blockwatt.sources.storage import materialize

MODEL_ATTRIBUTES = tuple(
    name for name in BUILDING_NUMERIC_COLUMNS if name in NUMERIC_FEATURES
)

_SALT_BUCKETS_PER_TASK = 4
_MAX_LISTED_SITES = 100_000


def deduplicate_buildings(buildings: DataFrame) -> DataFrame:
    """Deduplicate by ``building_id``, keeping the minimum row so reruns are deterministic."""
    attributes = struct(*(name for name in buildings.columns if name != "building_id"))
    deduplicated = buildings.groupBy("building_id").agg(F.min(attributes).alias("_row"))
    return deduplicated.select("building_id", "_row.*")


def building_sites(buildings: DataFrame) -> DataFrame:
    """Return the ``site_id`` for each ``building_id``."""
    return deduplicate_buildings(buildings.select("building_id", "site_id"))


def is_scorable() -> Column:
    """Return whether a building row has every attribute the model requires."""
    is_complete = col("primary_use").isNotNull()
    for attribute in MODEL_ATTRIBUTES:
        is_complete &= nan_to_null(attribute).isNotNull()
    return is_complete


def scorable_buildings(buildings: DataFrame) -> DataFrame:
    """Return the deduplicated scorable buildings with their model attributes."""
    columns = ("site_id", "building_id", "primary_use", *MODEL_ATTRIBUTES)
    return deduplicate_buildings(buildings.filter(is_scorable()).select(*columns))


def site_counts(buildings: DataFrame) -> DataFrame:
    """Count buildings and expected daily forecasts per site, and flag fully scorable sites."""
    return (
        buildings.groupBy("site_id", "building_id")
        .agg(bool_or(is_scorable()).alias("scorable"))
        .groupBy("site_id")
        .agg(
            count("*").alias("site_building_count"),
            (count("*") * len(HOUR_BLOCKS)).alias("expected_block_count"),
            count_if("scorable").alias("scorable_count"),
            bool_and("scorable").alias("can_complete"),
        )
    )


@dataclass(frozen=True)
class SaltedRegister:
    """The building table salted into similarly sized buckets for joins on ``site_id`` alone.

    Such a join multiplies rows, so a large site would put most of the output into one task.
    Spark's skew handling misses this because it only checks input sizes. Sites that exceed the
    target bucket size are therefore split, and their rows are replicated for each salt value.
    """

    buildings: DataFrame
    large_sites: DataFrame

    @classmethod
    def of(cls, buildings: DataFrame) -> "SaltedRegister":
        """Salt a table that has one row per building."""
        num_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(
            buildings.sparkSession
        )
        total = buildings.agg(count("*")).scalar()
        large_sites = (
            buildings.groupBy("site_id")
            .count()
            .select("site_id", ceil(col("count") * num_buckets / total).alias("_lots"))
            .filter(col("_lots") > 1)
        )
        salt = pmod(xxhash64("building_id"), col("_lots"))
        return cls(_with_salt(buildings, large_sites, salt), large_sites)

    def materialized(self) -> "SaltedRegister":
        """Return a materialized copy for reuse across streaming micro-batches."""
        return SaltedRegister(
            materialize(self.buildings), materialize(self.large_sites)
        )

    def of_sites(self, site_rows: DataFrame, row_count: int) -> "SaltedRegister":
        """Filter to the sites in ``site_rows`` if its ``row_count`` is small enough to broadcast.

        This avoids shuffling a large building table for a small batch.
        """
        if row_count > _MAX_LISTED_SITES:
            return self
        sites = broadcast(site_rows.select("site_id"))
        return SaltedRegister(
            self.buildings.join(sites, "site_id", "left_semi"), self.large_sites
        )

    def fan_out(self, site_rows: DataFrame) -> DataFrame:
        """Join each row in ``site_rows`` to every building at its site."""
        exploded_salt = explode(sequence(lit(0).cast("long"), col("_lots") - 1))
        return (
            _with_salt(site_rows, self.large_sites, exploded_salt)
            .repartition(shuffle_partitions(site_rows.sparkSession), "site_id", "_lot")
            .join(self.buildings, ["site_id", "_lot"])
            .drop("_lot")
        )


def _with_salt(df: DataFrame, large_sites: DataFrame, salt: Column) -> DataFrame:
    # Safe to broadcast: each large site exceeds one bucket, so there are fewer of them than buckets.
    joined = df.join(broadcast(large_sites), "site_id", "left").fillna({"_lots": 1})
    return joined.withColumn("_lot", salt).drop("_lots")
