"""Daily rollups of building forecasts and site-day completeness checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from blockwatt.functions.calendar import block_bit, missing_blocks, observed_blocks
from blockwatt.functions.keys import record_identity, record_key
from blockwatt.functions.numbers import sum_or_zero
from blockwatt.operators.buildings import SaltedRegister, building_sites
from blockwatt.operators.versions import filter_recent_days
from blockwatt.schemas import (
    BUILDING_DAY_KEY,
    HOUR_BLOCKS,
    SITE_DAILY_RECORD,
    SITE_DAY_KEY,
)
from blockwatt.sources.storage import materialize

ENERGY = "energy_consumption_6h"
LABEL_LISTS = ("observed_hour_blocks", "missing_hour_blocks")


def site_day_totals(blocks: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum deduplicated building blocks per site and date, using fixed-size aggregation state.

    A row with ``is_counted`` set to false is a tombstone for a block removed from that day. Its
    event time is used only if the day has no remaining blocks.
    """
    is_counted = col("is_counted") if "is_counted" in blocks.columns else lit(True)
    event_time = coalesce(
        F.max(when(is_counted, col("event_time"))), F.max("event_time")
    )
    return blocks.groupBy(*SITE_DAY_KEY, *extra_keys).agg(
        F.sum(ENERGY).alias("daily_consumption_site"),
        event_time.alias("event_time"),
        F.min("wdw_start").alias("wdw_start"),
        F.max("wdw_end").alias("wdw_end"),
        count_if(is_counted).alias("building_block_count"),
        bit_or(block_bit(col("hour_block"))).alias("block_bits"),
    )


def with_completeness(totals: DataFrame, site_counts: DataFrame) -> DataFrame:
    """Convert site-day totals to full site-day records with completeness flags.

    A day is complete when it has all four hour blocks and at least four forecasts per registered
    building. For an unregistered site, completeness is null once all hour blocks have arrived.
    """
    block_mask = col("block_bits")
    has_all_blocks = bit_count(block_mask) == len(HOUR_BLOCKS)
    has_expected_count = col("building_block_count") >= col("expected_block_count")
    derived_columns = {
        "hour_block_count": bit_count(block_mask).cast("long"),
        "observed_hour_blocks": observed_blocks(block_mask),
        "missing_hour_blocks": missing_blocks(block_mask),
        "has_all_hour_blocks": has_all_blocks,
        "is_complete_day": has_all_blocks & has_expected_count,
        "record_key": record_key(*SITE_DAY_KEY),
    }
    joined = totals.join(site_counts, "site_id", "left")
    return joined.withColumns(derived_columns).select(*SITE_DAILY_RECORD.names)


def format_label_list(name: str) -> Column:
    """Format a label array as a comma-separated string, for tools without array support."""
    return array_join(name, ",").alias(name)


def format_label_columns(site_days: DataFrame) -> DataFrame:
    """Format the observed and missing hour block arrays as comma-separated strings."""
    return site_days.withColumns(
        {name: format_label_list(name) for name in LABEL_LISTS}
    )


def building_day_totals(messages: DataFrame, days: int | None = None) -> DataFrame:
    """Sum the last-arrived version of each block per building and date; null energy counts as 0.

    If ``days`` is set, keep only that many days, ending at the maximum date across all messages,
    including superseded ones.
    """
    totals = (
        messages.groupBy(record_identity(col("record_key"), col("seq")))
        .agg(
            max_by(struct(*BUILDING_DAY_KEY, ENERGY), "seq").alias("block"),
            F.max("date").alias("newest_date"),
        )
        .select("block.*", "newest_date")
        .groupBy(*BUILDING_DAY_KEY)
        .agg(
            sum_or_zero(ENERGY).alias("predicted_daily"),
            count("*").alias("block_count"),
            F.max("newest_date").alias("newest_date"),
        )
    )
    if days is not None:
        totals = filter_recent_days(materialize(totals), days, newest="newest_date")
    return totals.drop("newest_date")


def find_missing_blocks(blocks: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return the missing building forecasts for each site-day in the deduplicated ``blocks``."""
    observed = materialize(
        blocks.groupBy(*BUILDING_DAY_KEY).agg(
            bit_or(block_bit(col("hour_block"))).alias("bits")
        )
    )
    site_days = observed.groupBy(*SITE_DAY_KEY).agg(bit_or("bits").alias("site_bits"))
    expected = SaltedRegister.of(building_sites(buildings)).fan_out(site_days)
    missing_site_wide = col("site_bits").bitwiseAND(block_bit(col("hour_block"))) == 0
    return (
        expected.join(observed, list(BUILDING_DAY_KEY), "left")
        .withColumn("hour_block", explode(missing_blocks(coalesce("bits", lit(0)))))
        .withColumn("whole_block_missing", missing_site_wide)
        .select(*SITE_DAY_KEY, "building_id", "hour_block", "whole_block_missing")
    )


def correction_drift(messages: DataFrame) -> DataFrame:
    """Compare site-day totals computed from the first and last version of each block."""
    energy = coalesce(ENERGY, lit(0.0))
    return (
        messages.groupBy("record_key")
        .agg(
            min_by(struct(*SITE_DAY_KEY, energy.alias("first_energy")), "seq").alias(
                "first"
            ),
            max_by(energy, "seq").alias("last_energy"),
        )
        .select("first.*", "last_energy")
        .groupBy(*SITE_DAY_KEY)
        .agg(
            count("*").alias("block_count"),
            count_if(col("first_energy") != col("last_energy")).alias("changed_blocks"),
            F.sum("first_energy").alias("first_total"),
            F.sum("last_energy").alias("last_total"),
        )
    )
