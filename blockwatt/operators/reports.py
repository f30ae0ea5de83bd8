"""Dashboard datasets: recent results and predicted versus actual daily energy.

These views use last-write-wins semantics based on arrival order, regardless of send time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, row_number

from blockwatt.functions.keys import natural_sort_keys, record_identity
from blockwatt.functions.numbers import is_finite
from blockwatt.operators import meters as metered
from blockwatt.operators.ordering import with_row_number
from blockwatt.operators.profiling import filter_series
from blockwatt.operators.rollups import ENERGY, building_day_totals
from blockwatt.operators.versions import latest_per_key, filter_recent_days, union_all
from blockwatt.schemas import BUILDING_DAY_KEY, SITE_DAY_KEY
from blockwatt.sources.messages import (
    BUILDING_BLOCKS,
    PREDICTIONS,
    SITE_DAILY,
    FeedSpec,
    decode,
    decode_valid_records,
)
from blockwatt.sources.storage import materialize

RETENTION_DAYS = 30
RECENT_PREDICTIONS = 5000

_SITE_DAY_VALUES = (
    "daily_consumption_site",
    "building_block_count",
    "hour_block_count",
    "is_complete_day",
)


@dataclass(frozen=True)
class RecentResults:
    """Dashboard views of the three result feeds, each with its own retention window."""

    read_messages: Callable[[FeedSpec], DataFrame]
    days: int = RETENTION_DAYS
    max_predictions: int = RECENT_PREDICTIONS

    @cached_property
    def predictions(self) -> DataFrame:
        """The most recently written forecasts."""
        return recent_predictions(self.read_messages(PREDICTIONS), self.max_predictions)

    @cached_property
    def building_days(self) -> DataFrame:
        """Predicted daily totals per building within the retention window."""
        blocks = valid_building_blocks(self.read_messages(BUILDING_BLOCKS))
        return building_day_totals(blocks, self.days)

    @cached_property
    def site_days(self) -> DataFrame:
        """Predicted daily totals per site within the retention window."""
        return recent_site_days(self.read_messages(SITE_DAILY), self.days)

    def feed_counts(self) -> DataFrame:
        """Count messages ``received`` (including invalid ones) and rows ``retained`` per feed."""
        return union_all(
            _retention_counts(feed.archive, self.read_messages(feed), view)
            for feed, view in self._views().items()
        )

    def entity_catalog(self) -> DataFrame:
        """Return the sites and buildings present in the retained rows."""
        return entity_catalog(list(self._views().values()))

    def selection(
        self, site_id: str | None, building_id: str | None
    ) -> list[str | None]:
        """Resolve the site and building IDs, falling back to the first catalog entries or None."""
        entities = materialize(_distinct_entities(list(self._views().values())))
        site_id = _resolve_entity_id(entities, "site_id", site_id)
        site_entities = entities.filter(col("site_id") == lit(site_id))
        return [site_id, _resolve_entity_id(site_entities, "building_id", building_id)]

    def _views(self) -> dict[FeedSpec, DataFrame]:
        return {
            PREDICTIONS: self.predictions,
            BUILDING_BLOCKS: self.building_days,
            SITE_DAILY: self.site_days,
        }


def recent_predictions(
    messages: DataFrame, limit: int = RECENT_PREDICTIONS
) -> DataFrame:
    """Return the ``limit`` most recently written forecasts, with ``recency`` 1 for the latest."""
    records = (
        decode(messages, PREDICTIONS)
        .filter("is_object")
        .select("seq", *PREDICTIONS.schema.names)
        .withColumn("_id", record_identity(col("record_key"), col("seq")))
    )
    latest = (
        latest_per_key(records, ["_id"]).drop("_id").orderBy(desc("seq")).limit(limit)
    )
    return latest.select(
        row_number().over(Window.orderBy(desc("seq"))).alias("recency"), "*"
    )


def valid_building_blocks(messages: DataFrame) -> DataFrame:
    """Decode the building block messages that have a site ID, building ID and date."""
    return decode_valid_records(
        messages, BUILDING_BLOCKS, BUILDING_DAY_KEY, ("record_key", ENERGY)
    )


def latest_site_days(messages: DataFrame) -> DataFrame:
    """Return the latest total per site and date, by arrival order."""
    records = decode_valid_records(messages, SITE_DAILY, SITE_DAY_KEY, _SITE_DAY_VALUES)
    return latest_per_key(records, SITE_DAY_KEY).drop("seq")


def recent_site_days(messages: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Return the latest total per site and date for the feed's most recent ``days``."""
    return filter_recent_days(materialize(latest_site_days(messages)), days)


def compare_site_days(
    site_days: DataFrame, meters: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Add ``predicted_daily`` and the metered ``real_daily``, dropping days without readings."""
    predicted = coalesce("daily_consumption_site", lit(0.0))
    actuals = metered.site_days(meters, buildings)
    return site_days.withColumn("predicted_daily", predicted).join(
        actuals, list(SITE_DAY_KEY)
    )


def compare_building_days(building_days: DataFrame, meters: DataFrame) -> DataFrame:
    """Join predicted and actual energy per building and date, dropping days without readings."""
    matched = building_days.join(metered.building_days(meters), ["building_id", "date"])
    return matched.select(*BUILDING_DAY_KEY, "predicted_daily", "real_daily")


def comparison_report(
    site_days: DataFrame,
    building_days: DataFrame,
    meters: DataFrame,
    buildings: DataFrame,
) -> DataFrame:
    """Union the site and building comparisons, labeling each row with its ``level``."""
    site_comparison = compare_site_days(site_days, meters, buildings)
    return _union_comparison_levels(
        site_comparison, compare_building_days(building_days, meters)
    )


def comparison_charts(
    recent: RecentResults,
    meters: DataFrame,
    buildings: DataFrame,
    site_id: str | None = None,
    building_id: str | None = None,
) -> DataFrame:
    """Return chart series for one site and one of its buildings, as resolved by ``selection``.

    Retention windows are computed over the full feeds, regardless of the selection.
    """
    site_id, building_id = recent.selection(site_id, building_id)
    is_site = col("site_id") == site_id
    is_building = col("building_id") == building_id
    site_comparison = compare_site_days(
        recent.site_days.filter(is_site), meters, buildings.filter(is_site)
    )
    building_days = recent.building_days.filter(is_site & is_building)
    combined = _union_comparison_levels(
        site_comparison,
        compare_building_days(building_days, meters.filter(is_building)),
    )
    return last_matched_days(combined, ["level"], recent.days)


def site_series(
    messages: DataFrame,
    meters: DataFrame,
    buildings: DataFrame,
    site_id: str | None = None,
) -> DataFrame:
    """Return the latest matched days, with no date cutoff, for all sites or the given one."""
    site_days = filter_series(latest_site_days(messages), site_id)
    comparison = compare_site_days(site_days, meters, filter_series(buildings, site_id))
    totals = comparison.select(*SITE_DAY_KEY, "predicted_daily", "real_daily")
    return last_matched_days(totals, ["site_id"])


def building_series(
    messages: DataFrame,
    meters: DataFrame,
    site_id: str | None = None,
    building_id: str | None = None,
) -> DataFrame:
    """Return the latest matched days, with no date cutoff, for all or the selected buildings."""
    totals = filter_series(
        building_day_totals(valid_building_blocks(messages)), site_id, building_id
    )
    comparison = compare_building_days(
        totals, filter_series(meters, building_id=building_id)
    )
    return last_matched_days(comparison, ["site_id", "building_id"])


def last_matched_days(
    comparison: DataFrame, series_keys: Sequence[str], limit: int = RETENTION_DAYS
) -> DataFrame:
    """Return the latest ``limit`` days per series with finite predicted and actual totals."""
    series_window = Window.partitionBy(*series_keys)
    return (
        comparison.filter(is_finite("predicted_daily") & is_finite("real_daily"))
        .withColumn("_age", row_number().over(series_window.orderBy(desc("date"))))
        .filter(col("_age") <= limit)
        .select(
            *comparison.columns,
            count("*").over(series_window).cast("int").alias("matched_days"),
            F.max("date").over(series_window).alias("latest_date"),
        )
    )


def entity_catalog(views: Sequence[DataFrame]) -> DataFrame:
    """Return the sites and buildings in ``views``, each numbered in natural sort order by ID.

    A site without buildings gets one row with a null ``building_id`` and ``building_place`` 0.
    """
    entities = materialize(_distinct_entities(views))
    counts = entities.groupBy("site_id").agg(count("building_id").alias("buildings"))
    sites = materialize(
        with_row_number(counts, "site_place", natural_sort_keys(col("site_id")))
    )
    buildings = with_row_number(
        entities.dropna(),
        "building_place",
        natural_sort_keys(col("building_id")),
        by=["site_id"],
    )
    # Avoid an outer join from sites: Spark could not split the skewed partition of a large site.
    empty_sites = counts.filter(col("buildings") == 0).select(
        "site_id", _null_building_id(), "buildings"
    )
    catalog = buildings.union(empty_sites).join(sites, "site_id")
    return catalog.select("site_id", "site_place", "building_id", "building_place")


def _union_comparison_levels(sites: DataFrame, buildings: DataFrame) -> DataFrame:
    return union_all(
        df.select(
            lit(level).alias("level"),
            "site_id",
            col(f"{level}_id").alias("entity_id"),
            "date",
            "predicted_daily",
            "real_daily",
        )
        for level, df in {"site": sites, "building": buildings}.items()
    )


def _null_building_id() -> Column:
    return lit(None).cast("string").alias("building_id")


def _distinct_entities(views: Sequence[DataFrame]) -> DataFrame:
    entities = union_all(
        view.select(
            "site_id",
            "building_id" if "building_id" in view.columns else _null_building_id(),
        )
        for view in views
    )
    return entities.dropna(subset=["site_id"]).distinct()


def _resolve_entity_id(
    entities: DataFrame, column: str, requested_id: str | None
) -> str | None:
    is_match = col(column).eqNullSafe(
        None if requested_id is None else str(requested_id)
    )
    ordered = entities.dropna(subset=column).orderBy(
        ~is_match, *natural_sort_keys(col(column))
    )
    return next((row[column] for row in ordered.take(1)), None)


def _retention_counts(
    feed_name: str, messages: DataFrame, retained: DataFrame
) -> DataFrame:
    is_message = col("is_message")
    tagged = messages.select(lit(True).alias("is_message")).union(
        retained.select(lit(False))
    )
    return tagged.agg(
        lit(feed_name).alias("feed"),
        count_if(is_message).alias("received"),
        count_if(~is_message).alias("retained"),
    )
