"""Imputation, peak-season flags and six-hour means for the hourly weather history.

Missing values are imputed with the site-day mean, falling back to the site mean and then the
global mean. All values are rounded to two decimals. A site's peak season is its three hottest and
three coldest months.

Raw rows are first pre-aggregated to sums and counts per site and day, or site and block. Window
functions for fallback means and month ranks run over these aggregates, so a window partition has
at most four rows per calendar day, regardless of how many observations or duplicates a site sends.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    dense_rank,
    desc,
    inline,
    least,
    lit,
    month,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from blockwatt.functions.calendar import (
    HOUR_SECONDS,
    block_columns,
    block_floor,
    hour_bit,
    utc_date,
)
from blockwatt.functions.numbers import (
    round_float_noise,
    round_mean_two_decimals,
    nan_to_null,
    round_two_decimals,
)
from blockwatt.operators.lookups import join_lookup
from blockwatt.operators.versions import date_cutoff
from blockwatt.schemas import BLOCK_MEANS, MEASURES, SITE_BLOCK_KEY

PEAK_MONTHS_PER_EXTREME = 3


def prepare_weather(weather: DataFrame, learn_until: Column | None = None) -> DataFrame:
    """Impute and round the measures in each weather row, and add the peak-season flag.

    If ``learn_until`` is set, site means, global means and peak months use only dates up to and
    including it. Rows with a null timestamp form one group per site and are never in peak season.
    """
    daily_stats = _with_seasons(
        _with_fill_values(_aggregate_daily_stats(weather), weather, learn_until),
        learn_until,
    )
    fill_columns = (f"{measure}_fill" for measure in MEASURES)
    lookup = daily_stats.select(
        "site_id",
        _date_join_key(col("date")),
        "rows",
        "month",
        "season_peak",
        *fill_columns,
    )
    keyed_weather = weather.select("*", _date_join_key(utc_date("ts")))
    return join_lookup(keyed_weather, lookup, ["site_id", "_day"]).select(
        "site_id",
        "month",
        col("ts").alias("timestamp"),
        *(
            coalesce(round_two_decimals(nan_to_null(measure)), f"{measure}_fill").alias(
                measure
            )
            for measure in MEASURES
        ),
        "season_peak",
    )


def prepare_held_out_weather(
    weather: DataFrame, train_fraction: float = 0.8
) -> DataFrame:
    """Prepare weather for the holdout period using only training-period statistics."""
    timestamped = weather.filter(col("ts").isNotNull())
    last_train_date = (
        date_cutoff(timestamped, utc_date("ts"), train_fraction).first().cutoff_date
    )
    cutoff = lit(last_train_date).cast("date")
    return prepare_weather(timestamped, learn_until=cutoff).filter(
        utc_date("timestamp") > cutoff
    )


def aggregate_history_blocks(weather: DataFrame) -> DataFrame:
    """Average the prepared weather per site and block, including partial blocks."""
    block_stats = (
        weather.groupBy("site_id", block_floor("ts").alias("_start"))
        .agg(
            *_partial_aggregates(),
            _count_distinct_timestamps().alias("weather_rows_in_block"),
        )
        .withColumns(block_columns("_start"))
    )
    blocks = _with_seasons(_with_fill_values(block_stats, weather)).filter(
        col("date").isNotNull()
    )
    return blocks.select(
        *SITE_BLOCK_KEY,
        *(
            (_imputed_sum(measure) / col("rows")).alias(mean_column)
            for measure, mean_column in BLOCK_MEANS.items()
        ),
        "season_peak",
        "weather_rows_in_block",
    )


def rank_months_by_temperature(weather: DataFrame) -> DataFrame:
    """Return mean temperature, ranks and the peak-season flag per site and month, across years."""
    daily_stats = _with_seasons(
        _with_fill_values(_aggregate_daily_stats(weather), weather)
    )
    columns = (
        "site_id",
        "month",
        "avg_air_temp",
        "hot_rank",
        "cold_rank",
        "season_peak",
    )
    return daily_stats.filter(col("month").isNotNull()).select(*columns).distinct()


def count_fill_sources(weather: DataFrame) -> DataFrame:
    """Count observed values and values imputed by each fallback, per site and measure."""
    site_window = Window.partitionBy("site_id")
    measure_structs = [
        struct(
            lit(measure).alias("measure"),
            col(f"{measure}_count").alias("observed"),
            when(col(f"{measure}_count") > 0, "day_filled")
            .when(col(f"{measure}_at_site") > 0, "site_filled")
            .when(col(f"_overall.{measure}").isNotNull(), "global_filled")
            .otherwise("unfilled")
            .alias("source"),
        )
        for measure in MEASURES
    ]
    missing_count = col("rows") - col("observed")
    return (
        _aggregate_daily_stats(weather)
        .withColumns(
            {f"{m}_at_site": F.sum(f"{m}_count").over(site_window) for m in MEASURES}
        )
        .withColumn("_overall", _overall_means(weather))
        .select("site_id", "rows", inline(array(*measure_structs)))
        .groupBy("site_id", "measure")
        .agg(
            F.sum("observed").alias("observed_rows"),
            *(
                F.sum(when(col("source") == source, missing_count).otherwise(0)).alias(
                    source
                )
                for source in ("day_filled", "site_filled", "global_filled", "unfilled")
            ),
        )
    )


def _date_join_key(date: Column) -> Column:
    """Convert a date to a null-safe join key, using a sentinel for null dates."""
    return coalesce(unix_date(date), lit(-(2**31))).alias("_day")


def _partial_aggregates() -> list[Column]:
    aggregates = [F.count("*").alias("rows")]
    for measure in MEASURES:
        value = nan_to_null(measure)
        aggregates += [
            F.count(value).alias(f"{measure}_count"),
            F.sum(value).alias(f"{measure}_sum"),
            F.sum(round_two_decimals(value)).alias(f"{measure}_rounded_sum"),
        ]
    return aggregates


def _count_distinct_timestamps() -> Column:
    """Count a block's distinct timestamps. Whole hours use a bitmask merged before the shuffle."""
    on_the_hour = unix_micros("ts") % (HOUR_SECONDS * 1_000_000) == 0
    hour_mask = bit_or(when(on_the_hour, hour_bit("ts")).otherwise(0))
    return bit_count(hour_mask) + count_distinct(when(~on_the_hour, col("ts")))


def _aggregate_daily_stats(weather: DataFrame) -> DataFrame:
    return weather.groupBy("site_id", utc_date("ts").alias("date")).agg(
        *_partial_aggregates()
    )


def _overall_means(weather: DataFrame) -> Column:
    return weather.agg(
        struct(*(avg(nan_to_null(m)).alias(m) for m in MEASURES))
    ).scalar()


def _in_training_period(date: Column, learn_until: Column | None) -> Column:
    return lit(True) if learn_until is None else date <= learn_until


def _mean_over_window(
    window: WindowSpec, total: Column, count: Column, condition: Column
) -> Column:
    return try_divide(
        F.sum(when(condition, total)).over(window),
        F.sum(when(condition, count)).over(window),
    )


def _with_fill_values(
    stats: DataFrame, weather: DataFrame, learn_until: Column | None = None
) -> DataFrame:
    """Add ``<measure>_fill`` columns holding the rounded imputation value for each group."""
    site_window = Window.partitionBy("site_id")
    day_window = Window.partitionBy("site_id", "date")
    is_training = _in_training_period(col("date"), learn_until)
    global_means = _overall_means(
        weather.filter(_in_training_period(utc_date("ts"), learn_until))
    )

    def window_mean(measure: str, window: WindowSpec, condition: Column) -> Column:
        return _mean_over_window(
            window, col(f"{measure}_sum"), col(f"{measure}_count"), condition
        )

    def get_fill_value(measure: str) -> Column:
        fallback_mean = coalesce(
            f"{measure}_day", f"{measure}_site", f"_overall.{measure}"
        )
        return round_mean_two_decimals(fallback_mean)

    # The site window comes first so that the day and month windows reuse its shuffle.
    return (
        stats.withColumns(
            {f"{m}_site": window_mean(m, site_window, is_training) for m in MEASURES}
        )
        .withColumns(
            {f"{m}_day": window_mean(m, day_window, lit(True)) for m in MEASURES}
        )
        .withColumn("_overall", global_means)
        .withColumns({f"{m}_fill": get_fill_value(m) for m in MEASURES})
    )


def _imputed_sum(measure: str) -> Column:
    missing_count = col("rows") - col(f"{measure}_count")
    return coalesce(f"{measure}_rounded_sum", lit(0.0)) + missing_count * col(
        f"{measure}_fill"
    )


def _with_seasons(stats: DataFrame, learn_until: Column | None = None) -> DataFrame:
    """Add the month, its mean imputed temperature, its hot and cold ranks, and ``season_peak``."""
    month_window = Window.partitionBy("site_id", "month")
    is_training = (
        _in_training_period(col("date"), learn_until) & col("date").isNotNull()
    )
    month_mean = _mean_over_window(
        month_window, _imputed_sum("air_temperature"), col("rows"), is_training
    )

    def rank_months(temperature_order: Column) -> Column:
        order_by = (desc("_is_ranked"), temperature_order, "month")
        return dense_rank().over(Window.partitionBy("site_id").orderBy(*order_by))

    temperature = round_float_noise("avg_air_temp")
    is_peak = col("_is_ranked") & (
        least("hot_rank", "cold_rank") <= PEAK_MONTHS_PER_EXTREME
    )
    return (
        stats.withColumn("month", month("date"))
        .withColumns(
            {
                "avg_air_temp": month_mean,
                "_is_ranked": F.max(is_training).over(month_window),
            }
        )
        .withColumn("hot_rank", rank_months(temperature.desc_nulls_last()))
        .withColumn("cold_rank", rank_months(temperature.asc_nulls_last()))
        .withColumn("season_peak", is_peak.cast("int"))
    )
