"""DuckDB SQL for the dashboard datasets."""

from blockwatt.plans.ingest_sql import (
    select_list_sql,
    prediction_messages,
    site_daily_messages,
)
from blockwatt.plans.lakehouse_sql import GOLD_SITE_DAILY_UPSERT, metered_days
from blockwatt.plans.streams_sql import STREAM_BUILDING_DAILY, building_days
from blockwatt.schemas import PREDICTION_RECORD


def _natural_order_sql(column: str) -> str:
    numeric_expr = (
        f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN {column} END::BIGNUM"
    )
    return f"{numeric_expr} NULLS LAST, {column}"


METERED_SITE_DAILY = f"WITH {metered_days} SELECT * FROM metered_site_days"

METERED_BUILDING_DAILY = f"WITH {metered_days} SELECT * FROM metered_building_days"

RECENT_PREDICTIONS = f"""
WITH {prediction_messages},
    counted AS (
        FROM prediction_messages WHERE is_object
        QUALIFY coalesce(record_key, '') = '' OR seq = max(seq) OVER (PARTITION BY record_key))
SELECT row_number() OVER (ORDER BY seq DESC)::INTEGER AS recency, seq,
    {select_list_sql(PREDICTION_RECORD)}
FROM counted QUALIFY recency <= 5000"""

RECENT_SITE_DAYS = f"""
WITH {site_daily_messages}
SELECT site_id, date, daily_consumption_site, building_block_count, hour_block_count,
    is_complete_day
FROM site_daily_messages WHERE site_id IS NOT NULL AND date IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY site_id, date) AND date > max(date) OVER () - 30"""

FORECAST_REPORT_JOB = f"""
WITH {building_days}, {metered_days}
SELECT 'site' AS level, site_id, site_id AS entity_id, date,
    coalesce(daily_consumption_site, 0) AS predicted_daily, real_daily
FROM ({RECENT_SITE_DAYS}) JOIN metered_site_days USING (site_id, date)
UNION ALL
SELECT 'building', site_id, building_id, date, predicted_daily, real_daily
FROM recent_building_days JOIN metered_building_days USING (building_id, date)"""

SITE_DAILY_COMPARISON = f"""
WITH {metered_days}
SELECT record_key, site_id, date, coalesce(daily_consumption_site, 0) AS predicted_daily,
    real_daily, is_complete_day
FROM ({GOLD_SITE_DAILY_UPSERT}) JOIN metered_site_days USING (site_id, date)"""

LAST_MATCHED_DAYS = f"""
WITH {building_days}, {metered_days}
SELECT site_id, building_id, date, predicted_daily, real_daily,
    least(count(*) OVER series, 30)::INTEGER AS matched_days, max(date) OVER series AS latest_date
FROM building_days JOIN metered_building_days USING (building_id, date)
WHERE isfinite(predicted_daily) AND isfinite(real_daily)
WINDOW series AS (PARTITION BY site_id, building_id)
QUALIFY row_number() OVER (PARTITION BY site_id, building_id ORDER BY date DESC) <= 30"""

FEED_COUNTS = "\nUNION ALL ".join(
    f"""SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS received, count(*) AS retained
    FROM ({retained_sql})"""
    for feed, retained_sql in (
        ("prediction_feed", RECENT_PREDICTIONS),
        ("building_block_feed", STREAM_BUILDING_DAILY),
        ("site_daily_feed", RECENT_SITE_DAYS),
    )
)

ENTITY_CATALOG = f"""
WITH entities AS (
        SELECT site_id, building_id FROM ({RECENT_PREDICTIONS})
        UNION SELECT site_id, building_id FROM ({STREAM_BUILDING_DAILY})
        UNION SELECT site_id, NULL FROM ({RECENT_SITE_DAYS})),
    listed AS (
        FROM entities WHERE site_id IS NOT NULL
        QUALIFY building_id IS NOT NULL OR count(building_id) OVER (PARTITION BY site_id) = 0)
SELECT site_id, dense_rank() OVER (ORDER BY {_natural_order_sql("site_id")}) AS site_place, building_id,
    count(building_id) OVER (PARTITION BY site_id ORDER BY {_natural_order_sql("building_id")})
        AS building_place
FROM listed"""

SITE_LAST_MATCHED_DAYS = f"""
WITH {site_daily_messages}, {metered_days}
SELECT site_id, date, coalesce(daily_consumption_site, 0) AS predicted_daily, real_daily,
    least(count(*) OVER series, 30)::INTEGER AS matched_days, max(date) OVER series AS latest_date
FROM (FROM site_daily_messages QUALIFY seq = max(seq) OVER (PARTITION BY site_id, date))
    JOIN metered_site_days USING (site_id, date)
WHERE isfinite(predicted_daily) AND isfinite(real_daily)
WINDOW series AS (PARTITION BY site_id)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date DESC) <= 30"""

SELECTED_COMPARISON_CHARTS = f"""
SELECT report.*, count(*) OVER chart::INTEGER AS matched_days, max(date) OVER chart AS latest_date
FROM ({FORECAST_REPORT_JOB}) report JOIN ({ENTITY_CATALOG}) USING (site_id)
WHERE site_place = 1 AND building_place <= 1 AND (level = 'site' OR entity_id = building_id)
    AND isfinite(predicted_daily) AND isfinite(real_daily)
WINDOW chart AS (PARTITION BY level)"""
