"""DuckDB SQL for the expected output of the streaming jobs after processing a full log.

Lower-case names are common table expressions to be placed after ``WITH``.
"""

from blockwatt.plans.forecasts_sql import (
    LABELS,
    countable_blocks,
    label_list_sql,
    live_blocks_where,
    live_register,
    scored_from,
)
from blockwatt.plans.ingest_sql import (
    building_block_messages,
    select_list_sql,
    latest_per_key_sql,
    all_not_null_sql,
    weather_messages,
)
from blockwatt.plans.weather_sql import MEASURE_LIST
from blockwatt.schemas import BUILDING_BLOCK_RECORD

WEATHER_RECORD_KEY = """site_id || '|' || strftime("timestamp", '%Y-%m-%d %H:%M:%S')"""

_PRECEDING_ROWS_WINDOW = "ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SECONDS_BEHIND = f"(epoch_us(max(event_time) OVER ({_PRECEDING_ROWS_WINDOW})) - epoch_us(event_time)) / 1e6"

building_days = f"""{building_block_messages},
    dated_blocks AS MATERIALIZED (
        FROM building_block_messages WHERE {all_not_null_sql("site_id", "building_id", "date")}),
    building_days AS (
        SELECT site_id, building_id, date,
            sum(coalesce(energy_consumption_6h, 0)) AS predicted_daily, count(*) AS block_count
        FROM (FROM dated_blocks
            QUALIFY coalesce(record_key, '') = '' OR seq = max(seq) OVER (PARTITION BY record_key))
        GROUP BY ALL),
    recent_building_days AS (
        FROM building_days WHERE date > (SELECT max(date) - 30 FROM dated_blocks))"""


def in_second_half(table: str) -> str:
    """Return a predicate that excludes the first half (rounded down) of the table by ``seq``."""
    return f"seq >= (SELECT list(seq ORDER BY seq)[count(*) // 2 + 1] FROM {table})"


def _site_day_totals_sql(blocks_table: str) -> str:
    return f"""
    SELECT totals.* EXCLUDE (seen), len(list_intersect(seen, {LABELS})) AS hour_block_count,
        {label_list_sql("list_contains(seen, label)")} AS observed_hour_blocks,
        {label_list_sql("NOT list_contains(seen, label)")} AS missing_hour_blocks,
        hour_block_count = 4 AS has_all_hour_blocks, site_building_count, expected_block_count,
        if(hour_block_count = 4, building_block_count >= expected_block_count, false)
            AS is_complete_day,
        site_id || '|' || date AS record_key
    FROM (
        SELECT site_id, date, sum(energy_consumption_6h) AS daily_consumption_site,
            max(event_time) AS event_time, min(wdw_start) AS wdw_start, max(wdw_end) AS wdw_end,
            count(*) AS building_block_count, list(DISTINCT hour_block) AS seen
        FROM {blocks_table} GROUP BY site_id, date) totals
    LEFT JOIN site_sizes USING (site_id)"""


STREAM_WEATHER_DEDUPE = f"""
WITH {live_blocks_where()}
SELECT site_id, "timestamp", {MEASURE_LIST}, season_peak, event_time, date, hour_block,
    {WEATHER_RECORD_KEY} AS weather_record_key, seq
FROM observations"""

# Late messages that a stream with a 24-hour lateness threshold is allowed to drop.
OBSERVATIONS_A_DAY_BEHIND = f"""
WITH {weather_messages}
SELECT seq FROM weather_messages WHERE first_missing IS NULL
QUALIFY "timestamp" <= max("timestamp") OVER ({_PRECEDING_ROWS_WINDOW}) - INTERVAL 24 HOURS"""

STREAM_BLOCK_DEDUPE = f"""
WITH {countable_blocks} SELECT {select_list_sql(BUILDING_BLOCK_RECORD)}, seq FROM first_blocks"""

STREAM_WEATHER_BLOCKS = f"WITH {live_blocks_where()} SELECT * FROM live_blocks"

STREAM_LIVE_START = f"""
WITH {live_blocks_where(in_second_half("weather_feed"))}
SELECT site_id, date, hour_block, avg_air_temperature_6h, event_time, weather_rows_in_block
FROM live_blocks"""

STREAM_SCORE_FAN_OUT = f"""
WITH {live_blocks_where()}, {scored_from("live_blocks")}
SELECT unnest(['predictions', 'building_blocks']) AS feed,
    concat_ws('|', building_id, date, hour_block) AS msg_key, site_id, date, hour_block,
    prediction AS main_value, event_time, weather_rows_in_block
FROM scored
UNION ALL
SELECT 'weather_blocks', concat_ws('|', site_id, date, hour_block), site_id, date, hour_block,
    avg_air_temperature_6h, event_time, weather_rows_in_block
FROM live_blocks"""

# Inference log totals that do not depend on batch boundaries or processing time.
INFERENCE_LOG_COUNTS = f"""
WITH {live_blocks_where()}, {scored_from("live_blocks")}
SELECT (SELECT count(*) FROM weather_feed) AS messages_read,
    (SELECT count(*) FROM observations) AS input_rows,
    (SELECT count(*) FROM live_blocks) AS weather_blocks,
    (SELECT count(*) FROM scored) AS prediction_rows"""

STREAM_SITE_DAILY_JOB = (
    f"WITH {countable_blocks}, {live_register} {_site_day_totals_sql('first_blocks')}"
)

STREAM_SITE_DAILY_CORRECTED = f"""
WITH {building_block_messages}, {live_register}
{_site_day_totals_sql(latest_per_key_sql("building_block_messages"))}"""

# The final total for each site-day when late forecasts are dropped.
ON_TIME_SITE_DAYS = f"""
WITH {countable_blocks}, {live_register},
    on_time AS (FROM countable_blocks QUALIFY coalesce({_SECONDS_BEHIND}, 0) < 120),
    counted AS (FROM on_time QUALIFY seq = min(seq) OVER (PARTITION BY record_key))
{_site_day_totals_sql("counted")}"""

STREAM_SITE_DAILY_RESTART = f"""
WITH {countable_blocks}
SELECT site_id, date, nullif(count(*) FILTER (NOT is_after_stop), 0) AS blocks_at_stop,
    sum(energy_consumption_6h) FILTER (NOT is_after_stop) AS total_at_stop,
    count(*) AS building_block_count, sum(energy_consumption_6h) AS daily_consumption_site
FROM (SELECT *, {in_second_half("building_block_feed")} AS is_after_stop FROM first_blocks)
GROUP BY site_id, date"""

STREAM_BUILDING_DAILY = f"WITH {building_days} SELECT * FROM recent_building_days"

STREAM_LATE_MESSAGES = f"""
WITH {weather_messages}, {countable_blocks}
SELECT 'weather_feed' AS feed, seq, site_id, event_time, {_SECONDS_BEHIND} AS seconds_behind,
    seq > min(seq) OVER (PARTITION BY site_id, "timestamp") AS is_repeat
FROM weather_messages WHERE first_missing IS NULL QUALIFY seconds_behind >= 5
UNION ALL
SELECT 'building_block_feed', seq, site_id, event_time, {_SECONDS_BEHIND} AS seconds_behind,
    seq > min(seq) OVER (PARTITION BY record_key)
FROM countable_blocks QUALIFY seconds_behind >= 120"""
