"""DuckDB SQL for the contents of the bronze, silver and gold tables.

Lowercase names are common table expressions (CTEs) for use in a ``WITH`` clause.
"""

from blockwatt import schemas
from blockwatt.plans import ingest_sql
from blockwatt.plans.forecasts_sql import live_blocks_where, scored_from
from blockwatt.plans.ingest_sql import select_list_sql, latest_per_key_sql
from blockwatt.plans.streams_sql import WEATHER_RECORD_KEY, in_second_half
from blockwatt.plans.weather_sql import MEAN_LIST, MEASURE_LIST, block_of, recorded
from blockwatt.sources.messages import FEEDS

metered_days = f"""readings AS (
        SELECT building_id, make_timestamp(epoch_us(ts))::DATE AS date,
            coalesce({recorded("meter_value")}, 0) AS energy
        FROM live_meters WHERE ts IS NOT NULL),
    metered_building_days AS (
        SELECT building_id, date, sum(energy) AS real_daily FROM readings GROUP BY ALL),
    metered_site_days AS (
        SELECT site_id, date, sum(energy) AS real_daily FROM readings
            JOIN (SELECT DISTINCT building_id, site_id FROM live_buildings) USING (building_id)
        GROUP BY ALL)"""


def _format_labels_sql(column: str) -> str:
    joined = f"coalesce(list_aggregate({column}, 'string_agg', ','), '')"
    return f"CASE WHEN {column} IS NOT NULL THEN {joined} END AS {column}"


BRONZE_WEATHER_UPSERT = f"""
WITH {ingest_sql.weather_messages}
SELECT {select_list_sql(schemas.BRONZE_WEATHER)} FROM (
    SELECT *, {block_of('"timestamp"')}, hour("timestamp")::INTEGER AS hour,
        {WEATHER_RECORD_KEY} AS weather_record_key
    FROM weather_messages WHERE first_missing IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY weather_record_key ORDER BY weather_ts DESC, seq DESC) = 1"""

SILVER_WEATHER_UPSERT = f"""
WITH {ingest_sql.weather_block_messages}
SELECT {select_list_sql(schemas.WEATHER_BLOCK_RECORD)}
FROM {latest_per_key_sql("weather_block_messages", key=("site_id", "date", "hour_block"))}"""

GOLD_PREDICTIONS_UPSERT = f"""
WITH {ingest_sql.prediction_messages}
SELECT {select_list_sql(schemas.PREDICTION_RECORD)} FROM {latest_per_key_sql("prediction_messages")}"""

GOLD_SITE_DAILY_UPSERT = f"""
WITH {ingest_sql.site_daily_messages}
SELECT * REPLACE ({_format_labels_sql("observed_hour_blocks")}, {_format_labels_sql("missing_hour_blocks")})
FROM (SELECT {select_list_sql(schemas.SITE_DAILY_RECORD)} FROM {latest_per_key_sql("site_daily_messages")})"""

GOLD_BUILDING_BLOCKS_MERGE = f"""
WITH {ingest_sql.building_block_messages},
    first_half AS (FROM building_block_messages WHERE NOT {in_second_half("building_block_feed")})
SELECT {select_list_sql(schemas.BUILDING_BLOCK_RECORD)}, CASE
    WHEN record_key NOT IN (SELECT record_key FROM {latest_per_key_sql("first_half")}) THEN 'inserted'
    WHEN {in_second_half("building_block_feed")} THEN 'updated' ELSE 'kept' END AS outcome
FROM {latest_per_key_sql("building_block_messages")}"""

LAKEHOUSE_SINK_JOB = f"""
SELECT 'bronze_weather_hourly' AS table_name, weather_record_key AS record_key,
    site_id, date, event_time, air_temperature AS main_value
FROM ({BRONZE_WEATHER_UPSERT})
UNION ALL
SELECT 'silver_weather_6h', concat_ws('|', site_id, date, hour_block),
    site_id, date, event_time, avg_air_temperature_6h
FROM ({SILVER_WEATHER_UPSERT})
UNION ALL
SELECT 'gold_predictions', record_key, site_id, date, event_time, prediction
FROM ({GOLD_PREDICTIONS_UPSERT})
UNION ALL
SELECT 'gold_building_6h', record_key, site_id, date, event_time, energy_consumption_6h
FROM ({GOLD_BUILDING_BLOCKS_MERGE})
UNION ALL
SELECT 'gold_site_daily', record_key, site_id, date, event_time, daily_consumption_site
FROM ({GOLD_SITE_DAILY_UPSERT})"""

SERVING_CHAIN_JOB = f"""
WITH {live_blocks_where()}, {scored_from("live_blocks")}, {metered_days},
    totals AS (
        SELECT site_id, date, sum(prediction) AS predicted_daily, count(*) AS building_block_count,
            count(DISTINCT hour_block) AS hour_block_count
        FROM scored GROUP BY ALL)
SELECT totals.*,
    hour_block_count = 4 AND building_block_count >= expected_block_count AS is_complete_day,
    real_daily
FROM totals JOIN site_sizes USING (site_id) LEFT JOIN metered_site_days USING (site_id, date)"""

_SITE_STATS = f"""
    SELECT table_name, site_id, count(*) AS records, sum(main_value) AS total
    FROM ({LAKEHOUSE_SINK_JOB}) GROUP BY ALL"""

# Within a statement, these CTEs shadow each full feed log with its first half.
_first_halves = ", ".join(
    f"{log} AS (FROM main.{log} WHERE NOT {in_second_half(f'main.{log}')})"
    for log in (feed.archive for feed in FEEDS)
)

LAKEHOUSE_SNAPSHOT_JOB = f"""
SELECT table_name, site_id,
    coalesce(saved.records, 0) AS snapshot_records, saved.total AS snapshot_total,
    coalesce(last.records, 0) AS final_records, last.total AS final_total
FROM (WITH {_first_halves} {_SITE_STATS}) saved
    FULL JOIN ({_SITE_STATS}) last USING (table_name, site_id)"""

BRONZE_RESTATEMENT_JOB = f"""
WITH {live_blocks_where()},
    bronze AS ({BRONZE_WEATHER_UPSERT}),
    corrected AS (
        SELECT site_id, "timestamp", {MEASURE_LIST}, season_peak FROM bronze
        EXCEPT SELECT site_id, "timestamp", {MEASURE_LIST}, season_peak FROM observations),
    stored_blocks AS (
        SELECT site_id, date, hour_block, {MEAN_LIST}, max(season_peak) AS season_peak,
            count(is_corrected) AS corrections
        FROM bronze LEFT JOIN (SELECT site_id, "timestamp", true AS is_corrected FROM corrected)
            USING (site_id, "timestamp")
        GROUP BY site_id, date, hour_block HAVING count(*) >= 6),
    {scored_from("stored_blocks")}
SELECT site_id, date, building_block_count, corrected_observations,
    predicted_daily AS original_daily, restated_daily
FROM (SELECT site_id, date, sum(prediction) AS restated_daily FROM scored GROUP BY ALL)
    JOIN (SELECT site_id, date, sum(corrections)::BIGINT AS corrected_observations
        FROM stored_blocks GROUP BY ALL) USING (site_id, date)
    JOIN ({SERVING_CHAIN_JOB}) USING (site_id, date)"""
