"""DuckDB SQL for batch forecasts and quality checks on published forecasts.

Lowercase names are common table expressions (CTEs) for use in a ``WITH`` clause.
"""

from blockwatt.plans.features_sql import meter_blocks_from
from blockwatt.plans.ingest_sql import (
    building_block_messages,
    latest_per_key_sql,
    prediction_messages,
    all_not_null_sql,
    weather_messages,
)
from blockwatt.plans.weather_sql import MEAN_LIST, block_of, history_blocks_from
from blockwatt.schemas import NUMERIC_FEATURES

LABELS = "['00-06', '06-12', '12-18', '18-24']"

live_register = """live_register AS (
        SELECT DISTINCT * EXCLUDE (row_id), coalesce(primary_use IS NOT NULL
            AND NOT isnan(floor_count + latent_y + latent_s + latent_r), false) AS is_scorable
        FROM live_buildings),
    site_sizes AS (
        SELECT site_id, count(*) AS site_building_count, 4 * count(*) AS expected_block_count,
            count(*) FILTER (is_scorable) AS scorable_count, bool_and(is_scorable) AS can_complete
        FROM live_register GROUP BY site_id)"""

countable_blocks = f"""{building_block_messages},
    countable_blocks AS MATERIALIZED (
        FROM building_block_messages
        WHERE {all_not_null_sql("record_key", "site_id", "building_id")}
            AND {all_not_null_sql("date", "hour_block", "event_time")}),
    first_blocks AS (FROM countable_blocks QUALIFY seq = min(seq) OVER (PARTITION BY record_key))"""

_forecast_actual_pairs = f"""{prediction_messages}, {meter_blocks_from("live_meters")},
    pairs AS (
        SELECT *, pow(ln(1 + greatest(prediction, 0)) - ln(1 + greatest(energy_6h, 0)), 2) AS error
        FROM {latest_per_key_sql("prediction_messages")} JOIN meter_blocks USING (building_id, date, hour_block)
        WHERE isfinite(prediction) AND energy_6h IS NOT NULL)"""


def live_blocks_where(condition: str = "true") -> str:
    """Build CTEs for valid ``observations`` matching ``condition`` and complete ``live_blocks``."""
    return f"""{weather_messages},
    observations AS (
        SELECT *, {block_of('"timestamp"')} FROM weather_messages
        WHERE first_missing IS NULL AND {condition}
        QUALIFY seq = min(seq) OVER (PARTITION BY site_id, "timestamp")),
    live_blocks AS (
        SELECT site_id, date, hour_block, {MEAN_LIST}, max(season_peak) AS season_peak,
            max(event_time) AS event_time, count(*) AS weather_rows_in_block
        FROM observations GROUP BY site_id, date, hour_block HAVING count(*) >= 6)"""


def scored_from(blocks: str) -> str:
    """Build the ``scored`` CTE, applying the fixed formula to each block and scorable building."""
    return f"""{live_register},
    scored AS (
        SELECT *, (isodow(date) >= 6)::DOUBLE AS is_weekend,
            10 * latent_s + 2 * floor_count - avg_air_temperature_6h + 5 * season_peak
                - 3 * is_weekend AS prediction
        FROM {blocks} JOIN live_register USING (site_id) WHERE is_scorable)"""


def label_list_sql(condition: str) -> str:
    """Build SQL listing each block ``label`` matching ``condition``, comma-separated in time order."""
    return f"coalesce(array_to_string([label FOR label IN {LABELS} IF {condition}], ','), '')"


SITE_BUILDING_COUNTS = f"WITH {live_register} SELECT * FROM site_sizes"

INCOMPLETE_WEATHER_BLOCKS = f"""
WITH {live_blocks_where()}
SELECT site_id, date, hour_block, weather_rows_in_block,
    coalesce(array_to_string([h FOR h IN range(hour_block[1:2]::INTEGER, hour_block[4:5]::INTEGER)
        IF NOT list_contains(hours, h)], ','), '') AS missing_hours
FROM (
    SELECT site_id, date, hour_block, count(*) AS weather_rows_in_block,
        list(hour("timestamp")) AS hours
    FROM observations GROUP BY ALL HAVING count(*) < 6)"""

SERVING_FEATURE_ROWS = f"""
WITH {live_blocks_where()}, {scored_from("live_blocks")}
SELECT building_id, date, hour_block, site_id, primary_use, {", ".join(NUMERIC_FEATURES)}
FROM scored"""

SITE_DAILY_FORECAST_BACKFILL = f"""
WITH {history_blocks_from("weather")},
    {scored_from("(FROM history_blocks WHERE weather_rows_in_block >= 6)")},
    totals AS (
        SELECT site_id, date, sum(prediction) AS daily_consumption_site,
            count(*) AS building_block_count, list(DISTINCT hour_block) AS seen
        FROM scored GROUP BY ALL)
SELECT site_id, date, daily_consumption_site, building_block_count,
    {label_list_sql("NOT list_contains(seen, label)")} AS missing_hour_blocks, expected_block_count,
    len(seen) = 4 AND building_block_count >= expected_block_count AS is_complete_day
FROM totals JOIN site_sizes USING (site_id)"""

FORECAST_RMSLE = f"""
WITH {_forecast_actual_pairs}
SELECT count(*) AS pair_count, sqrt(avg(error)) AS rmsle,
    count(*) FILTER (energy_6h > -1) AS raw_label_pair_count,
    sqrt(avg(pow(ln(1 + greatest(prediction, 0))
        - ln(CASE WHEN energy_6h > -1 THEN 1 + energy_6h END), 2))) AS raw_label_rmsle
FROM pairs"""

FORECAST_ERROR_BY_SEGMENT = f"""
WITH {_forecast_actual_pairs}, {live_register},
    segments AS (
        SELECT 'site_id' AS dimension, site_id AS segment, prediction, energy_6h, error FROM pairs
        UNION ALL SELECT 'hour_block', hour_block, prediction, energy_6h, error FROM pairs
        UNION ALL SELECT 'primary_use', primary_use, prediction, energy_6h, error
        FROM pairs JOIN live_register USING (building_id))
SELECT dimension, segment, count(*) AS pair_count, sum(prediction) AS predicted_total,
    sum(energy_6h) AS real_total, sqrt(avg(error)) AS rmsle
FROM segments WHERE segment IS NOT NULL GROUP BY ALL"""

MISSING_BUILDING_BLOCKS = f"""
WITH {countable_blocks}, {live_register},
    site_days AS (SELECT site_id, date, list(hour_block) AS seen FROM first_blocks GROUP BY ALL),
    expected AS (
        SELECT site_id, date, building_id, list_distinct(seen) AS seen,
            unnest({LABELS}) AS hour_block
        FROM site_days JOIN live_register USING (site_id))
SELECT site_id, date, building_id, hour_block,
    NOT list_contains(seen, hour_block) AS whole_block_missing
FROM expected ANTI JOIN first_blocks USING (site_id, date, building_id, hour_block)"""

SITE_TOTAL_RECONCILIATION = f"""
WITH {countable_blocks},
    last_blocks AS (FROM countable_blocks QUALIFY seq = max(seq) OVER (PARTITION BY record_key)),
    versions AS (
        SELECT f.site_id, f.date, coalesce(f.energy_consumption_6h, 0) AS first_energy,
            coalesce(l.energy_consumption_6h, 0) AS last_energy
        FROM first_blocks f JOIN last_blocks l USING (record_key))
SELECT site_id, date, count(*) AS block_count,
    count(*) FILTER (first_energy <> last_energy) AS changed_blocks,
    sum(first_energy) AS first_total, sum(last_energy) AS last_total
FROM versions GROUP BY ALL"""
