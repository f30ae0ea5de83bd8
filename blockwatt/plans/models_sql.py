"""DuckDB SQL for the train/test split, encoding and drift. Trained model predictions are not covered.

Lower-case names are common table expressions to be placed after ``WITH``.
"""

from blockwatt.plans.features_sql import plausible
from blockwatt.plans.forecasts_sql import SERVING_FEATURE_ROWS
from blockwatt.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES

_split = f"""{plausible},
    usable AS (
        SELECT *, (isodow(date) >= 6)::INTEGER AS is_weekend FROM plausible
        WHERE NOT isnan(energy_6h + floor_count + latent_y + latent_s + latent_r
            + avg_air_temperature_6h + avg_cloud_coverage_6h + avg_dew_temperature_6h)),
    train_dates AS (
        FROM (SELECT DISTINCT date FROM usable)
        QUALIFY row_number() OVER (ORDER BY date) <= greatest(1, count(*) OVER () * 8 // 10)),
    split AS MATERIALIZED (
        SELECT *, if(date <= cutoff_date, 'train', 'test') AS split_name
        FROM (SELECT *, (SELECT max(date) FROM train_dates) AS cutoff_date FROM usable))"""

_known_categories = f"""{_split},
    categories(feature, category, split_name) AS (
        SELECT 'hour_block', hour_block, split_name FROM split
        UNION ALL SELECT 'primary_use', primary_use, split_name FROM split
        UNION ALL SELECT 'site_id', site_id, split_name FROM split),
    known AS MATERIALIZED (
        SELECT feature, category,
            row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1 AS number,
            row_number() OVER (ORDER BY feature, count(*) DESC, category)::INTEGER + 8 AS slot
        FROM categories WHERE split_name = 'train' AND category IS NOT NULL
        GROUP BY feature, category)"""

TIME_SPLIT = f"""
WITH {_split}
SELECT building_id, date, hour_block, site_id, is_weekend, energy_6h, split_name, cutoff_date
FROM split"""

CATEGORY_INDEX = f"""
WITH {_known_categories},
    indexed AS (
        SELECT c.feature, k.category, k.number, split_name
        FROM categories c LEFT JOIN known k ON c.feature = k.feature AND c.category = k.category
        UNION ALL SELECT DISTINCT feature, NULL, NULL, NULL FROM categories)
SELECT feature,
    coalesce(number, count(number) OVER (PARTITION BY feature))::INTEGER AS category_index,
    category, count(*) FILTER (split_name = 'train') AS train_rows,
    count(*) FILTER (split_name = 'test') AS test_rows
FROM indexed GROUP BY feature, category, number"""

FEATURE_VECTORS = f"""
WITH {_known_categories}
SELECT building_id, date, hour_block, (SELECT 9 + count(*) FROM known)::INTEGER AS vector_size,
    {", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)},
    h.slot AS hour_block_slot, u.slot AS primary_use_slot, s.slot AS site_id_slot
FROM split
    LEFT JOIN known h ON h.feature = 'hour_block' AND h.category = hour_block
    LEFT JOIN known u ON u.feature = 'primary_use' AND u.category = primary_use
    LEFT JOIN known s ON s.feature = 'site_id' AND s.category = site_id"""

_FEATURE_VALUES = " UNION ALL ".join(
    (
        f"SELECT '{name}', is_train, NULL::DOUBLE, {name} FROM sides"
        if name in CATEGORY_FEATURES
        else f"SELECT '{name}', is_train, round({name}::DOUBLE, 6), NULL::VARCHAR FROM sides"
    )
    for name in (*NUMERIC_FEATURES, *CATEGORY_FEATURES)
)

SERVING_FEATURE_DRIFT = f"""
WITH {_split},
    sides AS MATERIALIZED (
        SELECT *, true AS is_train FROM split WHERE split_name = 'train'
        UNION ALL BY NAME SELECT *, false AS is_train FROM ({SERVING_FEATURE_ROWS})),
    feature_values(feature, is_train, x, category) AS ({_FEATURE_VALUES}),
    counts AS (
        SELECT feature, x, category, count(*) FILTER (is_train) AS train,
            count(*) FILTER (NOT is_train) AS live
        FROM feature_values GROUP BY ALL),
    gaps AS (
        SELECT *, train / sum(train) OVER whole - live / sum(live) OVER whole AS gap,
            sum(train) OVER up_to / sum(train) OVER whole
                - sum(live) OVER up_to / sum(live) OVER whole AS gap_up_to,
            train = 0 AND (x IS NULL OR sum(train) OVER up_to IN (0, sum(train) OVER whole))
                AS is_out
        FROM counts
        WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
SELECT feature, sum(train)::BIGINT AS train_rows, sum(live)::BIGINT AS live_rows,
    sum(x * train) / sum(train) AS train_mean, sum(x * live) / sum(live) AS live_mean,
    if(count(x) > 0, max(abs(gap_up_to)), sum(abs(gap)) / 2) AS distance,
    sum(if(is_out, live, 0))::BIGINT AS outside_rows
FROM gaps GROUP BY feature"""
