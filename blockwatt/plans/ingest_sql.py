"""DuckDB SQL for CSV and message ingestion, plus the decoded feeds used by other SQL modules.

Lowercase names are common table expressions (CTEs) for use in a ``WITH`` clause.
"""

from pyspark.sql.types import StructType

from blockwatt import schemas
from blockwatt.plans.features_sql import features_from
from blockwatt.plans.weather_sql import recorded
from blockwatt.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MEASURES,
    STRING,
    TIMESTAMP,
)
from blockwatt.sources.messages import FEEDS

_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_NUMERIC_TYPES = f"{_JSON_INTEGER_TYPES}, 'DOUBLE'"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def _parse_number_sql(text: str) -> str:
    return recorded(f"TRY_CAST({text} AS DOUBLE)")


def _parse_timestamp_sql(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}Z?') THEN TRY_CAST({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}[+-]\d\d:\d\d')
        THEN make_timestamp(epoch_us(TRY_CAST({text} AS TIMESTAMPTZ))) END"""


def _parse_csv_sql(dataset: str, schema: StructType) -> str:
    parsers = {STRING: str, DOUBLE: _parse_number_sql, TIMESTAMP: _parse_timestamp_sql}
    columns = ", ".join(
        parsers[field.dataType](f"""nullif(trim(cells[{index}], '"'), '')""")
        + f" AS {field.name}"
        for index, field in enumerate(schema, 1)
    )
    return f"""
        SELECT {columns} FROM (
            SELECT regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1) AS cells
            FROM csv_lines
            WHERE dataset = '{dataset}' AND line_no <> 1 AND trim(line_text) <> '')"""


def _json_field_sql(name: str, data_type: object, numbers_as_text: bool) -> str:
    text = f"json_extract_string(doc, '$.{name}')"
    numeric_types = _JSON_NUMERIC_TYPES + (", 'VARCHAR'" if numbers_as_text else "")
    allowed_types, value = {
        STRING: (f"{_JSON_NUMERIC_TYPES}, 'VARCHAR'", text),
        DOUBLE: (numeric_types, _parse_number_sql(text)),
        INT: (
            numeric_types,
            f"TRY_CAST(if({_parse_number_sql(text)} % 1 = 0, {_parse_number_sql(text)}, NULL) AS INTEGER)",
        ),
        LONG: (_JSON_INTEGER_TYPES, f"TRY_CAST({text} AS BIGINT)"),
        BOOLEAN: ("'BOOLEAN'", f"{text} = 'true'"),
        DATE: ("'VARCHAR'", f"try_strptime(left({text}, 10), '%Y-%m-%d')::DATE"),
        TIMESTAMP: ("'VARCHAR'", _parse_timestamp_sql(text)),
        schemas.STRING_LIST: ("'ARRAY'", f"json_extract_string(doc, '$.{name}[*]')"),
    }[data_type]
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ({allowed_types}) THEN {value} END AS "{name}\""""


def _decode_messages_sql(
    table: str, schema: StructType, numbers_as_text: bool = False
) -> str:
    fields = ",\n".join(
        _json_field_sql(f.name, f.dataType, numbers_as_text) for f in schema
    )
    return f"""
        SELECT seq, msg_key, make_timestamp(epoch_us(broker_ts)) AS broker_ts,
            coalesce(json_type(doc) = 'OBJECT', false) AS is_object, {fields}
        FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS doc FROM {table})"""


def all_not_null_sql(*fields: str) -> str:
    """Build a predicate that is true when all fields are non-null."""
    return " AND ".join(f'"{field}" IS NOT NULL' for field in fields)


def select_list_sql(schema: StructType) -> str:
    """Build a SELECT list of the schema's columns."""
    return ", ".join(f'"{name}"' for name in schema.names)


def latest_per_key_sql(table: str, key: tuple[str, ...] = ("record_key",)) -> str:
    """Build a subquery for the latest valid message per key, by event time and then ``seq``."""
    return f"""(
        SELECT * FROM {table} WHERE {all_not_null_sql(*key, "site_id", "date", "event_time")}
        QUALIFY row_number() OVER (
            PARTITION BY {", ".join(key)} ORDER BY event_time DESC, seq DESC) = 1)"""


def _first_null_field_sql(*fields: str) -> str:
    return (
        "CASE "
        + " ".join(f"""WHEN "{f}" IS NULL THEN '{f}'""" for f in fields)
        + " END"
    )


weather_messages = f"""weather_messages AS (
    SELECT *, try(make_timestamp(weather_ts * 1000000)) AS event_time,
        {_first_null_field_sql("site_id", "timestamp", "weather_ts", *MEASURES, "season_peak")}
            AS first_missing
    FROM ({_decode_messages_sql("weather_feed", schemas.WEATHER_RECORD, numbers_as_text=True)}))"""

weather_block_messages = f"""weather_block_messages AS (
    {_decode_messages_sql("weather_block_feed", schemas.WEATHER_BLOCK_RECORD)})"""

prediction_messages = f"""prediction_messages AS (
    {_decode_messages_sql("prediction_feed", schemas.PREDICTION_RECORD)})"""

building_block_messages = f"""building_block_messages AS (
    {_decode_messages_sql("building_block_feed", schemas.BUILDING_BLOCK_RECORD)})"""

site_daily_messages = f"""site_daily_messages AS (
    {_decode_messages_sql("site_daily_feed", schemas.SITE_DAILY_RECORD)})"""

METERS_CSV_LOAD = _parse_csv_sql("meters", schemas.METERS)
BUILDINGS_CSV_LOAD = _parse_csv_sql("buildings", schemas.LIVE_BUILDINGS)
WEATHER_CSV_LOAD = _parse_csv_sql("weather", schemas.WEATHER)

CSV_DELIVERY_FEATURES = f"""
WITH new_meters AS (FROM ({METERS_CSV_LOAD}) WHERE {all_not_null_sql("building_id")}),
    new_buildings AS (FROM ({BUILDINGS_CSV_LOAD}) WHERE {all_not_null_sql("site_id", "building_id")}),
    new_weather AS (FROM ({WEATHER_CSV_LOAD}) WHERE {all_not_null_sql("site_id")}),
    {features_from("new_meters", "new_buildings", "new_weather")}
SELECT * FROM features"""

WEATHER_MESSAGE_VALIDATION = f"""
WITH {weather_messages}
SELECT seq, {select_list_sql(schemas.WEATHER_RECORD)}, event_time,
    first_missing IS NULL AS is_valid, first_missing
FROM weather_messages"""

_FIRST_MISSING_RECORD_FIELD = _first_null_field_sql(
    "record_key", "site_id", "date", "event_time"
)

RESULT_FEED_VALIDATION = f"""
WITH {weather_block_messages}, {prediction_messages},
    {building_block_messages}, {site_daily_messages},
    judged(feed, seq, lacking) AS (
        SELECT 'weather_block_feed', seq,
            {_first_null_field_sql("site_id", "date", "hour_block", "event_time")}
        FROM weather_block_messages
        UNION ALL SELECT 'prediction_feed', seq, {_FIRST_MISSING_RECORD_FIELD} FROM prediction_messages
        UNION ALL SELECT 'building_block_feed', seq, {_FIRST_MISSING_RECORD_FIELD} FROM building_block_messages
        UNION ALL SELECT 'site_daily_feed', seq, {_FIRST_MISSING_RECORD_FIELD} FROM site_daily_messages)
SELECT feed, coalesce(lacking, 'valid') AS verdict, count(*) AS message_count,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM judged GROUP BY ALL"""

PREDICTION_FEED_CONSISTENCY = f"""
WITH {prediction_messages}, {building_block_messages}
SELECT record_key,
    CASE WHEN b.seq IS NULL THEN 'only_prediction'
        WHEN p.seq IS NULL THEN 'only_building_block' ELSE 'value_differs' END AS status,
    prediction, energy_consumption_6h
FROM {latest_per_key_sql("prediction_messages")} p
    FULL JOIN {latest_per_key_sql("building_block_messages")} b USING (record_key)
WHERE p.seq IS NULL OR b.seq IS NULL OR prediction IS DISTINCT FROM energy_consumption_6h"""

# Exact reference values for the approximate distinct key counts.
DAILY_KEY_COUNTS = "\nUNION ALL ".join(
    f"""SELECT '{feed.archive}' AS feed, make_timestamp(epoch_us(broker_ts))::DATE AS arrival_date,
        count(*) AS received, count(msg_key) AS keyed, count(DISTINCT msg_key) AS exact_keys
    FROM {feed.archive} GROUP BY ALL"""
    for feed in FEEDS
)
