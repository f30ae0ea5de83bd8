"""Explicit schemas and column groups shared across jobs. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_LIST = ArrayType(STRING)

# Labels of a day's four six-hour blocks, in chronological order.
HOUR_BLOCKS = ("00-06", "06-12", "12-18", "18-24")
BLOCK_HOURS = 6

# Weather station measurements and their corresponding block mean columns.
MEASURES = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)
BLOCK_MEANS = {measure: f"avg_{measure}_6h" for measure in MEASURES}

# Model features, in feature vector order, and the label column.
NUMERIC_FEATURES = (
    "latent_y",
    "latent_s",
    "latent_r",
    "avg_air_temperature_6h",
    "avg_cloud_coverage_6h",
    "avg_dew_temperature_6h",
    "season_peak",
    "is_weekend",
    "floor_count",
)
CATEGORY_FEATURES = ("hour_block", "primary_use", "site_id")
LABEL = "energy_6h"

BUILDING_NUMERIC_COLUMNS = (
    "square_feet",
    "floor_count",
    "year_built",
    "latent_y",
    "latent_s",
    "latent_r",
)

OBSERVATION_KEY = ("site_id", "timestamp")
SITE_BLOCK_KEY = ("site_id", "date", "hour_block")
BUILDING_BLOCK_KEY = ("building_id", "date", "hour_block")
SITE_DAY_KEY = ("site_id", "date")
BUILDING_DAY_KEY = ("site_id", "building_id", "date")


def struct(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by nullable ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


def _buildings_schema(numeric_type: DataType) -> StructType:
    return struct(
        site_id=STRING,
        building_id=STRING,
        primary_use=STRING,
        square_feet=numeric_type,
        floor_count=numeric_type,
        row_id=STRING,
        year_built=numeric_type,
        latent_y=numeric_type,
        latent_s=DOUBLE,
        latent_r=numeric_type,
    )


METERS = struct(
    building_id=STRING,
    meter_type=STRING,
    ts=TIMESTAMP,
    meter_value=DOUBLE,
    row_id=STRING,
)
BUILDINGS = _buildings_schema(INT)
LIVE_BUILDINGS = _buildings_schema(DOUBLE)
WEATHER = struct(site_id=STRING, ts=TIMESTAMP, **dict.fromkeys(MEASURES, DOUBLE))
CSV_LINES = struct(
    line_id=LONG, file_name=STRING, dataset=STRING, line_no=INT, line_text=STRING
)

PREPARED_WEATHER = struct(
    site_id=STRING,
    month=INT,
    timestamp=TIMESTAMP,
    **dict.fromkeys(MEASURES, DOUBLE),
    season_peak=INT,
)

# Envelope schema for all feed messages; ``seq`` is the arrival order.
MESSAGE = struct(seq=LONG, msg_key=STRING, msg_value=STRING, broker_ts=TIMESTAMP)

WEATHER_RECORD = struct(
    month=INT,
    site_id=STRING,
    timestamp=TIMESTAMP,
    **dict.fromkeys(MEASURES, DOUBLE),
    weather_ts=LONG,
    season_peak=DOUBLE,
)
WEATHER_BLOCK_RECORD = struct(
    site_id=STRING,
    date=DATE,
    hour_block=STRING,
    **dict.fromkeys(BLOCK_MEANS.values(), DOUBLE),
    season_peak=DOUBLE,
    event_time=TIMESTAMP,
    weather_rows_in_block=LONG,
)
PREDICTION_RECORD = struct(
    record_key=STRING,
    hour_block=STRING,
    prediction=DOUBLE,
    date=DATE,
    site_id=STRING,
    building_id=STRING,
    wdw_start=TIMESTAMP,
    wdw_end=TIMESTAMP,
    event_time=TIMESTAMP,
    weather_rows_in_block=LONG,
)
BUILDING_BLOCK_RECORD = struct(
    record_key=STRING,
    wdw_start=TIMESTAMP,
    wdw_end=TIMESTAMP,
    date=DATE,
    hour_block=STRING,
    building_id=STRING,
    site_id=STRING,
    energy_consumption_6h=DOUBLE,
    event_time=TIMESTAMP,
    weather_rows_in_block=LONG,
)
SITE_DAILY_RECORD = struct(
    site_id=STRING,
    date=DATE,
    daily_consumption_site=DOUBLE,
    event_time=TIMESTAMP,
    wdw_start=TIMESTAMP,
    wdw_end=TIMESTAMP,
    building_block_count=LONG,
    hour_block_count=LONG,
    observed_hour_blocks=STRING_LIST,
    missing_hour_blocks=STRING_LIST,
    has_all_hour_blocks=BOOLEAN,
    site_building_count=LONG,
    expected_block_count=LONG,
    is_complete_day=BOOLEAN,
    record_key=STRING,
)
BRONZE_WEATHER = struct(
    WEATHER_RECORD,
    msg_key=STRING,
    broker_ts=TIMESTAMP,
    event_time=TIMESTAMP,
    date=DATE,
    hour=INT,
    hour_block=STRING,
    weather_record_key=STRING,
)
