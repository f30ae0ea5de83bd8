"""Feed specifications, and serialization of records to and from keyed JSON messages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from blockwatt import schemas
from blockwatt.functions.calendar import from_epoch
from blockwatt.functions.keys import record_key
from blockwatt.functions.parsing import TIMESTAMP_WRITE_OPTIONS, parse_as
from blockwatt.schemas import (
    DATE,
    DOUBLE,
    INT,
    MEASURES,
    SITE_BLOCK_KEY,
    STRING,
    TIMESTAMP,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """The message format of one feed.

    ``archive`` is the table that holds the feed's archived log, and ``main_value`` is the field
    shown for a record in summaries. A message is valid if all its ``required`` fields parse.
    Fields whose type is in ``text_types`` may be sent as JSON strings.
    """

    name: str
    archive: str
    schema: StructType
    main_value: str
    key: tuple[str, ...] = ("record_key",)
    required: tuple[str, ...] = ("record_key", "site_id", "date", "event_time")
    text_types: tuple[DataType, ...] = (DATE, TIMESTAMP)
    key_prefix: str = ""


WEATHER = FeedSpec(
    "weather",
    "weather_feed",
    schemas.WEATHER_RECORD,
    "air_temperature",
    key=("site_id",),
    key_prefix="site-",
    required=("site_id", "timestamp", "weather_ts", *MEASURES, "season_peak"),
    text_types=(TIMESTAMP, INT, DOUBLE),
)
WEATHER_BLOCKS = FeedSpec(
    "weather_blocks",
    "weather_block_feed",
    schemas.WEATHER_BLOCK_RECORD,
    "avg_air_temperature_6h",
    key=SITE_BLOCK_KEY,
    required=(*SITE_BLOCK_KEY, "event_time"),
)
PREDICTIONS = FeedSpec(
    "predictions", "prediction_feed", schemas.PREDICTION_RECORD, "prediction"
)
BUILDING_BLOCKS = FeedSpec(
    "building_blocks",
    "building_block_feed",
    schemas.BUILDING_BLOCK_RECORD,
    "energy_consumption_6h",
)
SITE_DAILY = FeedSpec(
    "site_daily", "site_daily_feed", schemas.SITE_DAILY_RECORD, "daily_consumption_site"
)

RESULT_FEEDS = (WEATHER_BLOCKS, PREDICTIONS, BUILDING_BLOCKS, SITE_DAILY)
FEEDS = (WEATHER, *RESULT_FEEDS)

# Fields a building forecast must have to be included in its site's daily total.
BLOCK_AGGREGATION_REQUIRED_FIELDS = (
    *BUILDING_BLOCKS.required,
    "building_id",
    "hour_block",
)


def encode(records: DataFrame, feed: FeedSpec, *extra_cols: Column | str) -> DataFrame:
    """Serialize records to ``msg_key`` and ``msg_value``, writing missing fields as null."""
    options = {**TIMESTAMP_WRITE_OPTIONS, "ignoreNullFields": "false"}
    return records.select(
        concat(lit(feed.key_prefix), record_key(*feed.key)).alias("msg_key"),
        to_json(struct(*feed.schema.names), options).alias("msg_value"),
        *extra_cols,
    )


def decode(
    messages: DataFrame, feed: FeedSpec, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each message and add its ``fields`` (default: all) as typed columns, plus ``is_object``.

    A missing or mistyped field becomes null without affecting the others. Unless the payload is
    exactly one well-formed JSON object, all fields are null and ``is_object`` is false.
    """
    selected_fields = [
        field for field in feed.schema if fields is None or field.name in fields
    ]
    # from_json ignores trailing content after the first object. Wrapping the payload in an array
    # that ends with an empty sentinel object turns trailing content into an error.
    wrapped_json = concat(lit("["), col("msg_value"), lit(",{}]"))
    parsed = from_json(
        wrapped_json, ArrayType(_wire_schema(selected_fields, feed)), _STRICT_JSON
    )
    record_array = transform(
        array(parsed), lambda items: when(size(items) == 2, items[0])
    )
    typed_record = struct(
        *(_cast_field(field, feed).alias(field.name) for field in selected_fields),
        col("_record").isNotNull().alias("is_object"),
    )
    # The single-row generators block filter pushdown, which would re-parse the JSON per field.
    return messages.select("*", explode(record_array).alias("_record")).select(
        *messages.columns, inline(array(typed_record))
    )


def decode_trusted(
    messages: DataFrame, feed: FeedSpec, fields: Sequence[str]
) -> DataFrame:
    """Parse messages produced by ``encode`` and add their ``fields`` as typed columns.

    Gives the same values as ``decode`` but skips its expensive validation of untrusted input.
    """
    selected_fields = [field for field in feed.schema if field.name in fields]
    record = from_json("msg_value", _wire_schema(selected_fields, feed), _STRICT_JSON)

    def cast_from_string(field: StructField) -> Column:
        raw_value = col(field.name)
        if field.dataType not in (DATE, TIMESTAMP):
            return parse_as(raw_value, field.dataType)
        # Years outside the four-digit range are serialized with a sign and treated as invalid.
        return when(raw_value >= "0", raw_value).try_cast(field.dataType)

    cast_exprs = {
        field.name: cast_from_string(field)
        for field in selected_fields
        if field.dataType in feed.text_types
    }
    return messages.select("*", inline(array(record))).withColumns(cast_exprs)


def decode_valid_records(
    messages: DataFrame,
    feed: FeedSpec,
    required: Sequence[str] | None = None,
    optional: Sequence[str] | None = None,
    envelope: Sequence[str] = ("seq",),
) -> DataFrame:
    """Decode messages, dropping those with a null ``required`` field (default: the feed's).

    Only the required and ``optional`` fields (default: all others) are parsed. They are returned
    together with the message's ``envelope`` columns.
    """
    required = feed.required if required is None else required
    fields = [
        name
        for name in feed.schema.names
        if optional is None or name in (*required, *optional)
    ]
    return (
        decode(messages, feed, fields)
        .dropna(subset=list(required))
        .select(*fields, *envelope)
    )


def decode_valid_weather(
    messages: DataFrame, envelope: Sequence[str] = ("seq",)
) -> DataFrame:
    """Decode valid weather messages and add their send time as ``event_time``."""
    records = decode_valid_records(messages, WEATHER, envelope=envelope)
    return records.withColumn("event_time", from_epoch(col("weather_ts")))


def first_missing(fields: Sequence[str]) -> Column:
    """Return the name of the first null field among the decoded ``fields``, or null if none."""
    return coalesce(*(when(col(name).isNull(), name) for name in fields))


def _wire_schema(fields: Sequence[StructField], feed: FeedSpec) -> StructType:
    return schemas.struct(
        **{
            f.name: STRING if f.dataType in feed.text_types else f.dataType
            for f in fields
        }
    )


def _cast_field(field: StructField, feed: FeedSpec) -> Column:
    value = col(f"_record.{field.name}")
    if field.dataType in feed.text_types:
        return parse_as(value, field.dataType)
    if field.dataType == STRING:
        return _string_or_number_or_null(value, field.name)
    return value


def _string_or_number_or_null(value: Column, field_name: str) -> Column:
    """Null out booleans, arrays and objects, which from_json coerces to text in string fields.

    The message is re-parsed only when the value looks like one of those types.
    """
    is_ambiguous = substring(value, 1, 1).isin("{", "[") | value.isin("true", "false")
    variant = try_variant_get(try_parse_json("msg_value"), f"$.{field_name}", "variant")
    return when(~is_ambiguous, value).when(
        schema_of_variant(variant) == "STRING", value
    )
