"""Parse untrusted strings into typed values. Malformed input yields null instead of raising.

Spark's casts are too permissive here: they accept ``12:30`` as a time today, ``2024`` as a date
and ``5d`` as a number. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    least,
    length,
    lit,
    overlay,
    rint,
    substr,
    substring,
    when,
)
from pyspark.sql.types import DataType

from blockwatt.schemas import DATE, DOUBLE, INT, STRING, TIMESTAMP

# Timestamps are written as ISO 8601 with microsecond precision.
TIMESTAMP_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_date(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date."""
    return when(text.rlike(f"^{_DATE_PATTERN}"), substring(text, 1, 10)).try_cast(
        "date"
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a ``T`` or space separator. The zone defaults to UTC."""
    default_suffix = substr(lit("T00:00:00Z"), least(length(text) - 9, lit(10)))
    with_zone = (
        when(
            text.rlike(
                rf"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(
                rf"^{_DATE_PATTERN}({_HOUR_MINUTE_PATTERN}({_SECONDS_PATTERN})?)?\z"
            ),
            concat(text, default_suffix),
        )
        .when(
            text.rlike(rf"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            overlay(text, lit(":00"), 17, 0),
        )
    )
    return with_zone.try_cast("timestamp")


def parse_double(text: Column) -> Column:
    """Parse a double in decimal or scientific notation. ``NaN`` yields null."""
    return when(text.rlike(r"^[0-9.eE+\- ]+\z"), text).try_cast("double")


def parse_int(text: Column) -> Column:
    """Parse an integer, also accepting integral decimals such as ``3.0``."""
    number = parse_double(text)
    return when(number == rint(number), number).try_cast("int")


_PARSERS = {
    STRING: lambda text: text,
    INT: parse_int,
    DOUBLE: parse_double,
    DATE: parse_date,
    TIMESTAMP: parse_timestamp,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as the given Spark type."""
    return _PARSERS[data_type](text)
