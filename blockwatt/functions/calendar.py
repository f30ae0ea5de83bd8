"""UTC dates, hours and six-hour blocks.

All values are computed from epoch seconds, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_get,
    bitwise_not,
    call_function,
    coalesce,
    date_format,
    date_from_unix_date,
    floor,
    get,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from blockwatt.schemas import BLOCK_HOURS, HOUR_BLOCKS

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
BLOCK_SECONDS = BLOCK_HOURS * HOUR_SECONDS

# Inclusive range of epoch seconds covering the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_SECONDS).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp."""
    return (pmod(unix_seconds(ts), lit(DAY_SECONDS)) / HOUR_SECONDS).cast("int")


def hour_bit(ts: Column | str) -> Column:
    """Return the UTC hour's bit flag. Aggregate with ``bit_or`` for a fixed-size hour bitmask."""
    return call_function("shiftleft", lit(1), utc_hour(ts))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return timestamp_seconds(when(seconds.between(*EPOCH_RANGE), seconds))


def day_start(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY_SECONDS)


def block_floor(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its block, for use as a compact grouping key."""
    return timestamp_seconds(floor(unix_seconds(ts) / BLOCK_SECONDS) * BLOCK_SECONDS)


def hour_block(ts: Column | str) -> Column:
    """Return the label of the block containing ``ts``, or null if ``ts`` is null."""
    return get(_block_labels(), (utc_hour(ts) / BLOCK_HOURS).cast("int"))


def block_columns(ts: Column | str) -> dict[str, Column]:
    """Return a timestamp's ``date`` and ``hour_block`` expressions for ``withColumns``."""
    return {"date": utc_date(ts), "hour_block": hour_block(ts)}


def block_bounds(date: Column | str, label: Column) -> dict[str, Column]:
    """Return ``wdw_start`` (inclusive) and ``wdw_end`` (exclusive); null for unknown labels."""
    start = unix_seconds(day_start(date)) + _block_index(label) * BLOCK_SECONDS
    return {
        "wdw_start": timestamp_seconds(start),
        "wdw_end": timestamp_seconds(start + BLOCK_SECONDS),
    }


def block_bit(label: Column) -> Column:
    """Return a label's bit flag (0 if unknown), for a fixed-size bitmask built with ``bit_or``."""
    flags = lit([1 << index for index in range(len(HOUR_BLOCKS))])
    return coalesce(get(flags, _block_index(label)), lit(0))


def observed_blocks(bitmask: Column) -> Column:
    """Return the block labels set in ``bitmask``, in chronological order."""
    return F.filter(_block_labels(), lambda _, index: bit_get(bitmask, index) == 1)


def missing_blocks(bitmask: Column) -> Column:
    """Return the block labels not set in ``bitmask``, in chronological order."""
    return observed_blocks(bitwise_not(bitmask))


def is_weekend(date: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(date) >= 5).cast("int")


def month_name(date: Column | str) -> Column:
    """Return the full English name of a date's month."""
    return date_format(date, "MMMM")


def weekday_name(date: Column | str) -> Column:
    """Return the full English name of a date's weekday."""
    return date_format(date, "EEEE")


def _block_labels() -> Column:
    return lit(list(HOUR_BLOCKS))


def _block_index(label: Column) -> Column:
    position = array_position(_block_labels(), label)
    return when(position > 0, position - 1).cast("int")
