"""Record keys, natural sorting of ids, and routing of sites to feed partitions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    ltrim,
    raise_error,
    regexp_extract,
    when,
)

_INTEGER_PATTERN = r"^ *([+-]?)([0-9]+) *\z"


def record_key(*cols: Column | str) -> Column:
    """Build a ``|``-delimited composite key, with dates as ``yyyy-MM-dd``. No value may be null."""
    return concat_ws("|", *cols)


def record_identity(key: Column, seq: Column) -> Column:
    """Build a deduplication key from ``key``, or from ``seq`` if ``key`` is null or empty."""
    prefixed_key = concat(lit("key:"), key)
    return when(key != "", prefixed_key).otherwise(
        concat(lit("seq:"), seq.cast("string"))
    )


def natural_sort_keys(text: Column) -> list[Column]:
    """Return keys that sort all-digit ids of any length numerically, then others by code point."""
    digits = when(text.rlike(r"^[0-9]+\z"), ltrim(text, lit("0")))
    return [length(digits).asc_nulls_last(), digits, text]


def routing_status(site_id: Column, num_partitions: int) -> Column:
    """Return ``ok`` if a site id is a valid feed partition number, else the reason it is not."""
    magnitude = _abs_site_number(site_id)
    is_negative = (
        regexp_extract(site_id, _INTEGER_PATTERN, 1) == "-"
    ) & ~magnitude.eqNullSafe(0)
    return (
        when(~site_id.rlike(_INTEGER_PATTERN), "not_integer")
        .when(is_negative, "negative")
        .when(magnitude < num_partitions, "ok")
        .otherwise("too_large")
    )


def site_partition(
    site_id: Column, num_partitions: int, strict: bool = False
) -> Column:
    """Return a site's feed partition. Unroutable sites yield null, or raise if ``strict``."""
    status = routing_status(site_id, num_partitions)
    partition = when(status == "ok", _abs_site_number(site_id))
    if not strict:
        return partition
    error_message = format_string(
        "site '%s' has no feed partition: %s", site_id, status
    )
    return partition.otherwise(raise_error(error_message))


def _abs_site_number(site_id: Column) -> Column:
    return regexp_extract(site_id, _INTEGER_PATTERN, 2).try_cast("int")
