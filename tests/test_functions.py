import math
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import bit_or, col, lit

from blockwatt.functions import calendar, keys, numbers, parsing
from blockwatt.schemas import DATE, DOUBLE, HOUR_BLOCKS, LONG, STRING, TIMESTAMP, struct
from tests.support import at, create_df, january_date, rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_mapping(column_fn, data_type, expected: dict):
        input_df = create_df(
            spark, struct(x=data_type), ({"x": value} for value in expected)
        )
        actual = input_df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()
        assert dict(zip(expected, actual)) == expected

    return assert_mapping


def test_hour_block_includes_start_and_excludes_end(check):
    labels = {0: "00-06", 5.999: "00-06", 6: "06-12", 12: "12-18", 23.999: "18-24"}
    expected = {at(1, hour): label for hour, label in labels.items()}
    before_1970 = datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC)
    check(
        calendar.hour_block, TIMESTAMP, {**expected, before_1970: "18-24", None: None}
    )
    check(
        calendar.utc_date,
        TIMESTAMP,
        {before_1970: date(1969, 12, 31), at(2): january_date(2)},
    )


def test_format_utc_timestamp_is_unaffected_by_dst_gap(check):
    check(
        calendar.format_utc_timestamp,
        TIMESTAMP,
        {at(13, 2.5, month=3): "2022-03-13 02:30:00"},
    )


def test_from_epoch_supports_post_2038_and_returns_null_on_overflow(check):
    expected = {4_102_444_800: datetime(2100, 1, 1, tzinfo=UTC), 2**62: None}
    check(calendar.from_epoch, LONG, expected)


def test_block_bounds(check):
    def make_bound_fn(field):
        return lambda label: calendar.block_bounds(lit(january_date(1)), label)[field]

    check(
        make_bound_fn("wdw_start"),
        STRING,
        {"00-06": at(1), "18-24": at(1, 18), "0-6": None},
    )
    check(make_bound_fn("wdw_end"), STRING, {"00-06": at(1, 6), "18-24": at(2)})


def test_observed_and_missing_blocks_are_in_chronological_order(spark):
    labels_df = create_df(
        spark, struct(x=STRING), ({"x": x} for x in ("12-18", "00-06", "12-18", "?"))
    )
    bitmask = bit_or(calendar.block_bit(col("x")))
    blocks_df = labels_df.agg(bitmask.alias("bits")).select(
        calendar.observed_blocks(col("bits")),
        calendar.missing_blocks(col("bits")),
        calendar.missing_blocks(lit(0)),
        calendar.missing_blocks(lit(15)),
    )
    assert rows(blocks_df) == [
        (["00-06", "12-18"], ["06-12", "18-24"], list(HOUR_BLOCKS), [])
    ]


def test_weekend_flag_and_weekday_and_month_names(check):
    check(
        calendar.is_weekend,
        DATE,
        {
            january_date(1): 1,
            january_date(2): 1,
            january_date(3): 0,
            january_date(7): 0,
        },
    )
    check(calendar.weekday_name, DATE, {january_date(3): "Monday"})
    check(calendar.month_name, DATE, {january_date(1): "January"})


def test_rounding_uses_decimal_half_up(check):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        1.004: 1.0,
        17.1: 17.1,
        None: None,
    }
    check(numbers.round_two_decimals, DOUBLE, {**expected, 1.0049999999999: 1.0})
    check(
        numbers.round_mean_two_decimals,
        DOUBLE,
        {**expected, 1.0049999999999: 1.01, 1.0049999: 1.0},
    )


def test_numeric_bin_floors_with_floating_point_tolerance(check):
    check(
        numbers.numeric_bin, DOUBLE, {-0.1: -10, 0.0: 0, 9.99: 0, 9.999999999999998: 10}
    )


def test_is_finite_and_nan_to_null(check):
    check(
        numbers.is_finite,
        DOUBLE,
        {1.0: True, math.nan: False, -math.inf: False, None: None},
    )
    check(numbers.nan_to_null, DOUBLE, {1.0: 1.0, math.nan: None})


def test_squared_log_error_clips_labels_only_when_enabled(check):
    def make_error_fn(clip_label):
        return lambda label: numbers.squared_log_error(lit(-3.0), label, clip_label)

    check(
        make_error_fn(True),
        DOUBLE,
        {-0.5: 0.0, -2.0: 0.0, math.e - 1: pytest.approx(1), None: None},
    )
    check(
        make_error_fn(False),
        DOUBLE,
        {-0.5: pytest.approx(math.log(0.5) ** 2), -1.0: None},
    )


def test_record_keys(check):
    check(
        lambda day: keys.record_key(lit("7"), day),
        DATE,
        {january_date(1): "7|2022-01-01"},
    )


def test_natural_sort_orders_numeric_ids_first_by_value(spark):
    expected = [
        "0",
        "00",
        "2",
        "007",
        "7",
        "12",
        "9" * 40,
        "",
        "-1",
        "3\n",
        "B",
        "a",
        "٣",
    ]
    ids_df = create_df(spark, struct(x=STRING), ({"x": x} for x in reversed(expected)))
    assert [
        row.x for row in ids_df.orderBy(*keys.natural_sort_keys(col("x"))).collect()
    ] == expected


def test_sites_are_partitioned_by_integer_id(check):
    partitions = {
        "0": 0,
        "15": 15,
        "007": 7,
        " +3 ": 3,
        "-0": 0,
        "16": None,
        "-1": None,
        "x": None,
    }
    check(lambda site: keys.site_partition(site, 16), STRING, partitions)
    out_of_range = {
        "16": "too_large",
        "9" * 30: "too_large",
        "-" + "9" * 30: "negative",
    }
    non_integers = dict.fromkeys(["", "1.0", "mast-0", "٣", "3\n"], "not_integer")
    check(
        lambda site: keys.routing_status(site, 16),
        STRING,
        {**out_of_range, **non_integers},
    )


def test_strict_routing_error_includes_site_id(spark):
    sites_df = create_df(spark, struct(x=STRING), [{"x": "3"}, {"x": "mast-0"}])
    with pytest.raises(
        SparkRuntimeException, match="site 'mast-0' has no feed partition"
    ):
        sites_df.select(keys.site_partition(col("x"), 16, strict=True)).collect()


def test_parse_date_uses_first_ten_characters(check):
    valid = dict.fromkeys(["2022-01-02", "2022-01-02T23:30:00-05:00"], january_date(2))
    invalid = dict.fromkeys(["2022-02-30", "2022-1-2", "2022", "soon", "", None])
    check(parsing.parse_date, STRING, {**valid, **invalid})


def test_parse_timestamp_requires_iso_format_and_defaults_to_utc(check):
    time_suffixes = [
        "T06:30:00",
        " 06:30:00",
        "T06:30",
        "T06:30Z",
        "T06:30:00.000Z",
        "T08:30:00+02:00",
    ]
    valid = {f"2022-01-01{suffix}": at(1, 6.5) for suffix in time_suffixes}
    valid |= {
        "2022-01-01": at(1),
        "2022-01-01 00:00:00.000007": at().replace(microsecond=7),
    }
    invalid = dict.fromkeys(
        ["12:30", "2022", "now", "2022-01-01T25:00:00", "1641018600"]
    )
    check(parsing.parse_timestamp, STRING, {**valid, **invalid})


def test_numeric_parsers_return_null_for_invalid_values(check):
    invalid = dict.fromkeys(["12,5", "n/a", "NaN", "5d", "0x1p3", "", "-"])
    check(parsing.parse_double, STRING, {"12.5": 12.5, " -1e3 ": -1000.0, **invalid})
    check(parsing.parse_int, STRING, {"3": 3, "3.0": 3, "3.5": None, "1e12": None})
