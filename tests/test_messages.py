"""Tests for message decoding and encoding, using synthetic malformed messages."""

from blockwatt.operators.feed_quality import validate_weather_messages
from blockwatt.schemas import MESSAGE, SITE_DAILY_RECORD
from blockwatt.sources.messages import (
    PREDICTIONS,
    SITE_DAILY,
    decode,
    encode,
    decode_valid_records,
)
from tests.support import (
    at,
    block_message,
    create_df,
    message_log,
    january_date,
    physical_plan,
    rows,
    weather_message,
)


def decode_fields(spark, payloads, feed, *fields):
    messages = create_df(spark, MESSAGE, message_log(payloads))
    return [row[1:] for row in rows(decode(messages, feed), "seq", *fields)]


def test_decode_requires_exactly_one_json_object(spark):
    valid = '{"site_id": "1"}'
    invalid = [
        None,
        "",
        "null",
        "7",
        "text",
        valid[:-1],
        f"[{valid}]",
        "{'site_id': '1'}",
    ]
    with_trailing_data = [
        valid + suffix for suffix in (" x", valid, "," + valid, "}", "]")
    ]
    payloads = [f" {valid}\n", "{}", *invalid, *with_trailing_data]
    assert decode_fields(spark, payloads, PREDICTIONS, "site_id", "is_object") == [
        ("1", True),
        (None, True),
        *[(None, False)] * (len(payloads) - 2),
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        {"prediction": value, "site_id": "1", "unknown": {"site_id": "2"}}
        for value in (3, "3", "NaN", True, [3], {"prediction": 3}, None)
    ]
    assert decode_fields(spark, payloads, PREDICTIONS, "prediction", "site_id") == [
        (3.0, "1"),
        *[(None, "1")] * 6,
    ]


def test_string_field_accepts_only_strings_and_numbers(spark):
    values = (7, "007", "", "true", "[a]", "{b}", True, ["a"], {"b": 1})
    sites = decode_fields(
        spark, [{"site_id": value} for value in values], PREDICTIONS, "site_id"
    )
    assert [site for (site,) in sites] == [
        "7",
        "007",
        "",
        "true",
        "[a]",
        "{b}",
        None,
        None,
        None,
    ]


def test_weather_fields_accept_numeric_strings_except_weather_ts(spark):
    overrides = [
        {"wind_speed": "4.5", "month": None},
        {"wind_speed": "abc"},
        {"wind_speed": "NaN", "cloud_coverage": None},
        {"weather_ts": "1641000000"},
        {"weather_ts": 2**62},
    ]
    log = message_log(weather_message(1, at(), **override) for override in overrides)
    validated_df = validate_weather_messages(create_df(spark, MESSAGE, log))
    assert rows(validated_df, "seq", "wind_speed", "first_missing", "is_valid") == [
        (1, 4.5, None, True),
        (2, None, "wind_speed", False),
        (3, None, "cloud_coverage", False),
        (4, 1.0, "weather_ts", False),
        (5, 1.0, None, True),
    ]


def test_encode_decode_round_trip(spark):
    record = {
        "record_key": 'süd "1"|2022-01-01',
        "date": january_date(1),
        "daily_consumption_site": 0.1 + 0.2,
        "event_time": at().replace(microsecond=123456),
        "observed_hour_blocks": ["00-06", "06-12"],
        "missing_hour_blocks": [],
        "has_all_hour_blocks": False,
        "building_block_count": 2**60,
    }
    records_df = create_df(spark, SITE_DAILY_RECORD, [record])
    decoded_df = decode(encode(records_df, SITE_DAILY), SITE_DAILY)
    assert rows(decoded_df, *SITE_DAILY_RECORD.names) == rows(records_df)
    ((key, value),) = rows(decoded_df, "msg_key", "msg_value")
    assert key == record["record_key"]
    assert '"wdw_start":null' in value


def test_json_is_parsed_once_regardless_of_required_field_count(spark, tmp_path):
    log = message_log([block_message("1", "10", 1, "00-06", 1.0)])
    create_df(spark, MESSAGE, log).write.parquet(str(tmp_path / "log"))
    records_df = decode_valid_records(
        spark.read.parquet(str(tmp_path / "log")), PREDICTIONS
    )
    assert physical_plan(records_df).count("from_json(") == 1
