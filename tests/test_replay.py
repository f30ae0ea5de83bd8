"""Tests for reading published job output, using synthetic edge-case forecasts."""

import math

from pyspark.sql.functions import lit, timestamp_seconds

from blockwatt.config import Config
from blockwatt.operators.versions import latest_per_key
from blockwatt.plans.replay import read_latest_published
from blockwatt.sources.messages import PREDICTIONS, decode, encode
from blockwatt.workspace import Workspace
from tests.support import at, block_message, create_df, physical_plan, rows


def test_read_latest_published_sorts_once_and_skips_json_validation(spark, tmp_path):
    workspace = Workspace(spark, Config(str(tmp_path)))
    feed = workspace.feed(PREDICTIONS)
    initial_batch = [
        block_message("1", "corrected", 1, "00-06", 1.0),
        block_message("true", '{"a": 1}', 1, "00-06", math.nan, event_time=None),
        block_message(
            None, "[é]", 2, "06-12", -0.1, event_time=at().replace(microsecond=7)
        ),
    ]
    year_10000 = timestamp_seconds(lit(253_402_300_800))
    for batch in (initial_batch, [block_message("1", "corrected", 1, "00-06", 2.0)]):
        records_df = create_df(spark, PREDICTIONS.schema, batch).withColumn(
            "wdw_end", year_10000
        )
        feed.publish(encode(records_df, PREDICTIONS))

    latest_df = read_latest_published(workspace, PREDICTIONS)
    expected_df = latest_per_key(decode(feed.read(), PREDICTIONS), ["msg_key"])
    assert rows(latest_df) == rows(expected_df, "msg_key", *PREDICTIONS.schema.names)
    assert rows(latest_df, "prediction") == [(-0.1,), (2.0,), (None,)]
    plan = physical_plan(read_latest_published(workspace, PREDICTIONS))
    assert plan.count("Sort [") == 1 and "RLIKE" not in plan
