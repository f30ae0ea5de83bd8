"""Tests comparing distributed ranking and statistics with NumPy and pandas over many partitions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from blockwatt.operators import ordering
from blockwatt.schemas import DOUBLE, LONG, STRING, struct
from tests.support import create_df, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Generate skewed data where most rows share one group and a third of the values are equal."""
    rng = np.random.default_rng(7)
    num_rows = 900
    values = np.where(
        rng.random(num_rows) < 1 / 3, 5.0, rng.lognormal(1, 1.5, num_rows).round(1)
    )
    pdf = pd.DataFrame(
        {
            "seq": rng.permutation(num_rows) * 7,
            "group": rng.choice(["hot", "a", "b"], num_rows, p=[0.8, 0.15, 0.05]),
            "value": np.where(rng.random(num_rows) < 0.05, np.nan, values),
        }
    )
    pdf.loc[0, ["group", "value"]] = ["single", 2.0]
    return pdf


@pytest.fixture
def df(spark, skewed):
    return create_df(
        spark, struct(seq=LONG, group=STRING, value=DOUBLE), skewed.to_dict("records")
    )


def test_row_numbers_are_contiguous_across_partitions(df, skewed):
    ranked_df = ordering.with_row_number(df, "place", [desc("seq")], by=["group"])
    expected = skewed.groupby("group").seq.rank(ascending=False)
    assert dict(rows(ranked_df, "seq", "place")) == dict(zip(skewed.seq, expected))


def test_running_max_uses_only_preceding_rows(df, skewed):
    non_null_pdf = skewed.dropna().sort_values("seq")
    running_max_df = ordering.running_max(df.dropna(), col("value"), ["seq"])
    expected = zip(
        non_null_pdf.seq,
        [None, *non_null_pdf.value.cummax()],
        [non_null_pdf.value.max()] * len(non_null_pdf),
    )
    assert rows(running_max_df, "seq", "before", "overall") == list(expected)


@pytest.mark.parametrize("size", [0, 1, 4, 21])
def test_split_in_half_rounds_lower_half_size_down(spark, size):
    lower, upper = ordering.split_in_half(spark.range(size), "id")
    assert rows(lower) + rows(upper) == [(i,) for i in range(size)]
    assert lower.count() == size // 2
