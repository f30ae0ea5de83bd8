"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch counts values in logarithmic buckets, as in Masson, Rim and Lee, "DDSketch" (2019). Merging
sums the counts, so the result is independent of partitioning, and stored sketches from several
batches can be combined. Values up to a billion need at most about 1,500 buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, floor, log1p, when

# Maximum relative error between an estimate and the true quantile, after adding RESOLUTION to both.
RELATIVE_ERROR = 0.01
RESOLUTION = 1e-4
_BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_sketches(df: DataFrame, value: Column, by: Sequence[str]) -> DataFrame:
    """Build one sketch per group: the ``count`` of values in each ``bucket``. Nulls are skipped."""
    bucket = floor(log1p(value / RESOLUTION) / _BUCKET_WIDTH + 0.5)
    return df.filter(value.isNotNull()).groupBy(*by, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches, grouping on the ``by`` columns."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``count`` and one column per named quantile."""
    window = Window.partitionBy(*by)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    value = expm1(col("bucket") * _BUCKET_WIDTH) * RESOLUTION
    estimates = (
        F.min(when(col("reached") >= probabilities[name], value)).alias(name)
        for name in probabilities
    )
    sketches_with_cdf = sketches.withColumn("reached", cdf)
    return sketches_with_cdf.groupBy(*by).agg(F.sum("count").alias("count"), *estimates)
