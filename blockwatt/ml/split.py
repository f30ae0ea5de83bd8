"""Select modelling rows and split them by date so that future data never leaks into training."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count_if, when

from blockwatt.config import ModelSettings
from blockwatt.functions.calendar import is_weekend
from blockwatt.functions.numbers import nan_to_null
from blockwatt.operators.features import sample_rows, drop_outliers
from blockwatt.operators.versions import date_cutoff
from blockwatt.schemas import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from blockwatt.sources.storage import materialize

SEED = 2025
MODEL_COLUMNS = ("building_id", "date", *CATEGORY_FEATURES, *NUMERIC_FEATURES, LABEL)


@dataclass(frozen=True)
class DateSplit:
    """Modelling rows whose ``split_name`` is ``train`` up to ``cutoff_date``, then ``test``."""

    rows: DataFrame
    cutoff_date: date

    @property
    def train(self) -> DataFrame:
        """The training rows, up to and including the cutoff date."""
        return self.rows.filter(col("date") <= self.cutoff_date)

    @property
    def test(self) -> DataFrame:
        """The held-out rows after the cutoff date."""
        return self.rows.filter(col("date") > self.cutoff_date)

    @cached_property
    def totals(self) -> Row:
        """The ``train_rows`` and ``test_rows`` counts, and the baseline forecast ``train_mean``."""
        is_train = col("date") <= self.cutoff_date
        return self.rows.agg(
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("test_rows"),
            avg(when(is_train, col(LABEL))).alias("train_mean"),
        ).first()

    def sampled(self, fraction: float, seed: int = SEED) -> "DateSplit":
        """Return a deterministic sample of the training and test sets for cheaper experiments."""
        return replace(self, rows=sample_rows(self.rows, fraction, seed))


def split_by_date(
    features_df: DataFrame, settings: ModelSettings = ModelSettings()
) -> DateSplit:
    """Drop outlier buildings and rows missing a numeric feature or label, then split by date.

    The features are materialized first so that outlier detection does not recompute their joins.
    """
    df = features_df.withColumn("is_weekend", is_weekend("date")).select(*MODEL_COLUMNS)
    # Store a completeness flag so later reads need not scan every numeric column for nulls.
    not_null_checks = (
        nan_to_null(name).isNotNull() for name in (*NUMERIC_FEATURES, LABEL)
    )
    materialized_df = materialize(
        df.withColumn("_is_complete", reduce(and_, not_null_checks))
    )
    inliers_df = drop_outliers(
        materialized_df,
        settings.excluded_buildings,
        settings.outlier_threshold,
        pin=materialize,
    )
    complete_df = inliers_df.filter("_is_complete").select(*MODEL_COLUMNS)
    split = split_rows(complete_df, settings.train_fraction)
    return (
        split
        if settings.sample_fraction == 1
        else split.sampled(settings.sample_fraction)
    )


def split_rows(df: DataFrame, train_fraction: float) -> DateSplit:
    """Assign the earliest ``train_fraction`` of distinct dates to training and the rest to test.

    A split is read many times, so ``df`` should come from a materialized table.
    """
    date_count, cutoff = date_cutoff(df, col("date"), train_fraction).first()
    if date_count < 2:
        raise ValueError(
            f"a split by date needs at least two dates, found {date_count}"
        )
    split_name = when(col("date") <= cutoff, "train").otherwise("test")
    return DateSplit(df.withColumn("split_name", split_name), cutoff)
