"""Measure feature drift between the model's training data and its live inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from blockwatt.operators.ordering import running_sum
from blockwatt.operators.statistics import for_every_column
from blockwatt.schemas import CATEGORY_FEATURES, NUMERIC_FEATURES
from blockwatt.sources.storage import materialize


def feature_drift(train_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return training and live row counts and means, ``distance`` and ``outside_rows`` per feature.

    The distance is the Kolmogorov-Smirnov statistic for numeric features (rounded to six decimals)
    and the total variation distance for categorical features. ``outside_rows`` counts live rows
    with a value outside the training range or a category (including null) unseen in training. If
    either input is empty, its mean and both drift metrics are null. All results are exact and are
    computed from counts per distinct value.
    """
    counts_df = _feature_value_counts(train_df, live_df)
    single_feature_df = counts_df.filter(col("feature") == CATEGORY_FEATURES[0])
    train_count, live_count = (
        single_feature_df.agg(F.sum("train"), F.sum("live")).fillna(0).first()
    )
    frequency_diff = try_divide("train", lit(train_count)) - try_divide(
        "live", lit(live_count)
    )
    is_numeric = col("feature").isin(*NUMERIC_FEATURES)
    numeric_value = col("number")

    def count_live_rows(condition: Column) -> Column:
        return F.sum(
            when(frequency_diff.isNotNull(), condition.cast("long") * col("live"))
        )

    categorical_drift = counts_df.filter(~is_numeric).groupBy("feature")
    categorical_drift = categorical_drift.agg(
        (F.sum(F.abs(frequency_diff)) / 2).alias("distance"),
        count_live_rows(col("train") == 0).alias("outside"),
    )
    train_by_feature = counts_df.filter(is_numeric & (col("train") > 0)).groupBy(
        "feature"
    )
    # Safe to broadcast: there is only one row per feature.
    ranges_df = broadcast(
        train_by_feature.agg(
            F.min(numeric_value).alias("low"), F.max(numeric_value).alias("high")
        )
    )
    cumulative_df = running_sum(
        counts_df.filter(is_numeric), frequency_diff, ["number"], by=["feature"]
    )
    numeric_drift = cumulative_df.join(ranges_df, "feature", "left").groupBy("feature")
    numeric_drift = numeric_drift.agg(
        try_divide(F.sum(numeric_value * col("train")), lit(train_count)).alias(
            "train_mean"
        ),
        try_divide(F.sum(numeric_value * col("live")), lit(live_count)).alias(
            "live_mean"
        ),
        F.max(F.abs(col("before") + frequency_diff)).alias("distance"),
        count_live_rows(~numeric_value.between(col("low"), col("high"))).alias(
            "outside"
        ),
    )
    drift_df = numeric_drift.unionByName(categorical_drift, allowMissingColumns=True)
    feature_names = [*NUMERIC_FEATURES, *CATEGORY_FEATURES]
    return for_every_column(
        drift_df.withColumnRenamed("feature", "column_name"), feature_names
    ).select(
        col("column_name").alias("feature"),
        lit(train_count).cast("long").alias("train_rows"),
        lit(live_count).cast("long").alias("live_rows"),
        "train_mean",
        "live_mean",
        when(col("distance") > 1, 1.0).otherwise(col("distance")).alias("distance"),
        col("outside").alias("outside_rows"),
    )


def _feature_value_counts(train_df: DataFrame, live_df: DataFrame) -> DataFrame:
    def build_feature_struct(
        name: str, numeric_value: Column, category: Column
    ) -> Column:
        return struct(
            lit(name).alias("feature"),
            numeric_value.cast("double").alias("number"),
            category.cast("string").alias("category"),
        )

    feature_structs = array(
        *(
            build_feature_struct(name, rint(col(name) * 1e6) / 1e6, lit(None))
            for name in NUMERIC_FEATURES
        ),
        *(
            build_feature_struct(name, lit(None), col(name))
            for name in CATEGORY_FEATURES
        ),
    )
    unpivoted_df = train_df.select(
        lit(True).alias("is_train"), inline(feature_structs)
    ).union(live_df.select(lit(False), inline(feature_structs)))
    counts = [
        count_if("is_train").alias("train"),
        count_if(~col("is_train")).alias("live"),
    ]
    return materialize(
        unpivoted_df.groupBy("feature", "number", "category").agg(*counts)
    )
