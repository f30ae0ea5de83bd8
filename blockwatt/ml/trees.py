"""Fitting, explaining and storing the tree ensembles.

Each model is a ``PipelineModel``: categorical encoding stages followed by a tree ensemble.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, pandas_udf, posexplode, trunc, try_divide

from blockwatt.config import TRAINING_PARTITIONS
from blockwatt.ml.encoding import (
    VECTOR,
    compact_categories,
    fit_tree_encoder,
    slots,
    vector_features,
)
from blockwatt.ml.split import SEED, DateSplit
from blockwatt.schemas import (
    BUILDING_BLOCK_KEY,
    CATEGORY_FEATURES,
    DOUBLE,
    INT,
    LABEL,
    NUMERIC_FEATURES,
    STRING,
    struct,
)
from blockwatt.session import concurrently, create_small_dataframe
from blockwatt.sources.storage import (
    SharedPath,
    checkpoint_root,
    current_output_path,
    replace_output,
    create_scratch_folder,
)

# Every task shuffles its own histograms for each level of each tree, so the number of small tasks
# is capped.
_SMALL_TASK_ROWS = 200_000
_SMALL_TASKS = 24
_LARGE_TASK_ROWS = 1_000_000
# Spark ML caches all training rows in memory during a fit, at a few hundred bytes each.
_CACHED_ROWS_PER_CORE = 1_000_000
_MAX_FITS_AT_ONCE = 8


class TrainingSet(NamedTuple):
    """Encoded training rows. ``category_bins`` is the minimum ``maxBins`` for a compact vector."""

    encoder: PipelineModel
    vectors: DataFrame
    category_bins: int

    def fit(
        self, estimator: Estimator, condition: Column | None = None
    ) -> PipelineModel:
        """Fit on the rows matching ``condition`` and return a pipeline of encoder and ensemble."""
        if self.category_bins > estimator.getMaxBins():
            estimator = estimator.copy({estimator.maxBins: self.category_bins})
        train_df = self.vectors if condition is None else self.vectors.where(condition)
        return PipelineModel([*self.encoder.stages, estimator.fit(train_df)])


def random_forest() -> RandomForestRegressor:
    """Build a seeded random forest regressor with 20 trees and a maximum depth of 5."""
    return RandomForestRegressor(labelCol=LABEL, numTrees=20, maxDepth=5, seed=SEED)


def build_gbt_regressor(
    rounds: int = 20, max_depth: int = 5, step_size: float = 0.1, max_bins: int = 32
) -> GBTRegressor:
    """Build a seeded gradient-boosted tree regressor with squared loss."""
    return GBTRegressor(
        labelCol=LABEL,
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=max_bins,
        seed=SEED,
    )


def candidate_estimators() -> dict[str, Estimator]:
    """Return the two untuned estimators by name. The random forest comes first, so it wins ties."""
    return {"random_forest": random_forest(), "gbt": build_gbt_regressor()}


def repartition_for_training(
    train: DataFrame, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Repartition and sort deterministically, based only on the data and ``partitions``.

    Spark ML seeds its sampling per partition, so this makes a fit reproducible on any cluster.
    Large inputs get more than ``partitions`` partitions, with each building-month colocated:
    consecutive rows that follow the same tree paths are much cheaper to route and aggregate.
    """
    row_count = train.count()
    num_small_tasks = min(math.ceil(row_count / _SMALL_TASK_ROWS), _SMALL_TASKS)
    num_tasks = max(
        partitions, num_small_tasks, math.ceil(row_count / _LARGE_TASK_ROWS)
    )
    if num_tasks == partitions:
        return train.repartition(num_tasks, *BUILDING_BLOCK_KEY).sortWithinPartitions(
            *BUILDING_BLOCK_KEY
        )
    partitioned_df = train.repartition(num_tasks, "building_id", trunc("date", "month"))
    return partitioned_df.sortWithinPartitions("building_id", "hour_block", "date")


def encode_training_rows(
    encoder: PipelineModel,
    train: DataFrame,
    *extra_columns: Column,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Encode training rows once, in their repeatable layout."""
    # Boosting also checkpoints residuals in this directory, so executor loss recomputes few trees.
    checkpoint_root(train.sparkSession)
    encoded_df = encoder.transform(repartition_for_training(train, partitions))
    return encoded_df.select(VECTOR, LABEL, *extra_columns).checkpoint()


def build_training_sets(
    train: DataFrame,
    max_bins: Iterable[int],
    *extra_columns: Column,
    partitions: int = TRAINING_PARTITIONS,
) -> dict[int, TrainingSet]:
    """Encode ``train`` for each ``max_bins`` value. A one-hot encoding is built once and reused."""
    training_sets, training_set = {}, None
    for bins in set(max_bins):
        if training_set is None or training_set.category_bins:
            encoder = fit_tree_encoder(train, bins)
            vectors_df = encode_training_rows(
                encoder, train, *extra_columns, partitions=partitions
            )
            max_cardinality = max(
                (len(indexer.labels) + 1 for indexer in compact_categories(encoder)),
                default=0,
            )
            training_set = TrainingSet(encoder, vectors_df, max_cardinality)
        training_sets[bins] = training_set
    return training_sets


def max_concurrent_fits(spark: SparkSession, rows: int) -> int:
    """Return how many fits of ``rows`` rows each to run concurrently. Does not affect the models.

    Small fits are dominated by scheduling latency, so they overlap well. A large fit saturates all
    cores, and concurrent fits would only evict its cached rows.
    """
    row_capacity = spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE
    return max(1, min(row_capacity // max(rows, 1), _MAX_FITS_AT_ONCE))


def fit_models(
    train: DataFrame,
    estimators: Mapping[str, Estimator],
    partitions: int = TRAINING_PARTITIONS,
) -> dict[str, PipelineModel]:
    """Fit named estimators on a shared encoding of ``train``, concurrently if memory allows."""
    max_bins = {estimator.getMaxBins() for estimator in estimators.values()}
    training_sets = build_training_sets(train, max_bins, partitions=partitions)

    def fit(estimator: Estimator) -> PipelineModel:
        return training_sets[estimator.getMaxBins()].fit(estimator)

    spark = train.sparkSession
    max_concurrency = (
        max_concurrent_fits(spark, train.count()) if len(estimators) > 1 else 1
    )
    return dict(
        zip(estimators, concurrently(spark, fit, estimators.values(), max_concurrency))
    )


def fit_model(
    train: DataFrame, estimator: Estimator, partitions: int = TRAINING_PARTITIONS
) -> PipelineModel:
    """Fit the encoder and a single estimator on ``train``."""
    return fit_models(train, {"model": estimator}, partitions)["model"]


def staged_errors(
    gbt_model: GBTRegressionModel,
    vectors_df: DataFrame,
    stages: Sequence[int],
    error: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Compute ``mean_error`` on labelled rows after each ``round_no`` in the ascending ``stages``.

    Each prefix of a boosted ensemble is itself a model, so one fit and one pass cover all stages.
    ``error`` takes a prediction matrix with one column per stage and a column of labels. Each task
    returns only partial sums.
    """
    leaf_values = _weighted_leaf_values(vectors_df.sparkSession, gbt_model)
    leaf_offsets = np.cumsum([0, *map(len, leaf_values[:-1])])
    flat_leaf_values = np.concatenate(leaf_values)
    rounds = np.array(stages, dtype=np.int32)

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts, error_sums = np.zeros((2, len(rounds)))
        for batch in batches:
            leaf_indices = (
                batch["leaves"]
                .flatten()
                .to_numpy()
                .astype(int)
                .reshape(-1, len(leaf_offsets))
            )
            predictions = flat_leaf_values[leaf_indices + leaf_offsets].cumsum(axis=1)[
                :, rounds - 1
            ]
            error_sums += error(predictions, batch["label"].to_numpy()[:, None]).sum(
                axis=0
            )
            row_counts += batch.num_rows
        yield pa.record_batch(
            {"round_no": rounds, "rows": row_counts, "error": error_sums}
        )

    leaf_indices = vector_to_array(col("_leaves"), "float32").alias("leaves")
    return (
        gbt_model.transform(
            vectors_df.where(col(LABEL).isNotNull()), {gbt_model.leafCol: "_leaves"}
        )
        .select(col(LABEL).cast("double").alias("label"), leaf_indices)
        .mapInArrow(
            sum_partition_errors, struct(round_no=INT, rows=DOUBLE, error=DOUBLE)
        )
        .groupBy("round_no")
        .agg(try_divide(F.sum("error"), F.sum("rows")).alias("mean_error"))
    )


def training_mse(model: PipelineModel, split: DateSplit) -> list[float]:
    """Return the training MSE after each boosting round of a model fitted on ``split.train``.

    With squared loss, each tree's node statistics cover the residuals of all rows and give the
    exact errors. The rows are rescored only when those statistics do not apply.
    """
    encoder = PipelineModel(model.stages[:-1])
    gbt_model = model.stages[-1]
    first_tree, *residual_trees = _tree_nodes(split.rows.sparkSession, gbt_model)
    root, totals = first_tree.iloc[0], split.totals
    covers_all_rows = root.rows == totals.train_rows and math.isclose(
        root.prediction, totals.train_mean
    )
    has_supported_params = (
        gbt_model.getLossType() == "squared" and gbt_model.getSubsamplingRate() == 1
    )
    if not (residual_trees and covers_all_rows and has_supported_params):
        return gbt_model.evaluateEachIteration(
            encoder.transform(split.train), "squared"
        )

    # Trees after the first are fitted to twice the residual. Adding a leaf's mean m with weight w
    # to the prediction reduces the squared error by w * (1 - w) * m ** 2 per row.
    gains = [0.0]
    for weight, nodes in zip(gbt_model.treeWeights[1:], residual_trees):
        leaves = nodes[nodes.leftChild < 0]
        gains.append(weight * (1 - weight) * (leaves.rows @ leaves.prediction**2))
    squared_error_sums = residual_trees[0].squares.iloc[0] / 4 - np.cumsum(gains)
    return (squared_error_sums.clip(min=0) / totals.train_rows).tolist()


def slot_importance(
    spark: SparkSession,
    model: PipelineModel,
    limit: int = 20,
    train: DataFrame | None = None,
) -> DataFrame:
    """Return the top numeric features and category values by share of the error reduction.

    A model with a compact vector splits on sets of category values, so its training rows,
    ``train``, are required to attribute importance to individual values.
    """
    ranked = sorted(
        _slot_importances(model, train), key=lambda entry: (-entry[2], entry[1])
    )[:limit]
    schema = struct(feature=STRING, slot=STRING, importance=DOUBLE, place=INT)
    return create_small_dataframe(
        spark, schema, [(*entry, rank) for rank, entry in enumerate(ranked, 1)]
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank features by share of the error reduction, summing each categorical feature's slots."""
    importances: dict[str, list[float]] = {
        name: [] for name in (*NUMERIC_FEATURES, *CATEGORY_FEATURES)
    }
    vector_importances = model.stages[-1].featureImportances.toArray()
    for feature, importance in zip(
        vector_features(model), vector_importances, strict=True
    ):
        importances[feature].append(importance)
    slot_counts = Counter(slot.feature for slot in slots(model))
    totals = [
        (feature, slot_counts[feature], math.fsum(values))
        for feature, values in importances.items()
    ]
    ranked = sorted(totals, key=lambda entry: (-entry[2], entry[0]))
    schema = struct(feature=STRING, slot_count=INT, importance=DOUBLE, place=INT)
    return create_small_dataframe(
        spark, schema, [(*entry, rank) for rank, entry in enumerate(ranked, 1)]
    )


def save_model(model: PipelineModel, folder: SharedPath) -> None:
    """Save a model with its encoder, overwriting any existing model in ``folder``."""
    replace_output(folder, model.save)


def load_model(folder: SharedPath) -> PipelineModel:
    """Load the model last saved in ``folder``."""
    return PipelineModel.load(str(current_output_path(folder)))


def _tree_nodes(spark: SparkSession, ensemble: Transformer) -> list[pd.DataFrame]:
    """Return each tree's nodes sorted by ``id``: parents first, leaves in ``leafCol`` order."""
    scratch_folder = create_scratch_folder(spark, "trees")
    ensemble.save(str(scratch_folder / "model"))
    nodes_df = spark.read.parquet(str(scratch_folder / "model" / "data")).select(
        "treeID", "nodeData.*"
    )
    row_count = col("impurityStats")[0]
    sum_of_squares = col("impurityStats")[2]
    stats_columns = (
        "prediction",
        row_count.alias("rows"),
        sum_of_squares.alias("squares"),
    )
    error_reduction = (col("gain") * row_count).alias("reduction")
    split_columns = ("leftChild", "rightChild", "split.featureIndex", error_reduction)
    nodes = (
        nodes_df.select("treeID", "id", *stats_columns, *split_columns)
        .toArrow()
        .to_pandas()
    )
    scratch_folder.remove()
    return [tree_nodes for _, tree_nodes in nodes.sort_values("id").groupby("treeID")]


def _weighted_leaf_values(
    spark: SparkSession, gbt_model: GBTRegressionModel
) -> list[np.ndarray]:
    """Return each tree's leaf predictions scaled by the tree weight, in ``leafCol`` order."""
    weighted_trees = zip(gbt_model.treeWeights, _tree_nodes(spark, gbt_model))
    return [
        weight * nodes.prediction[nodes.leftChild < 0].to_numpy()
        for weight, nodes in weighted_trees
    ]


def _slot_importances(
    model: PipelineModel, train: DataFrame | None
) -> list[tuple[str, str, float]]:
    importances = model.stages[-1].featureImportances.toArray()
    if compact_categories(model):
        if train is None:
            raise ValueError(
                "a model with this many categories needs its training rows here"
            )
        numeric_importances, categorical_importances = np.split(
            importances, [len(NUMERIC_FEATURES)]
        )
        normalized_gains = (
            gains / (gains.sum() or 1) for gains in _category_gains(model, train)
        )
        importances = np.concatenate(
            [
                numeric_importances,
                *map(np.multiply, categorical_importances, normalized_gains),
            ]
        )
    return [
        (*slot, float(importance))
        for slot, importance in zip(slots(model), importances, strict=True)
    ]


def _category_gains(model: PipelineModel, train: DataFrame) -> list[np.ndarray]:
    """Compute the error reduction per value for each categorical feature in a compact vector."""
    ensemble = model.stages[-1]
    indexers = compact_categories(model)
    gains_by_tree = []
    for nodes in _tree_nodes(train.sparkSession, ensemble):
        # Random forest trees are weighted equally; boosted trees are weighted by their total gain.
        is_boosted = isinstance(ensemble, GBTRegressionModel)
        normalizer = (
            1 if is_boosted else nodes.reduction[nodes.leftChild >= 0].sum() or 1
        )
        gains_by_tree.append(
            _per_row_gains(nodes, ensemble.numFeatures)[:, -len(indexers) :]
            / normalizer
        )
    leaf_offsets = np.cumsum([0, *map(len, gains_by_tree[:-1])])
    gains_by_leaf = np.concatenate(gains_by_tree)

    @pandas_udf("array<double>")
    def sum_tree_gains(leaf_indices: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                gains_by_leaf[np.stack(leaf_indices).astype(int) + leaf_offsets].sum(
                    axis=1
                )
            )
        )

    encoded_df = PipelineModel(model.stages[:-1]).transform(train)
    value_indices = array(*(indexer.getOutputCol() for indexer in indexers)).cast(
        "array<int>"
    )
    row_gains = sum_tree_gains(vector_to_array(col("_leaves"), "float32"))
    gains_df = (
        ensemble.transform(encoded_df, {ensemble.leafCol: "_leaves"})
        .select(
            value_indices.alias("values"),
            posexplode(row_gains).alias("category", "reduction"),
        )
        .groupBy("category", col("values")[col("category")])
        .sum("reduction")
    )
    gains_by_feature = [np.zeros(len(indexer.labels) + 1) for indexer in indexers]
    for feature_index, value_index, gain in gains_df.collect():
        gains_by_feature[feature_index][value_index] = gain
    # The last index represents null, which has no slot.
    return [gains[:-1] for gains in gains_by_feature]


def _per_row_gains(nodes: pd.DataFrame, num_features: int) -> np.ndarray:
    """Compute the per-row error reduction for each leaf and feature index.

    A split reduces the squared error by the sum of the squared changes in its rows' predictions.
    """
    means = nodes.prediction.to_numpy()
    gains = np.zeros((len(nodes), num_features))
    for node in nodes[nodes.leftChild >= 0].itertuples():
        for child in (node.leftChild, node.rightChild):
            gains[child] = gains[node.id]
            gains[child, node.featureIndex] += (means[child] - means[node.id]) ** 2
    return gains[nodes.leftChild < 0]
