"""Plans for train/test splitting, feature encoding, model training, tuning and evaluation."""

import logging
from dataclasses import replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from blockwatt.config import SearchSettings
from blockwatt.jobs.history import build_features
from blockwatt.jobs.training import refresh_model, train_model
from blockwatt.ml import encoding, evaluation, trees
from blockwatt.ml.drift import feature_drift
from blockwatt.ml.split import DateSplit, split_by_date
from blockwatt.ml.tuning import tune_boosted
from blockwatt.operators.scoring import formula_model, live_features
from blockwatt.plans.features import build_feature_rows
from blockwatt.plans.replay import Replay
from blockwatt.schemas import BUILDING_BLOCK_KEY, LABEL
from blockwatt.sources.datasets import load, load_messages
from blockwatt.sources.messages import WEATHER
from blockwatt.sources.storage import create_scratch_folder
from blockwatt.workspace import Workspace

logger = logging.getLogger(__name__)


def load_history_split(spark: SparkSession, data_dir: str) -> DateSplit:
    """Split the historical feature rows, using the first 80% of dates for training."""
    return split_by_date(build_feature_rows(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row with its train/test assignment and the training cutoff date."""
    split = load_history_split(spark, data_dir)
    cutoff = lit(split.cutoff_date).alias("cutoff_date")
    return split.rows.select(
        *BUILDING_BLOCK_KEY, "site_id", "is_weekend", LABEL, "split_name", cutoff
    )


def train_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic 40% samples of the train and test sets."""
    sample = load_history_split(spark, data_dir).sampled(0.4)
    return sample.rows.select(*BUILDING_BLOCK_KEY, "split_name", LABEL)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number that each category gets from its frequency in the training rows."""
    return encoding.category_table(load_history_split(spark, data_dir).rows)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the contents of each row's encoded feature vector."""
    split = load_history_split(spark, data_dir)
    return encoding.describe_vectors(encoding.fit_encoder(split.train), split.rows)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return its test set predictions."""
    return _predict_held_out(load_history_split(spark, data_dir), trees.random_forest())


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a gradient-boosted trees (GBT) model and return its test set predictions."""
    return _predict_held_out(
        load_history_split(spark, data_dir), trees.build_gbt_regressor()
    )


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest and GBT models on the test set and flag the better one."""
    split = load_history_split(spark, data_dir)
    models = trees.fit_models(split.train, trees.candidate_estimators())
    _, comparison = evaluation.select_model(models, split)
    return comparison


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the twelve features in the best model.

    Also logs the names of the same model's 20 most important feature vector slots.
    """
    split = load_history_split(spark, data_dir)
    model = _select_best_model(split)
    for row in trees.slot_importance(spark, model, train=split.train).collect():
        logger.info(
            "slot %d: %s has importance %.4f", row.place, row.slot, row.importance
        )
    return trees.feature_importance(spark, model)


def slot_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's 20 most important slots (numeric features or category values)."""
    split = load_history_split(spark, data_dir)
    return trees.slot_importance(spark, _select_best_model(split), train=split.train)


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, search: SearchSettings = SearchSettings()
) -> DataFrame:
    """Report cross-validation error per parameter set and the refitted best model's test error."""
    split = load_history_split(spark, data_dir)
    return tune_boosted(split.train, search).report(split)


def quick_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a preliminary grid search over six small models, with folds grouped by date."""
    search = SearchSettings(
        rounds=(5, 10, 20),
        max_depth=(3, 5),
        step_size=(0.1,),
        max_bins=(64,),
        fold_keys=("date",),
    )
    return tune_boosted_trees(spark, data_dir, search)


def date_fold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the GBT model on three folds of training dates and return per-fold errors."""
    train = load_history_split(spark, data_dir).train
    return evaluation.validate_on_date_folds(train, trees.build_gbt_regressor())


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test error after each of 100 boosting iterations."""
    split = load_history_split(spark, data_dir)
    return evaluation.error_curve(
        trees.fit_model(split.train, trees.build_gbt_regressor(100)), split
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the GBT model's test set predictions before and after a save/load round trip.

    The save overwrites the fixed-formula model, as when a deployment gets its first trained model.
    """
    split = load_history_split(spark, data_dir)
    folder = create_scratch_folder(spark, "model")
    model = trees.fit_model(split.train, trees.build_gbt_regressor())
    trees.save_model(PipelineModel([formula_model()]), folder)
    trees.save_model(model, folder)

    before = col("prediction_before")
    after = col("prediction")
    scored = model.transform(split.test).select(
        *split.test.columns, col("prediction").alias("prediction_before")
    )
    is_close = F.abs(after - before) <= 1e-9 * greatest(F.abs(before), F.abs(after))
    rescored = trees.load_model(folder).transform(scored)
    return rescored.select(
        *BUILDING_BLOCK_KEY,
        before,
        after.alias("prediction_after"),
        is_close.alias("is_same")
    )


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and save a model from raw historical data and return the test errors."""
    return train_model(Workspace.temporary(spark, data_dir))


def model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the GBT model with one retrained to include live data, on the latest live dates."""
    replay_workspace = Replay(spark, data_dir, WEATHER, batches=1).deliver_all()
    workspace = replace(
        replay_workspace, config=replace(replay_workspace.config, reuse_features=True)
    )
    train = split_by_date(build_features(workspace)).train
    trees.save_model(
        trees.fit_model(train, trees.build_gbt_regressor()), workspace.model_folder()
    )
    return refresh_model(workspace)


def serving_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's live values have moved from those in the training rows."""
    buildings = load(spark, data_dir, "live_buildings")
    serving_features = live_features(load_messages(spark, data_dir, WEATHER), buildings)
    return feature_drift(load_history_split(spark, data_dir).train, serving_features)


def _predict_held_out(split: DateSplit, estimator: Estimator) -> DataFrame:
    model = trees.fit_model(split.train, estimator)
    return model.transform(split.test).select(*BUILDING_BLOCK_KEY, LABEL, "prediction")


def _select_best_model(split: DateSplit) -> PipelineModel:
    models = trees.fit_models(split.train, trees.candidate_estimators())
    best_name, _ = evaluation.select_model(models, split)
    return models[best_name]
