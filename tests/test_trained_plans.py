"""Tests for model training queries, evaluated on held-out rows of the sample tables."""

import logging

import numpy as np
import pytest
from blockwatt.plans import models, models_sql
from blockwatt.schemas import BUILDING_BLOCK_KEY
from tests.support import run_sql

KEY_COLUMNS = list(BUILDING_BLOCK_KEY)


@pytest.fixture
def run(spark, sample_data):
    return lambda query: query(spark, sample_data).toArrow().to_pandas()


@pytest.fixture(scope="module")
def sides(sample_data):
    split = run_sql(sample_data, models_sql.TIME_SPLIT).to_pandas()
    return split[split.split_name == "train"], split[split.split_name == "test"]


def rmsle(prediction, label) -> float:
    log_errors = np.log1p(np.maximum(prediction, 0)) - np.log1p(np.maximum(label, 0))
    return np.sqrt(np.mean(log_errors**2))


def test_random_forest_predicts_within_label_range_and_beats_baseline(run, sides):
    train, test = sides
    scored = run(models.train_random_forest)
    assert len(scored) == len(scored.merge(test, on=KEY_COLUMNS)) == len(test)
    assert scored.prediction.between(train.energy_6h.min(), train.energy_6h.max()).all()
    baseline_rmsle = rmsle(train.energy_6h.mean(), test.energy_6h)
    assert rmsle(scored.prediction, scored.energy_6h) < baseline_rmsle


def test_reloaded_gbt_model_reproduces_predictions_and_beats_baseline(run, sides):
    train, test = sides
    scored = run(models.model_save_reload).merge(test, on=KEY_COLUMNS)
    assert len(scored) == len(test)
    assert scored.is_same.all()
    assert (scored.prediction_before == scored.prediction_after).all()
    baseline_rmsle = rmsle(train.energy_6h.mean(), test.energy_6h)
    assert rmsle(scored.prediction_after, scored.energy_6h) < baseline_rmsle


def test_gbt_scores_all_test_rows_and_selection_flags_best_model(run, sides):
    train, test = sides
    scored = run(models.train_boosted_trees)
    assert len(scored) == len(scored.merge(test, on=KEY_COLUMNS)) == len(test)
    assert np.isfinite(scored.prediction).all()

    comparison = (
        run(models.model_selection).set_index("model").sort_values("test_rmsle")
    )
    valid_rows = scored[scored.energy_6h > -1]
    log_errors = np.log1p(valid_rows.prediction.clip(lower=0)) - np.log1p(
        valid_rows.energy_6h
    )
    assert comparison.test_rmsle["gbt"] == pytest.approx(
        np.sqrt(np.mean(log_errors**2))
    )
    assert list(comparison.is_best) == [True, False]
    assert (comparison.scored_rows == len(valid_rows)).all()
    assert (comparison.test_rmsle < comparison.baseline_rmsle).all()


def test_building_size_is_among_the_most_important_features(run, caplog):
    with caplog.at_level(logging.INFO, models.logger.name):
        report = run(models.feature_importance).set_index("feature")
    assert report.importance.sum() == pytest.approx(1)
    assert report.place["latent_s"] <= 4

    slots = run(models.slot_importance).sort_values("place")
    assert len(slots) == 20 and slots.importance.is_monotonic_decreasing
    assert [record.args[1] for record in caplog.records] == list(slots.slot)


def test_date_folds_cover_training_set_and_beat_baseline(run, sides):
    folds = run(models.date_fold_validation).sort_values("fold")
    assert list(folds.fold) == [1, 2, 3] and folds.row_count.sum() == len(sides[0])
    assert (folds.first_date.values[1:] > folds.last_date.values[:-1]).all()
    assert folds.rmsle.mean() < folds.baseline_rmsle.mean()


def test_training_error_decreases_over_boosting_rounds(run, sides):
    curve = (
        run(models.boosting_error_curve).sort_values("round_no").set_index("round_no")
    )
    assert list(curve.index) == list(range(1, 101))
    assert curve.train_rmse.is_monotonic_decreasing
    assert curve.train_rmse[100] < curve.train_rmse[1] <= sides[0].energy_6h.std(ddof=0)
    assert list(curve.index[curve.is_best]) == [curve.test_rmsle.idxmin()]


def test_model_refresh_trains_on_more_rows_and_saves_best_model(run, sides):
    report = run(models.model_refresh_job).set_index("model")
    assert report.train_rows["current"] == len(sides[0])
    assert report.train_rows["refreshed"] > sum(map(len, sides))
    assert list(report.index[report.is_saved]) == [report.test_rmsle.idxmin()]
    assert (report.test_rmsle < report.baseline_rmsle).all()


def test_best_hyperparameters_beat_baseline(run, sides):
    train, test = sides
    report = run(models.quick_tree_search).sort_values("place")
    assert list(report.place) == [1, 2, 3, 4, 5, 6]
    assert report.cv_rmsle.is_monotonic_increasing
    assert (report.train_rows == len(train)).all()
    assert report.test_rmsle.iloc[0] < rmsle(train.energy_6h.mean(), test.energy_6h)
