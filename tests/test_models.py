"""Tests for trained models, using holdout metrics and NumPy reference implementations."""

import gc
import json
import pickle
import shutil
import tracemalloc
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from ampcast.operators.features import MODEL_INPUTS, build_training_table
from ampcast.plans import preparation_sql, training
from ampcast.plans.shared_sql import PREPARED
from ampcast.plans.training import TrialResult
from tests.builders import at, make_edge_case_tables, write_fleet
from tests.comparing import run_sql
from tests.plans import get_physical_plan, get_shuffle_partitionings

FEW_TREES = {"trees": 6, "learning_rate": 0.3}
STUMP = {"trees": 1, "depth": 1}
TARGET_TIMES = f"""WITH {PREPARED} SELECT prepared.timestamp, target_time FROM prepared JOIN (
    SELECT seq, lead(timestamp, 4) OVER (PARTITION BY asset_id ORDER BY timestamp, seq)
        AS target_time
    FROM readings) USING (seq)"""


def to_pandas(df):
    return df.toArrow().to_pandas()


def auc(labels, scores):
    ranks, num_positives = scores.rank(), labels.sum()
    u_statistic = ranks[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def mae(predictions):
    return (
        (predictions.energy_to_full_future - predictions.predicted_energy_to_full)
        .abs()
        .mean()
    )


def assert_good_forecasts(predictions):
    target = predictions.energy_to_full_future
    assert predictions.plug_probability.between(0, 1).all()
    assert auc(predictions.plug_future, predictions.plug_probability) >= 0.8
    assert mae(predictions) < (target - target.mean()).abs().mean() / 4


@pytest.fixture(scope="module")
def prepared(small_fleet):
    return run_sql(preparation_sql.PREPARE_DATASET, small_fleet).to_pandas()


@pytest.fixture(scope="module")
def trained(spark, small_fleet, tmp_path_factory):
    """Train the models and return their output folder and evaluation metrics."""
    folder = str(tmp_path_factory.mktemp("models"))
    return (
        folder,
        training.train_models(spark, small_fleet, folder, **FEW_TREES).first(),
    )


def test_models_learn_daily_pattern_despite_dirty_data(spark, tmp_path):
    rows = []
    for vehicle in range(8):
        soc = 40.0 + vehicle
        for step in range(14 * 96):
            is_plugged_in = not 6 <= step // 4 % 24 < 18
            soc += 1 if is_plugged_in else -1
            rows.append((f"EV_{vehicle}", at(15 * step), is_plugged_in, soc))
    rows += [rows[50], (None, at(0), True, 5.0), ("EV_1", None, None, None)]
    rows += [("EV_2", at(100), True, float("nan")), ("EV_short", at(0), True, 50.0)]
    source = write_fleet(
        tmp_path, telemetry=[(seq, *row, at(0)) for seq, row in enumerate(rows)]
    )
    model_metrics = training.train_models(
        spark, source, str(tmp_path / "models"), 30, 0.3
    ).first()
    baseline_metrics = training.persistence_baseline(spark, source).first()
    assert model_metrics.plug_model_auc > 0.99
    assert model_metrics.energy_model_mae < baseline_metrics.energy_mae / 10


def make_random_cases(spark, num_rows):
    rng = np.random.default_rng(2)
    samples = pd.DataFrame(
        rng.uniform(0, 100, (num_rows, len(MODEL_INPUTS))), columns=MODEL_INPUTS
    )
    samples["hour"] //= 4
    samples["plug_future"] = (
        rng.uniform(0, 125, num_rows) < samples.soc + samples.hour
    ).astype(int)
    samples["energy_to_full_future"] = rng.normal(
        100 - samples.soc + samples.soc_delta / 5
    )
    return spark.createDataFrame(pa.Table.from_pandas(samples))


def test_retraining_bins_rows_before_shuffle(spark, awkward_fleet, monkeypatch):
    dataframe_cls = type(spark.range(0))
    binning_inputs = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, *args):
        binning_inputs.append(df)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    training.retrain_and_promote(spark, awkward_fleet, **STUMP)
    assert binning_inputs and not any(
        get_shuffle_partitionings(get_physical_plan(df)) for df in binning_inputs
    )


def is_scored_once_in_batches(plan):
    return (
        plan.count("ArrowEvalPython") == plan.count("predict(") == 1
        and "UDF(" not in plan
    )


def test_holdout_rows_are_scored_in_single_pass(spark, awkward_fleet):
    assert is_scored_once_in_batches(
        get_physical_plan(training.holdout_predictions(spark, awkward_fleet, 1))
    )


def test_holdout_predictions_include_class_and_residual(spark, small_fleet, trained):
    predictions = to_pandas(
        training.holdout_predictions(spark, small_fleet, **FEW_TREES)
    )
    assert len(predictions) == trained[1].test_rows
    assert (predictions.plug_class == (predictions.plug_probability > 0.5)).all()
    assert (
        predictions.residual
        == predictions.energy_to_full_future - predictions.predicted_energy_to_full
    ).all()
    assert_good_forecasts(predictions)


def test_evaluation_metrics_match_written_predictions(spark, small_fleet, tmp_path):
    result = training.evaluate_models(
        spark, small_fleet, str(tmp_path), **FEW_TREES
    ).first()
    predictions = pd.read_parquet(tmp_path / "predictions")
    report = pd.read_parquet(tmp_path / "classification_report").set_index("row_name")
    assert result.test_rows == len(predictions)
    assert (
        list(result[3:7])
        == pd.crosstab(predictions.plug_future, predictions.plug_class).stack().tolist()
    )
    assert result.roc_auc == pytest.approx(
        auc(predictions.plug_future, predictions.plug_probability)
    )
    assert result.roc_auc >= 0.85
    assert result.accuracy == pytest.approx(report.f1["accuracy"])
    assert (result.mae, result.rmse) == pytest.approx(
        (mae(predictions), (predictions.residual**2).mean() ** 0.5)
    )


def test_backtest_trains_only_on_targets_known_before_test_week(spark, medium_fleet):
    weeks = [date(2019, 1, 7), date(2025, 3, 24), date(2026, 1, 5)]
    rows = training.weekly_backtest(spark, medium_fleet, weeks, **FEW_TREES).collect()
    times = run_sql(TARGET_TIMES, medium_fleet).to_pandas()
    for row in rows:
        start = pd.Timestamp(row.week_start)
        in_week = times.timestamp.between(
            start, start + pd.Timedelta(weeks=1), inclusive="left"
        )
        assert (row.train_rows, row.test_rows) == (
            (times.target_time < start).sum(),
            in_week.sum(),
        )
    assert rows[1].roc_auc >= 0.75 and rows[1].mae <= 5
    assert rows[0][-2:] == rows[2][-2:] == (None, None)


def test_validation_excludes_live_model_training_data(spark, small_fleet, tmp_path):
    early_cutoff = datetime(2025, 3, 20)
    late_cutoff = datetime(2025, 3, 28)
    training.retrain_and_promote(
        spark, small_fleet, str(tmp_path), late_cutoff, late_cutoff, **STUMP
    )
    result_df = training.retrain_and_promote(
        spark, small_fleet, str(tmp_path), early_cutoff, **STUMP
    )
    times = run_sql(TARGET_TIMES, small_fleet).to_pandas()
    train_target_times = times.target_time[times.target_time < late_cutoff]
    assert result_df.first()[1:3] == (
        len(train_target_times),
        (times.timestamp > train_target_times.max()).sum(),
    )


@pytest.mark.parametrize(
    "candidate, promoted",
    [
        ((0.8, 2.0), True),
        ((0.9, 2.1), False),
        ((0.7, 1.0), False),
        ((None, 1.0), False),
    ],
)
def test_promotion_requires_no_regression_in_either_metric(candidate, promoted):
    assert (
        TrialResult(None, 1, 1, *candidate).is_no_worse_than(
            TrialResult(None, 1, 1, 0.8, 2.0)
        )
        == promoted
    )


def test_default_models_are_trained_once_per_input(
    spark, trained, tmp_path, monkeypatch
):
    train_calls = []

    def fake_train_models(session, source, model_dir):
        train_calls.append(source)
        shutil.copytree(trained[0], model_dir.removeprefix("file:"))

    monkeypatch.setattr(training, "train_models", fake_train_models)
    source = write_fleet(tmp_path)
    training.load_or_train_models(spark, source)
    training.load_or_train_models(spark.newSession(), source)
    assert len(train_calls) == 1
    write_fleet(tmp_path, telemetry=make_edge_case_tables()["telemetry"])
    training.load_or_train_models(spark, source)
    assert len(train_calls) == 2


@pytest.mark.parametrize("fleet", ["small_fleet", "awkward_fleet"])
def test_linear_baselines_minimize_training_loss(request, spark, fleet):
    folder = request.getfixturevalue(fleet)
    predictions = (
        run_sql(preparation_sql.PREPARE_DATASET, folder)
        .to_pandas()
        .merge(to_pandas(training.linear_energy_baseline(spark, folder)))
        .merge(to_pandas(training.logistic_plug_baseline(spark, folder)))
    )
    assert (
        (predictions.split == "train") == (predictions.timestamp < "2025-03-31")
    ).all()
    train = predictions[predictions.split == "train"]
    design_matrix = np.c_[np.ones(len(train)), train[list(MODEL_INPUTS)]]
    ols_predictions = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, train.energy_to_full_future, rcond=1e-10)[0]
    )
    assert train.predicted_energy_to_full.to_numpy() == pytest.approx(
        ols_predictions, abs=1e-6
    )

    labels = train.plug_future.to_numpy()
    logits = np.zeros(len(train))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-logits))
        hessian = design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
        logits += (
            design_matrix
            @ np.linalg.lstsq(hessian, design_matrix.T @ (labels - probs), rcond=1e-12)[
                0
            ]
        )
    min_log_loss = np.logaddexp(0, np.where(labels == 1, -logits, logits)).mean()
    true_class_probs = np.where(
        labels == 1, train.plug_probability, 1 - train.plug_probability
    )
    assert -np.log(true_class_probs).mean() == pytest.approx(min_log_loss, rel=1e-3)
