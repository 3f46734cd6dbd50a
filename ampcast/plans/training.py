"""Training, evaluation and promotion jobs for the fleet-wide models, plus baselines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, unix_micros

from ampcast.functions.clock import timestamp_literal
from ampcast.models import edge, linear, splits
from ampcast.models.boosted import (
    DEPTH,
    LEARNING_RATE,
    TREES,
    BoostingSpec,
    ModelPair,
    fit_models,
)
from ampcast.models.registry import ModelRegistry, TrainingDataSummary
from ampcast.operators import metrics
from ampcast.operators.features import (
    HORIZON_STEPS,
    MODEL_INPUTS,
    FeatureSpec,
    build_training_table,
)
from ampcast.plans.periods import BACKTEST_WEEKS, BASELINE_UNTIL, CUTOFF
from ampcast.runtime.session import run_concurrently, create_small_dataframe
from ampcast.runtime.workspace import (
    intermediates_scope,
    materialize,
    create_scratch_folder,
    write_table,
)
from ampcast.schema import READING_KEY
from ampcast.sources.telemetry import read_telemetry

# Jobs that fit several model pairs default to fewer trees and a higher learning rate.
QUICK_TREES = 10
QUICK_LEARNING_RATE = 0.3
_TIMES = ("timestamp", "target_timestamp")


@dataclass(frozen=True)
class TrialResult:
    """A model pair and its holdout metrics. Unavailable values are None."""

    models: ModelPair | None
    seen: TrainingDataSummary
    test_rows: int
    roc_auc: float | None
    mae: float | None

    @property
    def figures(self) -> tuple:
        """Row counts and metrics, in output column order."""
        return self.seen.rows, self.test_rows, self.roc_auc, self.mae

    @property
    def metrics(self) -> dict[str, float | None]:
        """The metrics stored with the models in the registry."""
        return {"plug_model_auc": self.roc_auc, "energy_model_mae": self.mae}

    def is_no_worse_than(self, other: TrialResult) -> bool:
        """Return whether ROC AUC and MAE both match or beat ``other``; False if any is missing."""
        if None in (self.roc_auc, self.mae, other.roc_auc, other.mae):
            return False
        return self.roc_auc >= other.roc_auc and self.mae <= other.mae


@intermediates_scope()
def train_models(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    trees: int = TREES,
    learning_rate: float = LEARNING_RATE,
    depth: int = DEPTH,
) -> DataFrame:
    """Train both models, evaluate them on the holdout set, and promote them to live.

    ``models`` is the registry path. It defaults to this source's registry in the shared folder.
    """
    spec = BoostingSpec(trees, learning_rate, depth)
    dataset = splits.random_split(_materialize_dataset(spark, source, "seq", *_TIMES))
    trial = _run_trial(splits.train_rows(dataset), splits.held_out_rows(dataset), spec)
    if trial.models is None:
        raise ValueError(f"There are no complete rows to train on in {source}.")
    registry = _get_registry(spark, source, models, spec)
    registry.promote(registry.register(trial.models, trial.metrics, trial.seen))
    schema = (
        "dataset_rows bigint, train_rows bigint, test_rows bigint,"
        " plug_model_auc double, energy_model_mae double"
    )
    return create_small_dataframe(
        spark, [(trial.seen.rows + trial.test_rows, *trial.figures)], schema
    )


def load_or_train_models(
    spark: SparkSession, source: str, models: str | None = None
) -> ModelPair:
    """Load the live models from the registry at ``models``.

    If no path is given, load the default models for ``source``, training them first if needed.
    """
    return _get_trained_registry(spark, source, models).load()


@intermediates_scope()
def export_edge_models(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the live models for edge devices as one tree node table with 8-bit quantized leaves.

    Writes ``nodes``, plus ``quality`` with the ROC AUC and MAE over the full training table before
    and after quantization. The stored models are not modified.
    """
    output = output or create_scratch_folder(spark, "edge-models")
    registry = _get_trained_registry(spark, source, models)
    version = registry.live_version()
    model_pair = registry.load(version)
    nodes, quality = edge.export(
        model_pair, registry.folder(version), _materialize_dataset(spark, source)
    )
    write_table(quality, f"{output}/quality")
    return write_table(nodes, f"{output}/nodes")


def holdout_predictions(
    spark: SparkSession,
    source: str,
    trees: int = TREES,
    learning_rate: float = LEARNING_RATE,
) -> DataFrame:
    """Train both models and return predictions and labels for the holdout set."""
    dataset = _materialize_dataset(spark, source, "seq", *READING_KEY)
    return _predict_holdout(dataset, BoostingSpec(trees, learning_rate))


@intermediates_scope()
def evaluate_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon_steps: int = 1,
    trees: int = TREES,
    learning_rate: float = LEARNING_RATE,
    depth: int = DEPTH,
) -> DataFrame:
    """Train both models without saving them, and return their holdout metrics.

    Writes ``classification_report`` and ``predictions``, which includes each test row's residual.
    """
    output = output or create_scratch_folder(spark, "evaluation")
    dataset = _materialize_dataset(
        spark, source, "seq", *READING_KEY, horizon_steps=horizon_steps
    )
    predictions = _predict_holdout(dataset, BoostingSpec(trees, learning_rate, depth))
    stored_predictions = write_table(predictions, f"{output}/predictions")
    write_table(
        metrics.classification_report(stored_predictions),
        f"{output}/classification_report",
    )
    tn, fp, fn, tp = metrics.compute_confusion_counts(stored_predictions).first()
    test_rows, mae, rmse = metrics.compute_energy_errors(stored_predictions).first()
    auc = metrics.roc_auc(stored_predictions).first().roc_auc
    accuracy = (tn + tp) / test_rows if test_rows else None
    schema = (
        "dataset_rows bigint, test_rows bigint, roc_auc double, tn bigint, fp bigint, fn bigint,"
        " tp bigint, accuracy double, mae double, rmse double"
    )
    row = (dataset.count(), test_rows, auc, tn, fp, fn, tp, accuracy, mae, rmse)
    return create_small_dataframe(spark, [row], schema)


@intermediates_scope()
def weekly_backtest(
    spark: SparkSession,
    source: str,
    weeks: Sequence[date] = BACKTEST_WEEKS,
    trees: int = QUICK_TREES,
    learning_rate: float = QUICK_LEARNING_RATE,
) -> DataFrame:
    """Run a walk-forward backtest: train on data known before each week and test on that week."""
    dataset = _materialize_dataset(spark, source, *_TIMES)

    def backtest_week(week: date) -> tuple:
        test_df = _filter_since(dataset, week).where(
            col("timestamp") < timestamp_literal(week + timedelta(weeks=1))
        )
        spec = BoostingSpec(trees, learning_rate)
        return (
            week,
            *_run_trial(splits.known_before(dataset, week), test_df, spec).figures,
        )

    rows = run_concurrently(spark, [partial(backtest_week, week) for week in weeks])
    schema = "week_start date, train_rows bigint, test_rows bigint, roc_auc double, mae double"
    return create_small_dataframe(spark, rows, schema)


@intermediates_scope()
def retrain_and_promote(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    cutoff: datetime = CUTOFF,
    first_cutoff: date = BASELINE_UNTIL,
    trees: int = QUICK_TREES,
    learning_rate: float = QUICK_LEARNING_RATE,
    depth: int = DEPTH,
) -> DataFrame:
    """Train a candidate up to ``cutoff`` and promote it if it matches or beats the live version.

    Both are validated on rows from ``cutoff`` onward. If the registry at ``models`` has no live
    version, an initial one is trained up to ``first_cutoff`` and promoted before the comparison.
    If the live version was trained on rows after ``cutoff``, validation starts after those rows.
    If no validation rows remain, the live version is kept.
    """
    registry = ModelRegistry(spark, models or create_scratch_folder(spark, "models"))
    dataset = _materialize_dataset(spark, source, *_TIMES)
    live_version, validation_df = registry.live_version(), _filter_since(
        dataset, cutoff
    )
    if live_version:
        training_summary = registry.training_data(live_version)
        validation_df = validation_df.where(
            unix_micros("timestamp") > training_summary.newest_micros
        )

    def train_and_register(
        train_cutoff: date | datetime,
    ) -> tuple[TrialResult, str | None]:
        spec = BoostingSpec(trees, learning_rate, depth)
        trial = _run_trial(
            splits.known_before(dataset, train_cutoff), validation_df, spec
        )
        return trial, trial.models and registry.register(
            trial.models, trial.metrics, trial.seen
        )

    def evaluate_or_initialize_live() -> TrialResult:
        if live_version:
            return _evaluate_models(
                registry.load(live_version), training_summary, validation_df
            )
        trial, version = train_and_register(first_cutoff)
        if version:
            registry.promote(version)
        return trial

    current, (candidate, version) = run_concurrently(
        spark, [evaluate_or_initialize_live, partial(train_and_register, cutoff)]
    )
    should_promote = candidate.is_no_worse_than(current)
    if should_promote:
        registry.promote(version)
    rows = [
        ("current", *current.figures, not should_promote),
        ("candidate", *candidate.figures, should_promote),
    ]
    schema = (
        "model_role string, train_rows bigint, validation_rows bigint, roc_auc double,"
        " mae double, is_live boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def train_test_split(
    spark: SparkSession,
    source: str,
    test_share: float = splits.TEST_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Deterministically assign each row of the training table to the training or test set."""
    split_df = splits.random_split(
        build_training_table(read_telemetry(spark, source)), test_share, seed
    )
    return split_df.select("seq", *READING_KEY, "split")


def persistence_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the persistence (no-change) forecast as a baseline for model comparison."""
    predictions = linear.persistence_forecast(
        build_training_table(read_telemetry(spark, source))
    )
    is_correct = metrics.plug_class() == col("plug_future")
    return predictions.agg(
        count("*").alias("n"),
        avg(is_correct.cast("int")).alias("plug_accuracy"),
        metrics.mean_absolute_error().alias("energy_mae"),
        metrics.root_mean_squared_error().alias("energy_rmse"),
    )


def logistic_plug_baseline(
    spark: SparkSession, source: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fit a logistic plug model on the rows before ``cutoff``, and score all rows."""
    dataset = splits.chronological_split(
        _materialize_dataset(spark, source, "seq", "timestamp"), cutoff
    )
    predictions = linear.logistic_forecast(splits.train_rows(dataset), dataset)
    return predictions.select("seq", "split", "plug_future", "plug_probability")


def linear_energy_baseline(
    spark: SparkSession, source: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fit a linear energy model on the rows before ``cutoff``, and score all rows."""
    dataset = splits.chronological_split(
        _materialize_dataset(spark, source, "seq", "timestamp"), cutoff
    )
    predictions = linear.linear_forecast(splits.train_rows(dataset), dataset)
    return predictions.select(
        "seq", "split", "energy_to_full_future", "predicted_energy_to_full"
    )


def _get_registry(
    spark: SparkSession, source: str, models: str | None, spec: BoostingSpec
) -> ModelRegistry:
    return (
        ModelRegistry(spark, models)
        if models
        else ModelRegistry.for_source(spark, source, spec)
    )


def _get_trained_registry(
    spark: SparkSession, source: str, models: str | None
) -> ModelRegistry:
    registry = _get_registry(spark, source, models, BoostingSpec())
    if models is None and registry.live_version() is None:
        train_models(spark, source, registry.path)
    return registry


def _materialize_dataset(
    spark: SparkSession, source: str, *columns: str, horizon_steps: int = HORIZON_STEPS
) -> DataFrame:
    """Materialize the training table's features, labels and extra ``columns`` for reuse."""
    spec = FeatureSpec(horizon_steps=horizon_steps)
    df = build_training_table(read_telemetry(spark, source), spec, target_time=True)
    return materialize(
        df.select(*columns, *MODEL_INPUTS, "plug_future", "energy_to_full_future")
    )


def _filter_since(dataset: DataFrame, start_time: date | datetime) -> DataFrame:
    return dataset.where(col("timestamp") >= timestamp_literal(start_time))


def _run_trial(
    train_df: DataFrame, test_df: DataFrame, spec: BoostingSpec
) -> TrialResult:
    training_summary = TrainingDataSummary(
        *train_df.agg(count("*"), unix_micros(F.max(greatest(*_TIMES)))).first()
    )
    return _evaluate_models(
        fit_models(train_df, spec) if training_summary.rows else None,
        training_summary,
        test_df,
    )


def _evaluate_models(
    models: ModelPair | None, training_summary: TrainingDataSummary, test_df: DataFrame
) -> TrialResult:
    if models is None:
        return TrialResult(None, training_summary, test_df.count(), None, None)
    test_metrics = metrics.compute_auc_and_mae(models.score(test_df)).first()
    return TrialResult(
        models,
        training_summary,
        test_metrics.plug_n,
        test_metrics.roc_auc,
        test_metrics.mae,
    )


def _predict_holdout(dataset: DataFrame, spec: BoostingSpec) -> DataFrame:
    dataset = splits.random_split(dataset)
    models = fit_models(splits.train_rows(dataset), spec)
    return models.score(splits.held_out_rows(dataset)).select(
        "seq",
        *READING_KEY,
        "plug_future",
        "energy_to_full_future",
        "plug_probability",
        metrics.plug_class().alias("plug_class"),
        "predicted_energy_to_full",
        metrics.residual().alias("residual"),
    )
