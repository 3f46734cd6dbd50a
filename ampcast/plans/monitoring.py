"""Monitoring jobs: drift, accuracy degradation, seasonal change and retraining triggers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ampcast.functions.clock import timestamp_literal
from ampcast.incremental.stored_table import StoredTable
from ampcast.operators import drift, forecasts
from ampcast.operators.drift import (
    PSI_THRESHOLD,
    SEASONAL_CHANGE_THRESHOLD,
    RetrainingThresholds,
)
from ampcast.operators.features import MODEL_INPUTS, build_training_table
from ampcast.plans.periods import BASELINE_UNTIL
from ampcast.runtime.workspace import (
    intermediates_scope,
    materialize,
    create_scratch_folder,
)
from ampcast.sources.tables import read_table
from ampcast.sources.telemetry import read_telemetry


@intermediates_scope()
def accuracy_over_time(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Log weekly AUC and MAE per deployed model version. A rerun overwrites the weeks it covers."""
    return _write_weekly_log(_weekly_accuracy(spark, source), output)


def soc_drift(
    spark: SparkSession,
    source: str,
    baseline_until: date = BASELINE_UNTIL,
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Detect weekly drift in the SOC distribution using PSI against the baseline period."""
    return drift.compute_soc_drift(
        _materialize_daily_counts(spark, source), baseline_until, threshold
    )


def plug_drift(
    spark: SparkSession,
    source: str,
    baseline_until: date = BASELINE_UNTIL,
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Detect weekly drift in plug state by hour of day using PSI against the baseline period."""
    return drift.compute_plug_drift(
        _materialize_daily_counts(spark, source), baseline_until, threshold
    )


def feature_drift(
    spark: SparkSession, source: str, baseline_until: date = BASELINE_UNTIL
) -> DataFrame:
    """Compute each model input's Kolmogorov-Smirnov distance from the baseline period."""
    training_df = build_training_table(read_telemetry(spark, source))
    return drift.compute_ks_distances(
        training_df, MODEL_INPUTS, col("timestamp") < timestamp_literal(baseline_until)
    )


def seasonal_change(
    spark: SparkSession, source: str, threshold: float = SEASONAL_CHANGE_THRESHOLD
) -> DataFrame:
    """Detect the dates on which the fleet's hourly plug-in profile changes."""
    return drift.compute_seasonal_change(
        drift.compute_daily_counts(read_telemetry(spark, source)), threshold
    )


@intermediates_scope()
def retraining_flags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    baseline_until: date = BASELINE_UNTIL,
    psi_threshold: float = PSI_THRESHOLD,
    rhythm_threshold: float = SEASONAL_CHANGE_THRESHOLD,
    min_auc: float = RetrainingThresholds.min_auc,
    max_mae: float = RetrainingThresholds.max_mae,
) -> DataFrame:
    """Log retraining flags for drift, low accuracy and seasonal change by week and model version.

    A rerun overwrites the weeks it covers.
    """
    thresholds = RetrainingThresholds(psi_threshold, rhythm_threshold, min_auc, max_mae)
    accuracy_df = _weekly_accuracy(spark, source)
    counts_df = _materialize_daily_counts(spark, source)
    return _write_weekly_log(
        drift.compute_retraining_flags(
            accuracy_df, counts_df, baseline_until, thresholds
        ),
        output,
    )


def _materialize_daily_counts(spark: SparkSession, source: str) -> DataFrame:
    return materialize(drift.compute_daily_counts(read_telemetry(spark, source)))


def _weekly_accuracy(spark: SparkSession, source: str) -> DataFrame:
    forecasts_df = read_table(spark, source, "forecast_log")
    return forecasts.compute_weekly_accuracy(
        forecasts.join_outcomes(forecasts_df, read_telemetry(spark, source))
    )


def _write_weekly_log(rows: DataFrame, output: str | None) -> DataFrame:
    spark = rows.sparkSession
    table = StoredTable(spark, output or create_scratch_folder(spark, "weekly-log"))
    if table.exists():
        rows = materialize(rows)
    table.replace(rows.select("week_start").distinct(), rows)
    return table.read()
