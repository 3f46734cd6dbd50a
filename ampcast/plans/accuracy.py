"""Evaluate deployed model versions by comparing the forecast log with later telemetry.

A forecast's ground truth is its vehicle's fourth clean reading after the one that was scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ampcast.operators import forecasts, metrics
from ampcast.sources.tables import read_table
from ampcast.sources.telemetry import read_telemetry

_BY_VERSION = ["model_version"]


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the ROC AUC of the plug forecast for each version."""
    return metrics.roc_auc(_load_cases(spark, source), _BY_VERSION)


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted plug states for each version."""
    return metrics.compute_confusion_matrix(_load_cases(spark, source), _BY_VERSION)


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Report precision, recall and F1 of the plug forecast for each version."""
    return metrics.classification_report(_load_cases(spark, source), _BY_VERSION)


def brier_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compute plug probability calibration and Brier scores by version and score bin."""
    calibration_df = metrics.compute_calibration(
        _load_cases(spark, source), _BY_VERSION
    )
    return calibration_df.withColumnRenamed("overall_brier", "version_brier")


def energy_errors(spark: SparkSession, source: str) -> DataFrame:
    """Compute MAE and RMSE of the energy forecast for each version."""
    return metrics.compute_energy_errors(_load_cases(spark, source), _BY_VERSION)


def residuals(spark: SparkSession, source: str) -> DataFrame:
    """Return each logged energy forecast with its actual value and residual, where available."""
    residuals_df = _load_cases(spark, source).select(
        "forecast_id",
        *forecasts.FORECAST_KEY,
        "outcome_at",
        "predicted_energy_to_full",
        col("energy_to_full_future").alias("actual_energy_to_full"),
        metrics.residual().alias("residual"),
    )
    return residuals_df.where(isnotnull("residual"))


def asset_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-vehicle error metrics to show where a fleet-wide model underperforms."""
    return forecasts.compute_asset_accuracy(_load_cases(spark, source))


def compare_model_versions(spark: SparkSession, source: str) -> DataFrame:
    """Compare model versions pairwise on the readings that both scored."""
    return forecasts.compare_versions(_load_cases(spark, source))


def _load_cases(spark: SparkSession, source: str) -> DataFrame:
    forecast_log = read_table(spark, source, "forecast_log")
    return forecasts.join_outcomes(forecast_log, read_telemetry(spark, source))
