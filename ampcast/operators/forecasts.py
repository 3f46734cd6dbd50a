"""Select the latest logged forecast per vehicle and evaluate forecasts against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lead,
    struct,
    try_divide,
)

from ampcast.functions.battery import energy_to_full
from ampcast.functions.clock import utc_week_start, utc_date
from ampcast.functions.numeric import finite_or_null
from ampcast.operators import metrics
from ampcast.operators.features import HORIZON_STEPS
from ampcast.operators.joins import lookup_join
from ampcast.operators.ranking import keep_latest
from ampcast.operators.series import prepare_clean_series
from ampcast.runtime.workspace import materialize

PREDICTION_COLUMNS = ("plug_probability", "predicted_energy_to_full")
SCORED_READING_KEY = ("asset_id", "reading_at")
FORECAST_KEY = (*SCORED_READING_KEY, "model_version")
# A forecast for a newer reading takes precedence, even if an older reading was scored later.
FORECAST_ORDER_COLUMNS = ("reading_at", "forecast_id")


def filter_complete_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Keep forecasts in which both predictions are finite."""
    for name in PREDICTION_COLUMNS:
        forecast_log = forecast_log.where(finite_or_null(col(name)).isNotNull())
    return forecast_log


def newest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return each vehicle's latest complete forecast by reading time, across model versions."""
    return keep_latest(
        filter_complete_forecasts(forecast_log), ["asset_id"], FORECAST_ORDER_COLUMNS
    )


def join_outcomes(
    forecast_log: DataFrame, readings: DataFrame, horizon_steps: int = HORIZON_STEPS
) -> DataFrame:
    """Join forecasts to their outcomes, producing the labeled forecasts used by ``metrics``.

    Forecasts are deduplicated to the latest per reading and model version. The outcome is the
    vehicle's clean reading ``horizon_steps`` rows later, at ``outcome_at``. Forecasts without an
    outcome are dropped.
    """
    series = prepare_clean_series(readings, after=horizon_steps)
    outcome_columns = {
        "outcome_at": lead("timestamp", horizon_steps).over(series.window),
        "plug_future": lead("is_plugged_in", horizon_steps).over(series.window),
        "energy_to_full_future": energy_to_full(
            lead("soc", horizon_steps).over(series.window)
        ),
    }
    outcomes_df = (
        series.with_columns(outcome_columns)
        .result()
        .where(isnotnull("outcome_at"))
        .select("asset_id", col("timestamp").alias("reading_at"), *outcome_columns)
    )
    return (
        keep_latest(forecast_log, FORECAST_KEY, ["forecast_id"])
        .withColumns({name: finite_or_null(col(name)) for name in PREDICTION_COLUMNS})
        .join(outcomes_df, list(SCORED_READING_KEY))
    )


def compute_weekly_accuracy(labeled_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and MAE per model version and week of the scored reading."""
    weekly_df = labeled_df.withColumn(
        "week_start", utc_week_start(utc_date("reading_at"))
    )
    return metrics.compute_auc_and_mae(weekly_df, ["model_version", "week_start"])


def compute_asset_accuracy(labeled_df: DataFrame) -> DataFrame:
    """Compute errors per model version and vehicle.

    ``mae_ratio`` is the vehicle's MAE divided by the fleet-wide MAE of the same version.
    """
    keys = ["model_version", "asset_id"]
    sums_df = materialize(metrics.compute_error_sums(labeled_df, keys))
    version_errors_df = metrics.compute_mean_errors(sums_df, ["model_version"])
    fleet_df = version_errors_df.select("model_version", col("mae").alias("fleet_mae"))
    joined_df = lookup_join(
        metrics.compute_mean_errors(sums_df, keys), fleet_df, ["model_version"]
    )
    return joined_df.withColumn("mae_ratio", try_divide("mae", "fleet_mae")).drop(
        "fleet_mae"
    )


def compare_versions(labeled_df: DataFrame) -> DataFrame:
    """Compute agreement and errors for each pair of model versions on readings that both scored.

    Window partitions stay small because a reading has at most one row per deployed version.
    """
    version_metrics = struct(
        col("model_version").alias("version"),
        metrics.plug_class().alias("plug_class"),
        metrics.squared_plug_error().alias("brier"),
        F.abs(metrics.residual()).alias("mae"),
    )
    later_versions_window = (
        Window.partitionBy(*SCORED_READING_KEY)
        .orderBy("model_version")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    classes_match = (col("a.plug_class") == col("b.plug_class")).cast("int")
    error_aggs = [
        avg(f"{side}.{name}").alias(f"{name}_{side}")
        for name in ("brier", "mae")
        for side in ("a", "b")
    ]
    return (
        labeled_df.where(
            metrics.squared_plug_error().isNotNull() & metrics.residual().isNotNull()
        )
        .withColumn("a", version_metrics)
        .withColumn("others", collect_list("a").over(later_versions_window))
        .select("a", explode("others").alias("b"))
        .groupBy(
            col("a.version").alias("version_a"), col("b.version").alias("version_b")
        )
        .agg(
            count("*").alias("n"),
            avg(classes_match).alias("class_agreement"),
            *error_aggs,
        )
    )
