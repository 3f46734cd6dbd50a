"""Drift detection for changes in fleet behaviour that degrade trained models.

All weekly and seasonal metrics are derived from :func:`compute_daily_counts`, whose output grows
with the number of days rather than with fleet size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from ampcast.functions import clock
from ampcast.functions.battery import SOC_BINS, soc_bin
from ampcast.functions.numeric import holds
from ampcast.operators.distributions import cumulative_counts
from ampcast.operators.series import clean_readings

PSI_THRESHOLD = 0.1
SEASONAL_CHANGE_THRESHOLD = 0.1
# Lower bound on bin proportions, which keeps the PSI finite when a bin is empty.
MIN_SHARE = 0.0001
# Round metrics before comparing them to thresholds, so that summation order cannot flip a decision.
_DECISION_DECIMALS = 9


@dataclass(frozen=True)
class RetrainingThresholds:
    """The drift, accuracy and seasonal change thresholds that trigger retraining."""

    psi_threshold: float = PSI_THRESHOLD
    rhythm_threshold: float = SEASONAL_CHANGE_THRESHOLD
    min_auc: float = 0.8
    max_mae: float = 2.0


def compute_daily_counts(readings_df: DataFrame) -> DataFrame:
    """Clean the readings and count them by UTC date, hour, plug state and SOC bin."""
    return (
        clean_readings(readings_df)
        .groupBy(
            clock.utc_date("timestamp").alias("reading_date"),
            clock.utc_hour("timestamp").alias("hour"),
            "is_plugged_in",
            soc_bin(col("soc")).alias("soc_bin"),
        )
        .agg(count("*").alias("readings"))
    )


def compute_soc_drift(
    counts_df: DataFrame, baseline_end: date, threshold: float = PSI_THRESHOLD
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of SOC bins against the baseline."""
    return _compute_weekly_psi(
        counts_df, col("soc_bin"), SOC_BINS, baseline_end, threshold
    )


def compute_plug_drift(
    counts_df: DataFrame, baseline_end: date, threshold: float = PSI_THRESHOLD
) -> DataFrame:
    """Compute the weekly PSI of the joint hour and plug state distribution against the baseline."""
    bin_index = col("hour") * 2 + col("is_plugged_in")
    return _compute_weekly_psi(
        counts_df, bin_index, clock.HOURS_PER_DAY * 2, baseline_end, threshold
    )


def compute_seasonal_change(
    counts_df: DataFrame, threshold: float = SEASONAL_CHANGE_THRESHOLD
) -> DataFrame:
    """Compute each date's trailing week-over-week mean absolute change in hourly plug-in rates."""
    age_days = col("age")
    num_readings = col("readings")

    def plug_in_rate(in_period: Column) -> Column:
        period_readings = when(in_period, num_readings)
        return F.sum(period_readings * col("is_plugged_in")) / F.sum(period_readings)

    is_recent = age_days < clock.DAYS_PER_WEEK
    has_all_hours = count("shift") == clock.HOURS_PER_DAY
    return (
        counts_df.where(isnotnull("is_plugged_in"))
        .withColumn("age", explode(sequence(lit(0), lit(2 * clock.DAYS_PER_WEEK - 1))))
        .groupBy(date_add("reading_date", age_days).alias("reading_date"), "hour")
        .agg(
            F.abs(plug_in_rate(is_recent) - plug_in_rate(~is_recent)).alias("shift"),
            bool_or(age_days == 0).alias("has_readings"),
        )
        .groupBy("reading_date")
        .agg(
            count("shift").cast("int").alias("hours_compared"),
            avg("shift").alias("rhythm_shift"),
            (has_all_hours & (avg("shift") > threshold)).alias("changed"),
            bool_or("has_readings").alias("has_readings"),
        )
        .where("has_readings")
        .drop("has_readings")
    )


def compute_ks_distances(
    df: DataFrame, features: Sequence[str], is_baseline: Column
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between baseline and other rows."""
    feature_values = array(*[col(name).cast("double") for name in features])
    # Add an all-null row so that every feature is reported even for empty input.
    null_row_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    in_baseline = when(isnotnull("value"), col("is_baseline"))
    counts_df = (
        df.select(is_baseline.alias("is_baseline"), *features)
        .unionByName(null_row_df, allowMissingColumns=True)
        .select("is_baseline", posexplode(feature_values).alias("feature", "value"))
        .groupBy("feature", "value")
        .agg(
            count_if(in_baseline).alias("baseline"),
            count_if(~in_baseline).alias("recent"),
        )
    )
    baseline_cdf = try_divide("baseline_so_far", "baseline_total")
    recent_cdf = try_divide("recent_so_far", "recent_total")
    return (
        cumulative_counts(counts_df, ["feature"], "value", ["baseline", "recent"])
        .groupBy("feature")
        .agg(
            F.sum("baseline").alias("baseline_rows"),
            F.sum("recent").alias("recent_rows"),
            F.max(F.abs(baseline_cdf - recent_cdf)).alias("ks_distance"),
        )
        .withColumn("feature", get(lit(list(features)), "feature"))
    )


def compute_retraining_flags(
    accuracy_df: DataFrame,
    counts_df: DataFrame,
    baseline_end: date,
    thresholds: RetrainingThresholds = RetrainingThresholds(),
) -> DataFrame:
    """Flag whether to retrain, and why, for each row of ``forecasts.compute_weekly_accuracy``."""

    def aggregate_weekly(df: DataFrame, flag_col: str, output_col: str) -> DataFrame:
        return df.groupBy("week_start").agg(bool_or(flag_col).alias(output_col))

    drift_df = compute_soc_drift(
        counts_df, baseline_end, thresholds.psi_threshold
    ).unionByName(compute_plug_drift(counts_df, baseline_end, thresholds.psi_threshold))
    seasonal_df = compute_seasonal_change(
        counts_df, thresholds.rhythm_threshold
    ).withColumn("week_start", clock.utc_week_start("reading_date"))
    auc_too_low = F.round("roc_auc", _DECISION_DECIMALS) < thresholds.min_auc
    mae_too_high = F.round("mae", _DECISION_DECIMALS) > thresholds.max_mae
    return (
        accuracy_df.join(
            aggregate_weekly(drift_df, "drifted", "drift_exceeded"),
            "week_start",
            "left",
        )
        .join(
            aggregate_weekly(seasonal_df, "changed", "season_changed"),
            "week_start",
            "left",
        )
        .select(
            "model_version",
            "week_start",
            "roc_auc",
            "mae",
            holds(col("drift_exceeded")).alias("drift_exceeded"),
            holds(auc_too_low | mae_too_high).alias("below_sla"),
            holds(col("season_changed")).alias("season_changed"),
        )
        .withColumn("retrain", expr("drift_exceeded OR below_sla OR season_changed"))
    )


def _compute_weekly_psi(
    counts_df: DataFrame,
    bin_index: Column,
    num_bins: int,
    baseline_end: date,
    threshold: float,
) -> DataFrame:
    # Aggregate the baseline as an extra period with a null week_start.
    week_start = when(
        col("reading_date") >= lit(baseline_end), clock.utc_week_start("reading_date")
    )

    def bin_proportion(index: Column) -> Column:
        return greatest(
            try_element_at("by_cell", index) / col("readings"), lit(MIN_SHARE)
        )

    periods_df = (
        counts_df.where(bin_index.isNotNull())
        .groupBy(week_start.alias("week_start"), bin_index.alias("cell"))
        .agg(F.sum("readings").alias("n"))
        .groupBy("week_start")
        .agg(
            F.sum("n").alias("readings"),
            map_from_entries(collect_list(struct("cell", "n"))).alias("by_cell"),
        )
        .withColumn(
            "shares", transform(sequence(lit(0), lit(num_bins - 1)), bin_proportion)
        )
    )
    psi_terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return (
        periods_df.where(isnotnull("week_start"))
        .withColumn(
            "baseline", periods_df.where(isnull("week_start")).select("shares").scalar()
        )
        .select("week_start", "readings", psi.alias("psi"))
        .withColumn("drifted", holds(col("psi") > threshold))
    )
