"""Reporting gap analysis. All functions take the output of ``series.compute_reading_steps``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from ampcast.functions.clock import hours_between
from ampcast.functions.numeric import snap_to_zero
from ampcast.operators.series import GAP_THRESHOLD


def find_long_gaps(
    steps_df: DataFrame, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Return the first reading after each gap."""
    return steps_df.where(col("time_diff_minutes") > gap_threshold)


def gap_events(steps_df: DataFrame, gap_threshold: float = GAP_THRESHOLD) -> DataFrame:
    """Return one row per gap, with the timestamp and SOC before and after it.

    ``soc_drop`` is negative when SOC decreased.
    """
    return find_long_gaps(steps_df, gap_threshold).select(
        "asset_id",
        col("previous_timestamp").alias("timestamp_before"),
        col("timestamp").alias("timestamp_after"),
        hours_between("previous_timestamp", "timestamp").alias("gap_hours"),
        col("previous_soc").alias("soc_before_gap"),
        col("soc").alias("soc_after_gap"),
        col("soc_delta").alias("soc_drop"),
    )


def compute_outage_profile(
    steps_df: DataFrame, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Summarize gap frequency, gap duration and SOC drift during gaps for each vehicle."""
    is_gap = col("time_diff_minutes") > gap_threshold
    gap_hours = when(is_gap, hours_between("previous_timestamp", "timestamp"))
    interval_count = count("time_diff_minutes")
    gap_count = count_if(is_gap)
    return steps_df.groupBy("asset_id").agg(
        interval_count.alias("interval_count"),
        gap_count.alias("gap_count"),
        try_divide(gap_count, interval_count).alias("gap_share"),
        avg(gap_hours).alias("mean_gap_hours"),
        F.max(gap_hours).alias("longest_gap_hours"),
        snap_to_zero(avg(when(is_gap, col("soc_delta")))).alias("mean_soc_drift"),
    )
