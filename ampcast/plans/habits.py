"""Charging behavior jobs: timing, duration and rate, computed from deduplicated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampcast.operators import profiling, sessions
from ampcast.operators.series import (
    GAP_THRESHOLD,
    clean_readings,
    compute_reading_steps,
)
from ampcast.schema import READING_KEY
from ampcast.sources.telemetry import read_telemetry


def plug_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of plugged-in readings for each vehicle."""
    return profiling.plug_frequency(clean_readings(read_telemetry(spark, source)))


def plug_frequency_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary statistics of plug frequency across the fleet."""
    return profiling.plug_frequency_stats(clean_readings(read_telemetry(spark, source)))


def top_assets(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` vehicles by plug frequency."""
    return profiling.get_top_assets(
        clean_readings(read_telemetry(spark, source)), count
    )


def hourly_plug_probability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the probability of being plugged in by hour of day."""
    return profiling.hourly_plug_probability(
        clean_readings(read_telemetry(spark, source))
    )


def charging_flag(spark: SparkSession, source: str) -> DataFrame:
    """Flag readings where the vehicle was charging (plugged in with increasing SOC)."""
    flagged_df = profiling.flag_charging(
        compute_reading_steps(read_telemetry(spark, source))
    )
    return flagged_df.select(*READING_KEY, "is_plugged_in", "soc_delta", "is_charging")


def hourly_charge_probability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the probability of charging by hour of day."""
    return profiling.hourly_charge_probability(
        compute_reading_steps(read_telemetry(spark, source))
    )


def plug_sessions(
    spark: SparkSession, source: str, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Sessionize each vehicle's readings into plug-in sessions with duration and SOC gained."""
    return sessions.build_plug_sessions(read_telemetry(spark, source), gap_threshold)


def charge_rates(
    spark: SparkSession, source: str, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Compute each vehicle's charge and discharge rates in SOC points per hour."""
    return sessions.compute_charge_rates(
        compute_reading_steps(read_telemetry(spark, source)), gap_threshold
    )


def session_start_probability(
    spark: SparkSession, source: str, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Compute the transition probability from unplugged to plugged in by hour of day."""
    steps_df = compute_reading_steps(read_telemetry(spark, source))
    return sessions.compute_session_start_probability(steps_df, gap_threshold)


def plugged_time_share(
    spark: SparkSession, source: str, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Compute each vehicle's daily plugged-in share by observed time, not by reading count."""
    return sessions.compute_plugged_time_share(
        compute_reading_steps(read_telemetry(spark, source)), gap_threshold
    )
