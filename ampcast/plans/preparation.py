"""Data preparation jobs: transform raw telemetry into feature and training tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ampcast.operators import features, preprocessing
from ampcast.operators.features import HORIZON_STEPS, LAGS, FeatureSpec
from ampcast.operators.preprocessing import MIN_POINTS
from ampcast.operators.series import GAP_THRESHOLD
from ampcast.runtime.workspace import intermediates_scope, materialize, write_table
from ampcast.schema import CORE_COLUMNS, READING_KEY
from ampcast.sources import csv_ingest
from ampcast.sources.telemetry import read_telemetry


@intermediates_scope()
def prepare_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    gap_threshold: float = GAP_THRESHOLD,
    min_points: int = MIN_POINTS,
    lags: Sequence[int] = LAGS,
    horizon_steps: int = HORIZON_STEPS,
) -> DataFrame:
    """Write the training table: gap-masked features and targets ``horizon_steps`` rows ahead."""
    spec = FeatureSpec(gap_threshold, min_points, lags, horizon_steps)
    return write_table(
        features.build_training_table(read_telemetry(spark, source), spec), output
    )


@intermediates_scope()
def prepare_csv_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    gap_threshold: float = GAP_THRESHOLD,
    min_points: int = MIN_POINTS,
    lags: Sequence[int] = LAGS,
    horizon_steps: int = HORIZON_STEPS,
) -> DataFrame:
    """Write the training table directly from CSV files, with each row's source file and line."""
    spec = FeatureSpec(gap_threshold, min_points, lags, horizon_steps)
    parsed_df = materialize(
        csv_ingest.parse_lines(csv_ingest.read_lines(spark, source))
    )
    seq_col = struct(*csv_ingest.LINE_KEY).alias("seq")
    training_df = features.build_training_table(
        csv_ingest.get_valid_readings(parsed_df).select(seq_col, *CORE_COLUMNS), spec
    )
    return write_table(training_df.select("seq.*", "*").drop("seq"), output)


def preprocess_telemetry(
    spark: SparkSession,
    source: str,
    gap_threshold: float = GAP_THRESHOLD,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Add time deltas and gap flags, and drop vehicles with fewer than ``min_points`` readings."""
    return preprocessing.preprocess(
        read_telemetry(spark, source), gap_threshold, min_points
    )


def engineer_features(
    spark: SparkSession,
    source: str,
    gap_threshold: float = GAP_THRESHOLD,
    lags: Sequence[int] = LAGS,
    horizon_steps: int = HORIZON_STEPS,
    supplied_gap_flag: bool = False,
) -> DataFrame:
    """Add features and targets to every reading with a vehicle ID, including incomplete rows.

    With ``supplied_gap_flag``, masking uses the input's existing ``gap_flag`` column.
    """
    spec = FeatureSpec(
        gap_threshold, min_points=1, lags=lags, horizon_steps=horizon_steps
    )
    readings_df = read_telemetry(
        spark, source, ["gap_flag"] if supplied_gap_flag else []
    )
    return features.build_feature_table(
        readings_df, spec, supplied_gap_flag=supplied_gap_flag
    )


def gap_safe_features(
    spark: SparkSession,
    source: str,
    gap_threshold: float = GAP_THRESHOLD,
    lags: Sequence[int] = LAGS,
    horizon_steps: int = HORIZON_STEPS,
) -> DataFrame:
    """Build lag features and targets that never span a gap in the time series."""
    readings_df = read_telemetry(spark, source)
    return features.build_gap_safe_features(
        readings_df, gap_threshold, lags, horizon_steps
    )


def targets_15_minutes(
    spark: SparkSession,
    source: str,
    horizon_minutes: float = features.HORIZON_MINUTES,
    max_delay_minutes: float = features.TARGET_DELAY_MINUTES,
) -> DataFrame:
    """Label each reading with the state at a fixed time horizon, handling irregular sampling."""
    targets_df = features.add_time_based_targets(
        read_telemetry(spark, source), horizon_minutes, max_delay_minutes
    )
    return targets_df.select(
        *READING_KEY, "target_timestamp", "plug_future", "energy_to_full_future"
    )


def soc_level_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive normalized SOC, the 10-point SOC bin and energy-to-full for each row."""
    features_df = features.add_soc_levels(read_telemetry(spark, source))
    return features_df.select("seq", "soc_normalized", "soc_bin", "energy_to_full")


def clamp_soc(spark: SparkSession, source: str) -> DataFrame:
    """Clamp reported SOC to the operating range and round it."""
    clamped_df = preprocessing.clamp_soc(read_telemetry(spark, source))
    return clamped_df.select("seq", "soc", "was_clamped")


def annotate_readings(
    spark: SparkSession, source: str, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Add the raw exchange format's gap flag and rounded, gap-masked SOC delta to each reading."""
    annotated_df = features.annotate_readings(
        read_telemetry(spark, source), gap_threshold
    )
    return annotated_df.select("seq", *READING_KEY, "gap_flag", "soc_delta")
