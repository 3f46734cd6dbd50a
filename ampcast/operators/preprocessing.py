"""Preprocess readings: cast types, sort, compute time differences, flag gaps and drop short series.

All functions expect the standard column names and preserve any other columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    assert_true,
    bround,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from ampcast.functions import parsing
from ampcast.functions.battery import FULL_SOC, MIN_OPERATING_SOC
from ampcast.functions.clock import minutes_between
from ampcast.functions.numeric import clamp, finite_or_null, holds
from ampcast.operators.ranking import add_global_row_number
from ampcast.operators.series import (
    GAP_THRESHOLD,
    added_arrival_columns,
    series_lag,
    raw_series,
    series_order,
    add_arrival_seq,
)
from ampcast.schema import READING_KEY

# Minimum number of readings a vehicle needs to be useful for training.
MIN_POINTS = 20


def cast_text_columns(readings: DataFrame) -> DataFrame:
    """Trim raw string fields and cast plug state and SOC, leaving ``timestamp`` as a string.

    ``cast_failed`` flags rows with a non-blank value that could not be parsed.
    """
    plug_text = parsing.trim_to_null(col("is_plugged_in"))
    soc_text = parsing.trim_to_null(col("soc"))
    plug = parsing.parse_plug_state(col("_plug"))
    soc = parsing.parse_decimal(col("_soc"))
    plug_cast_failed = isnotnull("_plug") & isnull("is_plugged_in")
    soc_cast_failed = isnotnull("_soc") & isnull("soc")
    return (
        readings.withColumns(
            {name: parsing.trim_to_null(col(name)) for name in READING_KEY}
        )
        .withColumns({"_plug": plug_text, "_soc": soc_text})
        .withColumns({"is_plugged_in": plug, "soc": soc})
        .withColumn("cast_failed", plug_cast_failed | soc_cast_failed)
        .drop("_plug", "_soc")
    )


def parse_timestamps(
    readings: DataFrame,
    formats: Mapping[str, str] = parsing.MIXED_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Parse the ``timestamp`` strings into UTC timestamps.

    ``parse_status`` is ``ok``, ``missing`` or ``bad``. If ``strict``, a bad value fails the job.
    """
    text = col("_text")
    status = (
        when(isnotnull("timestamp"), "ok").when(text != "", "bad").otherwise("missing")
    )
    parsed_df = (
        readings.withColumn("_text", trim("timestamp"))
        .withColumn("timestamp", parsing.parse_timestamp(text, formats))
        .withColumn("parse_status", status)
    )
    if strict:
        message = concat(lit("Unreadable time: "), text)
        parsed_df = parsed_df.where(
            assert_true(col("parse_status") != "bad", message).isNull()
        )
    return parsed_df.drop("_text")


def parse_and_sort(readings: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ISO 8601 timestamps, sort by vehicle and time, and number rows in ``sort_position``."""
    if dict(readings.dtypes)["timestamp"] == "string":
        readings = parse_timestamps(readings, parsing.ISO_FORMATS, strict).drop(
            "parse_status"
        )
    numbered_df = add_global_row_number(
        add_arrival_seq(readings), series_order(), "sort_position"
    )
    return numbered_df.drop(*added_arrival_columns(readings))


def time_diff_column(window: WindowSpec) -> dict[str, Column]:
    """Build the ``time_diff_minutes`` expression: fractional minutes since the previous row."""
    return {
        "time_diff_minutes": minutes_between(
            series_lag("timestamp", 1, window), "timestamp"
        )
    }


def compute_time_diff(readings: DataFrame) -> DataFrame:
    """Add ``time_diff_minutes``, which is null on each vehicle's first row."""
    series = raw_series(readings, before=1)
    return series.with_columns(time_diff_column(series.window)).result()


def flag_gaps(
    readings: DataFrame, gap_threshold: float = GAP_THRESHOLD, inclusive: bool = False
) -> DataFrame:
    """Add a non-null ``gap_flag`` that is true when ``time_diff_minutes`` exceeds the threshold.

    If ``inclusive``, an interval equal to the threshold also counts as a gap.
    """
    minutes = col("time_diff_minutes")
    is_gap = minutes >= gap_threshold if inclusive else minutes > gap_threshold
    return readings.withColumn("gap_flag", holds(is_gap))


def filter_short_assets(readings: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Drop vehicles with fewer than ``min_points`` rows, and rows with a null ``asset_id``."""
    return raw_series(readings, required=["asset_id"], min_rows=min_points).result()


def preprocess(
    readings: DataFrame,
    gap_threshold: float = GAP_THRESHOLD,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Compute time differences, flag gaps and drop short series in a single shuffle."""
    series = raw_series(readings, before=1, required=["asset_id"], min_rows=min_points)
    return flag_gaps(
        series.with_columns(time_diff_column(series.window)).result(), gap_threshold
    )


def clamp_soc(
    readings: DataFrame,
    low: float = MIN_OPERATING_SOC,
    high: float = FULL_SOC,
    decimals: int = 2,
) -> DataFrame:
    """Clamp ``soc`` to the operating range, round it half to even and add ``was_clamped``."""
    soc = finite_or_null(col("soc"))
    return readings.withColumns(
        {
            "soc": bround(clamp(soc, low, high), decimals),
            "was_clamped": holds(~soc.between(low, high)),
        }
    )
