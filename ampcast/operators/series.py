"""Per-vehicle time series of readings.

There are two views. The *raw* series keeps duplicate readings and sorts null timestamps last; it
is used for model training. The *clean* series is deduplicated to the last-arriving reading per
vehicle and timestamp; it is used for reports. Arrival order comes from ``seq``, falling back to
row order.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    lag,
    lead,
    monotonically_increasing_id,
    when,
)

from ampcast.functions.clock import minutes_between
from ampcast.operators.ranking import keep_latest
from ampcast.operators.slicing import SlicedFrame, slice_groups
from ampcast.runtime.workspace import checkpoint
from ampcast.schema import READING_KEY

# An interval between consecutive readings longer than this many minutes counts as a gap.
GAP_THRESHOLD = 240.0


def series_order() -> list[Column]:
    """Return the sort order for readings: vehicle, timestamp, arrival order, with nulls last."""
    return [asc_nulls_last(col_name) for col_name in (*READING_KEY, "seq")]


def drop_null_keys(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``asset_id`` or ``timestamp``."""
    return readings.where(isnotnull("asset_id") & isnotnull("timestamp"))


def add_arrival_seq(readings: DataFrame) -> DataFrame:
    """Add the arrival sequence number ``seq``, derived from row order, if it is missing."""
    if "seq" in readings.columns:
        return readings
    if "sort_position" in readings.columns:
        return readings.withColumn("seq", col("sort_position"))
    # Checkpoint so the generated IDs stay stable across recomputation and task retries.
    return checkpoint(readings.withColumn("seq", monotonically_increasing_id()))


def clean_readings(readings: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Drop null keys and deduplicate readings, for operations that do not need adjacent rows.

    ``partition_col`` optionally names a column derived from vehicle and timestamp, such as the
    date. The output is then clustered by that column in long sorted runs, so a partitioned write
    needs no extra shuffle.
    """
    sequenced_df = add_arrival_seq(readings)
    if partition_col:
        sliced = slice_groups(
            sequenced_df,
            [partition_col],
            READING_KEY,
            required=READING_KEY,
            version="seq",
        )
        latest_df = sliced.result()
    else:
        latest_df = keep_latest(drop_null_keys(sequenced_df), READING_KEY, ["seq"])
    return latest_df.drop(*added_arrival_columns(readings))


def raw_series(readings: DataFrame, **options: Any) -> SlicedFrame:
    """Prepare the raw series for window functions. See ``slice_groups`` for ``options``."""
    series = slice_groups(
        add_arrival_seq(readings), ["asset_id"], ["timestamp", "seq"], **options
    )
    return replace(series, helpers=added_arrival_columns(readings))


def prepare_clean_series(readings: DataFrame, **options: Any) -> SlicedFrame:
    """Prepare the clean series for window functions. See ``slice_groups`` for ``options``."""
    options = {**options, "required": READING_KEY, "version": "seq"}
    series = slice_groups(
        add_arrival_seq(readings), ["asset_id"], ["timestamp"], **options
    )
    return replace(series, helpers=added_arrival_columns(readings))


def added_arrival_columns(readings: DataFrame) -> tuple[str, ...]:
    """Return the names of the columns that :func:`add_arrival_seq` adds to ``readings``."""
    return () if "seq" in readings.columns else ("seq",)


def series_lag(col_name: str, offset: int, window: WindowSpec) -> Column:
    """Return the value ``offset`` rows before the current row, or null if ``asset_id`` is null."""
    return when(isnotnull("asset_id"), lag(col_name, offset).over(window))


def series_lead(col_name: str, offset: int, window: WindowSpec) -> Column:
    """Return the value ``offset`` rows after the current row, or null if ``asset_id`` is null."""
    return when(isnotnull("asset_id"), lead(col_name, offset).over(window))


def compute_reading_steps(readings: DataFrame) -> DataFrame:
    """Return the clean readings with lagged values and deltas from the previous reading.

    Adds ``previous_timestamp``, ``previous_plug``, ``previous_soc``, ``time_diff_minutes`` and an
    unmasked ``soc_delta``, all null on a vehicle's first reading.
    """
    series = prepare_clean_series(readings, before=1)
    lag_cols = {
        "previous_timestamp": lag("timestamp").over(series.window),
        "previous_plug": lag("is_plugged_in").over(series.window),
        "previous_soc": lag("soc").over(series.window),
    }
    delta_cols = {
        "time_diff_minutes": minutes_between("previous_timestamp", "timestamp"),
        "soc_delta": col("soc") - col("previous_soc"),
    }
    return series.with_columns(lag_cols).result().withColumns(delta_cols)
