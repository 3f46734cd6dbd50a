"""Plug-in behaviour: sessionization, charge rates and time spent plugged in.

Arguments named ``steps`` take the output of ``series.compute_reading_steps``. A vehicle's state is
never inferred across a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    max_by,
    min_by,
    sequence,
    try_divide,
    unix_micros,
    when,
)

from ampcast.functions import clock
from ampcast.functions.numeric import snap_to_zero, holds, sum_or_zero
from ampcast.operators.series import GAP_THRESHOLD, prepare_clean_series
from ampcast.operators.slicing import SLICE


def build_plug_sessions(
    readings: DataFrame, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Group consecutive plugged-in readings into sessions, with duration and SOC gained."""
    return merge_partial_sessions(
        session_pieces(readings, gap_threshold), gap_threshold
    )


def session_pieces(
    readings: DataFrame, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Build partial sessions, split at slice boundaries and at midnight UTC.

    Splitting means that no session has to fit in one task. ``opens`` and ``closes`` flag whether a
    partial session contains the first and last reading of the full session.
    """
    series = prepare_clean_series(readings, before=1, after=1)

    def is_same_session(offset: int) -> Column:
        neighbour_time = lead("timestamp", offset).over(series.window)
        within_threshold = (
            F.abs(clock.minutes_between("timestamp", neighbour_time)) <= gap_threshold
        )
        return holds(
            within_threshold & (lead("is_plugged_in", offset).over(series.window) == 1)
        )

    return (
        series.with_columns(
            {"opens": ~is_same_session(-1), "closes": ~is_same_session(1)}
        )
        .with_columns({"run": count_if("opens").over(series.slice_so_far)})
        .owned()
        .where("is_plugged_in = 1")
        .groupBy(
            "asset_id", SLICE, "run", clock.utc_date("timestamp").alias("reading_date")
        )
        .agg(
            F.min("timestamp").alias("piece_start"),
            F.max("timestamp").alias("piece_end"),
            count("*").alias("readings"),
            min_by("soc", "timestamp").alias("first_soc"),
            max_by("soc", "timestamp").alias("last_soc"),
            bool_or("opens").alias("opens"),
            bool_or("closes").alias("closes"),
        )
        .drop(SLICE, "run")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap_threshold: float, *extra_aggs: Column
) -> DataFrame:
    """Merge the output of :func:`session_pieces` into sessions, also computing ``extra_aggs``.

    Sessions are not merged across gaps left by missing partial sessions.
    """
    # Each already complete session gets its own window partition, which leaves at most two partial
    # sessions per day and slice in the vehicle's shared partition.
    complete_session_key = when(col("opens") & col("closes"), col("piece_start"))
    window = Window.partitionBy("asset_id", "own_group").orderBy("piece_start")
    gap_minutes = clock.minutes_between(lag("piece_end").over(window), "piece_start")
    is_session_start = col("opens") | ~holds(gap_minutes <= gap_threshold)
    session_start = F.max(when(col("begins"), col("piece_start"))).over(window)
    soc_gained = max_by("last_soc", "piece_start") - min_by("first_soc", "piece_start")
    return (
        partial_sessions.withColumn("own_group", complete_session_key)
        .withColumn("begins", is_session_start)
        .withColumn("session_start", session_start)
        .groupBy("asset_id", "own_group", "session_start")
        .agg(
            F.max("piece_end").alias("session_end"),
            clock.minutes_between("session_start", F.max("piece_end")).alias(
                "duration_minutes"
            ),
            F.sum("readings").alias("readings"),
            soc_gained.alias("soc_gained"),
            *extra_aggs,
        )
        .drop("own_group")
    )


def compute_charge_rates(
    steps: DataFrame, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Compute plugged and unplugged hours per vehicle, and the SOC change per hour in each state.

    Only intervals with the same plug state and a non-null SOC at both ends are included.
    """
    is_valid_interval = (
        (col("time_diff_minutes") <= gap_threshold)
        & (col("previous_plug") == col("is_plugged_in"))
        & isnotnull("soc_delta")
    )

    def sum_for_state(value: Column, plug_state: int) -> Column:
        return sum_or_zero(
            when(is_valid_interval & (col("is_plugged_in") == plug_state), value)
        )

    def sum_hours(plug_state: int) -> Column:
        duration_micros = clock.micros_between("previous_timestamp", "timestamp")
        return sum_for_state(duration_micros, plug_state) / clock.MICROS_PER_HOUR

    def compute_rate(plug_state: int) -> Column:
        return snap_to_zero(
            try_divide(
                sum_for_state(col("soc_delta"), plug_state), sum_hours(plug_state)
            )
        )

    return steps.groupBy("asset_id").agg(
        sum_hours(1).alias("plugged_hours"),
        sum_hours(0).alias("unplugged_hours"),
        compute_rate(1).alias("charge_rate"),
        compute_rate(0).alias("discharge_rate"),
    )


def compute_session_start_probability(
    steps: DataFrame, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Compute the unplugged-to-plugged transition probability by UTC hour of the later reading."""
    return (
        steps.where(col("time_diff_minutes") <= gap_threshold)
        .where("previous_plug = 0 AND is_plugged_in IS NOT NULL")
        .groupBy(clock.utc_hour("timestamp").alias("hour"))
        .agg(
            count("*").alias("interval_count"),
            F.sum("is_plugged_in").alias("start_count"),
            avg("is_plugged_in").alias("start_probability"),
        )
    )


def compute_plugged_time_share(
    steps: DataFrame, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Compute observed minutes and the share spent plugged in, per vehicle and UTC date.

    The plug state is carried forward to the next reading. Intervals are split at midnight.
    """
    micros_per_day = clock.MINUTES_PER_DAY * clock.MICROS_PER_MINUTE
    epoch_days = sequence(
        clock.period_number("previous_timestamp", clock.MINUTES_PER_DAY),
        clock.period_number("timestamp", clock.MINUTES_PER_DAY),
    )
    start_micros = greatest(
        unix_micros("previous_timestamp"), col("day") * micros_per_day
    )
    end_micros = least(unix_micros("timestamp"), (col("day") + 1) * micros_per_day)
    observed_micros = F.sum("micros")
    plugged_micros = F.sum(col("micros") * col("previous_plug"))
    return (
        steps.where(
            (col("time_diff_minutes") <= gap_threshold) & isnotnull("previous_plug")
        )
        .withColumn("day", explode(epoch_days))
        .withColumn("micros", end_micros - start_micros)
        .where("micros > 0")
        .groupBy(
            "asset_id",
            date_from_unix_date(col("day").cast("int")).alias("reading_date"),
        )
        .agg(
            (observed_micros / clock.MICROS_PER_MINUTE).alias("observed_minutes"),
            (plugged_micros / clock.MICROS_PER_MINUTE).alias("plugged_minutes"),
            (plugged_micros / observed_micros).alias("plugged_share"),
        )
    )
