"""Streaming fleet views: latest state, outages, plug sessions and 15-minute aggregates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from ampcast.functions import clock
from ampcast.functions.battery import energy_to_full
from ampcast.incremental.history import ReadingHistory, with_reading_date
from ampcast.incremental.session_table import refresh_sessions
from ampcast.operators import sessions
from ampcast.operators.joins import lookup_join
from ampcast.operators.outages import find_long_gaps
from ampcast.operators.ranking import keep_latest
from ampcast.operators.series import (
    GAP_THRESHOLD,
    clean_readings,
    drop_null_keys,
    compute_reading_steps,
)
from ampcast.runtime.workspace import materialize
from ampcast.schema import CORE_COLUMNS, READING_KEY
from ampcast.streaming.runner import MAX_DELAY_HOURS, StreamJob

_RECENCY = ("timestamp", "seq")


def stream_latest_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    gap_threshold: float = GAP_THRESHOLD,
) -> DataFrame:
    """Maintain the latest reading per vehicle and flag vehicles that have stopped reporting."""
    job = StreamJob.create(spark, source, output, files_per_batch, every)
    latest_table = job.table("latest")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        readings = drop_null_keys(batch).select(*CORE_COLUMNS, "seq")
        if latest_table.exists():
            readings = readings.unionByName(
                latest_table.read().select(*readings.columns)
            )
        state = materialize(keep_latest(readings, ["asset_id"], _RECENCY))
        derived_columns = {
            "energy_to_full": energy_to_full(col("soc")),
            "is_silent": _is_silent(state, gap_threshold),
        }
        latest_table.overwrite(state.withColumns(derived_columns))

    job.run(job.telemetry(), process_batch)
    return latest_table.read()


def stream_outage_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    gap_threshold: float = GAP_THRESHOLD,
    max_delay_hours: float = MAX_DELAY_HOURS,
) -> DataFrame:
    """Open an alert when a vehicle stops reporting, and close it when its readings resume.

    Alerts are stored in ``open_alerts`` and ``closed_alerts``. An alert is retracted if
    late-arriving readings backfill its gap.
    """
    job = StreamJob.create(spark, source, output, files_per_batch, every)
    history = ReadingHistory(spark, f"{job.output}/history")
    latest_table = job.table("latest")
    open_table = job.table("open_alerts")
    closed_table = job.table("closed_alerts", "reading_date")

    def build_alerts(
        df: DataFrame, last_seen_col: str, resumed_at: Column
    ) -> DataFrame:
        return df.select(
            "asset_id",
            col(last_seen_col).alias("last_seen"),
            clock.add_minutes(last_seen_col, gap_threshold).alias("alert_at"),
            resumed_at.alias("resumed_at"),
            clock.hours_between(last_seen_col, resumed_at).alias("gap_hours"),
        )

    def build_closed_alerts(readings: DataFrame) -> DataFrame:
        gaps = find_long_gaps(compute_reading_steps(readings), gap_threshold)
        alerts = build_alerts(gaps, "previous_timestamp", col("timestamp"))
        return with_reading_date(alerts, "resumed_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        readings = job.timely(batch, batch_id, max_delay_hours)
        history.refresh(
            closed_table, history.add(readings), build_closed_alerts, before=1
        )
        latest_table.upsert(readings.select(*READING_KEY), ["asset_id"], ["timestamp"])
        state = latest_table.read()
        silent_vehicles = state.where(_is_silent(state, gap_threshold))
        open_table.overwrite(
            build_alerts(silent_vehicles, "timestamp", lit(None).cast("timestamp"))
        )

    job.run(job.telemetry(), process_batch)
    return closed_table.read().drop("reading_date").unionByName(open_table.read())


def stream_plug_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    gap_threshold: float = GAP_THRESHOLD,
    max_delay_hours: float = MAX_DELAY_HOURS,
) -> DataFrame:
    """Maintain plug-in sessions, merging or splitting them as late readings arrive."""
    job = StreamJob.create(spark, source, output, files_per_batch, every)
    history = ReadingHistory(spark, f"{job.output}/history")
    pieces_table = job.table("pieces", "reading_date")
    sessions_table = job.table("sessions", "reading_date")
    build_session_pieces = partial(sessions.session_pieces, gap_threshold=gap_threshold)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = history.add(job.timely(batch, batch_id, max_delay_hours))
        affected = history.refresh(
            pieces_table, changes, build_session_pieces, before=1, after=1
        )
        refresh_sessions(sessions_table, pieces_table, affected, gap_threshold)

    job.run(job.telemetry(), process_batch)
    return sessions_table.read().drop("reading_date")


def stream_fleet_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    max_delay_hours: float = MAX_DELAY_HOURS,
) -> DataFrame:
    """Maintain fleet reading and vehicle counts, plug share and mean SOC per 15-minute window."""
    job = StreamJob.create(spark, source, output, files_per_batch, every)
    readings_table = job.table("readings", "reading_date")
    windows_table = job.table("windows")
    window_start = clock.period_start("timestamp", clock.MINUTES_PER_QUARTER)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        on_time_readings = job.timely(batch, batch_id, max_delay_hours)
        new_readings = with_reading_date(on_time_readings).withColumn(
            "window_start", window_start
        )
        readings_table.append(new_readings)
        affected_keys = materialize(
            new_readings.select("reading_date", "window_start").distinct()
        )
        readings = lookup_join(
            readings_table.read_partitions_of(affected_keys),
            affected_keys,
            affected_keys.columns,
        )
        by_window = clean_readings(readings).groupBy("window_start")
        aggregates = by_window.agg(
            count("*").alias("readings"),
            count_distinct("asset_id").alias("assets"),
            avg("is_plugged_in").alias("plug_share"),
            avg("soc").alias("mean_soc"),
        )
        windows_table.replace(affected_keys.select("window_start"), aggregates)

    job.run(job.telemetry(), process_batch)
    return windows_table.read()


def _is_silent(latest_readings: DataFrame, gap_threshold: float) -> Column:
    """Flag vehicles whose latest reading lags the fleet's by over ``gap_threshold`` minutes."""
    max_timestamp = latest_readings.agg(F.max("timestamp")).scalar()
    return clock.minutes_between("timestamp", max_timestamp) > gap_threshold
