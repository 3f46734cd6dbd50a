"""Tests for reports on small, hand-checked traces."""

import math
from datetime import date

import pytest

from ampcast.operators import drift, forecasts, outages, quality, sessions
from ampcast.operators.series import compute_reading_steps
from ampcast.plans import ingestion, monitoring
from ampcast.runtime.session import create_small_dataframe
from ampcast.sources.tables import SCHEMAS
from tests.builders import DAY, at, column, make_readings, records, write_fleet


def values(df, *order_by):
    return [tuple(row.values()) for row in records(df, *order_by)]


def test_deduplication_keeps_last_arrival_including_nulls(spark):
    readings_df = make_readings(
        spark, [("a", 0, 1, 50), ("a", 5, 1, 51), ("a", 0, 0, None)]
    )
    assert values(quality.dedupe_keep_last(readings_df), "timestamp")[0] == (
        2,
        "a",
        at(0),
        0,
        None,
    )
    assert column(quality.duplicate_rows(readings_df), "seq") == [0, 2]


def test_soc_delta_does_not_skip_nulls(spark):
    readings_df = make_readings(
        spark, [("a", i, 1, soc) for i, soc in enumerate([50, None, 55, 56])]
    )
    assert column(compute_reading_steps(readings_df), "soc_delta") == [
        None,
        None,
        None,
        1.0,
    ]


def test_soc_loss_across_gap_is_reported_as_negative(spark):
    readings_df = make_readings(
        spark, [("a", 0, 0, 60), ("a", 240, 0, 59), ("a", 510, 0, 58.5)]
    )
    events_df = outages.gap_events(compute_reading_steps(readings_df))
    assert values(events_df) == [("a", at(240), at(510), 4.5, 59.0, 58.5, -0.5)]


def test_sessions_span_midnight_but_end_at_gaps_and_null_plug_states(spark):
    trace = [(-10, 1, 50), (230, 1, 60), (471, 1, 61), (480, None, 62), (490, 1, None)]
    sessions_df = sessions.build_plug_sessions(
        make_readings(spark, [("a", *reading) for reading in trace])
    )
    assert values(sessions_df, "session_start") == [
        ("a", at(-10), at(230), 240.0, 2, 10.0),
        ("a", at(471), at(471), 0.0, 1, 0.0),
        ("a", at(490), at(490), 0.0, 1, None),
    ]


def test_observed_time_is_split_at_midnight(spark):
    trace = [(-30, 1, 50), (10, 0, 50), (40, 1, 50), (DAY, 1, 50)]
    steps_df = compute_reading_steps(
        make_readings(spark, [("a", *reading) for reading in trace])
    )
    assert values(sessions.compute_plugged_time_share(steps_df), "reading_date") == [
        ("a", date(2025, 3, 2), 30.0, 30.0, 1.0),
        ("a", date(2025, 3, 3), 40.0, 10.0, 0.25),
    ]


def test_invalid_rows_are_quarantined_unchanged_with_violated_rules(spark, tmp_path):
    telemetry = [
        (0, "a", at(0), True, 100.0, at(0)),
        (1, " ", at(1), None, math.inf, at(0)),
        (2, "a", None, True, 100.5, at(0)),
    ]
    source = write_fleet(tmp_path / "fleet", telemetry=telemetry)
    ingestion.validate_telemetry(spark, source, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert column(spark.read.parquet(str(tmp_path / "valid")), "seq") == [0]
    assert column(quarantine_df, "soc") == [math.inf, 100.5]
    assert column(quarantine_df, "broken_rules") == [
        ["missing_id", "future_time", "missing_plug", "missing_soc"],
        ["missing_time", "soc_out_of_range"],
    ]


def test_outcome_is_fourth_deduplicated_reading_after_forecast(spark):
    minutes = [0, 5, 5, 10, 15, 3 * DAY]
    readings_df = make_readings(
        spark, [("a", minute, 1, i) for i, minute in enumerate(minutes)]
    )
    forecast_rows = [
        (i, "a", at(minute), "v1", 0.5, 1.0, at(0))
        for i, minute in enumerate([0, 0, 1, 5])
    ]
    joined_df = forecasts.join_outcomes(
        create_small_dataframe(spark, forecast_rows, SCHEMAS["forecast_log"]),
        readings_df,
    )
    outcomes_df = joined_df.select("forecast_id", "outcome_at", "energy_to_full_future")
    assert values(outcomes_df) == [(1, at(3 * DAY), 95.0)]


def test_psi_requires_baseline_data(spark):
    soc_by_minute = {-4: 5, -3: 5, -2: 95, -1: 95, 0: 5, 1: 95, 2: 95, 3: 127}
    counts_df = drift.compute_daily_counts(
        make_readings(spark, [("a", m, 1, soc) for m, soc in soc_by_minute.items()])
    )
    weekly_drift = drift.compute_soc_drift(counts_df, date(2025, 3, 3)).first()
    assert (weekly_drift.psi, weekly_drift.drifted) == (
        pytest.approx(math.log(3) / 4),
        True,
    )
    no_baseline_df = drift.compute_soc_drift(counts_df, date(2020, 1, 6)).select(
        "psi", "drifted"
    )
    assert set(values(no_baseline_df)) == {(None, False)}


def test_retraining_flags_use_configured_thresholds(spark, small_fleet):
    lenient_thresholds = {
        "psi_threshold": 99.0,
        "rhythm_threshold": 1.0,
        "min_auc": 0.0,
    }
    flags = monitoring.retraining_flags(
        spark, small_fleet, **lenient_thresholds, max_mae=2.0
    ).collect()
    assert {row.retrain for row in flags} == {True, False}
    assert all(row.retrain == (row.mae > 2.0) for row in flags)
