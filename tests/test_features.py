"""Tests for features and targets on hand-checked traces, and for their physical plans."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ampcast.operators import features, preprocessing
from ampcast.operators.features import FeatureSpec
from ampcast.plans import preparation
from ampcast.sources.telemetry import read_telemetry
from tests.builders import DAY, at, column, make_readings
from tests.comparing import assert_same_rows

SUNDAY = 6 * DAY


@pytest.fixture
def trace(spark):
    """Return one vehicle's Sunday readings, with a gap flag forced on the last (3-hour) step."""
    rows = [(0, 1, 50), (15, 1, 52), (30, 0, 55), (210, 0, 70)]
    readings_df = make_readings(
        spark, [("a", SUNDAY + m, plug, soc) for m, plug, soc in rows]
    )
    return readings_df.withColumn("gap_flag", col("seq") == 3)


def test_supplied_gap_flag_masks_soc_delta(trace):
    assert column(features.compute_soc_delta(trace), "soc_delta") == [
        None,
        2.0,
        3.0,
        None,
    ]


def test_feature_job_uses_or_recomputes_stored_gap_flag(spark, trace, tmp_path):
    trace.write.parquet(source := str(tmp_path / "trace"))
    supplied_flag_df = preparation.engineer_features(
        spark, source, supplied_gap_flag=True
    )
    assert column(supplied_flag_df, "soc_delta") == [None, 2.0, 3.0, None]
    assert column(preparation.engineer_features(spark, source), "soc_delta")[-1] == 15.0


def test_time_features_use_utc_and_monday_week_start(trace):
    df = features.add_time_features(trace)
    assert column(df, "hour") == [0, 0, 0, 3]
    assert column(df, "day_of_week") == [6] * 4


def test_lag_features_span_gaps(trace):
    df = features.add_lag_features(trace, lags=[1, 3])
    assert column(df, "soc_lag_1") == [None, 50.0, 52.0, 55.0]
    assert column(df, "soc_lag_3") == [None, None, None, 50.0]


def test_targets_use_future_readings(trace):
    df = features.create_targets(trace, horizon_steps=1)
    assert column(df, "plug_future") == [1, 0, 0, None]
    assert column(df, "energy_to_full_future") == [48.0, 45.0, 30.0, None]


@pytest.mark.parametrize(
    "settings", [{"lags": [0]}, {"lags": [1, -1]}, {"horizon_steps": 0}]
)
def test_rejects_settings_that_cause_data_leakage(settings):
    with pytest.raises(ValueError, match="at least one row"):
        FeatureSpec(**settings)


@pytest.mark.parametrize("horizon_steps, rows", [(4, 18), (1, 21)])
def test_drops_rows_without_full_lags_or_horizon(spark, horizon_steps, rows):
    readings_df = make_readings(
        spark, [("a" if i < 25 else "b", 60 * i, 1, 50) for i in range(30)]
    )
    spec = FeatureSpec(horizon_steps=horizon_steps)
    assert features.build_training_table(readings_df, spec).count() == rows


def test_chained_operators_match_training_table(spark, awkward_fleet, tmp_path):
    expected_df = (
        read_telemetry(spark, awkward_fleet)
        .transform(preprocessing.compute_time_diff)
        .transform(preprocessing.flag_gaps, 30)
        .transform(preprocessing.filter_short_assets, 50)
        .transform(features.compute_soc_delta)
        .transform(features.add_time_features)
        .transform(features.add_lag_features, [2, 5])
        .transform(features.create_targets, 2)
        .dropna()
    )
    preparation.prepare_dataset(spark, awkward_fleet, str(tmp_path))
    preparation.prepare_dataset(spark, awkward_fleet, str(tmp_path), 30, 50, [2, 5], 2)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected_df)


def test_time_based_target_delay_bounds_are_inclusive(spark):
    readings_df = make_readings(spark, [("a", m, 1, m) for m in (0, 29, 30, 65, 100.5)])
    df = features.add_time_based_targets(
        readings_df, horizon_minutes=30, max_delay_minutes=5
    )
    assert column(df, "target_timestamp") == [at(30), None, at(65), None, None]


def test_missing_column_fails_before_writing_output(spark, trace, tmp_path):
    trace.drop("soc").write.parquet(source := str(tmp_path / "trace"))
    with pytest.raises(ValueError, match="soc"):
        preparation.prepare_dataset(spark, source, output := str(tmp_path / "out"))
    assert not Path(output).exists()


@pytest.mark.parametrize("rows_per_slice", [100_000, 200])
def test_training_table_plan_has_single_scan_shuffle_and_sort(
    spark, small_fleet, slice_rows, capsys, rows_per_slice
):
    slice_rows(rows_per_slice)
    features.build_training_table(read_telemetry(spark, small_fleet)).explain()
    plan = capsys.readouterr().out
    for node in ("FileScan", "Exchange", "Sort", "Window"):
        assert plan.count(f"- {node} ") == 1
    assert "received_at" not in plan
    assert "IsNotNull(vehicle_id)" in plan


def test_time_based_targets_scan_once_with_small_slices(spark, small_fleet, slice_rows):
    slice_rows(25)
    plan = (
        preparation.targets_15_minutes(spark, small_fleet)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("FileScan") == 1
