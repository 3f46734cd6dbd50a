"""Tests for individual operators on tables with only the four reading columns and no `seq`."""

import pytest
from pyspark.sql.functions import col

from ampcast.operators import features, preprocessing
from ampcast.runtime.session import create_small_dataframe
from tests.builders import DAY, column, make_readings

ONE_STEP_HORIZON = {"horizon_steps": 1}


@pytest.fixture(params=[100_000, 2], ids=["whole", "sliced"])
def fleet(request, spark, slice_rows):
    """Parse and sort readings for two vehicles with integer IDs and string timestamps.

    The first has 25 out-of-order readings with a gap before the last; the second has 5 readings.
    """
    slice_rows(request.param)
    rows = [
        (1, f"2025-06-01 00:{minute:02d}:00", 1, 50 + minute) for minute in range(24)
    ][::-1]
    rows += [(1, "2025-06-01 05:00:00", 0, 90)] + [
        (2, "2025-06-01 00:00:00", 1, 80)
    ] * 5
    schema = "asset_id bigint, timestamp string, is_plugged_in int, soc bigint"
    return preprocessing.parse_and_sort(
        create_small_dataframe(spark, rows, schema)
    ).drop("sort_position")


@pytest.fixture
def trace(spark):
    """Return one vehicle's Sunday readings, with a gap flag forced on the last (3-hour) step."""
    rows = [(0, 1, 50), (15, 1, 52), (30, 0, 55), (210, 0, 70)]
    readings_df = make_readings(
        spark, [("a", 6 * DAY + m, plug, soc) for m, plug, soc in rows]
    )
    return readings_df.withColumn("gap_flag", col("seq") == 3).drop("seq")


def test_preprocessing_operators_work_without_seq(fleet):
    assert fleet.dtypes[1] == ("timestamp", "timestamp")
    assert [row.soc for row in fleet.collect()] == [*range(50, 74), 90, *[80] * 5]
    flagged_df = preprocessing.flag_gaps(
        preprocessing.compute_time_diff(fleet), gap_threshold=240
    )
    filtered_df = preprocessing.filter_short_assets(flagged_df, min_points=10)
    assert filtered_df.columns == [*fleet.columns, "time_diff_minutes", "gap_flag"]
    assert column(filtered_df, "time_diff_minutes", "timestamp") == [
        None,
        *[1] * 23,
        277,
    ]
    assert column(filtered_df, "gap_flag", "timestamp") == [False] * 24 + [True]


@pytest.mark.parametrize(
    "step, settings, name, expected",
    [
        (features.compute_soc_delta, {}, "soc_delta", [None, 2, 3, None]),
        (features.add_time_features, {}, "day_of_week", [6] * 4),
        (features.add_lag_features, {"lags": [1]}, "soc_lag_1", [None, 50, 52, 55]),
        (features.create_targets, ONE_STEP_HORIZON, "plug_future", [1, 0, 0, None]),
        (
            features.create_targets,
            ONE_STEP_HORIZON,
            "energy_to_full_future",
            [48, 45, 30, None],
        ),
    ],
)
def test_feature_operators_work_without_seq(trace, step, settings, name, expected):
    df = step(trace, **settings)
    assert "seq" not in df.columns and column(df, name, "timestamp") == expected


def test_timestamp_ties_preserve_input_order(spark):
    soc_values = [(7 * n) % 23 for n in range(22)]
    df = features.build_training_table(
        make_readings(spark, [("a", 0, 1, soc) for soc in soc_values]).drop("seq")
    )
    assert dict(df.select("soc", "soc_future").collect()) == dict(
        zip(soc_values[3:], soc_values[7:])
    )
