"""Tests for preprocessing operators on hand-checked traces."""

import math

import pytest
from pyspark.errors import PySparkException

from ampcast.operators import preprocessing, quality
from ampcast.runtime.session import create_small_dataframe
from tests.builders import at, column, make_readings, records


@pytest.fixture
def unsorted(spark):
    """Parse and sort readings for two vehicles with integer IDs and string timestamps.

    The first vehicle's readings arrive out of order and contain a gap.
    """
    rows = [
        (0, 1, "2025-06-01 00:15:00", 1, 52),
        (1, 1, "2025-06-01 00:00:00", 1, 50),
        (2, 1, "2025-06-01 05:00:00", 0, 70),
        (3, 2, "2025-06-01 00:00:00", 1, 80),
    ]
    schema = "seq int, asset_id bigint, timestamp string, is_plugged_in int, soc bigint"
    return preprocessing.parse_and_sort(create_small_dataframe(spark, rows, schema))


def make_timestamp_text_df(spark, raw_timestamps):
    return create_small_dataframe(
        spark, enumerate(raw_timestamps), "seq int, timestamp string"
    )


def test_parses_timestamps_and_sorts_rows(unsorted):
    assert dict(unsorted.dtypes)["timestamp"] == "timestamp"
    positions = [(row.seq, row.sort_position) for row in unsorted.collect()]
    assert positions == [(1, 1), (0, 2), (2, 3), (3, 4)]


def test_time_diffs_and_gaps_are_computed_per_asset(unsorted):
    flagged_df = preprocessing.flag_gaps(
        preprocessing.compute_time_diff(unsorted), gap_threshold=240
    )
    assert column(flagged_df, "time_diff_minutes") == [15.0, None, 285.0, None]
    assert column(flagged_df, "gap_flag") == [False, False, True, False]


def test_monotonicity_check_uses_arrival_order(unsorted):
    violations = records(quality.non_monotonic_assets(unsorted))
    assert violations == [{"asset_id": 1, "backward_steps": 1, "null_times": 0}]


def test_interval_at_threshold_is_gap_only_if_inclusive(spark):
    readings_df = make_readings(
        spark, [("a", minutes, 1, 50) for minutes in (0, 240, 480.5)]
    )
    diffs_df = preprocessing.compute_time_diff(readings_df)
    assert column(preprocessing.flag_gaps(diffs_df), "gap_flag") == [False, False, True]
    assert column(preprocessing.flag_gaps(diffs_df, inclusive=True), "gap_flag") == [
        False,
        True,
        True,
    ]


def test_time_diff_is_null_for_null_asset_ids(spark):
    df = preprocessing.compute_time_diff(
        make_readings(spark, [(None, 0, 1, 5), (None, 9, 1, 6)])
    )
    assert column(df, "time_diff_minutes") == [None, None]


@pytest.mark.parametrize(
    "min_points, kept", [(10, {"a": 25, "c": 19, "d": 20}), (20, {"a": 25, "d": 20})]
)
def test_drops_assets_with_too_few_readings_or_null_id(spark, min_points, kept):
    row_counts = {"a": 25, "b": 5, "c": 19, "d": 20, None: 20}
    rows = [
        (asset, 60 * i, 1, 50)
        for asset, count in row_counts.items()
        for i in range(count)
    ]
    filtered_df = preprocessing.filter_short_assets(
        make_readings(spark, rows), min_points
    )
    assert dict(filtered_df.groupBy("asset_id").count().collect()) == kept


def test_clamp_soc_rounds_half_to_even_and_nulls_non_finite_values(spark):
    values = [4.999, 100.001, 50.125, 50.135, None, math.nan, math.inf]
    clamped_df = preprocessing.clamp_soc(
        make_readings(spark, [("a", 0, 1, soc) for soc in values])
    )
    assert column(clamped_df, "soc") == [5.0, 100.0, 50.12, 50.14, None, None, None]
    assert column(clamped_df, "was_clamped") == [True, True] + [False] * 5
    assert column(preprocessing.clamp_soc(clamped_df), "soc") == column(
        clamped_df, "soc"
    )


def test_all_timestamp_formats_parse_to_same_instant(spark):
    raw_timestamps = [
        "2025-03-03T10:15:00Z",
        " 2025-03-03 10:15:00.000000999 ",
        "2025-03-03T06:45:00-03:30",
        "20250303T101500",
        "03/03/2025 10:15:00",
        "2025/03/03 10:15:00",
        "03 mAR 2025 10:15:00",
    ]
    parsed_df = preprocessing.parse_timestamps(
        make_timestamp_text_df(spark, raw_timestamps)
    )
    assert column(parsed_df, "timestamp") == [at(615)] * len(raw_timestamps)


def test_invalid_and_partial_timestamps_get_bad_parse_status(spark):
    invalid_timestamps = [
        "2025-02-30 10:00:00",
        "0000-01-01 00:00:00",
        "2025-03-03 24:00:00",
        "2025/03/03 24:00:00",
        "2025-03-03 23:59:60",
        "2025-3-3 10:15:00",
        "2025-03-03 10:15",
        "2025-03-03 10:15:00\n",
        "31/03/2025 10:15:00",
        "03 Mrz 2025 10:15:00",
        "10:15:00",
        "n/a",
    ]
    parsed_df = preprocessing.parse_timestamps(
        make_timestamp_text_df(spark, [*invalid_timestamps, "  ", None])
    )
    assert (
        column(parsed_df, "parse_status")
        == ["bad"] * len(invalid_timestamps) + ["missing"] * 2
    )
    assert set(column(parsed_df, "timestamp")) == {None}


def test_strict_parsing_raises_on_invalid_but_allows_missing_timestamps(spark):
    allowed_df = make_timestamp_text_df(spark, ["2025-03-03", "", None])
    assert preprocessing.parse_timestamps(allowed_df, strict=True).count() == 3
    with pytest.raises(PySparkException, match="Unreadable time: yesterday"):
        preprocessing.parse_timestamps(
            make_timestamp_text_df(spark, ["yesterday"]), strict=True
        ).count()
