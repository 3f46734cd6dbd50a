"""Boundary-condition tests for jobs, using small fleets with hand-computed expected results."""

import math
from datetime import date

import pytest

from ampcast.plans import accuracy, exploration, habits, monitoring
from tests.builders import DAY, at, records, write_fleet

FORTNIGHT = 14 * DAY


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on (asset, minutes, plugged, SOC) readings and extra tables; return its rows."""

    def run_job(job, readings=(), **tables):
        telemetry = [
            (n, a, at(m), *values, at(m)) for n, (a, m, *values) in enumerate(readings)
        ]
        result_df = job(
            spark, write_fleet(tmp_path, **{"telemetry": telemetry} | tables)
        )
        return [
            tuple(row.values()) for row in records(result_df, *result_df.columns[:3])
        ]

    return run_job


def approx_rows(*rows):
    return [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


def signals(prices, solar=0.0, congestion=0.0):
    return [
        (h, "z", at(60 * h), price, solar, congestion, at(0))
        for h, price in prices.items()
    ]


# Intervals between readings are 240, 241, 29, 30 and 360 minutes.
TELEMETRY_ROWS = [
    ("a", 0, True, 10.0),
    ("a", 240, True, 50.0),
    ("a", 481, True, 90.0),
    ("a", 510, False, 89.0),
    ("a", 540, False, 86.0),
    ("a", 900, True, None),
    ("b", 0, False, 5.0),
]


def test_charge_rates_include_interval_of_exactly_four_hours(run):
    assert run(habits.charge_rates, TELEMETRY_ROWS) == [
        ("a", 4, 0.5, 10, -6),
        ("b", 0, 0, None, None),
    ]


def test_outage_requires_gap_over_four_hours(run):
    assert run(exploration.outage_profile, TELEMETRY_ROWS) == approx_rows(
        ("a", 5, 2, 0.4, 601 / 120, 6.0, 40.0), ("b", 0, 0, None, None, None, None)
    )


def test_session_start_is_attributed_to_hour_of_later_reading(run):
    extra_rows = [("b", 240, True, 5.0), ("c", 239, False, 5.0), ("c", 299, False, 5.0)]
    rows = run(
        habits.session_start_probability,
        [*TELEMETRY_ROWS, *extra_rows, ("c", 300, None, 5.0)],
    )
    assert rows == [(4, 2, 1, 0.5), (9, 1, 0, 0)]


def test_plug_drift_is_measured_from_end_of_baseline(run):
    readings = [("a", 0, True, 5.0), ("a", 1, False, 5.0), ("a", FORTNIGHT, True, 5.0)]
    psi = 0.5 * math.log(2) + 0.4999 * math.log(5000)
    assert run(monitoring.plug_drift, readings) == approx_rows(
        (date(2025, 3, 17), 1, psi, True)
    )


def test_ks_distance_handles_tied_values(run):
    # Rows 3 to 15 are complete: seven before midnight and six from then on (three at higher SOC).
    readings = [
        ("a", FORTNIGHT - 10 + n, True, 60.0 if n > 12 else 50.0) for n in range(20)
    ]
    ks_numerators = dict(
        day_of_week=6, hour=6, soc=3, soc_delta=1, soc_lag_1=2, soc_lag_2=1, soc_lag_3=0
    )
    expected = [
        (feature, 7, 6, numerator / 6) for feature, numerator in ks_numerators.items()
    ]
    assert run(monitoring.feature_drift, readings) == approx_rows(*expected)


def test_seasonal_change_is_flagged_only_when_all_hours_are_comparable(run):
    readings = [("a", 60 * hour, False, 5.0) for hour in range(24)]
    readings += [("a", 7 * DAY + 60 * hour, hour <= 3, 5.0) for hour in range(1, 25)]
    assert run(monitoring.seasonal_change, readings) == approx_rows(
        (date(2025, 3, 3), 0, None, False),
        (date(2025, 3, 10), 23, 3 / 23, False),
        (date(2025, 3, 11), 24, 3 / 24, True),
    )


# Four readings after minute 0, a is plugged in and needs 20 SOC points; b is unplugged and needs 70.
OUTCOME_ROWS = [
    (a, m, a == "a", 80.0 if a == "a" else 30.0) for a in "ab" for m in range(5)
]
PREDICTION_LOG_ROWS = [
    (seq, asset, at(minute), version, probability, energy, at(9))
    for seq, (asset, minute, version, probability, energy) in enumerate(
        [
            ("a", 0, "v1", 0.0, 0.0),
            ("a", 0, "v1", 1.0, 21.0),
            ("b", 0, "v1", 0.9, 67.0),
            ("a", 0, "v2", 0.5, 20.0),
            ("b", 0, "v2", 0.6, math.nan),
            ("a", 1, "v2", 0.5, 20.0),
        ]
    )
]


def test_probability_of_one_falls_in_top_calibration_bin(run):
    assert run(
        accuracy.brier_calibration, OUTCOME_ROWS, forecast_log=PREDICTION_LOG_ROWS
    ) == approx_rows(
        ("v1", 9, 2, 0.95, 0.5, 0.405, 0.405),
        ("v2", 5, 1, 0.5, 1.0, 0.25, 0.305),
        ("v2", 6, 1, 0.6, 0.0, 0.36, 0.305),
    )


def test_asset_error_ratio_is_null_when_model_version_has_zero_error(run):
    assert run(
        accuracy.asset_accuracy, OUTCOME_ROWS, forecast_log=PREDICTION_LOG_ROWS
    ) == approx_rows(
        ("v1", "a", 1, 0.0, 1, 1.0, 0.5),
        ("v1", "b", 1, 0.81, 1, 3.0, 1.5),
        ("v2", "a", 1, 0.25, 1, 0.0, None),
        ("v2", "b", 1, 0.36, 0, None, None),
    )


def test_model_versions_disagree_when_one_probability_is_exactly_half(run):
    rows = run(
        accuracy.compare_model_versions, OUTCOME_ROWS, forecast_log=PREDICTION_LOG_ROWS
    )
    assert rows == [("v1", "v2", 1, 0, 0, 0.25, 1, 0)]


DEPOT_TABLES = {
    "vehicles": [("a", 1, 50.0, 4.0), ("b", 1, 100.0, 11.0)],
    "sites": [(1, "z", 10.0, 12.5)],
}
CHARGING_ROWS = [*TELEMETRY_ROWS, ("b", 239, True, 6.0), ("b", 240, True, 11.0)]
