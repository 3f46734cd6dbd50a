"""Tests for metrics and summaries against hand-computed values and reference SQL."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from ampcast.operators import distributions, metrics
from ampcast.plans import exploration
from ampcast.plans.shared_sql import READINGS, STEPS
from ampcast.runtime.session import create_small_dataframe
from tests.builders import column
from tests.comparing import assert_same_rows, run_sql, get_reference_sql

LABELS_AND_SCORES = [
    (0, 0.1),
    (0, 0.5),
    (1, 0.5),
    (1, 0.4),
    (1, 0.9),
    (None, 0.2),
    (1, None),
]


def plug_cases(spark, rows):
    return create_small_dataframe(
        spark, rows, "plug_future int, plug_probability double"
    )


def make_numeric_df(spark, values):
    return create_small_dataframe(spark, [(value,) for value in values], "x double")


def test_auc_gives_half_credit_for_tied_scores(spark):
    assert tuple(metrics.roc_auc(plug_cases(spark, LABELS_AND_SCORES)).first()) == (
        3,
        2,
        0.75,
    )


def test_auc_is_undefined_with_one_class(spark):
    assert (
        metrics.roc_auc(plug_cases(spark, [(1, 0.2), (1, 0.8)])).first().roc_auc is None
    )


def test_probability_at_threshold_is_classified_as_unplugged(spark):
    counts = metrics.compute_confusion_counts(
        plug_cases(spark, LABELS_AND_SCORES)
    ).first()
    assert counts.asDict() == {"tn": 2, "fp": 0, "fn": 2, "tp": 1}


def test_classification_report_includes_classes_accuracy_and_averages(spark):
    report = metrics.classification_report(
        plug_cases(spark, LABELS_AND_SCORES)
    ).collect()
    assert {row.row_name: row.f1 for row in report} == pytest.approx(
        {
            "0": 2 / 3,
            "1": 0.5,
            "accuracy": 0.6,
            "macro avg": 7 / 12,
            "weighted avg": 17 / 30,
        }
    )


def test_classification_report_omits_absent_class(spark):
    report = metrics.classification_report(plug_cases(spark, [(1, 0.9)])).collect()
    assert {row.row_name: row.precision for row in report} == dict.fromkeys(
        ["1", "accuracy", "macro avg", "weighted avg"], 1.0
    )


def test_energy_errors(spark):
    rows = [(48.0, 47.0), (45.0, 47.0), (30.0, 30.0), (None, 1.0)]
    predictions_df = create_small_dataframe(
        spark, rows, "energy_to_full_future double, predicted_energy_to_full double"
    )
    assert tuple(
        metrics.compute_energy_errors(predictions_df).first()
    ) == pytest.approx((3, 1.0, (5 / 3) ** 0.5))


def test_quartiles_are_interpolated(spark):
    summary_df = distributions.describe(
        make_numeric_df(spark, [50, 52, None, 55, 70]), {"x": col("x")}
    )
    assert summary_df.first()[1:] == pytest.approx(
        (4, 56.75, 9.069179, 50, 51.5, 53.5, 58.75, 70)
    )


def test_stddev_of_constant_values_is_exactly_zero(spark):
    assert (
        distributions.describe(make_numeric_df(spark, [0.1] * 3), {"x": col("x")})
        .first()
        .std
        == 0
    )


def test_last_histogram_bin_includes_maximum(spark):
    counts_df = distributions.value_counts(make_numeric_df(spark, [0, 50, 100]), "x")
    assert column(distributions.histogram(counts_df, 2), "n", "bin") == [1, 2]


def test_constant_values_have_histogram_but_no_kernel_density(spark):
    counts_df = distributions.value_counts(make_numeric_df(spark, [7, 7]), "x")
    bins = distributions.histogram(counts_df, 2).orderBy("bin").collect()
    assert [tuple(row) for row in bins] == [(0, 6.5, 7.0, 0), (1, 7.0, 7.5, 2)]
    assert distributions.kernel_density(counts_df, 10).count() == 0


@pytest.mark.parametrize(
    "job, exact_values",
    [
        (
            exploration.approx_interval_quantiles,
            f"""WITH {STEPS} SELECT asset_id, list(step_minutes) AS exact FROM steps
            WHERE step_minutes IS NOT NULL GROUP BY 1""",
        ),
        (
            exploration.approx_soc_quantiles,
            f"""WITH {READINGS} SELECT timestamp::DATE, is_plugged_in, list(soc) AS exact
            FROM (SELECT timestamp, is_plugged_in, soc FROM readings)
            WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2""",
        ),
    ],
    ids=["intervals", "soc"],
)
@pytest.mark.parametrize("fleet", ["medium_fleet", "awkward_fleet"])
def test_approx_quartiles_are_within_one_percent_rank_error(
    request, spark, fleet, job, exact_values
):
    folder = request.getfixturevalue(fleet)
    groups = [list(row.values()) for row in run_sql(exact_values, folder).to_pylist()]
    values_by_key = {tuple(key): np.array(values) for *key, values in groups}
    estimates_by_key = {row[:-4]: row[-4:] for row in job(spark, folder).collect()}
    assert estimates_by_key.keys() == values_by_key.keys()
    for key, (n, *quartiles) in estimates_by_key.items():
        assert n == len(values_by_key[key])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values_by_key[key] < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (values_by_key[key] <= estimate).sum() >= (quantile - 0.01) * n - 1


@pytest.mark.parametrize("fleet", ["medium_fleet", "awkward_fleet"])
def test_approx_active_asset_counts_are_within_tolerance(request, spark, fleet):
    folder = request.getfixturevalue(fleet)
    query = f"""WITH {READINGS}, heard AS (
        SELECT asset_id, timestamp::DATE AS day FROM readings WHERE asset_id IS NOT NULL)
    SELECT today, count(*) FILTER (day = today), count(DISTINCT asset_id) FILTER (day = today),
        count(DISTINCT asset_id)
    FROM (SELECT DISTINCT day AS today FROM heard) JOIN heard ON today - day BETWEEN 0 AND 6
    GROUP BY 1 ORDER BY 1"""
    exact_rows = [tuple(row.values()) for row in run_sql(query, folder).to_pylist()]
    approx_rows = sorted(exploration.approx_active_assets(spark, folder).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_explore_fleet_reports_match_reference_sql(spark, awkward_fleet, tmp_path):
    exploration.explore_fleet(spark, awkward_fleet, str(tmp_path))
    job_names = {"headlines": "explore_fleet", "summary": "describe_telemetry"}
    report_paths = list(tmp_path.iterdir())
    assert len(report_paths) == 17
    for path in report_paths:
        expected = run_sql(
            get_reference_sql(job_names.get(path.name, path.name)), awkward_fleet
        )
        assert_same_rows(spark.read.parquet(str(path)), expected)
