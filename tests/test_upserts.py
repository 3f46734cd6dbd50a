"""Jobs that update stored tables are idempotent, resumable and independent of input batching."""

import random

import pytest
from pyspark.sql.functions import col

from ampcast.incremental.feature_store import FeatureStore
from ampcast.incremental.stored_table import StoredTable
from ampcast.operators.features import FeatureSpec
from ampcast.plans import monitoring, upserts, upserts_sql
from ampcast.sources.telemetry import read_telemetry
from tests.builders import (
    DAY,
    at,
    make_edge_case_tables,
    column,
    append_table_file,
    write_fleet,
)
from tests.comparing import JOBS, assert_same_rows, run_sql, get_reference_sql
from tests.plans import record_writes, get_shuffle_partitionings


@pytest.mark.parametrize(
    "name", ["merge_edge_uploads", "latest_forecast_upsert", "grid_signal_upsert"]
)
def test_upsert_job_is_idempotent(spark, awkward_fleet, tmp_path, name):
    JOBS[name](spark, awkward_fleet, str(tmp_path))
    rerun_df = JOBS[name](spark, awkward_fleet, str(tmp_path))
    assert_same_rows(rerun_df, run_sql(get_reference_sql(name), awkward_fleet))


def test_rerun_overwrites_only_recomputed_weeks(spark, awkward_fleet, tmp_path):
    tables = make_edge_case_tables()
    first_week = [
        row for row in tables["forecast_log"] if at(0) <= row[2] < at(7 * DAY)
    ]
    tables["forecast_log"] = [row for row in first_week if row[3] == "v1"]
    log_dir = str(tmp_path / "log")
    full_df = monitoring.accuracy_over_time(spark, awkward_fleet, log_dir)
    expected = full_df.where(
        "week_start != '2025-03-03' OR model_version = 'v1'"
    ).toArrow()
    rerun_df = monitoring.accuracy_over_time(
        spark, write_fleet(tmp_path / "fleet", **tables), log_dir
    )
    assert_same_rows(rerun_df, expected)


def test_feature_store_handles_random_batches_and_interrupted_update(
    spark, awkward_fleet, tmp_path, monkeypatch
):
    readings_df = read_telemetry(spark, awkward_fleet, ["received_at"])
    is_deferred = col("seq").isin(
        random.Random(3).sample(column(readings_df, "seq"), 40)
    )
    store = FeatureStore(spark, str(tmp_path))
    store.apply(readings_df.where(~is_deferred))

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "replace", raise_interrupt)
        store.apply(readings_df.where(is_deferred))
    for _ in range(2):
        store.apply(readings_df.where(is_deferred))
    assert_same_rows(
        store.features.read(), run_sql(upserts_sql.FEATURE_STORE_REFRESH, awkward_fleet)
    )
    assert column(store.ledger.read(), "rows", "rows") == [40, readings_df.count() - 40]
    with pytest.raises(ValueError, match="was built with"):
        FeatureStore(spark, str(tmp_path), FeatureSpec(gap_threshold=60)).apply(
            readings_df
        )


def test_late_rows_rewrite_only_affected_partitions(spark, tmp_path):
    def make_daily_readings(asset, day, count):
        start = day * DAY
        return [
            (asset, at(start + 10 * i), True, 50.0 + i, at(start + 600))
            for i in range(count)
        ]

    history = [
        row for day in (0, 1, 5, 9) for row in make_daily_readings("steady", day, 12)
    ]
    history += make_daily_readings("short", 2, 19)
    late_rows = [
        ("steady", at(5 * DAY + 1), True, None, at(40 * DAY)),
        ("short", at(20 * DAY), False, 10.0, at(40 * DAY)),
    ]
    indexed_rows = [(seq, *row) for seq, row in enumerate(history + late_rows)]
    source_dir = tmp_path / "fleet"
    store_dir = tmp_path / "store"

    def refresh(rows):
        append_table_file(source_dir, "telemetry", rows)
        result_df = upserts.feature_store_refresh(
            spark, str(source_dir), str(store_dir)
        )
        assert_same_rows(
            result_df, run_sql(upserts_sql.FEATURE_STORE_REFRESH, source_dir)
        )
        return set((store_dir / "features" / "data").glob("*/*/*.parquet"))

    files_before = refresh(indexed_rows[:-2])
    files_after = refresh(indexed_rows[-2:])
    rewritten_partitions = {
        path.parent.name.split("=")[1] for path in files_after - files_before
    }
    assert rewritten_partitions == {"2025-03-04", "2025-03-05", "2025-03-08"}


def test_refresh_applies_backfill_and_skips_processed_files(
    spark, tmp_path, monkeypatch
):
    telemetry = make_edge_case_tables()["telemetry"]
    source_dir = tmp_path / "fleet"
    for batch in ([row for n, row in enumerate(telemetry) if n % 10], telemetry[::10]):
        append_table_file(source_dir, "telemetry", batch)
        upserts.feature_store_refresh(spark, str(source_dir), str(tmp_path / "store"))
    monkeypatch.delattr(FeatureStore, "apply")
    result_df = upserts.feature_store_refresh(
        spark, str(source_dir), str(tmp_path / "store")
    )
    assert_same_rows(result_df, run_sql(upserts_sql.FEATURE_STORE_REFRESH, source_dir))


def test_computed_training_rows_are_not_shuffled(spark, tmp_path, monkeypatch):
    rows = [
        (n, "a", at(90 * n), True, 1.0 * n, at(40 * DAY * (n == 30))) for n in range(40)
    ]
    source_dir = write_fleet(tmp_path, telemetry=rows)
    writes = record_writes(spark, monkeypatch)
    result_df = upserts.feature_store_refresh(spark, source_dir)
    # The initial build and incremental update each shuffle readings; the rewrite needs no shuffle.
    assert [
        len(get_shuffle_partitionings(plan))
        for columns, plan in writes
        if "soc_lag_1" in columns
    ] == [1, 1, 0]
    assert_same_rows(result_df, run_sql(upserts_sql.FEATURE_STORE_REFRESH, source_dir))
