"""Streaming jobs produce the same tables regardless of input batching or point of failure."""

import random
from collections import defaultdict

import pytest

from ampcast.incremental.stored_table import StoredTable
from ampcast.runtime import files
from ampcast.runtime.workspace import materialize
from ampcast.sources import csv_ingest
from ampcast.streaming import fleet, uploads
from tests.builders import DAY, at, column, append_table_file
from tests.comparing import assert_same_rows, run_sql, get_reference_sql


def split_into_batches(rows):
    """Randomly split the rows into two large batches and one very small batch."""
    shuffled = random.Random(11).sample(rows, len(rows))
    midpoint = len(rows) // 2
    tail_size = max(2, len(rows) // 100)
    return shuffled[:midpoint], shuffled[midpoint:-tail_size], shuffled[-tail_size:]


def test_rows_over_two_days_late_are_routed_to_late_output(spark, tmp_path):
    delays = [2 * DAY, 2 * DAY + 1 / 60]
    append_table_file(
        tmp_path,
        "telemetry",
        [(i, "a", at(i), True, 5.0, at(i + d)) for i, d in enumerate(delays)],
    )
    windows_df = fleet.stream_fleet_windows(spark, str(tmp_path), str(tmp_path / "out"))
    assert column(windows_df, "readings", "window_start") == [1]
    assert column(spark.read.parquet(str(tmp_path / "out" / "too_late")), "seq") == [1]


def test_raw_and_quarantined_messages_are_retained(spark, tmp_path):
    # A synthetic keep-alive message that is not valid JSON.
    append_table_file(tmp_path, "edge_messages", [(1, at(0), "ping")])
    assert (
        uploads.stream_ingest_messages(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "landing")).first().payload == "ping"
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).first().reason
        == "invalid_json"
    )


def test_stream_can_start_with_empty_source(spark, tmp_path):
    (tmp_path / "telemetry.parquet").mkdir()
    assert (
        fleet.stream_latest_state(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 0
    )
    append_table_file(tmp_path, "telemetry", [(1, "a", at(0), True, 5.0, at(0))])
    assert (
        fleet.stream_latest_state(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 1
    )


def test_csv_landing_directory_is_ingested_incrementally(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    for index, (filename, soc) in enumerate([("z.csv", 50), ("a.csv", 51)]):
        lines = [f"a,{at(minute).isoformat()},1,{soc}" for minute in (index, index + 1)]
        (landing_dir / filename).write_text(
            "\n".join(["asset_id,timestamp,plugged_in,soc", *lines])
        )
        readings_df = uploads.stream_landing_files(
            spark, str(landing_dir), str(tmp_path / "out")
        )
    assert column(readings_df, "soc", "timestamp") == [50, 51, 51]


def test_large_file_redelivered_with_same_name_overwrites_readings(
    spark, tmp_path, monkeypatch
):
    (landing_dir := tmp_path / "landing").mkdir()
    session = spark.newSession()
    output_dir = str(tmp_path / "out")
    partition_counts = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    def spy_materialize(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df)

    monkeypatch.setattr(csv_ingest, "materialize", spy_materialize)
    assert (
        uploads.stream_landing_files(session, str(landing_dir), output_dir).count() == 0
    )
    for soc in (50, 7.5):
        lines = [f"a,{at(minute).isoformat()},1,{soc}" for minute in range(200)]
        (landing_dir / "a [1].csv").write_text(
            "\n".join(["asset_id,timestamp,plugged_in,soc", *lines])
        )
        readings_df = uploads.stream_landing_files(
            session, str(landing_dir), output_dir
        )
        assert column(readings_df, "soc", "timestamp") == [soc] * 200
    assert partition_counts[0] > 2
    monkeypatch.delattr(csv_ingest, "lines_of_files")
    assert (
        uploads.stream_landing_files(session, str(landing_dir), output_dir).count()
        == 200
    )


def test_latest_state_stores_energy_to_full_and_inactivity_flag(spark, tmp_path):
    for seq, (asset, minute) in enumerate([("a", 0), ("b", 241)]):
        append_table_file(
            tmp_path,
            "telemetry",
            [(seq, asset, at(minute), True, 30.0 + seq, at(minute))],
        )
        fleet.stream_latest_state(spark, str(tmp_path), str(tmp_path / "out"))
    state_df = StoredTable(spark, str(tmp_path / "out" / "latest")).read()
    assert column(state_df, "is_silent") == [True, False]
    assert column(state_df, "energy_to_full") == [70, 69]


def test_small_update_to_long_history_reads_only_nearby_partitions(
    spark, tmp_path, monkeypatch
):
    hours = range(0, 70 * 24, 3)
    rows = [("nightly", 60 * hour, not 6 <= hour % 24 < 18) for hour in hours]
    rows += [("parked", 60 * hour, True) for hour in hours] + [("rare", 0, True)]
    partitions_read = defaultdict(set)
    original_read = StoredTable.read

    def spy_read(table, partitions=None):
        selected = table.partitions() if partitions is None else partitions
        partitions_read[table.path.rpartition("/")[2]].update(
            name[5:] for name in selected
        )
        return original_read(table, partitions)

    def ingest_and_verify(batch, first_seq):
        indexed_rows = enumerate(batch, first_seq)
        append_table_file(
            tmp_path,
            "telemetry",
            [(n, a, at(m), p, 50.0, at(m)) for n, (a, m, p) in indexed_rows],
        )
        sessions_df = fleet.stream_plug_sessions(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_same_rows(
            sessions_df, run_sql(get_reference_sql("stream_plug_sessions"), tmp_path)
        )

    ingest_and_verify(rows, 0)
    with monkeypatch.context() as patch:
        original_run = fleet.StreamJob.run

        def run_with_read_spy(*args):
            patch.setattr(StoredTable, "read", spy_read)
            original_run(*args)
            patch.setattr(StoredTable, "read", original_read)

        patch.setattr(fleet.StreamJob, "run", run_with_read_spy)
        ingest_and_verify(
            [("nightly", 37 * DAY + 100, False), ("new", 37 * DAY, True)], 10_000
        )
    assert partitions_read["index"] == {"03-31", "04-07", "04-14"}
    assert (
        partitions_read["readings"]
        == partitions_read["pieces"]
        == {"04-07", "04-08", "04-09", "04-10", "04-11"}
    )
    assert partitions_read["sessions"] == {"04-07", "04-08", "04-09", "04-10"}
    # These rows need distant partitions: one splits a ten-week session, one follows a long gap.
    ingest_and_verify(
        [("parked", 30 * DAY + 1, False), ("rare", 60 * DAY, True)], 20_000
    )
