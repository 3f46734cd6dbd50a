"""Tests for CSV ingestion and export, using synthetic and deliberately malformed files."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ampcast.operators.features import compute_soc_delta
from ampcast.plans import ingestion, preparation
from ampcast.sources.telemetry import read_telemetry
from tests.builders import at, make_edge_case_tables, column, records, write_fleet
from tests.comparing import assert_same_rows

HEADER = "vehicle_id,timestamp,plugged_in,soc_percent"
NOON = "2025-03-03 12:00:00"


def ingest(spark, folder, *contents):
    landing_files = [
        (file_id, f"{file_id}.csv", at(0), text)
        for file_id, text in enumerate(contents)
    ]
    source = write_fleet(folder / "fleet", landing_files=landing_files)
    accepted_df = ingestion.ingest_csv_files(spark, source, str(folder / "out"))
    return accepted_df, spark.read.parquet(str(folder / "out" / "quarantine"))


def test_invalid_lines_are_quarantined_with_reason(spark, tmp_path):
    reason_by_line = {
        f'"a,{NOON},True,5': "broken_quoting",
        f'a"b,{NOON},True,5': "broken_quoting",
        f"a,{NOON},True": "wrong_field_count",
        f"a,{NOON},True,5,": "wrong_field_count",
        f"n/a,{NOON},True,5": "missing_id",
        "a, ,True,5": "missing_time",
        "a,2025-03-03,True,5": "unreadable_time",
        f"a,{NOON},yes,5": "unreadable_plug_state",
        f'a,{NOON},True,"61,5"': "unreadable_soc",
    }
    text = "\r\n".join([HEADER, *reason_by_line, "", f'" a ""1"", b ",{NOON}, NaN ,'])
    accepted_df, quarantine_df = ingest(spark, tmp_path, text)
    assert {row.line: row.reason for row in quarantine_df.collect()} == reason_by_line
    assert [tuple(row.values()) for row in records(accepted_df)] == [
        (0, 12, 'a "1", b', at(720), None, None)
    ]


def test_invalid_header_quarantines_entire_file(spark, tmp_path):
    contents = [
        "",
        HEADER,
        f"vehicle_id,timestamp,plugged_in\na,{NOON},1",
        f'"{HEADER}',
    ]
    accepted_df, quarantine_df = ingest(spark, tmp_path, *contents)
    assert accepted_df.count() == 0
    assert sorted(
        (row.file_id, row.line_number, row.reason) for row in quarantine_df.collect()
    ) == [
        (0, 1, "no_header"),
        (2, 1, "missing_column"),
        (2, 2, "missing_column"),
        (3, 1, "broken_header"),
    ]


def test_columns_resolve_by_name_with_long_quoted_field(spark, tmp_path):
    note = '"' + 'says ""ok"", ' * 20_000 + '"'
    header = "soc_percent,note,soc,plugged_in,vehicle_id,timestamp,asset_id"
    accepted_df, _ = ingest(
        spark, tmp_path, f"{header}\n1,{note},2,0,raw,{NOON},standard"
    )
    assert [(row.asset_id, row.soc) for row in accepted_df.collect()] == [
        ("standard", 2.0)
    ]


def test_ingestion_is_idempotent(spark, tmp_path):
    for _ in range(2):
        accepted_df, _ = ingest(
            spark, tmp_path, f"{HEADER}\na,2025-03-04T01:00:00+02:00,1,5"
        )
    assert accepted_df.count() == 1
    assert (tmp_path / "out" / "readings" / "reading_date=2025-03-03").is_dir()


def test_files_split_across_partitions_match_landing_table(
    spark, awkward_fleet, tmp_path
):
    for i, (*_, text) in enumerate(make_edge_case_tables()["landing_files"]):
        path = tmp_path / f"day {i % 3}" / f"{99 - i}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (1e9 + i, 1e9 + i))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    files_df = ingestion.ingest_csv_files(session, str(tmp_path))
    table_df = ingestion.ingest_csv_files(spark, awkward_fleet)
    assert_same_rows(files_df.withColumn("file_id", col("file_id") * 10), table_df)


def test_builds_training_table_from_raw_csv(spark, tmp_path):
    lines = [
        f"EV_1,{at(5 * i).isoformat(' ')},True,{40 + i},True,99" for i in range(25)
    ]
    path = tmp_path / "fleet.csv"
    path.write_text("\n".join([f"{HEADER},gap_flag,soc_delta", *reversed(lines)]))
    training_df = preparation.prepare_dataset(spark, str(path))
    assert column(training_df, "soc", "timestamp") == list(range(43, 61))
    assert set(column(training_df, "soc_delta")) == {1.0}


def test_csv_missing_required_column_fails_fast(spark, tmp_path):
    (path := tmp_path / "fleet.csv").write_text(
        f"vehicle_id,timestamp,plugged_in\na,{NOON},1"
    )
    with pytest.raises(ValueError, match="Missing required columns"):
        read_telemetry(spark, str(path))


def test_exported_csv_gives_same_results_as_parquet(spark, medium_fleet, tmp_path):
    ingestion.export_telemetry_csv(spark, medium_fleet, str(tmp_path))
    for job in (read_telemetry, preparation.prepare_dataset):
        csv_df = job(spark, str(tmp_path))
        parquet_df = job(spark, medium_fleet)
        assert_same_rows(csv_df.drop("seq"), parquet_df.drop("seq"))


def test_parsing_jobs_and_supplied_gap_flag_support_csv(spark, tmp_path):
    lines = [f"a ,{at(i).isoformat()},1,{50 + i * i},{i == 2}" for i in (2, 0, 3, 1)]
    (path := tmp_path / "fleet.csv").write_text(
        "\n".join([f"{HEADER},gap_flag", *lines, ",x,,y"])
    )
    features_df = preparation.engineer_features(
        spark, str(path), supplied_gap_flag=True
    )
    assert column(features_df, "soc_delta", "timestamp") == [None, 1, None, 5]
    sorted_df = ingestion.parse_and_sort(spark, str(path))
    assert column(sorted_df, "sort_position") == [3, 1, 4, 2, 5]
    assert column(sorted_df, "asset_id") == ["a "] * 4 + [None]
    assert column(ingestion.standardize_and_cast(spark, str(path)), "cast_failed")[-1]
    assert (
        column(ingestion.parse_mixed_timestamp(spark, str(path)), "parse_status")[-1]
        == "bad"
    )


def test_ignores_non_csv_file_and_quarantines_empty_csv(spark, tmp_path):
    (folder := tmp_path / "in" / "day 1").mkdir(parents=True)
    (tmp_path / "in" / "manifest.txt").write_text("two files")
    (folder / "full 100%.csv").write_text(f"{HEADER}\na,{NOON},1,5")
    (folder / "empty.csv").touch()
    assert (
        ingestion.ingest_csv_files(spark, str(tmp_path / "in"), str(tmp_path)).count()
        == 1
    )
    [rejected] = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert rejected.file_name.endswith("/empty.csv") and rejected.reason == "no_header"


def test_consolidation_preserves_all_columns_for_downstream_operators(spark, tmp_path):
    (folder := tmp_path / "in").mkdir()
    (folder / "a.csv").write_text(
        f"{HEADER},gap_flag,t.max,,t.max\na,{NOON},1,5,False,1,2,3"
    )
    (folder / "b.csv").write_text(
        "file_id,soc,soc_percent,asset_id,timestamp,gap_flag\n"
        "x,7,70,a,2025-03-04,False\ny,9,90,a,2025-03-05,True\n1,2,3,4,5,6,7"
    )
    consolidated_df = ingestion.consolidate_csv_files(
        spark, str(folder), str(tmp_path / "out")
    )
    assert column(consolidated_df, "unparsed_line", "sort_position") == [None] * 3 + [
        "1,2,3,4,5,6,7"
    ]
    stored_df = spark.read.parquet(str(tmp_path / "out")).where("unparsed_line IS NULL")
    readings_df = stored_df.drop("file_id", "line_number", "sort_position")
    first, second, third = records(compute_soc_delta(readings_df), "timestamp")
    assert (first["t.max"], first["unnamed"], first["t.max_2"]) == ("1", "2", "3")
    assert (second["file_id_2"], second["soc_percent"], first["soc_percent"]) == (
        "x",
        "70",
        None,
    )
    assert (second["soc_delta"], third["soc_delta"], third["is_plugged_in"]) == (
        2,
        None,
        None,
    )
