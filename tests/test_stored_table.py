"""StoredTable updates rewrite only changed partitions and recover from interrupted writes."""

from datetime import date

import pytest

from ampcast.incremental import stored_table
from ampcast.incremental.stored_table import StoredTable
from ampcast.runtime import files
from ampcast.runtime.session import create_small_dataframe

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))
INITIAL_ROWS = [("a", MONDAY, 1), ("b", MONDAY, 1), ("a", TUESDAY, 1)]
KEY_COLUMNS = ["key", "day"]


def rows(spark, *values):
    return create_small_dataframe(spark, values, "key string, day date, version int")


def content(table):
    return sorted(tuple(row) for row in table.read().collect())


def list_partition_files(folder, day):
    return sorted(folder.glob(f"data/*/day={day}/*.parquet"))


@pytest.fixture(params=["day", None])
def any_table(request, spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), request.param)
    table.overwrite(rows(spark, *INITIAL_ROWS))
    return table


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "day")
    table.overwrite(rows(spark, *INITIAL_ROWS))
    return table


def test_upsert_keeps_latest_version_and_preserves_other_partitions(
    spark, table, tmp_path
):
    original_files = list_partition_files(tmp_path, TUESDAY)
    updated = ("a", MONDAY, 2)
    stale = ("b", MONDAY, 0)
    inserted = ("c", WEDNESDAY, 1)
    table.upsert(rows(spark, updated, stale, inserted), KEY_COLUMNS, ["version"])
    assert content(table) == [updated, ("a", TUESDAY, 1), ("b", MONDAY, 1), inserted]
    assert list_partition_files(tmp_path, TUESDAY) == original_files


def test_replace_can_empty_partition_and_skips_unchanged_partitions(
    spark, table, tmp_path
):
    original_files = list_partition_files(tmp_path, MONDAY)
    table.replace(
        create_small_dataframe(spark, [("a",)], "key string"),
        rows(spark, ("a", MONDAY, 1)),
    )
    assert content(table) == [("a", MONDAY, 1), ("b", MONDAY, 1)]
    assert list_partition_files(tmp_path, MONDAY) == original_files


def test_replace_detects_value_moved_to_another_column(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    schema = "key string, low int, high int"
    table.overwrite(create_small_dataframe(spark, [("a", 1, None)], schema))
    replacement_df = create_small_dataframe(spark, [("a", None, 1)], schema)
    table.replace(replacement_df.select("key"), replacement_df)
    assert content(table) == [("a", None, 1)]


def test_overwrite_removes_all_existing_rows(spark, any_table):
    any_table.overwrite(rows(spark, ("z", WEDNESDAY, 1)))
    assert content(any_table) == [("z", WEDNESDAY, 1)]
    any_table.overwrite(rows(spark))
    assert content(any_table) == []


def test_interrupted_manifest_write_loses_no_data(spark, any_table, monkeypatch):
    def interrupt_json_write(session, path, value):
        files.write_bytes(session, path, b'{"number": 9, "sl')
        raise KeyboardInterrupt

    updates_df = rows(spark, ("a", MONDAY, 2), ("c", WEDNESDAY, 1))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_json", interrupt_json_write)
        any_table.upsert(updates_df, KEY_COLUMNS, ["version"])
    assert content(any_table) == sorted(INITIAL_ROWS)

    any_table.upsert(updates_df, KEY_COLUMNS, ["version"])
    assert content(any_table) == [
        ("a", MONDAY, 2),
        *sorted(INITIAL_ROWS)[1:],
        ("c", WEDNESDAY, 1),
    ]


def test_changed_partition_is_written_once(spark, table, tmp_path):
    original_files = set(tmp_path.rglob("*.parquet"))
    table.upsert(rows(spark, ("a", MONDAY, 2)), KEY_COLUMNS, ["version"])
    [new_file] = set(tmp_path.rglob("*.parquet")) - original_files
    assert [
        path.rpartition("/")[2] for path in table.read([str(MONDAY)]).inputFiles()
    ] == [new_file.name]


def test_appended_files_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_APPENDS", 2)
    file_counts = []
    for version in range(4):
        table.append(rows(spark, ("c", MONDAY, version), ("c", WEDNESDAY, version)))
        file_counts.append(len(table.read([str(MONDAY)]).inputFiles()))
    assert file_counts == [2, 3, 1, 2] and len(content(table)) == len(INITIAL_ROWS) + 8


def test_overwrite_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="has columns"):
        table.overwrite(rows(spark, *INITIAL_ROWS).drop("version"))
    assert content(table) == sorted(INITIAL_ROWS)


def test_upsert_raises_on_existing_data_without_manifest(spark, tmp_path):
    rows(spark, *INITIAL_ROWS).write.parquet(str(tmp_path / "data"), partitionBy="day")
    with pytest.raises(FileExistsError, match="no manifest"):
        StoredTable(spark, str(tmp_path), "day").upsert(
            rows(spark), KEY_COLUMNS, ["version"]
        )
