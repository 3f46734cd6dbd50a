"""Tests for the CLI, input discovery and the shared checkpoint folder."""

from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pytest

from ampcast import cli
from ampcast.runtime import files
from ampcast.runtime.workspace import (
    intermediates_scope,
    materialize,
    get_shared_folder,
    write_table,
)
from ampcast.sources.telemetry import read_telemetry
from tests.builders import at, column


def test_write_command_requires_output_argument(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["prepare_dataset", "in"])
    assert "--output" in capsys.readouterr().err


def test_cli_command_runs_job(spark, small_fleet, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        ["prepare_dataset", small_fleet, "--output", str(tmp_path), "--lags", "1", "6"]
    )
    assert "soc_lag_6" in capsys.readouterr().out
    assert "soc_lag_6" in pd.read_parquet(tmp_path).columns


def test_plain_table_gets_utc_timestamps_and_arrival_sequence(spark, tmp_path):
    for name, soc_values in {"first": [1, 2], "second": [3, 4, 5]}.items():
        data = {
            "asset_id": 7,
            "timestamp": datetime(2025, 3, 3),
            "plugged_in": True,
            "soc": soc_values,
        }
        pd.DataFrame(data).to_parquet(tmp_path / f"{name}.parquet")
    readings_df = read_telemetry(spark, str(tmp_path))
    assert [row.soc for row in readings_df.orderBy("seq").collect()] == [1, 2, 3, 4, 5]
    assert set(column(readings_df, "timestamp", "soc")) == {at(0)}
    assert (
        cli.discover_jobs()["dedupe_keep_last"](spark, str(tmp_path)).first().soc == 5
    )


def test_intermediates_are_materialized_in_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scope_cleans_up_only_its_own_intermediates(spark):
    outer_df = materialize(spark.range(1))
    with intermediates_scope():
        intermediate_df = materialize(spark.range(2))
        paths = intermediate_df.inputFiles()
        output_df = write_table(intermediate_df, None)
    assert not any(files.exists(spark, path) for path in paths)
    assert (outer_df.count(), output_df.count()) == (1, 2)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (notes_path := tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert notes_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_sessions_default_to_same_shared_folder():
    def make_session():
        context = SimpleNamespace(master="local[2]")
        return SimpleNamespace(
            sparkContext=context, conf={"spark.sql.warehouse.dir": "/tables/"}
        )

    assert (
        get_shared_folder(make_session())
        == get_shared_folder(make_session())
        == "/tables/checkpoints"
    )
