"""Helpers for comparing job results with reference SQL and with each other."""

from importlib import import_module
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ampcast.cli import discover_jobs
from ampcast.streaming import results_sql

JOBS = discover_jobs()


def get_reference_sql(job_name):
    """Return a job's reference SQL query, or None if it has none."""
    module_name = JOBS[job_name].__module__
    sql_module = (
        results_sql
        if ".streaming." in module_name
        else import_module(f"{module_name}_sql")
    )
    return getattr(sql_module, job_name.upper(), None)


def run_sql(query, folder):
    """Run a DuckDB query against the tables in a fleet directory."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _normalize_rows(actual), _normalize_rows(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    frames = [table.to_pandas(timestamp_as_object=True) for table in (actual, expected)]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    assert actual.drop_columns(float_columns).equals(
        expected.drop_columns(float_columns)
    ), _format_diff(*frames)
    pd.testing.assert_frame_equal(
        *[frame[float_columns] for frame in frames], rtol=1e-9, atol=1e-11
    )


def _format_diff(actual, expected):
    return actual.compare(expected).head(5).to_string()


def _normalize_rows(data):
    table = data.toArrow() if isinstance(data, DataFrame) else data
    data_types = [
        pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    ]
    table = table.cast(pa.schema(zip(table.column_names, data_types)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
