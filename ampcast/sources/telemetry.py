"""Load vehicle readings from Parquet or CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, shiftleft, struct

from ampcast.runtime import files
from ampcast.runtime.workspace import materialize
from ampcast.schema import (
    READING_COLUMNS,
    cast_types,
    require_columns,
    standardize_columns,
)
from ampcast.sources import csv_ingest
from ampcast.sources.csv_table import build_text_table
from ampcast.sources.tables import is_csv_source, literal_path, resolve_table_path

# Number of low bits in a CSV row's ``seq`` that hold the line number; the rest hold the file ID.
_LINE_BITS = 40


def read_raw(
    spark: SparkSession, source: str, table_name: str = "telemetry"
) -> DataFrame:
    """Read all rows and columns with standardized column names and raw values.

    CSV values are read as strings, and malformed lines are kept in ``unparsed_line``. If the
    arrival sequence column ``seq`` is missing, it is derived from file and row order.
    """
    location = resolve_table_path(spark, source, table_name)
    if is_csv_source(spark, location):
        return _read_csv(spark, location)
    return _add_file_order_seq(spark.read.parquet(location))


def read_telemetry(
    spark: SparkSession, source: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Read telemetry as ``seq``, ``asset_id``, ``timestamp``, ``is_plugged_in`` and ``soc``.

    All rows and IDs are preserved. Unparseable values become null.

    Args:
        spark: The Spark session.
        source: A fleet directory, a Parquet table, a CSV file or a directory of CSV files, with raw
            or standard column names.
        extra: Additional columns to keep, such as ``received_at``.

    Raises:
        ValueError: If a required column is missing.
    """
    location = resolve_table_path(spark, source, "telemetry")
    if is_csv_source(spark, location):
        return materialize(_cast_and_select(_read_csv(spark, location), extra))
    return _cast_and_select(_add_file_order_seq(spark.read.parquet(location)), extra)


def read_telemetry_files(
    spark: SparkSession, location: str, paths: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """Read selected files of the Parquet table at ``location``, as in :func:`read_telemetry`."""
    reader = spark.read
    if not files.is_file(spark, location):
        reader = reader.option("basePath", location)
    return _cast_and_select(
        _add_file_order_seq(reader.parquet(*map(literal_path, paths))), extra
    )


def _cast_and_select(df: DataFrame, extra: Sequence[str]) -> DataFrame:
    return require_columns(cast_types(df), extra).select(*READING_COLUMNS, *extra)


def _add_file_order_seq(df: DataFrame) -> DataFrame:
    if "seq" not in df.columns:
        order_columns = [
            col(f"_metadata.{name}").alias(name) for name in ("file_path", "row_index")
        ]
        df = df.withColumn("seq", struct(*order_columns))
    return standardize_columns(df)


def _read_csv(spark: SparkSession, location: str) -> DataFrame:
    df = build_text_table(csv_ingest.lines_of_files(spark, location), require_core=True)
    seq = shiftleft("file_id", _LINE_BITS) + col("line_number")
    if "seq" in df.columns:
        seq = coalesce(col("seq").try_cast("long"), seq)
    return df.withColumn("seq", seq).drop(*csv_ingest.LINE_KEY)
