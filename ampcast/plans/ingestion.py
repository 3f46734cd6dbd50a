"""Ingestion jobs: CSV import and export, raw text parsing and validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, trim

from ampcast.functions.parsing import ISO_FORMATS, parse_timestamp
from ampcast.incremental.history import with_reading_date
from ampcast.operators import preprocessing, quality
from ampcast.operators.ranking import add_global_row_number
from ampcast.runtime.session import run_concurrently
from ampcast.runtime.workspace import (
    intermediates_scope,
    materialize,
    create_scratch_folder,
    write_table,
)
from ampcast.schema import CORE_COLUMNS, READING_COLUMNS, READING_KEY, cast_types
from ampcast.sources import csv_export, csv_ingest, csv_table
from ampcast.sources.tables import ensure_parallelism
from ampcast.sources.telemetry import read_raw, read_telemetry


@intermediates_scope()
def ingest_csv_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load CSV files with varying headers into one typed table, quarantining bad files and lines.

    Writes ``readings``, partitioned by date, and ``quarantine``. A rerun overwrites both.
    """
    output = output or create_scratch_folder(spark, "ingest")
    parsed_df = materialize(
        csv_ingest.parse_lines(csv_ingest.read_lines(spark, source))
    )
    rejected_df = csv_ingest.get_rejected_rows(parsed_df).unionByName(
        csv_ingest.find_empty_files(spark, source)
    )
    write_table(rejected_df, f"{output}/quarantine")
    readings_df = with_reading_date(csv_ingest.get_valid_readings(parsed_df))
    return write_table(readings_df, f"{output}/readings", "reading_date").drop(
        "reading_date"
    )


@intermediates_scope()
def consolidate_csv_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse and sort CSV files into one readings table, preserving every row and column.

    Unparseable values become null, and malformed lines are kept in ``unparsed_line``.
    The written table includes all extra columns from every file; of those, only ``note`` is
    returned.
    """
    text_df = csv_table.build_text_table(csv_ingest.read_lines(spark, source))
    parsed_df = text_df.withColumn(
        "timestamp", parse_timestamp(trim("timestamp"), ISO_FORMATS)
    )
    sort_order = [asc_nulls_last(name) for name in (*READING_KEY, *csv_ingest.LINE_KEY)]
    output_df = write_table(
        add_global_row_number(
            materialize(cast_types(parsed_df)), sort_order, "sort_position"
        ),
        output,
    )
    note_col = (
        col("note")
        if "note" in output_df.columns
        else lit(None).cast("string").alias("note")
    )
    return output_df.select(
        *csv_ingest.LINE_KEY, *CORE_COLUMNS, note_col, "unparsed_line", "sort_position"
    )


def export_telemetry_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export telemetry as CSV in the raw exchange format and return the data read back."""
    output = output or create_scratch_folder(spark, "export")
    csv_export.write_exchange_csv(read_telemetry(spark, source), output)
    return csv_export.read_exchange_csv(spark, output)


def validate_telemetry(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check raw readings for missing and invalid values, and count the failures by rule.

    Writes valid rows to ``valid`` and invalid rows, unchanged, to ``quarantine``.
    """
    valid_df, invalid_df = quality.split_by_rules(read_raw(spark, source))
    output = output or create_scratch_folder(spark, "validation")
    written_valid_df, quarantined_df = run_concurrently(
        spark,
        [
            partial(write_table, valid_df, f"{output}/valid"),
            partial(write_table, invalid_df, f"{output}/quarantine"),
        ],
    )
    return quality.summarize_rule_failures(
        quarantined_df, written_valid_df.count() + quarantined_df.count()
    )


def standardize_and_cast(spark: SparkSession, source: str) -> DataFrame:
    """Rename and cast text readings to the standard schema, keeping only the core columns."""
    return preprocessing.cast_text_columns(_read_text(spark, source))


def parse_and_sort(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Parse ISO 8601 timestamps to UTC and sort all readings by vehicle and timestamp.

    With ``strict``, an unparseable timestamp fails the job instead of becoming null.
    """
    readings_df = _read_text(spark, source).select("seq", *READING_KEY)
    return preprocessing.parse_and_sort(readings_df, strict)


def parse_mixed_timestamp(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Parse a timestamp column with mixed formats.

    With ``strict``, an unparseable timestamp fails the job instead of being marked ``bad``.
    """
    parsed_df = preprocessing.parse_timestamps(_read_text(spark, source), strict=strict)
    return parsed_df.select("seq", "timestamp", "parse_status")


def _read_text(spark: SparkSession, source: str) -> DataFrame:
    return ensure_parallelism(
        read_raw(spark, source, "text_readings").select(*READING_COLUMNS)
    )
