"""Streaming jobs that upsert uploaded readings into a deduplicated telemetry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ampcast.incremental.file_ledger import FileLedger
from ampcast.incremental.history import with_reading_date
from ampcast.runtime import files
from ampcast.runtime.session import create_small_dataframe
from ampcast.runtime.workspace import intermediates_scope, materialize
from ampcast.schema import CORE_COLUMNS, READING_KEY
from ampcast.sources import csv_ingest, messages
from ampcast.sources.tables import (
    CSV_GLOB,
    SCHEMAS,
    is_csv_source,
    literal_path,
    resolve_table_path,
)
from ampcast.streaming.runner import StreamJob

_STORED_KEY = ("reading_date", *READING_KEY)


def stream_ingest_messages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest buffered readings from broker messages, keeping the latest upload of each reading.

    Raw messages are stored in ``landing``, and invalid records are written to ``quarantine``.
    """
    job = StreamJob.create(spark, source, output, files_per_batch, every)
    readings_table = job.table("readings", "reading_date")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        raw_messages = job.keep("landing", batch, batch_id)
        parsed = materialize(messages.parse_messages(raw_messages))
        job.keep("quarantine", messages.rejected(parsed), batch_id)
        valid_readings = with_reading_date(messages.accepted(parsed))
        readings_table.upsert(valid_readings, _STORED_KEY, messages.UPLOAD_ORDER)

    job.run(job.stream("edge_messages"), process_batch)
    return readings_table.read().select(*CORE_COLUMNS, "message_id", "received_at")


def stream_landing_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each delivered CSV file once, keeping the last line delivered for each reading.

    The source may also be a directory of CSV files. In that case an overwritten file counts as a
    new delivery, and large files are split across tasks. Rejected files and lines are written to
    ``quarantine``; zero-byte files in the directory are recorded there under batch ID -1.
    """
    job = StreamJob.create(spark, source, output, files_per_batch, every)
    readings_table = job.table("readings", "reading_date")
    location = resolve_table_path(spark, source, "landing_files")

    def ingest_lines(lines: DataFrame, batch_id: int) -> None:
        parsed = materialize(csv_ingest.parse_lines(lines))
        job.keep("quarantine", csv_ingest.get_rejected_rows(parsed), batch_id)
        valid_readings = with_reading_date(csv_ingest.get_valid_readings(parsed))
        readings_table.upsert(valid_readings, _STORED_KEY, csv_ingest.LINE_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_lines(csv_ingest.explode_file_lines(batch), batch_id)

    # Spark's file source tracks files by path only, so use a ledger to detect overwritten files.
    def ingest_new_files() -> None:
        ledger = FileLedger(spark, f"{job.output}/deliveries")
        for batch_id, paths in ledger.new_batches(location, CSV_GLOB, files_per_batch):
            with intermediates_scope():
                escaped_paths = [literal_path(path) for path in paths]
                ingest_lines(
                    csv_ingest.lines_of_files(spark, escaped_paths, lasting_ids=True),
                    batch_id,
                )
        if not readings_table.exists():
            process_batch(
                create_small_dataframe(spark, [], SCHEMAS["landing_files"]), 0
            )
        job.keep("quarantine", csv_ingest.find_empty_files(spark, location), -1)

    if is_csv_source(spark, location) or not _may_contain_parquet(spark, location):
        job.poll(ingest_new_files)
    else:
        job.run(job.stream("landing_files"), process_batch)
    return readings_table.read().select(*CORE_COLUMNS, *csv_ingest.LINE_KEY)


def _may_contain_parquet(spark: SparkSession, location: str) -> bool:
    """Check for Parquet files or a ``.parquet`` suffix, which also identifies an empty table."""
    return location.endswith(".parquet") or bool(
        files.find_data_file(spark, location, "parquet$")
    )
