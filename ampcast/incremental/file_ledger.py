"""Tracks the input files that a job has processed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ampcast.functions.clock import utc_date
from ampcast.incremental.stored_table import StoredTable
from ampcast.sources.tables import list_files

# Batch size is capped because the paths are collected to the driver and passed to a reader.
MAX_BATCH_FILES = 100_000
_FILE_KEY = ["path", "length", "modified"]


@dataclass(frozen=True)
class FileLedger:
    """Tracks files by path, size and modification time, so an overwritten file counts as new."""

    spark: SparkSession
    path: str

    @property
    def taken(self) -> StoredTable:
        """The processed files, each with its ``batch`` id."""
        return StoredTable(self.spark, self.path, "modified_on")

    def new_batches(
        self, location: str, glob: str = "*", max_files: int | None = None
    ) -> Iterator[tuple[int, list[str]]]:
        """Yield ``(batch_id, paths)`` for each batch of unprocessed files, oldest first.

        A batch is committed to the ledger when the caller requests the next one. If the caller
        fails before then, the next run replays the batch with the same id.
        """
        batch_size = min(max_files or MAX_BATCH_FILES, MAX_BATCH_FILES)
        while True:
            pending_files = list_files(self.spark, location, glob).select(*_FILE_KEY)
            batch_id = 0
            if self.taken.exists():
                pending_files = pending_files.join(
                    self.taken.read(), _FILE_KEY, "left_anti"
                )
                batch_id = self.taken.read().agg(F.max("batch")).first()[0] + 1
            batch = (
                pending_files.orderBy("modified", "path").limit(batch_size).toArrow()
            )
            if len(batch):
                yield batch_id, batch["path"].to_pylist()
                metadata = {
                    "batch": lit(batch_id).cast("long"),
                    "modified_on": utc_date("modified"),
                }
                self.taken.append(
                    self.spark.createDataFrame(batch).withColumns(metadata)
                )
            if len(batch) < batch_size:
                return
