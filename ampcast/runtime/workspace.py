"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ampcast.runtime import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Temporary folders owned by each active scope, outermost first.
_scopes: ContextVar[tuple[list[files.TemporaryFolder], ...]] = ContextVar(
    "scopes", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session in local mode, where every task sees the same disk, may go without one. It uses
    a folder in the warehouse, which the next session finds again.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return _create_temporary_folder(spark, label).path


def save_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    """Write ``rows`` as Parquet, overwriting any existing table by default."""
    files.require_safe_to_overwrite(rows.sparkSession, path)
    if partition_by and rebalance:
        # Rebalancing avoids small files while splitting skewed partitions across tasks.
        rows = rows.hint("rebalance", partition_by)
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)


def write_table(
    rows: DataFrame, path: str | None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to ``path``, or a scratch folder if none is given, and read them back."""
    spark = rows.sparkSession
    path = path or create_scratch_folder(spark, "table")
    save_table(rows, path, partition_by)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back to avoid recomputation.

    The files are deleted when the enclosing :func:`intermediates_scope` exits, or on application
    exit if there is no scope. With ``outlive_scope``, they belong to the parent scope instead.
    """
    folder = _create_temporary_folder(rows.sparkSession, "intermediate")
    if scopes := _scopes.get()[:-1] if outlive_scope else _scopes.get():
        scopes[-1].append(folder)
    return write_table(rows, folder.path)


@contextmanager
def intermediates_scope() -> Iterator[None]:
    """Delete the intermediate results materialized in this scope on exit.

    The job or micro-batch must persist its output before the scope exits.
    """
    temp_folders: list[files.TemporaryFolder] = []
    token = _scopes.set((*_scopes.get(), temp_folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in temp_folders:
            folder.discard()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to a shared scratch folder, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and ordering."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def _create_temporary_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(
        spark, f"{get_shared_folder(spark)}/ampcast/scratch", label
    )
