"""Helpers for running Arrow functions and file I/O inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from ampcast.runtime.shipping import ship_library

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must limit group sizes."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda table: func(table), schema)


def open_file(path: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    file_system, resolved_path = _resolve_filesystem(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    file_system, resolved_path = _resolve_filesystem(path)
    parent_dir = resolved_path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
