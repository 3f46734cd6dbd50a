"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Matches the names of Spark part files and partition folders.
_SPARK_OUTPUT = re.compile(r"part-|\w+=")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not _is_hidden(name))


def find_data_file(spark: SparkSession, path: str, pattern: str = "") -> str | None:
    """Return the name of a non-hidden file matching ``pattern`` at or below ``path``, or None."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    pending_paths = [hadoop_path] if file_system.exists(hadoop_path) else []
    while pending_paths:
        for status in file_system.listStatus(pending_paths.pop()):
            entry = status.getPath()
            if _is_hidden(entry.getName()):
                continue
            if not status.isFile():
                pending_paths.append(entry)
            elif re.search(pattern, entry.getName()):
                return entry.getName()
    return None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` as a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write ``value`` as a single JSON file."""
    write_bytes(spark, path, f"{json.dumps(value)}\n".encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, returning None if it is missing, truncated or not valid JSON."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is unused or holds Spark output, so a typo cannot cause data loss."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    unexpected_names = [
        name for name in list_child_names(spark, path) if not _SPARK_OUTPUT.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, so it is not an earlier output."
        )


class TemporaryFolder:
    """A uniquely named folder that is deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
