"""Distribute this library to executors so Spark tasks can import it."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from ampcast.runtime import files
from ampcast.runtime.workspace import create_scratch_folder

_shipped_contexts: WeakSet = WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped library to current and future executors so it need not be installed."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = f"{create_scratch_folder(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)
