"""A file-based registry of model versions, one of which is active."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from ampcast.runtime import files
from ampcast.runtime.workspace import get_shared_folder
from ampcast.sources.tables import resolve_table_path


@dataclass(frozen=True)
class TrainingDataSummary:
    """A summary of the data used to train a model pair.

    Attributes:
        rows: The number of training rows.
        newest_micros: The latest reading or target timestamp, in microseconds since the Unix epoch.
    """

    rows: int
    newest_micros: int | None
