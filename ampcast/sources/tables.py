"""Schemas and readers for the fleet tables.

Jobs take a ``source`` directory containing the tables as ``<name>.parquet``, each either a file or
a directory of files. A job that reads a single table also accepts that table's path directly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ampcast.runtime import files
from ampcast.schema import require_columns

SCHEMAS = {
    "telemetry": (
        "seq bigint, vehicle_id string, interval_start_utc timestamp, plugged_in boolean,"
        " soc_percent double, received_at timestamp"
    ),
    "landing_files": "file_id bigint, file_name string, landed_at timestamp, csv_text string",
    "edge_messages": "message_id bigint, received_at timestamp, payload string",
    "forecast_log": (
        "forecast_id bigint, asset_id string, reading_at timestamp, model_version string,"
        " plug_probability double, predicted_energy_to_full double, scored_at timestamp"
    ),
    "vehicles": "vehicle_id string, site_id bigint, battery_kwh double, charger_kw double",
    "sites": "site_id bigint, zone_code string, pv_peak_kw double, grid_limit_kw double",
    "grid_signals": (
        "signal_id bigint, zone_code string, hour_start timestamp, price_per_kwh double,"
        " solar_factor double, congestion double, published_at timestamp"
    ),
    "feed_in_tariffs": (
        "tariff_id bigint, zone_code string, valid_from timestamp, feed_in_per_kwh double"
    ),
}
# Regex and glob matching CSV file names, with an optional compression suffix.
_CSV_NAME_PATTERN = r"(?i:\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?$)"
CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2,.deflate,.lz4,.snappy,.zst}"


def resolve_table_path(spark: SparkSession, source: str, table_name: str) -> str:
    """Return the table's path under ``source`` if it exists, otherwise ``source`` itself."""
    table_path = f"{str(source).rstrip('/')}/{table_name}.parquet"
    return table_path if files.exists(spark, table_path) else str(source)


def is_csv_source(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a CSV file or directory, ignoring unrelated files."""
    file_name = (
        files.find_data_file(spark, location, rf"{_CSV_NAME_PATTERN}|\.parquet$")
        or location
    )
    return re.search(_CSV_NAME_PATTERN, file_name) is not None


def has_table(spark: SparkSession, source: str, table_name: str) -> bool:
    """Return whether the fleet directory ``source`` contains the table."""
    return resolve_table_path(spark, source, table_name) != str(source)


def list_files(spark: SparkSession, location: str, glob: str = "*") -> DataFrame:
    """List non-empty files with ``path``, encoded ``uri``, ``length`` and ``modified`` time."""
    reader = spark.read.format("binaryFile")
    listing = reader.load(location, pathGlobFilter=glob, recursiveFileLookup=True)
    uri = col("_metadata.file_path").alias("uri")
    return listing.select(
        "path", uri, "length", col("modificationTime").alias("modified")
    )


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a table and select the columns declared for it in :data:`SCHEMAS`."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).fieldNames()
    return require_columns(
        spark.read.parquet(resolve_table_path(spark, source, table_name)), columns
    ).select(*columns)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader with an optional limit on new files per micro-batch."""
    # By default Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    source: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from :data:`SCHEMAS` as a stream that processes each file once."""
    location = resolve_table_path(spark, source, table_name)
    if files.find_data_file(spark, location):
        # An explicit schema reads missing columns as nulls, so validate the existing files first.
        read_table(spark, source, table_name)
    if files.is_file(spark, location):
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(location)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few partitions across all cores before costly text parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
