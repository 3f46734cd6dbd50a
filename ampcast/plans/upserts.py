"""Incremental upsert jobs for stored tables. Each job is safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    when,
)

from ampcast.functions.clock import timestamp_literal
from ampcast.functions.numeric import holds
from ampcast.incremental.feature_store import FeatureStore
from ampcast.incremental.history import with_reading_date
from ampcast.incremental.stored_table import StoredTable
from ampcast.operators.forecasts import (
    FORECAST_ORDER_COLUMNS,
    filter_complete_forecasts,
)
from ampcast.operators.grid import SIGNAL_KEY
from ampcast.operators.ranking import keep_latest
from ampcast.operators.series import clean_readings
from ampcast.plans.periods import CUTOFF
from ampcast.runtime.workspace import (
    intermediates_scope,
    materialize,
    create_scratch_folder,
)
from ampcast.schema import CORE_COLUMNS, READING_KEY
from ampcast.sources import messages
from ampcast.sources.tables import is_csv_source, resolve_table_path, read_table
from ampcast.sources.telemetry import read_telemetry, read_telemetry_files

_STORED_READING = (*CORE_COLUMNS, "received_at", "origin", "reading_date")


@intermediates_scope()
def merge_edge_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert buffered device uploads into the stored telemetry to fill gaps and correct rows.

    The first run loads the cleaned telemetry. ``origin`` records whether a row was kept from that
    initial load, inserted by an upload or replaced by an upload that was received later.
    """
    output = output or create_scratch_folder(spark, "telemetry")
    table = StoredTable(spark, output, "reading_date", rebalance=False)
    if not table.exists():
        readings = with_reading_date(read_telemetry(spark, source, ["received_at"]))
        cleaned_df = clean_readings(readings, "reading_date").withColumn(
            "origin", lit("kept")
        )
        table.overwrite(cleaned_df.select(*_STORED_READING))
    parsed_messages = materialize(
        messages.parse_messages(read_table(spark, source, "edge_messages"))
    )
    table.merge(with_reading_date(messages.accepted(parsed_messages)), _merge_uploads)
    return table.read().drop("reading_date")


def feature_store_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_load_until: datetime = CUTOFF,
) -> DataFrame:
    """Incrementally update a date-partitioned training table with new, late and corrected readings.

    A new store is initialized from the rows received before ``first_load_until``. Every run then
    applies each Parquet file not yet recorded as processed, regardless of its rows' timestamps.
    """
    store = FeatureStore(spark, output or create_scratch_folder(spark, "feature-store"))
    location = resolve_table_path(spark, source, "telemetry")
    if is_csv_source(spark, location):
        raise ValueError(
            "A feature store is fed from Parquet, in which rows keep their numbers."
        )
    for batch_id, paths in store.files.new_batches(location):
        readings = read_telemetry_files(spark, location, paths, ["received_at"])
        if batch_id == 0:
            in_initial_load = holds(
                col("received_at") < timestamp_literal(first_load_until)
            )
            store.apply(readings.where(in_initial_load))
            readings = readings.where(~in_initial_load)
        store.apply(readings)
    return store.features.read()


def latest_forecast_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_load_until: datetime = CUTOFF,
) -> DataFrame:
    """Upsert each vehicle's latest complete forecast into the serving table."""
    table = StoredTable(spark, output or create_scratch_folder(spark, "serving"))
    forecasts = filter_complete_forecasts(read_table(spark, source, "forecast_log"))
    return _seed_and_upsert(
        table,
        forecasts,
        "scored_at",
        first_load_until,
        ["asset_id"],
        FORECAST_ORDER_COLUMNS,
    )


def grid_signal_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_load_until: datetime = CUTOFF,
) -> DataFrame:
    """Upsert the latest revision of the price, solar and congestion signals per zone and hour."""
    table = StoredTable(spark, output or create_scratch_folder(spark, "signals"))
    signals = read_table(spark, source, "grid_signals")
    return _seed_and_upsert(
        table, signals, "published_at", first_load_until, SIGNAL_KEY, ["signal_id"]
    )


def _seed_and_upsert(
    table: StoredTable,
    rows: DataFrame,
    arrival_time_col: str,
    first_load_until: datetime,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Upsert ``rows``, seeding a new table with those that arrived before ``first_load_until``."""
    rows = rows.select(*keys, *[name for name in rows.columns if name not in keys])
    if not table.exists():
        in_initial_load = col(arrival_time_col) < timestamp_literal(first_load_until)
        table.upsert(rows.where(in_initial_load), keys, precedence)
        rows = rows.where(~in_initial_load)
    table.upsert(rows, keys, precedence)
    return table.read()


def _merge_uploads(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """Merge uploads into stored rows, range-partitioning by date to avoid a shuffle on write."""
    keys = ["reading_date", *READING_KEY]
    latest_uploads = keep_latest(uploads, keys, messages.UPLOAD_ORDER)
    latest_uploads = latest_uploads.withColumn(
        "origin", lit(None).cast("string")
    ).select(*_STORED_READING)
    # Uploads have a null origin. They replace a stored row only if known to be received later.
    is_stored_without_received_at = isnotnull("origin") & isnull("received_at")
    sort_order = (
        is_stored_without_received_at.desc(),
        desc("received_at"),
        desc("origin"),
    )
    precedence_window = Window.partitionBy(*keys).orderBy(*sort_order)
    next_origin = lead("origin").over(precedence_window)
    origin = coalesce(
        "origin", when(next_origin.isNull(), "inserted").otherwise("replaced")
    )
    return (
        stored.unionByName(latest_uploads)
        .repartitionByRange(*keys)
        .withColumns({"place": row_number().over(precedence_window), "origin": origin})
        .where("place = 1")
        .select(*_STORED_READING)
    )
