"""Standard column names and data types for telemetry readings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from ampcast.functions import parsing
from ampcast.functions.numeric import finite_or_null

# Standard column name -> raw column name used by vehicles and exports.
RAW_COLUMN_NAMES = {
    "asset_id": "vehicle_id",
    "timestamp": "interval_start_utc",
    "is_plugged_in": "plugged_in",
    "soc": "soc_percent",
}
CORE_COLUMNS = tuple(RAW_COLUMN_NAMES)
READING_KEY = ("asset_id", "timestamp")
READING_COLUMNS = ("seq", *CORE_COLUMNS)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, failing fast if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns {missing}; found {df.columns}.")
    return df


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename each raw core column to its standard name, unless that name already exists."""
    renames = {
        raw: name for name, raw in RAW_COLUMN_NAMES.items() if name not in df.columns
    }
    return require_columns(df.withColumnsRenamed(renames), CORE_COLUMNS)


def cast_types(df: DataFrame) -> DataFrame:
    """Cast the standard columns to a UTC timestamp, a plug state of 0 or 1, and a finite SOC.

    Also casts ``received_at`` if present. Strings are parsed, and unparseable values become null.
    """
    dtypes = dict(df.dtypes)
    plug_state = col("is_plugged_in")
    soc = col("soc")
    if dtypes["is_plugged_in"] == "string":
        plug_state = parsing.parse_plug_state(trim(plug_state))
    if dtypes["soc"] == "string":
        soc = parsing.parse_decimal(trim(soc))
    timestamp_cols = [name for name in ("timestamp", "received_at") if name in dtypes]
    return df.withColumns(
        {
            **{
                name: _cast_to_timestamp(col(name), dtypes[name])
                for name in timestamp_cols
            },
            "is_plugged_in": plug_state.cast("boolean").cast("int"),
            "soc": finite_or_null(soc.cast("double")),
        }
    )


def _cast_to_timestamp(column: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        return column
    # Cast via string so naive timestamps and dates are read as UTC, not in the session time zone.
    return parsing.parse_timestamp(trim(column.cast("string")), parsing.MIXED_FORMATS)
