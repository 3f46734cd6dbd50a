"""Strict conversion of exported text to typed values.

Spark's casts are lenient: they read ``12d`` as a number, ``yes`` as true and a bare time as today.
Each parser therefore validates the text against a regex first, and returns null on a mismatch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, trim, try_to_timestamp, when

from ampcast.functions.numeric import finite_or_null

# Sentinel strings that source systems use for missing values.
MISSING_MARKERS = ("", "NaN", "n/a")

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_YEAR = r"(?!0000)\d{4}"
_DATE_AND_TIME = rf"{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"

# Formats without an offset, parsed as UTC: Spark datetime pattern -> validation regex.
ISO_FORMATS = {
    "yyyyMMdd'T'HHmmss": rf"{_YEAR}\d\d\d\dT\d\d\d\d\d\d",
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
}
MIXED_FORMATS = {
    **ISO_FORMATS,
    "MM/dd/yyyy HH:mm:ss": rf"\d\d/\d\d/{_YEAR} \d\d:\d\d:\d\d",
    "yyyy/MM/dd HH:mm:ss": rf"{_YEAR}/\d\d/\d\d \d\d:\d\d:\d\d",
    "dd MMM yyyy HH:mm:ss": rf"\d\d [A-Za-z]{{3}} {_YEAR} \d\d:\d\d:\d\d",
}


def is_full_match(text: Column, regex: str) -> Column:
    """Return whether ``regex`` matches all of ``text``."""
    return text.rlike(rf"\A(?:{regex})\z")


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces and replace missing-value markers with null."""
    trimmed = trim(text)
    return when(~trimmed.isin(*MISSING_MARKERS), trimmed)


def parse_plug_state(text: Column) -> Column:
    """Parse ``true`` or ``1`` as 1 and ``false`` or ``0`` as 0, ignoring case."""
    return when(is_full_match(text, "(?i)false|0"), 0).when(
        is_full_match(text, "(?i)true|1"), 1
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    return when(is_full_match(text, _DECIMAL), finite_or_null(text.try_cast("double")))


def parse_timestamp(
    text: Column, extra_formats: Mapping[str, str] | None = None
) -> Column:
    """Parse an ISO 8601 date and time, or one of ``extra_formats``, as a timestamp.

    Fractional seconds are truncated to microseconds. Text without an offset is parsed as UTC,
    regardless of the session time zone.
    """
    utc_text = concat(text, lit("Z"))
    parsed = when(
        is_full_match(text, _DATE_AND_TIME + _OFFSET), text.try_cast("timestamp")
    )
    parsed = parsed.when(
        is_full_match(text, _DATE_AND_TIME), utc_text.try_cast("timestamp")
    )
    for pattern, regex in (extra_formats or {}).items():
        value = try_to_timestamp(utc_text, lit(f"{pattern}X"))
        parsed = parsed.when(is_full_match(text, regex), value)
    return parsed
