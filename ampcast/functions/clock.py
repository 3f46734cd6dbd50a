"""UTC calendar arithmetic.

Everything is derived from the epoch offset, so no result depends on the session's time zone.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    rint,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MINUTES_PER_QUARTER = 15
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR
HOURS_PER_DAY = 24
QUARTERS_PER_HOUR = 4
QUARTERS_PER_DAY = 96
DAYS_PER_WEEK = 7


def as_utc(value: date | datetime) -> datetime:
    """Make ``value`` timezone-aware. Dates become midnight; naive values are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal, interpreting ``value`` with :func:`as_utc`."""
    return lit(as_utc(value))


def period_number(timestamp: Column | str, minutes: int) -> Column:
    """Return the number of whole ``minutes``-long periods from the epoch to ``timestamp``."""
    return floor(unix_seconds(timestamp) / (minutes * 60))


def period_start(timestamp: Column | str, minutes: int) -> Column:
    """Truncate ``timestamp`` to the start of its ``minutes``-long period."""
    return timestamp_seconds(period_number(timestamp, minutes) * (minutes * 60))


def ceil_quarter_number(timestamp: Column | str) -> Column:
    """Return the number of quarter-hours from the epoch to ``timestamp``, rounded up."""
    return (
        period_number(timestamp_micros(unix_micros(timestamp) - 1), MINUTES_PER_QUARTER)
        + 1
    )


def quarter_start(index: Column | int) -> Column:
    """Convert a quarter-hour index, counted from the epoch, to its start timestamp."""
    return timestamp_micros(
        lit(index).cast("long") * MINUTES_PER_QUARTER * MICROS_PER_MINUTE
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day (0-23)."""
    return pmod(period_number(timestamp, MINUTES_PER_HOUR), HOURS_PER_DAY).cast("int")


def utc_quarter_hour(timestamp: Column | str) -> Column:
    """Return the UTC quarter-hour of the day (0-95)."""
    return pmod(period_number(timestamp, MINUTES_PER_QUARTER), QUARTERS_PER_DAY).cast(
        "int"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(period_number(timestamp, MINUTES_PER_DAY).cast("int"))


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from Monday (0) to Sunday (6)."""
    return weekday(utc_date(timestamp))


def utc_week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date ``day``."""
    return date_sub(day, weekday(day))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the fractional seconds since the Unix epoch."""
    return unix_micros(timestamp) / MICROS_PER_SECOND


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def add_minutes(timestamp: Column | str, minutes: Column | float) -> Column:
    """Add elapsed ``minutes``, which may be negative or fractional, to ``timestamp``."""
    offset_micros = rint(lit(minutes) * float(MICROS_PER_MINUTE)).cast("long")
    return timestamp_micros(unix_micros(timestamp) + offset_micros)
