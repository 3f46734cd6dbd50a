"""Null-preserving helpers for floating-point columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# Magnitudes below this are floating-point cancellation error, not measurements.
ZERO_TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite and positive, otherwise null."""
    return when((value > 0) & (value < math.inf), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column) -> Column:
    """Round near-zero values to zero, so sums cancel exactly regardless of summation order."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def holds(condition: Column) -> Column:
    """Return ``condition`` with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning zero instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
