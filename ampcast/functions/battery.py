"""Quantities derived from the state of charge (SOC), which is given in percent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor

from ampcast.functions.numeric import clamp

# Battery operating range.
MIN_OPERATING_SOC = 5.0
FULL_SOC = 100.0

SOC_BINS = 10
PLUG_THRESHOLD = 0.5


def energy_to_full(soc: Column) -> Column:
    """Return the SOC points needed to reach a full charge, without clamping."""
    return FULL_SOC - soc


def soc_bin(soc: Column) -> Column:
    """Return the ten-point bin of ``soc`` (0-9). Out-of-range values go in the nearest bin."""
    bin_width = FULL_SOC / SOC_BINS
    return floor(clamp(soc, 0.0, FULL_SOC - bin_width) / bin_width).cast("int")


def soc_points_to_kwh(soc_points: Column, battery_kwh: Column) -> Column:
    """Convert SOC percentage points to kWh for the given battery capacity."""
    return soc_points / FULL_SOC * battery_kwh


def is_likely_plugged(probability: Column) -> Column:
    """Threshold a plug probability into a binary prediction. Exactly 0.5 counts as unplugged."""
    return probability > PLUG_THRESHOLD
