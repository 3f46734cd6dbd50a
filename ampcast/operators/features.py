"""Feature engineering and target generation.

Each transformation can be applied independently to any table of readings.
:func:`build_feature_table` and :func:`build_training_table` combine them in one shuffle and one
sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    desc,
    inline,
    last,
    lead,
    lit,
    struct,
    when,
)

from ampcast.functions import battery, clock
from ampcast.functions.numeric import holds
from ampcast.operators.preprocessing import MIN_POINTS, flag_gaps, time_diff_column
from ampcast.operators.series import (
    GAP_THRESHOLD,
    clean_readings,
    prepare_clean_series,
    series_lag,
    series_lead,
    raw_series,
)
from ampcast.operators.slicing import SlicedFrame
from ampcast.schema import READING_COLUMNS, READING_KEY

# Row offsets for the SOC lag features and the forecast horizon.
LAGS = (1, 2, 3)
HORIZON_STEPS = 4
# Forecast horizon for time-based targets, and the maximum delay allowed past that horizon.
HORIZON_MINUTES = 15.0
TARGET_DELAY_MINUTES = 10.0
_DELAYS_PER_PERIOD = 12

# The complete set of input features, shared by both models.
MODEL_INPUTS = (
    "soc",
    "soc_delta",
    "hour",
    "day_of_week",
    "soc_lag_1",
    "soc_lag_2",
    "soc_lag_3",
)
TARGETS = ("plug_future", "soc_future", "energy_to_full_future")


def _require_positive(*offsets: int) -> None:
    if any(offset < 1 for offset in offsets):
        raise ValueError(
            f"Lags and horizons must be at least one row; got {list(offsets)}."
        )


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for building training rows from readings.

    Attributes:
        gap_threshold: Minutes between readings above which ``soc_delta`` is set to null.
        min_points: Minimum number of rows a vehicle needs to be included.
        lags: Row offsets for the ``soc_lag_<k>`` columns.
        horizon_steps: Forecast horizon, in rows.
    """

    gap_threshold: float = GAP_THRESHOLD
    min_points: int = MIN_POINTS
    lags: Sequence[int] = LAGS
    horizon_steps: int = HORIZON_STEPS

    def __post_init__(self) -> None:
        _require_positive(*self.lags, self.horizon_steps)

    @property
    def rows_back(self) -> int:
        """The number of preceding rows needed to compute a row's features."""
        return max(self.lags, default=1)

    @property
    def columns(self) -> list[str]:
        """The columns of the feature table, in order."""
        derived = ["time_diff_minutes", "gap_flag", "soc_delta", "hour", "day_of_week"]
        lags = [f"soc_lag_{lag}" for lag in dict.fromkeys(self.lags)]
        return [*READING_COLUMNS, *derived, *lags, *TARGETS]


def compute_soc_delta(readings: DataFrame) -> DataFrame:
    """Add ``soc_delta``, the SOC change since the previous row, or null where ``gap_flag`` is true.

    Uses the existing ``gap_flag`` column without recomputing it.
    """
    series = raw_series(readings, before=1)
    return _mask_gaps(series.with_columns(_delta_column(series.window)).result())


def add_time_features(readings: DataFrame) -> DataFrame:
    """Add the UTC ``hour`` and ``day_of_week``, with Monday as 0."""
    return readings.withColumns(
        {
            "hour": clock.utc_hour("timestamp"),
            "day_of_week": clock.utc_weekday("timestamp"),
        }
    )


def add_lag_features(readings: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add ``soc_lag_<k>``, the SOC ``k`` rows earlier, for each of ``lags``. Lags can span gaps."""
    _require_positive(*lags)
    series = raw_series(readings, before=max(lags, default=0))
    return series.with_columns(_lag_columns(series.window, lags)).result()


def create_targets(
    readings: DataFrame, horizon_steps: int = HORIZON_STEPS
) -> DataFrame:
    """Add plug state, SOC and energy-to-full ``horizon_steps`` rows ahead, even across gaps."""
    _require_positive(horizon_steps)
    series = raw_series(readings, after=horizon_steps)
    targets_df = series.with_columns(
        _future_columns(series.window, horizon_steps)
    ).result()
    return _add_energy_target(targets_df).drop("target_timestamp")


def add_soc_levels(readings: DataFrame) -> DataFrame:
    """Add ``soc_normalized``, ``soc_bin`` (10-point bins) and ``energy_to_full``."""
    soc = col("soc")
    return readings.withColumns(
        {
            "soc_normalized": soc / battery.FULL_SOC,
            "soc_bin": battery.soc_bin(soc),
            "energy_to_full": battery.energy_to_full(soc),
        }
    )


def build_feature_table(
    readings: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    *,
    view: Callable[..., SlicedFrame] = raw_series,
    supplied_gap_flag: bool = False,
    target_time: bool = False,
) -> DataFrame:
    """Build features and targets for readings with a non-null vehicle ID, keeping incomplete rows.

    Args:
        readings: Input readings.
        spec: Thresholds, lags and forecast horizon.
        view: Function that builds the series, such as ``raw_series`` or ``prepare_clean_series``.
        supplied_gap_flag: Whether to use the existing ``gap_flag`` column instead of deriving it.
        target_time: Whether to add ``target_timestamp``, the timestamp of the target reading.
    """
    series = view(
        readings,
        before=spec.rows_back,
        after=spec.horizon_steps,
        required=["asset_id"],
        min_rows=spec.min_points,
    )
    window_columns = {
        **time_diff_column(series.window),
        **_delta_column(series.window),
        **_lag_columns(series.window, spec.lags),
        **_future_columns(series.window, spec.horizon_steps),
    }
    features_df = series.with_columns(window_columns).result()
    if not supplied_gap_flag:
        features_df = flag_gaps(features_df, spec.gap_threshold)
    output_columns = [name for name in spec.columns if name not in series.helpers]
    return (
        features_df.transform(_mask_gaps)
        .transform(add_time_features)
        .transform(_add_energy_target)
        .select(*output_columns, *(["target_timestamp"] if target_time else []))
    )


def build_training_table(
    readings: DataFrame, spec: FeatureSpec = FeatureSpec(), **options: Any
) -> DataFrame:
    """Run :func:`build_feature_table` with ``options`` and drop rows with missing values."""
    features_df = build_feature_table(readings, spec, **options)
    return features_df.dropna(
        subset=[name for name in spec.columns if name in features_df.columns]
    )


def filter_scorable_rows(features_df: DataFrame) -> DataFrame:
    """Keep rows that have every model input. Targets may be null."""
    return features_df.dropna(subset=list(MODEL_INPUTS))


def annotate_readings(
    readings: DataFrame, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Add ``gap_flag`` and ``soc_delta`` as defined by the raw exchange format.

    That format uses an inclusive gap threshold and rounds ``soc_delta`` to three decimal places.
    """
    series = raw_series(readings, before=1, required=READING_KEY)
    diffs = series.with_columns(
        {**time_diff_column(series.window), **_delta_column(series.window)}
    )
    masked_df = _mask_gaps(flag_gaps(diffs.result(), gap_threshold, inclusive=True))
    return masked_df.withColumn("soc_delta", bround("soc_delta", 3)).drop(
        "time_diff_minutes"
    )


def build_gap_safe_features(
    readings: DataFrame,
    gap_threshold: float = GAP_THRESHOLD,
    lags: Sequence[int] = LAGS,
    horizon_steps: int = HORIZON_STEPS,
) -> DataFrame:
    """Split the clean series at gaps and compute lags and targets within each ``segment``."""
    _require_positive(*lags, horizon_steps)
    series = prepare_clean_series(
        readings, before=max(lags, default=1), after=horizon_steps
    )
    window = series.window

    def lead_in_segment(name: str, offset: int) -> Column:
        same_segment = lead("_gaps_in_slice", offset).over(window) == col(
            "_gaps_in_slice"
        )
        return when(same_segment, lead(name, offset).over(window))

    feature_columns = {
        "soc_delta": col("soc") - lead_in_segment("soc", -1),
        **{f"soc_lag_{lag}": lead_in_segment("soc", -lag) for lag in lags},
        "plug_future": lead_in_segment("is_plugged_in", horizon_steps),
        "energy_to_full_future": battery.energy_to_full(
            lead_in_segment("soc", horizon_steps)
        ),
    }
    return (
        series.with_columns(time_diff_column(window))
        .with_columns(
            {"gaps": holds(col("time_diff_minutes") > gap_threshold).cast("long")}
        )
        .with_columns({"_gaps_in_slice": F.sum("gaps").over(series.slice_so_far)})
        .with_columns(feature_columns)
        .running_sums("gaps")
        .select(
            *READING_KEY, col("gaps_so_far").alias("segment"), "soc", *feature_columns
        )
    )


def add_time_based_targets(
    readings: DataFrame,
    horizon_minutes: float = HORIZON_MINUTES,
    max_delay_minutes: float = TARGET_DELAY_MINUTES,
    row_filter: Column | None = None,
) -> DataFrame:
    """Add targets to each clean reading from the first one at least ``horizon_minutes`` later.

    Implements a forward as-of join with a window function instead of a join. Each reading is
    exploded into a candidate row at its own timestamp and a probe row at its horizon. In
    descending time order, each probe matches the last preceding candidate. Because the delay is
    bounded, matching runs independently in time buckets of a few hours, each overlapping the start
    of the next. The readings are scanned once regardless of input size.

    Args:
        readings: Input readings.
        horizon_minutes: Forecast horizon, in minutes.
        max_delay_minutes: Match tolerance past the horizon. Targets are null if it is exceeded.
        row_filter: Optional predicate applied to the clean readings before matching.
    """
    if horizon_minutes <= 0 or max_delay_minutes < 0:
        raise ValueError(
            "The horizon must be positive and the allowed delay not negative."
        )
    clean_df = clean_readings(readings)
    if row_filter is not None:
        clean_df = clean_df.where(row_filter)
    return match_targets_asof(
        clean_df, ["asset_id"], horizon_minutes, max_delay_minutes
    )


def match_targets_asof(
    clean_df: DataFrame,
    keys: Sequence[str],
    horizon_minutes: float,
    max_delay_minutes: float,
) -> DataFrame:
    """Run the as-of match described in :func:`add_time_based_targets`, grouped by ``keys``.

    Timestamps must be unique within each group.
    """
    bucket_minutes = _DELAYS_PER_PERIOD * max(math.ceil(max_delay_minutes), 1)
    is_probe = col("_is_probe")
    ts = col("timestamp")
    horizon_ts = clock.add_minutes(ts, horizon_minutes)

    def make_entry(probe: bool, time: Column, bucket_ts: Column) -> Column:
        bucket = clock.period_number(bucket_ts, bucket_minutes)
        return struct(
            lit(probe).alias("_is_probe"), time.alias("_at"), bucket.alias("_period")
        )

    base, overlap = (
        make_entry(False, ts, clock.add_minutes(ts, -m)) for m in (0, max_delay_minutes)
    )
    entries = array(
        make_entry(True, horizon_ts, horizon_ts), base, when(overlap != base, overlap)
    )
    desc_window = Window.partitionBy(*keys, "_period").orderBy(desc("_at"), is_probe)
    match_window = desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    candidate = struct(
        col("timestamp").alias("target_timestamp"),
        col("is_plugged_in").alias("plug_future"),
        col("soc").alias("soc_future"),
    )
    in_tolerance = col("target.target_timestamp") <= clock.add_minutes(
        horizon_ts, max_delay_minutes
    )
    return (
        clean_df.select("*", inline(entries))
        .where(is_probe.isNotNull())
        .withColumn(
            "target",
            last(when(~is_probe, candidate), ignorenulls=True).over(match_window),
        )
        .where(is_probe)
        .withColumn("target", when(in_tolerance, col("target")))
        .select(*clean_df.columns, "target.*")
        .transform(_add_energy_target)
    )


def _delta_column(window: WindowSpec) -> dict[str, Column]:
    return {"soc_delta": col("soc") - series_lag("soc", 1, window)}


def _lag_columns(window: WindowSpec, lags: Sequence[int]) -> dict[str, Column]:
    return {f"soc_lag_{lag}": series_lag("soc", lag, window) for lag in lags}


def _future_columns(window: WindowSpec, horizon_steps: int) -> dict[str, Column]:
    return {
        "target_timestamp": series_lead("timestamp", horizon_steps, window),
        "plug_future": series_lead("is_plugged_in", horizon_steps, window),
        "soc_future": series_lead("soc", horizon_steps, window),
    }


def _mask_gaps(rows: DataFrame) -> DataFrame:
    is_gap = holds(col("gap_flag").try_cast("boolean"))
    return rows.withColumn("soc_delta", when(~is_gap, col("soc_delta")))


def _add_energy_target(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "energy_to_full_future", battery.energy_to_full(col("soc_future"))
    )
