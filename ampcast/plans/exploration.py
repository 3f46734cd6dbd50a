"""Exploratory profiling of fleet telemetry: volume, coverage, duplicates, gaps and SOC.

Unless a job analyzes duplicates or arrival order, it reports on the clean series: readings with a
non-null vehicle and timestamp, deduplicated to the last-arriving row per key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from ampcast.functions.clock import utc_date
from ampcast.operators import distributions, outages, profiling, quality
from ampcast.operators.distributions import value_counts
from ampcast.operators.ranking import get_top_rows
from ampcast.operators.series import (
    GAP_THRESHOLD,
    clean_readings,
    compute_reading_steps,
    series_order,
)
from ampcast.runtime.session import run_concurrently
from ampcast.runtime.workspace import (
    intermediates_scope,
    materialize,
    create_scratch_folder,
    write_table,
)
from ampcast.schema import CORE_COLUMNS
from ampcast.sources.telemetry import read_telemetry

# Default bin counts for the SOC and SOC delta distributions.
SOC_HISTOGRAM_BINS = 50
DELTA_HISTOGRAM_BINS = 200


@intermediates_scope()
def explore_fleet(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    gap_threshold: float = GAP_THRESHOLD,
) -> DataFrame:
    """Clean the telemetry once, write every profiling report, and return the summary metrics."""
    output = output or create_scratch_folder(spark, "reports")
    readings = read_telemetry(spark, source)
    steps = materialize(compute_reading_steps(readings).drop("seq", "previous_plug"))
    delta_counts = value_counts(steps, "soc_delta")
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "headlines": lambda: profiling.summarize_fleet(readings, steps, gap_threshold),
        "summary": lambda: profiling.describe_readings(steps),
        "sampling_interval_stats": lambda: profiling.sampling_interval_stats(steps),
        "soc_by_plug_state": lambda: profiling.soc_by_plug_state(steps),
        "duplicate_rows": lambda: quality.duplicate_rows(readings),
        "non_monotonic_assets": lambda: quality.non_monotonic_assets(readings),
        "rows_per_asset": lambda: profiling.rows_per_asset(steps),
        "time_coverage": lambda: profiling.time_coverage(steps),
        "plug_frequency": lambda: profiling.plug_frequency(steps),
        "plug_frequency_stats": lambda: profiling.plug_frequency_stats(steps),
        "gap_events": lambda: outages.gap_events(steps, gap_threshold),
        "hourly_plug_probability": lambda: profiling.hourly_plug_probability(steps),
        "hourly_charge_probability": lambda: profiling.hourly_charge_probability(steps),
        "soc_histogram": lambda: _soc_histogram(steps, SOC_HISTOGRAM_BINS),
        "soc_delta_histogram": lambda: distributions.histogram(
            delta_counts, DELTA_HISTOGRAM_BINS
        ),
        "soc_delta_density": lambda: distributions.kernel_density(
            delta_counts, DELTA_HISTOGRAM_BINS
        ),
        "busiest_asset_trace": lambda: profiling.busiest_asset_trace(steps),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), f"{output}/{name}")

    report_dfs = run_concurrently(
        spark, [partial(write_report, name) for name in report_builders]
    )
    return dict(zip(report_builders, report_dfs))["headlines"]


def telemetry_preview(spark: SparkSession, source: str, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` readings, ordered by vehicle and timestamp."""
    return get_top_rows(
        read_telemetry(spark, source), series_order(), rows, "sort_position"
    )


def duplicate_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return all rows with a duplicate vehicle and timestamp key."""
    return quality.duplicate_rows(read_telemetry(spark, source))


def dedupe_keep_last(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate by vehicle and timestamp, keeping the last-arriving row."""
    return quality.dedupe_keep_last(read_telemetry(spark, source))


def non_monotonic_assets(spark: SparkSession, source: str) -> DataFrame:
    """Find the vehicles whose readings arrived out of order."""
    return quality.non_monotonic_assets(read_telemetry(spark, source))


def describe_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Compute fleet-wide summary statistics for SOC and timestamps, with exact quartiles."""
    return profiling.describe_readings(_load_clean_readings(spark, source))


def asset_count(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact distinct count of vehicles that have reported."""
    return profiling.asset_count(read_telemetry(spark, source))


def rows_per_asset(spark: SparkSession, source: str) -> DataFrame:
    """Rank vehicles by descending reading count to show data skew."""
    return profiling.rows_per_asset(_load_clean_readings(spark, source))


def time_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the first and last reading timestamp for each vehicle."""
    return profiling.time_coverage(read_telemetry(spark, source))


def sampling_interval_stats(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the minutes between readings for each vehicle, with exact quartiles."""
    return profiling.sampling_interval_stats(_load_reading_steps(spark, source))


def busiest_asset_trace(spark: SparkSession, source: str) -> DataFrame:
    """Return the full SOC time series of the vehicle with the most readings."""
    return profiling.busiest_asset_trace(_load_clean_readings(spark, source))


def long_gaps(
    spark: SparkSession, source: str, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Return the first reading after each gap: the vehicle's state when reporting resumed."""
    post_gap_df = outages.find_long_gaps(
        _load_reading_steps(spark, source), gap_threshold
    )
    return post_gap_df.select(*CORE_COLUMNS, "time_diff_minutes")


def gap_events(
    spark: SparkSession, source: str, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """List each gap in reporting, with the SOC before and after it."""
    return outages.gap_events(_load_reading_steps(spark, source), gap_threshold)


def outage_profile(
    spark: SparkSession, source: str, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Compute the frequency, duration and SOC drift of reporting gaps for each vehicle."""
    return outages.compute_outage_profile(
        _load_reading_steps(spark, source), gap_threshold
    )


def soc_by_plug_state(spark: SparkSession, source: str) -> DataFrame:
    """Compute SOC summary statistics for plugged and unplugged readings."""
    return profiling.soc_by_plug_state(_load_clean_readings(spark, source))


def soc_histogram(
    spark: SparkSession, source: str, bins: int = SOC_HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of SOC with equal-width bins."""
    return _soc_histogram(_load_clean_readings(spark, source), bins)


def soc_delta_histogram(
    spark: SparkSession, source: str, bins: int = DELTA_HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of SOC deltas with equal-width bins over their full range."""
    return distributions.histogram(
        value_counts(_load_reading_steps(spark, source), "soc_delta"), bins
    )


def soc_delta_density(
    spark: SparkSession, source: str, points: int = DELTA_HISTOGRAM_BINS
) -> DataFrame:
    """Compute a kernel density estimate of the SOC deltas between readings."""
    return distributions.kernel_density(
        value_counts(_load_reading_steps(spark, source), "soc_delta"), points
    )


def approx_interval_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate sampling interval quartiles per vehicle, for when exact ones are too expensive."""
    steps = _load_reading_steps(spark, source)
    return distributions.approximate_quartiles(steps, "time_diff_minutes", ["asset_id"])


def approx_soc_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily SOC quartiles by plug state in one scan of the raw telemetry."""
    group_keys = ["reading_date", "is_plugged_in"]
    readings = read_telemetry(spark, source).withColumn(
        "reading_date", utc_date("timestamp")
    )
    valid_df = readings.where(isnotnull("timestamp") & isnotnull("is_plugged_in"))
    return distributions.approximate_quartiles(valid_df, "soc", group_keys)


def approx_active_assets(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many vehicles reported on each day and in the trailing week."""
    return profiling.estimate_active_assets(read_telemetry(spark, source))


def _load_clean_readings(spark: SparkSession, source: str) -> DataFrame:
    return clean_readings(read_telemetry(spark, source))


def _load_reading_steps(spark: SparkSession, source: str) -> DataFrame:
    return compute_reading_steps(read_telemetry(spark, source))


def _soc_histogram(clean_df: DataFrame, bins: int) -> DataFrame:
    return distributions.histogram(value_counts(clean_df, "soc"), bins)
