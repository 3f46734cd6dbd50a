"""Fleet profiling: reporting volume per vehicle, and plug-in and charging patterns.

``clean_df`` is the output of ``series.clean_readings``. ``steps_df`` is the output of
``series.compute_reading_steps`` and can also be passed as ``clean_df``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from ampcast.functions.clock import DAYS_PER_WEEK, epoch_seconds, utc_date, utc_hour
from ampcast.functions.numeric import holds
from ampcast.operators.distributions import describe
from ampcast.operators.ranking import add_global_row_number, get_top_rows
from ampcast.operators.series import GAP_THRESHOLD, drop_null_keys

# HyperLogLog sketches with 2^14 registers count distinct vehicles with a standard error below 1%.
_SKETCH_BITS = 14


def summarize_fleet(
    readings: DataFrame, steps_df: DataFrame, gap_threshold: float = GAP_THRESHOLD
) -> DataFrame:
    """Return one row with kept and dropped row counts and summary statistics of the clean data."""
    has_null_key = isnull("asset_id") | isnull("timestamp")
    raw_count, null_key_count = readings.agg(count("*"), count_if(has_null_key)).first()
    return steps_df.agg(
        lit(raw_count).cast("long").alias("raw_rows"),
        lit(null_key_count).cast("long").alias("unusable_rows"),
        (raw_count - null_key_count - count("*")).alias("repeated_rows"),
        count("*").alias("clean_rows"),
        count_distinct("asset_id").alias("asset_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        count_if(col("time_diff_minutes") > gap_threshold).alias("gap_count"),
        avg("soc").alias("mean_soc"),
        avg("is_plugged_in").alias("plug_share"),
    )


def describe_readings(clean_df: DataFrame) -> DataFrame:
    """Summarize SOC and timestamp (in epoch seconds). ``std`` is null for the timestamp."""
    stats_df = describe(
        clean_df, {"soc": col("soc"), "timestamp": epoch_seconds("timestamp")}
    )
    return stats_df.withColumn("std", when(col("column_name") == "soc", col("std")))


def soc_by_plug_state(clean_df: DataFrame) -> DataFrame:
    """Summarize SOC for each non-null plug state."""
    non_null_df = clean_df.where(isnotnull("is_plugged_in"))
    return describe(non_null_df, {"soc": col("soc")}, ["is_plugged_in"]).drop(
        "column_name"
    )


def sampling_interval_stats(steps_df: DataFrame) -> DataFrame:
    """Summarize the minutes between readings for each vehicle, including gaps."""
    columns = {"minutes": col("time_diff_minutes")}
    return describe(steps_df, columns, ["asset_id"]).drop("column_name")


def asset_count(readings: DataFrame) -> DataFrame:
    """Return one row with the exact number of distinct vehicles in the clean series."""
    return drop_null_keys(readings).agg(count_distinct("asset_id").alias("asset_count"))


def rows_per_asset(clean_df: DataFrame) -> DataFrame:
    """Count ``readings`` per vehicle and assign ``asset_rank`` by descending count."""
    order_by = [desc("readings"), asc("asset_id")]
    return add_global_row_number(
        _count_readings_per_asset(clean_df), order_by, "asset_rank"
    )


def busiest_asset_trace(clean_df: DataFrame) -> DataFrame:
    """Return the full SOC history of the vehicle with the most readings."""
    top_rows = (
        _count_readings_per_asset(clean_df)
        .orderBy(desc("readings"), "asset_id")
        .take(1)
    )
    # A literal ID allows predicate pushdown, so other vehicles' rows are never shuffled.
    history_df = clean_df.where(
        col("asset_id").isin([row.asset_id for row in top_rows])
    )
    return history_df.select("asset_id", "timestamp", "soc")


def time_coverage(readings: DataFrame) -> DataFrame:
    """Return the first and last reading timestamp for each vehicle."""
    return (
        drop_null_keys(readings)
        .groupBy("asset_id")
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def plug_frequency(clean_df: DataFrame) -> DataFrame:
    """Compute each vehicle's count of non-null plug states and the fraction that are plugged in."""
    return clean_df.groupBy("asset_id").agg(
        count("is_plugged_in").alias("readings"),
        avg("is_plugged_in").alias("plug_frequency"),
    )


def plug_frequency_stats(clean_df: DataFrame) -> DataFrame:
    """Summarize plug frequency across vehicles, weighting each vehicle equally."""
    columns = {"plug_frequency": col("plug_frequency")}
    return describe(plug_frequency(clean_df), columns).drop("column_name")


def get_top_assets(clean_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` vehicles by plug frequency, breaking ties by ascending ``asset_id``."""
    frequency_df = plug_frequency(clean_df).where("readings > 0").drop("readings")
    return get_top_rows(
        frequency_df, [desc("plug_frequency"), asc("asset_id")], n, "asset_rank"
    )


def hourly_plug_probability(clean_df: DataFrame) -> DataFrame:
    """Compute the fraction of readings that are plugged in, by UTC hour of day."""
    return (
        clean_df.where(isnotnull("is_plugged_in"))
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(
            count("*").alias("readings"), avg("is_plugged_in").alias("plug_probability")
        )
    )


def flag_charging(steps_df: DataFrame) -> DataFrame:
    """Add a non-null ``is_charging`` flag: plugged in, with SOC above the previous reading."""
    is_charging = (col("is_plugged_in") == 1) & (col("soc_delta") > 0)
    return steps_df.withColumn("is_charging", holds(is_charging))


def hourly_charge_probability(steps_df: DataFrame) -> DataFrame:
    """Compute the fraction of all readings that are charging, by UTC hour of day."""
    charge_probability = avg(col("is_charging").cast("int"))
    return (
        flag_charging(steps_df)
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(
            count("*").alias("readings"), charge_probability.alias("charge_probability")
        )
    )


def estimate_active_assets(readings: DataFrame) -> DataFrame:
    """Count readings per date and estimate daily and trailing 7-day active vehicles.

    Readings are scanned once to build daily HyperLogLog sketches, which are then merged for the
    7-day estimates.
    """
    is_same_day = col("days_later") == 0
    return (
        drop_null_keys(readings)
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(xxhash64("asset_id"), _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("days_later", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1))))
        .groupBy(date_add("day", "days_later").alias("reading_date"))
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("readings"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("assets_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("assets_7d"),
        )
        .where(isnotnull("readings"))
    )


def _count_readings_per_asset(clean_df: DataFrame) -> DataFrame:
    return clean_df.groupBy("asset_id").agg(count("*").alias("readings"))
