"""Data quality checks for invalid values, duplicates and out-of-order readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    trim,
    try_divide,
    when,
)

from ampcast.functions.battery import FULL_SOC
from ampcast.functions.numeric import finite_or_null
from ampcast.operators.ranking import keep_latest
from ampcast.operators.slicing import slice_groups
from ampcast.schema import CORE_COLUMNS, READING_KEY, require_columns


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a row violates the rule."""
    soc = finite_or_null(col("soc"))
    return {
        "missing_id": isnull("asset_id") | (trim("asset_id") == ""),
        "missing_time": isnull("timestamp"),
        "future_time": col("timestamp") > col("received_at"),
        "missing_plug": isnull("is_plugged_in"),
        "missing_soc": soc.isNull(),
        "soc_out_of_range": ~soc.between(0, FULL_SOC),
    }


def split_by_rules(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into valid and invalid rows, listing violations in ``broken_rules``."""
    require_columns(readings, [*CORE_COLUMNS, "received_at"])
    violations = [
        when(condition, name) for name, condition in _validation_rules().items()
    ]
    is_valid = coalesce(*violations).isNull()
    invalid_df = readings.where(~is_valid).withColumn(
        "broken_rules", array_compact(array(*violations))
    )
    return readings.where(is_valid), invalid_df


def summarize_rule_failures(invalid_df: DataFrame, total_rows: int) -> DataFrame:
    """Count failed rows per rule and overall (``any``), with their fraction of ``total_rows``."""
    counts = [
        count_if(array_contains("broken_rules", name)).alias(name)
        for name in _validation_rules()
    ]
    return (
        invalid_df.agg(*counts, count("*").alias("any"))
        .unpivot([], None, "rule_name", "failed_rows")
        .withColumn("failed_share", try_divide("failed_rows", lit(total_rows)))
    )


def duplicate_rows(readings: DataFrame) -> DataFrame:
    """Return all rows with a duplicate vehicle and timestamp, with the group size in ``copies``."""
    groups = slice_groups(readings, READING_KEY, ["seq"]).with_columns(
        {"copies": lit(1)}
    )
    return (
        groups.running_sums("copies")
        .select(*readings.columns, col("copies_total").alias("copies"))
        .where("copies > 1")
    )


def dedupe_keep_last(readings: DataFrame) -> DataFrame:
    """Deduplicate by vehicle and timestamp, keeping the last arrival. Null keys compare equal."""
    return keep_latest(readings, READING_KEY, ["seq"])


def non_monotonic_assets(readings: DataFrame) -> DataFrame:
    """Return vehicles with timestamps that are null or decrease in arrival order."""
    arrivals = slice_groups(
        readings, ["asset_id"], ["seq"], before=1, required=["asset_id"]
    )
    is_out_of_order = col("timestamp") < lag("timestamp").over(arrivals.window)
    return (
        arrivals.with_columns({"stepped_back": is_out_of_order})
        .result()
        .groupBy("asset_id")
        .agg(
            count_if("stepped_back").alias("backward_steps"),
            count_if(isnull("timestamp")).alias("null_times"),
        )
        .where("backward_steps > 0 OR null_times > 0")
    )
