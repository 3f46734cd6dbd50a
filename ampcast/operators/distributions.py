"""Exact summary statistics for numeric columns of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
counts each value first, then computes cumulative counts over ordered slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    try_divide,
    when,
)

from ampcast.operators.slicing import slice_groups
from ampcast.runtime.session import create_small_dataframe
from ampcast.runtime.workspace import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000
NEGLIGIBLE_DENSITY = 1e-15
# A Gaussian kernel underflows to zero in double precision this many bandwidths from its centre.
_KERNEL_CUTOFF = 39


def cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add a running sum (``<measure>_so_far``) and group total (``<measure>_total``) per measure.

    The input must have one row per key and value.
    """
    if not keys:
        counts_df = counts_df.withColumn("_everything", lit(True))
        keys = ["_everything"]
    return slice_groups(materialize(counts_df), keys, [value_col]).running_sums(
        *measures
    )


def describe(
    df: DataFrame, columns: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per key and ``column_name``.

    Quartiles are interpolated linearly. A group without values has ``n`` = 0 and null statistics.
    """
    numeric_df = df.select(
        *keys, *[c.cast("double").alias(name) for name, c in columns.items()]
    )
    if not keys:
        # Add an all-null row so that empty input still produces a summary.
        null_cols = [lit(None).cast("double").alias(name) for name in columns]
        numeric_df = numeric_df.unionByName(
            df.sparkSession.range(1, numPartitions=1).select(*null_cols)
        )
    group_cols = [*keys, "column_name"]
    value = col("value")
    weight = col("weight")
    total = col("weight_total")
    counts_df = (
        numeric_df.unpivot(list(keys), list(columns), "column_name", "value")
        .groupBy(*group_cols, "value")
        .agg(count("value").alias("weight"))
        .withColumn("mass", weight * value)
    )
    mean = try_divide("mass_total", total)
    variance = try_divide(F.sum(weight * (value - mean) ** 2), F.sum(weight) - 1)
    stddev = when(F.min(value) < F.max(value), sqrt(variance)).when(
        F.sum(weight) > 1, 0.0
    )

    def quantile(probability: float) -> Column:
        rank = (total - 1) * probability
        lower = F.min(when(col("weight_so_far") > floor(rank), value))
        upper = F.min(when(col("weight_so_far") > ceil(rank), value))
        return lower + F.max(rank - floor(rank)) * (upper - lower)

    return (
        cumulative_counts(counts_df, group_cols, "value", ["weight", "mass"])
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("n"),
            F.max(mean).alias("mean"),
            stddev.alias("std"),
            F.min(value).alias("min_value"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )


def approximate_quartiles(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute the exact count and approximate quartiles of ``column`` for each key with values."""
    percentiles = percentile_approx(column, list(QUARTILES.values()), SKETCH_ACCURACY)
    quartiles = [
        col("sketch")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        df.where(isnotnull(column))
        .groupBy(*keys)
        .agg(count("*").alias("n"), percentiles.alias("sketch"))
        .select(*keys, "n", *quartiles)
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``value`` of a column with its count ``n``, materialized for reuse."""
    grouped = df.where(isnotnull(column)).groupBy(col(column).alias("value"))
    return materialize(grouped.agg(count("*").alias("n")))


def histogram(counts_df: DataFrame, num_bins: int) -> DataFrame:
    """Build an equal-width histogram over the range of :func:`value_counts`, keeping empty bins.

    The last bin includes the maximum. A single distinct value gets a range of width 1 around it.
    """
    low, high = counts_df.agg(F.min("value"), F.max("value")).first()
    has_values = low is not None
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_index = floor((col("value") - low) / (high - low) * num_bins)
    binned_df = counts_df.select(least(bin_index, lit(num_bins - 1)).alias("id"), "n")
    all_bins_df = counts_df.sparkSession.range(
        num_bins if has_values else 0, numPartitions=1
    )
    return (
        binned_df.unionByName(all_bins_df.withColumn("n", lit(0)))
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .select(
            col("id").cast("int").alias("bin"),
            (low + col("id") * (high - low) / num_bins).alias("bin_start"),
            (low + (col("id") + 1) * (high - low) / num_bins).alias("bin_end"),
            "n",
        )
    )


def kernel_density(counts_df: DataFrame, num_points: int) -> DataFrame:
    """Estimate the Gaussian kernel density on a uniform grid over the :func:`value_counts` range.

    The bandwidth follows Scott's rule. ``scaled_count`` scales the curve to match a histogram with
    ``num_points`` bins. The result is empty if there are fewer than two distinct values.
    """
    value, weight = col("value"), col("n")
    low, high, total, weighted_sum = counts_df.agg(
        F.min(value), F.max(value), F.sum(weight), F.sum(weight * value)
    ).first()
    if low == high:
        schema = "grid_index int, x double, density double, scaled_count double"
        return create_small_dataframe(counts_df.sparkSession, [], schema)
    sum_of_squares = counts_df.agg(
        F.sum(weight * (value - weighted_sum / total) ** 2)
    ).first()[0]
    bandwidth = math.sqrt(sum_of_squares / (total - 1)) * total**-0.2
    spacing = (high - low) / (num_points - 1)

    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / spacing) + 1
    centre_index = floor((value - low) / spacing)
    grid_indices = sequence(
        greatest(centre_index - radius, lit(0)),
        least(centre_index + radius, lit(num_points - 1)),
    )
    x = when(col("id") == num_points - 1, high).otherwise(low + col("id") * spacing)
    distance = (x - value) / bandwidth
    kernels_df = counts_df.withColumn("id", explode(grid_indices)).select(
        "id", (weight * exp(-0.5 * distance * distance)).alias("height")
    )
    grid_df = counts_df.sparkSession.range(num_points, numPartitions=1).withColumn(
        "height", lit(0.0)
    )
    density = F.sum("height") / (total * bandwidth * math.sqrt(2 * math.pi))
    return (
        kernels_df.unionByName(grid_df)
        .groupBy("id")
        .agg(
            when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density")
        )
        .select(
            col("id").cast("int").alias("grid_index"),
            x.alias("x"),
            "density",
            (col("density") * total * (high - low) / num_points).alias("scaled_count"),
        )
    )
