"""Deduplication, top-N selection and row numbering without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ampcast.runtime.workspace import checkpoint


def keep_latest(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``precedence`` values.

    Null keys compare equal. Partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [
        name for name in dict.fromkeys([*precedence, *rows.columns]) if name not in keys
    ]
    grouped = rows.groupBy(*keys)
    if len(precedence) == 1:
        # Avoiding structs lets Spark use hash aggregation instead of sort aggregation.
        latest_df = grouped.agg(
            *[max_by(name, precedence[0]).alias(name) for name in value_cols]
        )
    else:
        latest_df = grouped.agg(F.max(struct(*value_cols)).alias("_row")).select(
            *keys, "_row.*"
        )
    return latest_df.select(*rows.columns)


def get_top_rows(
    rows: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based rank ``output_col`` prepended."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(n).select(row_number.alias(output_col), "*")


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number as ``output_col``. ``order_by`` must have no ties.

    Rows are range-partitioned and sorted in parallel. Each row number is the row's position in its
    partition plus the row count of all preceding partitions. Only the offsets, one per shuffle
    partition, are broadcast.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(rows.orderBy(*order_by).withColumns(position_cols))
    stats_df = sorted_df.groupBy("_range").agg(
        count("*").alias("rows"), F.max("_id").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_range")) - col("last")
    offsets_df = stats_df.select("_range", offset.alias("_shift"))
    row_number = col("_id") + col("_shift")
    temp_cols = [*position_cols, "_shift"]
    return (
        sorted_df.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, row_number)
        .drop(*temp_cols)
    )
