"""Lookup joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ampcast.operators.slicing import MAX_SLICES, get_target_slice_rows
from ampcast.runtime.workspace import materialize

# Broadcast limits, both of which apply: rows as a fraction of the target slice size, and bytes.
BROADCAST_FRACTION = 0.2
MAX_BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 16


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_share: float = BROADCAST_FRACTION,
) -> DataFrame:
    """Join to a lookup table, avoiding skew from hot keys such as a depot or high-frequency logger.

    A small lookup table is broadcast. Otherwise ``rows`` are counted by key, each hot key is
    salted in proportion to its row count, and its lookup row is replicated once per salt.

    Args:
        rows: The large side of the join. Scanned twice unless the lookup table is broadcast.
        lookup: Lookup table with one row per key. Its size is measured before the join.
        keys: Join key columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        broadcast_share: Maximum rows to broadcast, as a fraction of the target slice size.
    """
    keys = list(keys)
    slice_rows = get_target_slice_rows(rows.sparkSession)
    if is_broadcastable(lookup, slice_rows * broadcast_share):
        return rows.join(broadcast(lookup), keys, how)

    # Keys outside the top MAX_SLICES have too small a share of the rows to cause straggler tasks.
    hot_keys_df = materialize(
        rows.groupBy(*keys)
        .agg(ceil(count("*") / slice_rows).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SLICES)
    )
    if hot_keys_df.isEmpty():
        return rows.join(lookup, keys, how)
    broadcast_hot_keys = broadcast(hot_keys_df)
    num_salts = least(coalesce("_salts", lit(1)), lit(MAX_SLICES))
    salt = pmod(xxhash64(*rows.columns), num_salts).alias("_salt")
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    salted_df = rows.join(broadcast_hot_keys, keys, "left").select(*rows.columns, salt)
    replicated_df = lookup.join(broadcast_hot_keys, keys, "left").select(
        *lookup.columns, all_salts
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame, max_rows: float) -> bool:
    """Return whether the row count and estimated size of ``df`` are within the broadcast limits."""
    dtypes = [type(field.dataType) for field in df.schema]
    if {ArrayType, MapType, StructType} & set(dtypes):
        if df.count() > max_rows:
            return False
        row_bytes = octet_length(to_json(struct("*")))
    else:
        varlen_cols = [
            df[i] for i, dtype in enumerate(dtypes) if dtype in (StringType, BinaryType)
        ]
        row_bytes = sum(
            (zeroifnull(octet_length(c)) for c in varlen_cols), lit(8 * len(dtypes))
        )
    row_count, total_bytes = df.agg(
        count("*"), F.sum(row_bytes + _ROW_OVERHEAD_BYTES)
    ).first()
    return row_count <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES
