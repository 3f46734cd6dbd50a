"""Blocking keys for lines within a small edit distance, using only DataFrame operations.

Both key generators take distinct lines with the columns ``line`` (hash) and ``wording`` (text).
All keys are negative.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    encode,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    overlay,
    pmod,
    repeat,
    sequence,
    substr,
    when,
    xxhash64,
)

# Lines up to this length have too few n-grams for MinHash, but few enough variants to enumerate.
SHORT_LINE_CHARS = 14
MAX_DELETIONS = 2
BINS = 5
# N-gram length grows by one each time the line length triples, so unrelated lines share few.
_GRAM_LOG_BASE = 3
_MIN_GRAM_LENGTH = 3
_SUFFICIENT_GRAM_LENGTH = 5


def edit_budget(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between similar lines, given the longer one's ``length``."""
    return floor(length * (1 - min_similarity) + 1e-9).cast("int")


def generate_deletion_keys(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``line`` and a ``bucket`` for each variant of a short line with up to two deletions.

    Similar short lines within two edits are guaranteed to share a key (Mor and Fraenkel, 1982).
    """
    length = F.length("wording")
    variants = lines.where(length <= SHORT_LINE_CHARS).select(
        "*",
        edit_budget(length, min_similarity).alias("budget"),
        (length + 1).alias("place"),
    )
    for num_deleted in range(MAX_DELETIONS):
        # Delete characters from right to left. Position 0 means no deletion.
        max_position = when(col("budget") > num_deleted, col("place") - 1)
        positions = explode(sequence(lit(0), greatest(max_position, lit(0))))
        shortened = when(col("place") > 0, overlay("wording", lit(""), "place", 1))
        variants = variants.withColumn("place", positions)
        variants = variants.withColumn("wording", coalesce(shortened, "wording"))
    return variants.select("line", _to_bucket_key(xxhash64("wording")).alias("bucket"))


def band_keys(lines: DataFrame, min_similarity: float, bands: int) -> DataFrame:
    """Return rows with ``line`` and one column per MinHash band of its character n-grams.

    N-grams are hashed into bins (Li, Owen and Zhang, 2012), and each band combines the minimum hash
    of every bin. A line also uses the n-gram length of every longer line it could match. Lines
    fully covered by :func:`generate_deletion_keys` are omitted. ANSI mode must be disabled because
    the hash arithmetic overflows.
    """
    length = F.length("wording")
    gram_len = col("gram")
    max_len = floor(length / min_similarity + 1e-9)
    needs_bands = (max_len > SHORT_LINE_CHARS) | (
        edit_budget(max_len, min_similarity) > MAX_DELETIONS
    )
    gram_lengths = sequence(_gram_length(length), _gram_length(max_len))
    # With few n-grams, a bin may hold only edited ones and change every band, so use extra seeds.
    seeds = sequence(lit(0), greatest(_SUFFICIENT_GRAM_LENGTH - gram_len, lit(0)))
    padding = repeat(lit(" "), gram_len - 1)
    # Unlike a string, fixed-width bytes can be sliced without scanning from the start.
    code_units = encode(concat(padding, "wording", padding), "UTF-16BE")
    positions = sequence(lit(1), octet_length("units") - 2 * gram_len + 1, lit(2))
    hashes = (
        lines.where(needs_bands)
        .withColumn("gram", explode_outer(gram_lengths))
        .select(
            "line",
            "gram",
            code_units.alias("units"),
            explode_outer(seeds).alias("deal"),
        )
        .withColumn("place", explode_outer(positions))
        .withColumn("hash", xxhash64("deal", substr("units", "place", 2 * gram_len)))
    )
    factors = {f"band_{n}": random.Random(n).getrandbits(63) | 1 for n in range(bands)}
    return (
        hashes.groupBy("line", "gram", "deal", pmod("hash", lit(BINS)))
        .agg(
            *[
                F.min(col("hash") * factor).alias(name)
                for name, factor in factors.items()
            ]
        )
        .groupBy("line", "gram", "deal")
        .agg(*[_to_bucket_key(bit_xor(name)).alias(name) for name in factors])
        .drop("gram", "deal")
    )


def _gram_length(length: Column) -> Column:
    return greatest(
        ceil(log(float(_GRAM_LOG_BASE), length)).cast("int"), lit(_MIN_GRAM_LENGTH)
    )


def _to_bucket_key(hash_value: Column) -> Column:
    return hash_value.bitwiseOR(lit(-(2**63)))
