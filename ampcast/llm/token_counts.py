"""Per-document token counts for flat token files that have no index."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    try_element_at,
    when,
    zeroifnull,
)

from ampcast.llm.tables import store
from ampcast.llm.tasks import Batches, map_batches, open_file

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_TASK = 16


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    glob_pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens per document in binary files of token ids delimited by ``end_id``.

    Files are split into blocks, which tasks scan for ``end_id`` independently. A prefix scan over
    one summary row per block then gives the number of preceding documents and where the last one
    ended. A document can therefore span any number of blocks, and large files are read in parallel.

    Consecutive separators produce an empty document. Tokens after a file's last separator form a
    document with ``terminated`` set to false. Trailing bytes of an incomplete token are ignored.
    Identical files are counted separately; empty files and directories produce no rows.

    Args:
        spark: The Spark session.
        path: A file or directory on shared storage that Arrow can access from the executors.
        end_id: The end-of-document token id.
        dtype: The NumPy dtype of a token id, including byte order.
        glob_pattern: The glob pattern for the file names to read.
        block_tokens: The number of tokens per block.

    Returns:
        One row per document with ``file``, ``document`` (index within the file), ``start`` (token
        offset), ``n_tokens`` (excluding the separator) and ``terminated``.
    """
    if not 0 < block_tokens < 2**31:
        raise ValueError("block_tokens must be positive and fit 32 bits.")
    find_separators = partial(_find_separators, end_id=end_id, dtype=dtype)
    blocks_df = _plan_blocks(
        spark, path, glob_pattern, np.dtype(dtype).itemsize, block_tokens
    )
    scanned_df = store(
        map_batches(
            blocks_df, find_separators, f"{blocks_df.schema.toDDL()}, ends array<int>"
        )
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_doc_start = col("first") + try_element_at("ends", lit(-1)) + 1
    block_offsets_df = scanned_df.select(
        "file",
        "first",
        zeroifnull(F.sum(size("ends")).over(preceding_window)).alias(
            "documents_before"
        ),
        zeroifnull(F.max(next_doc_start).over(preceding_window)).alias("open_since"),
    )
    # Treat end of file as a boundary to include a trailing unterminated document.
    doc_ends = when(col("is_last"), array_append("ends", col("size"))).otherwise(
        col("ends")
    )
    doc_start = coalesce(col("first") + get("stops", col("pos") - 1) + 1, "open_since")
    return (
        scanned_df.join(block_offsets_df, ["file", "first"])
        .withColumn("stops", doc_ends)
        .select("*", posexplode("stops").alias("pos", "stop"))
        .select(
            "file",
            (col("documents_before") + col("pos")).alias("document"),
            doc_start.alias("start"),
            (col("first") + col("stop") - doc_start).alias("n_tokens"),
            (col("stop") < col("size")).alias("terminated"),
        )
        .where("terminated OR n_tokens > 0")
    )


def _plan_blocks(
    spark: SparkSession,
    path: str,
    glob_pattern: str,
    bytes_per_token: int,
    block_tokens: int,
) -> DataFrame:
    """Return each block's ``file``, ``first`` token offset and ``size`` from file metadata only."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(path, pathGlobFilter=glob_pattern, recursiveFileLookup=True)
    num_tokens = expr(f"length DIV {bytes_per_token}")
    block_start = col("first")
    block_starts = sequence(lit(0), num_tokens - 1, lit(block_tokens))
    blocks_df = (
        files_df.where(num_tokens > 0)
        .select("path", "length", explode(block_starts).alias("first"))
        .select(
            col("path").alias("file"),
            "first",
            least(num_tokens - block_start, lit(block_tokens))
            .cast("int")
            .alias("size"),
            (num_tokens - block_start <= block_tokens).alias("is_last"),
        )
    )
    num_partitions = math.ceil(blocks_df.count() / _BLOCKS_PER_TASK)
    return blocks_df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )


def _find_separators(batches: Batches, end_id: int, dtype: str) -> Batches:
    bytes_per_token = np.dtype(dtype).itemsize
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            with open_file(block["file"]) as file:
                data = file.read_at(
                    block["size"] * bytes_per_token, block["first"] * bytes_per_token
                )
            end_offsets = np.flatnonzero(
                np.frombuffer(data, dtype, block["size"]) == end_id
            )
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([end_offsets.astype(np.int32)])
            )
