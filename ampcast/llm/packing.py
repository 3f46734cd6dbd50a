"""Pack tokenized documents into fixed-length sequences using best-fit packing (Ding et al., 2024).

The output folder contains two files per shard:

``shard-N.ids.npy``
    The token id matrix, one row per sequence, suitable for memory mapping. Rows are right-padded
    with the end-of-document id.
``shard-N.segments.npz``
    ``position_ids``: a matrix of the same shape that resets to 0 at each segment and is 0 on
    padding. ``cu_seqlens``: cumulative segment lengths, starting at 0 and excluding padding.
    ``row_segments``: the index of each row's first segment, followed by the total segment count.
    Also each segment's ``doc_id``, ``has_id``, ``instance`` and token ``offset`` in its document.

The ``manifest`` Parquet table lists the shards. It is committed last and acts as a success marker.
"""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from ampcast.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from ampcast.llm.tables import STEP_SETTINGS, has_duplicate_keys, session_settings
from ampcast.llm.tasks import Batches, create_file, map_batches, map_groups, open_file
from ampcast.llm.tokenizer import BATCH_BYTES, Tokenizer
from ampcast.runtime import files

SEQUENCE_LENGTH = 2048
SHARD_BYTES = 8 << 20

_TOKEN_BATCH_SIZE = 1 << 19
_MANIFEST_SCHEMA = "shard int, n_sequences long, n_segments long, n_tokens long"
_SEQUENCE_SCHEMA = (
    "shard int, sequence long, n_tokens long, dtype string, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<long>, instances array<long>, offsets array<long>"
)


def write_packed(
    docs: DataFrame,
    output: str,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize, pack and write ``docs``, and return the manifest.

    A document that fits in one sequence is never split. Longer documents are split into full
    sequences plus a remainder, so no tokens are dropped. The segments are hash-partitioned into
    shards, which shuffles the corpus and avoids skew from very large documents. Each shard is
    packed using best-fit decreasing.

    Every row is packed, including rows with a null id. If there are duplicate ids, as in a source
    mix, ``instance`` distinguishes rows with the same id; otherwise it is 0 and the output does not
    depend on the partitioning. Null or empty text is encoded as just the end-of-document id.
    Segments of equal length are placed in hash order. Other columns are ignored, and empty input
    produces an empty manifest.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        output: A new or empty folder on shared storage that Arrow can access from the executors.
        tokenizer: Tokenizer used to encode the text.
        sequence_length: Number of tokens per sequence.
        shard_bytes: Approximate bytes of text per shard. A task holds a whole shard in memory.

    Raises:
        FileExistsError: If ``output`` is not empty.
    """
    spark = docs.sparkSession
    if min(sequence_length, shard_bytes) < 1:
        raise ValueError("The sequence length and the shard size must be positive.")
    if files.list_child_names(spark, output):
        raise FileExistsError(f"{output} is not empty.")
    text = make_valid_utf8(coalesce("text", lit("")))
    docs = docs.select(col("doc_id").cast("long"), text.alias("text"))
    max_tokens = docs.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(max_tokens / shard_bytes)
    tokenize = partial(
        _tokenize_into_segments,
        tokenizer=tokenizer,
        length=sequence_length,
        ids_repeat=has_duplicate_keys(docs, "doc_id"),
    )
    segments = (
        map_batches(
            docs, tokenize, "doc_id long, instance long, offset long, ids binary"
        )
        .withColumn("draw", xxhash64("doc_id", "instance", "offset"))
        .withColumn("shard", pmod("draw", num_shards).cast("int"))
        .repartitionById(num_shards, "shard")
    )
    write = partial(
        _write_shard, output=output, tokenizer=tokenizer, length=sequence_length
    )
    with session_settings(spark, STEP_SETTINGS):
        map_groups(segments, ["shard"], write, _MANIFEST_SCHEMA).write.parquet(
            f"{output}/manifest"
        )
    return read_manifest(spark, output)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: ``n_sequences``, ``n_segments`` and ``n_tokens`` for each ``shard``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read packed sequences from the binary shard files in ``folder``.

    Each row has its ``shard``, its ``sequence`` index within the shard, and ``n_tokens`` excluding
    padding. ``input_ids`` and ``position_ids`` are the corresponding matrix rows, as raw bytes of
    the NumPy type ``dtype``. ``cu_seqlens`` starts at 0 for each sequence, and ``doc_ids``,
    ``instances`` and ``offsets`` have one entry per segment.
    """
    shards = read_manifest(spark, folder).select("shard")
    repartitioned = shards.repartition(max(1, shards.count()))
    return map_batches(
        repartitioned, partial(_read_shards, folder=folder), _SEQUENCE_SCHEMA
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the tightest bin that fits."""
    tree = _FreeCapacityTree(capacity)
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free_capacity, bin_id = tree.take(lengths[item]) or (capacity, num_bins)
        bins[item], num_bins = bin_id, max(num_bins, bin_id + 1)
        if free_capacity > lengths[item]:
            tree.put(free_capacity - lengths[item], bin_id)
    return bins


class _FreeCapacityTree:
    """Segment tree that indexes open bins by free capacity for best-fit lookups.

    Tree size and lookup time depend on the bin capacity, not on the number of bins.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, free_capacity: int, bin_id: int) -> None:
        self._bins.setdefault(free_capacity, []).append(bin_id)
        self._update(free_capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the tightest bin that fits ``size``, if any, and return its free capacity and id."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_capacity = node - self._leaves
        bin_id = self._bins[free_capacity].pop()
        self._update(free_capacity)
        return free_capacity, bin_id

    def _update(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        max_free = free_capacity if self._bins[free_capacity] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            node, max_free = node // 2, max(max_free, self._most_room[node ^ 1])


def _tokenize_into_segments(
    batches: Batches, tokenizer: Tokenizer, length: int, ids_repeat: bool
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    seen = Counter()
    fields = {
        "doc_id": pa.int64(),
        "instance": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
    for batch in split_batches(batches, "text", BATCH_BYTES):
        segments = []
        encoded = tokenizer.encode_documents(batch["text"])
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            instance = 0
            if ids_repeat:
                # Count identical rows rather than all rows, so a retried task assigns the same
                # instances regardless of row order.
                row_key = doc_id, xxhash.xxh3_64_intdigest(ids)
                instance = (
                    xxhash.xxh3_64_intdigest(
                        ids, seed=partition_id << 32 | seen[row_key]
                    )
                    >> 1
                )
                seen[row_key] += 1
            for offset in range(0, len(ids), length):
                segments.append(
                    (doc_id, instance, offset, ids[offset : offset + length].tobytes())
                )
        yield pa.record_batch(list(zip(*segments)), pa.schema(fields))


def _write_shard(
    segments: pa.Table, output: str, tokenizer: Tokenizer, length: int
) -> pa.Table:
    segments = segments.sort_by("draw")
    data, offsets = flatten_bytes(segments["ids"].combine_chunks())
    tokens = data.view(tokenizer.dtype)
    starts = offsets[:-1] // tokens.itemsize
    lengths = np.diff(offsets) // tokens.itemsize
    rows = best_fit_decreasing(lengths.tolist(), length)
    order = np.argsort(rows, kind="stable")
    starts = starts[order]
    lengths = lengths[order]
    rows = rows[order]
    cu_seqlens = lengths_to_offsets(lengths)
    row_segments = lengths_to_offsets(np.bincount(rows))
    columns = cu_seqlens[:-1] - cu_seqlens[row_segments[rows]]

    positions = np.arange(
        length, dtype=np.promote_types(tokens.dtype, np.min_scalar_type(length))
    )
    ids = np.full((rows[-1] + 1, length), tokenizer.end_id, positions.dtype)
    position_ids = np.zeros_like(ids)
    for row, column, start, size in np.column_stack(
        [rows, columns, starts, lengths]
    ).tolist():
        ids[row, column : column + size] = tokens[start : start + size]
        position_ids[row, column : column + size] = positions[:size]

    shard = segments["shard"][0].as_py()
    metadata = segments.drop_columns("ids").take(order)
    with create_file(_shard_path(output, shard, "ids.npy")) as stream:
        np.save(stream, ids)
    archive = io.BytesIO()
    np.savez_compressed(
        archive,
        position_ids=position_ids,
        cu_seqlens=cu_seqlens,
        row_segments=row_segments,
        doc_id=metadata["doc_id"].fill_null(-1),
        has_id=metadata["doc_id"].is_valid(),
        instance=metadata["instance"],
        offset=metadata["offset"],
    )
    with create_file(_shard_path(output, shard, "segments.npz")) as stream:
        stream.write(archive.getbuffer())
    counts = {"n_sequences": len(ids), "n_segments": len(rows), "n_tokens": len(tokens)}
    return pa.Table.from_pylist([{"shard": np.int32(shard), **counts}])


def _read_shards(batches: Batches, folder: str) -> Batches:
    for shard in (
        shard_id for batch in batches for shard_id in batch["shard"].to_pylist()
    ):
        with open_file(_shard_path(folder, shard, "ids.npy")) as stream:
            ids = np.load(stream)
        with open_file(_shard_path(folder, shard, "segments.npz")) as stream:
            segments = dict(np.load(stream))
        batch_size = math.ceil(_TOKEN_BATCH_SIZE / ids.shape[1])
        for start in range(0, len(ids), batch_size):
            yield _build_sequence_batch(
                shard,
                np.arange(start, min(start + batch_size, len(ids))),
                ids,
                segments,
            )


def _build_sequence_batch(
    shard: int, rows: np.ndarray, ids: np.ndarray, segments: dict
) -> pa.RecordBatch:
    def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(lengths_to_offsets(sizes), values)

    starts = segments["row_segments"][rows]
    ends = segments["row_segments"][rows + 1]
    counts = ends - starts
    segment_slice = slice(starts[0], ends[-1])
    cu_seqlens = segments["cu_seqlens"]
    row_cu_seqlens = cu_seqlens[concat_ranges(counts + 1, starts)] - np.repeat(
        cu_seqlens[starts], counts + 1
    )
    doc_ids = pa.array(
        segments["doc_id"][segment_slice], mask=~segments["has_id"][segment_slice]
    )
    return pa.record_batch(
        {
            "shard": np.full(len(rows), shard, np.int32),
            "sequence": rows,
            "n_tokens": cu_seqlens[ends] - cu_seqlens[starts],
            "dtype": [ids.dtype.str] * len(rows),
            "input_ids": [row.tobytes() for row in ids[rows]],
            "position_ids": [row.tobytes() for row in segments["position_ids"][rows]],
            "cu_seqlens": to_list_array(counts + 1, row_cu_seqlens.astype(np.int32)),
            "doc_ids": to_list_array(counts, doc_ids),
            "instances": to_list_array(counts, segments["instance"][segment_slice]),
            "offsets": to_list_array(counts, segments["offset"][segment_slice]),
        }
    )


def _shard_path(folder: str, shard: int, suffix: str) -> str:
    return f"{folder}/shard-{shard:08d}.{suffix}"
