"""Detection of documents that contain exact or approximate copies of benchmark passages."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ampcast.llm.arrays import split_batches
from ampcast.llm.qgram_index import MAX_Q, NormalizedTexts, QGramIndex
from ampcast.llm.tables import store, select_texts
from ampcast.llm.tasks import Batches, create_file, map_batches, map_groups, open_file
from ampcast.runtime.session import create_small_dataframe
from ampcast.runtime.workspace import intermediates_scope, create_scratch_folder

_SLICE_BYTES = 1 << 19
_EXCERPT_STEPS = 4
# Number of buckets for the cumulative sum of item lengths, so that no task processes every item.
_NUM_PARTS = 4096


@dataclass(frozen=True)
class PassageSearchConfig:
    """Settings for matching benchmark passages. Lengths are in normalised characters.

    Attributes:
        max_error_rate: The insertions, deletions and substitutions allowed per character.
        excerpt_chars: The length of the item excerpts to search for, taken with a stride of a
            quarter of this length. Shorter items are searched for in full.
        min_item_chars: The minimum item length. Shorter items, such as bare answers, are not
            evidence of contamination and are ignored.
        shard_chars: The size of the benchmark shard that a task loads for one pass over the corpus.
    """

    max_error_rate: float = 0.1
    excerpt_chars: int = 80
    min_item_chars: int = 20
    shard_chars: int = 1_000_000

    def __post_init__(self) -> None:
        lengths_valid = 0 < self.min_item_chars <= self.excerpt_chars <= 10_000
        if not (
            0 <= self.max_error_rate < 0.5 and lengths_valid and self.shard_chars > 0
        ):
            raise ValueError(f"Impossible settings: {self}.")

    def excerpts(self, length: int) -> list[tuple[int, int]]:
        """Return the ``(start, stop)`` offsets of the excerpts for an item of the given length.

        In addition to the sliding windows, the item is split into equal segments. If the whole
        item matches within the error rate, at least one segment does too.
        """
        if length < self.min_item_chars:
            return []
        width = min(length, self.excerpt_chars)
        num_segments = max(1, length // self.excerpt_chars)
        starts = [
            *range(0, length - width, math.ceil(width / _EXCERPT_STEPS)),
            length - width,
        ]
        segments = pairwise(length * i // num_segments for i in range(num_segments + 1))
        return sorted({*segments, *((start, start + width) for start in starts)})


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    search: PassageSearchConfig = PassageSearchConfig(),
) -> DataFrame:
    """Find all (document, benchmark item) pairs where the document contains an item excerpt.

    Case, punctuation and spacing are ignored. The search is exact: the q-gram filter has no false
    negatives and the alignment removes all false positives. Documents are scanned once per shard
    and never shuffled.

    Null and empty texts match nothing. Items with the same ``item_id``, including null, count as
    one item. Ties go to the earliest match. Invalid or duplicate document ids are handled as in
    :func:`~ampcast.llm.tables.deduplicate_by_id`. Other columns are ignored, and the result is
    empty if either input is empty.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        search: The edit distance and excerpt settings.

    Returns:
        ``doc_id``, ``item_id``, ``n_excerpts`` (the number of matched excerpts), ``edits`` (their
        minimum edit distance), and ``start`` and ``stop`` (the approximate character range in the
        document that spans their best matches).
    """
    return _match_passages(select_texts(docs), benchmark, search)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: PassageSearchConfig = PassageSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and ``passages`` for each document.

    See :func:`find_passages` for the matching rules and the fields of a passage.
    """
    docs = select_texts(docs)
    passage = struct("item_id", "n_excerpts", "edits", "start", "stop")
    sorted_passages = sort_array(collect_list(passage)).alias("passages")
    matches = (
        _match_passages(docs, benchmark, search).groupBy("doc_id").agg(sorted_passages)
    )
    passages = coalesce("passages", array())
    all_docs = docs.select("doc_id").join(matches, "doc_id", "left")
    return all_docs.select(
        "doc_id",
        isnotnull("passages").alias("contaminated"),
        size(passages).alias("n_items"),
        passages.alias("passages"),
    )


def _match_passages(
    docs: DataFrame, benchmark: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    texts = docs.where(isnotnull("text")).withColumn("text", make_valid_utf8("text"))
    schema = "doc_id long, item_id long, excerpt long, edits int, stop long, start long"
    folder = create_scratch_folder(docs.sparkSession, "benchmark")
    shard_results = [
        map_batches(
            texts,
            partial(_match_batches, path=_shard_path(folder, shard_id), search=search),
            schema,
        )
        for shard_id in range(_write_shards(benchmark, folder, search.shard_chars))
    ] or [create_small_dataframe(docs.sparkSession, [], schema)]
    matches = [
        df.withColumn("shard", lit(shard_id))
        for shard_id, df in enumerate(shard_results)
    ]
    return (
        reduce(DataFrame.union, matches)
        .groupBy("doc_id", "item_id", "shard", "excerpt")
        .agg(F.min(struct("edits", "stop", "start")).alias("best"))
        .groupBy("doc_id", "item_id")
        .agg(
            count("*").alias("n_excerpts"),
            F.min("best.edits").alias("edits"),
            F.min("best.start").alias("start"),
            F.max("best.stop").alias("stop"),
        )
    )


def _write_shards(benchmark: DataFrame, folder: str, shard_chars: int) -> int:
    """Write one file per shard to ``folder`` from the executors and return the shard count."""

    def write_shard(items: pa.Table) -> pa.Table:
        path = _shard_path(folder, items["shard"][0].as_py())
        with create_file(path) as stream, pa.ipc.new_file(
            stream, items.schema
        ) as writer:
            writer.write_table(items)
        return items.select(["shard"]).slice(0, 1)

    with intermediates_scope():
        return map_groups(
            _assign_shards(benchmark, shard_chars), ["shard"], write_shard, "shard long"
        ).count()


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id}.arrow"


def _assign_shards(benchmark: DataFrame, shard_chars: int) -> DataFrame:
    """Deduplicate the benchmark items and assign each to a ``shard``.

    A shard can exceed ``shard_chars``, but by less than its last item. Item sizes are capped at
    ``shard_chars``, so shard ids are contiguous from 0.
    """
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    items = benchmark.where(isnotnull("text")).select(col("item_id").cast("long"), text)
    item_chars = least(F.length("text") + 1, lit(shard_chars))
    bucket = pmod(xxhash64("item_id", "text"), lit(_NUM_PARTS))
    items = store(items.distinct().withColumns({"chars": item_chars, "part": bucket}))

    bucket_totals = items.groupBy("part").agg(F.sum("chars").alias("chars"))
    bucket_offset = F.sum("chars").over(Window.orderBy("part")) - col("chars")
    offsets = broadcast(bucket_totals.select("part", bucket_offset.alias("offset")))
    bucket_window = Window.partitionBy("part").orderBy("item_id", "text")
    return (
        items.join(offsets, "part")
        .withColumn(
            "offset", col("offset") + F.sum("chars").over(bucket_window) - col("chars")
        )
        .selectExpr("item_id", "text", f"offset DIV {shard_chars} AS shard")
    )


class _ShardMatcher:
    """Matches one shard's excerpts, indexed by the longest q-grams their edit limits allow."""

    def __init__(
        self, items: tuple[tuple[int, str], ...], search: PassageSearchConfig
    ) -> None:
        texts = NormalizedTexts([text for _, text in items], gap=MAX_Q)
        excerpts = [
            (item_index, offset + start, stop - start)
            for item_index, (offset, length) in enumerate(
                zip(texts.starts, texts.lengths.tolist())
            )
            for start, stop in search.excerpts(length)
        ]
        item_indices, starts, self._lengths = (
            np.array(excerpts, np.int64).reshape(-1, 3).T
        )
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.int64()).take(
            item_indices
        )
        max_edits = (self._lengths * search.max_error_rate + 1e-9).astype(np.int64)
        gram_lengths = np.minimum(self._lengths // (max_edits + 1), MAX_Q)
        self._indexes = []
        for q in set(gram_lengths.tolist()):
            excerpt_ids = np.flatnonzero(gram_lengths == q)
            index = QGramIndex(
                texts.codes,
                starts[excerpt_ids],
                self._lengths[excerpt_ids],
                max_edits[excerpt_ids],
                q,
            )
            self._indexes.append((excerpt_ids, index))

    def matches(self, docs: pa.RecordBatch) -> Batches:
        gap = max((index.reach for _, index in self._indexes), default=0)
        texts = NormalizedTexts(docs["text"].to_pylist(), gap)
        for excerpt_ids, index in self._indexes:
            for patterns, edits, ends in index.search(texts.codes):
                excerpts = excerpt_ids[patterns]
                rows = np.searchsorted(texts.starts, ends) - 1
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"].take(rows),
                        "item_id": self._item_ids.take(excerpts),
                        "excerpt": excerpts,
                        "edits": edits.astype(np.int32),
                        "stop": texts.raw_offsets(rows, ends - 1) + 1,
                        "start": texts.raw_offsets(
                            rows, ends - self._lengths[excerpts]
                        ),
                    }
                )


@lru_cache(maxsize=1)
def _load_matcher(path: str, search: PassageSearchConfig) -> _ShardMatcher:
    with open_file(path) as stream:
        items = pa.ipc.open_file(stream).read_all().to_pydict()
    return _ShardMatcher(tuple(zip(items["item_id"], items["text"])), search)


def _match_batches(batches: Batches, path: str, search: PassageSearchConfig) -> Batches:
    matcher = _load_matcher(path, search)
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        yield from matcher.matches(batch)
