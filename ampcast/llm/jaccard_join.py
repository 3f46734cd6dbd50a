"""Similarity join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from an LSH forest (Bawa, Condie and Ganesan, 2005). Each tree labels a
document with one byte from each of eight MinHash values. A tree sorted by label acts as a prefix
trie in which the documents under a node are adjacent, so one sort supports every prefix length.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    xxhash64,
)

from ampcast.llm import arrays
from ampcast.llm.link_classes import (
    SUMMARY_SCHEMA,
    TILE_KEY,
    Tile,
    replicate_to_tiles,
    assign_duplicate_clusters,
    mark_exact_duplicates,
)
from ampcast.llm.tables import join_by_id, lookup_join, store, stored, select_texts
from ampcast.llm.tasks import Batches, map_batches, map_groups

log = logging.getLogger(__name__)

TREE_DEPTH = 8
_SLICE_BYTES = 1 << 19
_SHINGLE_BATCH_SIZE = 512
# Shingles that occur in at most _RARE_SHINGLE_THRESHOLD rows of a tile are counted pairwise. The
# rest are counted by matrix multiplication, _MATRIX_COLUMNS shingles at a time.
_RARE_SHINGLE_THRESHOLD = 16
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class JaccardSearchConfig:
    """Similarity threshold and index settings for the Jaccard search.

    Attributes:
        threshold: Minimum Jaccard similarity for two documents to be linked.
        shingle_words: Number of words per shingle. Text is lower-cased and split on whitespace.
        trees: Number of LSH trees. More trees achieve the target recall with longer prefixes.
        recall: Target fraction of links to find, even among pairs exactly at the threshold.
        block_rows: Approximate number of documents verified together on each side of a tile.
        block_shingles: Approximate limit on the total number of shingles in a block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    recall: float = 0.9999
    block_rows: int = 1024
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.trees, self.block_rows, self.block_shingles)
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1 and min(sizes) > 0):
            raise ValueError(f"Impossible settings: {self}.")

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees


@stored
def near_duplicates(
    docs: DataFrame, search: JaccardSearchConfig = JaccardSearchConfig()
) -> DataFrame:
    """Link documents with similar shingle sets and group them into connected components.

    Starting from full labels, the prefix is shortened until both the expected recall at the
    threshold and the measured recall reach the target. Recall can be measured because verification
    compares whole blocks of candidates, so it also finds links that the prefix would have missed.
    Every link is verified on the full sets of 64-bit shingle hashes, and link counts are uncapped.

    A text shorter than a shingle is treated as one shingle. Null or blank texts are never linked.
    Irregular ids are handled by :func:`~ampcast.llm.tables.deduplicate_by_id`. Extra columns are
    ignored, and empty input returns no rows.

    Returns:
        One row per document with ``doc_id``; ``n_links``, the number of directly linked documents,
        including exact duplicates; ``component_id``, the lowest id in its connected component; and
        ``kept``, whether the document has that id.
    """
    docs = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    schema = "id long, digest binary, size long, labels array<long>"
    members = mark_exact_duplicates(
        store(map_batches(docs, partial(_compute_signatures, search=search), schema))
    )
    originals = members.where("id = original AND size > 0")
    forest = store(_build_lsh_forest(originals))
    for depth in range(TREE_DEPTH, 0, -1):
        if search.expected_recall(depth) < search.recall and depth > 1:
            continue
        summaries = store(
            _verified(
                docs,
                _assign_candidate_blocks(forest, originals, depth, search),
                depth,
                search,
            )
        )
        num_found, num_missed = summaries.agg(F.sum("found"), F.sum("missed")).first()
        measured_recall = 1 - num_missed / num_found if num_found else 1.0
        log.info(
            "Prefixes of %d propose %.5f of %d verified links.",
            depth,
            measured_recall,
            num_found or 0,
        )
        if measured_recall >= search.recall:
            break
    return assign_duplicate_clusters(members, summaries).withColumnRenamed(
        "id", "doc_id"
    )


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Return an iterator over the sorted, distinct shingle hashes of each text."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    data, offsets = arrays.flatten_bytes(words.flatten())
    is_word = np.diff(offsets) > 0
    hashes = arrays.SpanHasher(data).spans(offsets[:-1][is_word], offsets[1:][is_word])
    doc_offsets = arrays.lengths_to_offsets(is_word)[
        arrays.lengths_to_offsets(words.value_lengths().to_numpy())
    ]
    word_counts = np.diff(doc_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = arrays.concat_ranges(shingle_counts, doc_offsets[:-1])
    stops = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    shingles = arrays.mix_hashes(
        arrays.SpanHasher(arrays.mix_hashes(hashes)).spans(starts, stops)
    )
    return map(
        arrays.sorted_distinct, np.split(shingles, np.cumsum(shingle_counts))[:-1]
    )


def _build_lsh_forest(originals: DataFrame) -> DataFrame:
    """Build all trees, sorted by label. ``reach`` bounds each leaf's longest shared prefix."""
    leaves = originals.select("id", posexplode("labels").alias("tree", "label"))
    sorted_leaves = leaves.orderBy("tree", "label", "id")
    return map_batches(
        sorted_leaves, _add_prefix_bound, "id long, tree int, label long, reach int"
    )


@stored
def _assign_candidate_blocks(
    forest: DataFrame, originals: DataFrame, depth: int, search: JaccardSearchConfig
) -> DataFrame:
    """Assign a ``block`` to each document that has candidates, and list its candidates' blocks.

    Documents with the same lowest candidate id share a block, and oversized blocks are split. A
    group of near duplicates is therefore compared once, regardless of how many trees it collides in.
    """
    node = xxhash64("tree", shiftright("label", 8 * (TREE_DEPTH - depth))).alias("node")
    leaves = forest.where(col("reach") >= depth).select("id", node)
    nodes = leaves.groupBy("node").agg(
        F.min("id").alias("home"), F.count("*").alias("leaves")
    )
    leaves = lookup_join(
        leaves, store(nodes.where("leaves > 1").drop("leaves")), ["node"]
    )
    doc_groups = leaves.groupBy("id").agg(F.min("home").alias("home"))
    doc_groups = store(doc_groups.join(originals.select("id", "size", "copies"), "id"))

    block_fraction = greatest(
        col("size") / search.block_shingles, lit(1 / search.block_rows)
    )
    oversized_groups = (
        doc_groups.groupBy("home")
        .agg(ceil(F.sum(block_fraction)).alias("parts"))
        .where("parts > 1")
    )
    block = xxhash64("home", pmod(xxhash64("id"), "parts")).alias("block")
    doc_blocks = lookup_join(
        doc_groups, store(oversized_groups), ["home"], "left"
    ).select("id", "copies", block)

    leaf_blocks = store(leaves.drop("home").join(doc_blocks, "id"))
    node_blocks = leaf_blocks.groupBy("node").agg(
        sort_array(collect_set("block")).alias("blocks")
    )
    candidate_blocks = lookup_join(
        leaf_blocks, store(node_blocks.where("size(blocks) > 1")), ["node"], "left"
    )
    all_blocks = array_union(array("block"), flatten(collect_set("blocks")))
    by_document = candidate_blocks.groupBy(col("id").alias("doc_id"), "copies", "block")
    return by_document.agg(all_blocks.alias("blocks"))


def _verified(
    docs: DataFrame,
    candidate_blocks: DataFrame,
    depth: int,
    search: JaccardSearchConfig,
) -> DataFrame:
    rows = replicate_to_tiles(
        join_by_id(docs, candidate_blocks).withColumnRenamed("doc_id", "id"),
        col("blocks"),
    )
    verify = partial(_verify_tile, depth=depth, search=search)
    schema = f"{SUMMARY_SCHEMA}, found long, missed long"
    return map_groups(rows.drop("blocks"), TILE_KEY, verify, schema)


def _compute_signatures(batches: Batches, search: JaccardSearchConfig) -> Batches:
    for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = list(iter_shingle_sets(batch["text"], search.shingle_words))
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "id": batch["doc_id"],
                "digest": pa.array(digests, pa.binary()),
                "size": [len(shingles) for shingles in shingle_sets],
                "labels": [
                    _compute_tree_labels(shingles, search.trees)
                    for shingles in shingle_sets
                ],
            }
        )


@cache
def _generate_minhash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a permutation of the 32-bit hash space."""
    seeds = np.arange(1, count + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    return arrays.mix_hashes(seeds).astype(np.uint32)[:, None] | 1


def _compute_tree_labels(shingles: np.ndarray, num_trees: int) -> np.ndarray:
    multipliers = _generate_minhash_multipliers(num_trees * TREE_DEPTH)
    hashes = shingles.astype(np.uint32)
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
    return minhashes.astype(np.uint8).view(np.int64)


def _add_prefix_bound(batches: Batches) -> Batches:
    """Append ``reach``, using the full depth at batch boundaries, where a neighbour is unknown."""
    byte_place_values = np.array([256**n for n in range(TREE_DEPTH)], np.uint64)
    for batch in filter(len, batches):
        labels = batch["label"].to_numpy().view(np.uint64)
        prefix_lengths = TREE_DEPTH - np.searchsorted(
            byte_place_values, labels[1:] ^ labels[:-1], "right"
        )
        prefix_lengths = np.pad(prefix_lengths, 1, constant_values=TREE_DEPTH).astype(
            np.int32
        )
        yield batch.append_column(
            "reach", pa.array(np.maximum(prefix_lengths[1:], prefix_lengths[:-1]))
        )


def _verify_tile(table: pa.Table, depth: int, search: JaccardSearchConfig) -> pa.Table:
    """Verify a tile's pairs by Jaccard similarity and return its summary.

    On the first row, ``found`` counts all links and ``missed`` counts those with no common prefix.
    """
    tile = Tile(table)
    batches = arrays.split_batches(tile.rows.to_batches(), "text", _SLICE_BYTES)
    shingle_sets = [
        shingles
        for batch in batches
        for shingles in iter_shingle_sets(batch["text"], search.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = _compute_intersection_sizes(shingle_sets)
    prefixes, num_found, num_missed = None, 0, 0
    for row_idx, col_idx, pair_mask in tile.strips():
        intersection = overlaps[np.ix_(row_idx, col_idx)]
        is_similar = (
            intersection / (sizes[row_idx, None] + sizes[col_idx] - intersection)
            >= search.threshold
        )
        left, right = np.nonzero(is_similar & pair_mask)
        if not len(left):
            continue
        left, right = row_idx[left], col_idx[right]
        tile.link(left, right)
        if prefixes is None:
            labels = np.stack(
                [
                    _compute_tree_labels(shingles, search.trees)
                    for shingles in shingle_sets
                ]
            )
            prefixes = labels.T >> 8 * (TREE_DEPTH - depth)
        num_found += len(left)
        for prefix in prefixes:
            prefix_differs = prefix[left] != prefix[right]
            left = left[prefix_differs]
            right = right[prefix_differs]
        num_missed += len(left)
    summary = tile.summary()
    is_first_row = np.arange(len(summary)) == 0
    summary = summary.append_column("found", pa.array(is_first_row * num_found))
    return summary.append_column("missed", pa.array(is_first_row * num_missed))


def _compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the exact intersection size of each shingle set with every other set."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(shingle_sets), dtype=np.int32), [len(s) for s in shingle_sets]
    )[order]
    starts = np.flatnonzero(arrays.changes(shingles[order]))
    counts = np.diff(starts, append=len(order))

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    is_rare = (counts > 1) & (counts <= _RARE_SHINGLE_THRESHOLD)
    positions = arrays.concat_ranges(counts[is_rare], starts[is_rare])
    remaining = np.repeat((starts + counts)[is_rare], counts[is_rare]) - positions
    for step in range(1, counts[is_rare].max(initial=0)):
        positions = positions[remaining > step]
        remaining = remaining[remaining > step]
        flat_indices = (
            set_ids[positions] * len(shingle_sets) + set_ids[positions + step]
        )
        np.add.at(overlaps.ravel(), flat_indices, np.int32(1))
    overlaps += overlaps.T

    starts = starts[counts > _RARE_SHINGLE_THRESHOLD]
    counts = counts[counts > _RARE_SHINGLE_THRESHOLD]
    for offset in range(0, len(starts), _MATRIX_COLUMNS):
        chunk = slice(offset, offset + _MATRIX_COLUMNS)
        columns = np.repeat(np.arange(len(counts[chunk])), counts[chunk])
        incidence = np.zeros((len(shingle_sets), columns[-1] + 1), np.float32)
        incidence[
            set_ids[arrays.concat_ranges(counts[chunk], starts[chunk])], columns
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
