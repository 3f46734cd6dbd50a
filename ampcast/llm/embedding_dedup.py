"""Near-duplicate detection for embeddings using spherical k-means cells (Abbas et al., 2023)."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ampcast.llm.arrays import concat_ranges
from ampcast.llm.link_classes import (
    SUMMARY_SCHEMA,
    TILE_KEY,
    Tile,
    replicate_to_tiles,
    assign_duplicate_clusters,
    mark_exact_duplicates,
)
from ampcast.llm.tables import lookup_join, deduplicate_by_id, sampled, store, stored
from ampcast.llm.tasks import Batches, map_batches, map_groups

log = logging.getLogger(__name__)

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

_KMEANS_ITERATIONS = 8
_SAMPLES_PER_CELL = 16
_CALIBRATION_PAIRS = 2000
# Number of vector-to-centroid cosine similarities held in memory at a time.
_COSINE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and index settings for the cosine search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        recall: Target fraction of linked pairs that share at least one cell. Applies both to pairs
            found in the sample and to pairs exactly at the threshold.
        sample_values: Maximum total number of vector components in the k-means training sample.
            The broadcast centroids are limited to one sixteenth of this size.
        block_rows: Approximate number of a cell's vectors on each side of a tile.
        seed: Random seed for centroid initialisation.
    """

    threshold: float = 0.9
    recall: float = 0.97
    sample_values: int = 16_000_000
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall <= 1 and self.block_rows > 0
        ):
            raise ValueError(f"Impossible settings: {self}.")


@stored
def near_duplicates(
    embeddings: DataFrame, search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Link vectors by cosine similarity and mark one per connected component to keep.

    Each vector is assigned to as many of its nearest cells as the target recall requires. Cells are
    compared in tiles of bounded size using double precision, so pairs below the threshold are never
    linked. A pair that shares several cells is counted only in the first.

    Vectors that are null, empty or all zero, or that contain a null or non-finite component, are
    never linked. Neither are vectors of different dimensions. Irregular ids are handled by
    :func:`~ampcast.llm.tables.deduplicate_by_id`. Extra columns are ignored, and empty input
    returns no rows.

    Args:
        embeddings: DataFrame with ``vec_id`` and a numeric array column ``embedding``.
        search: Similarity threshold and index settings.

    Returns:
        One row per vector with ``vec_id``; ``n_links``, the number of directly linked vectors;
        ``component_id``, the lowest id in its connected component; and ``kept``, whether the vector
        has that id.
    """
    vectors = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    vectors = vectors.select(col("vec_id").cast("long").alias("id"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    digest = struct(
        *[xxhash64(lit(n), "embedding").alias(f"half_{n}") for n in range(2)]
    )
    digests = vectors.select(
        "id", when(is_valid, digest).alias("digest"), size("embedding").alias("length")
    )
    members = mark_exact_duplicates(store(digests))
    originals = members.where("id = original AND digest IS NOT NULL")
    summaries = store(
        _compare_in_cells(_assign_cells(vectors, originals, search), search)
    )
    return assign_duplicate_clusters(members, summaries).withColumnRenamed(
        "id", "vec_id"
    )


def spherical_kmeans(
    points: np.ndarray, num_cells: int, max_cosine: float, random: np.random.Generator
) -> np.ndarray:
    """Fit at most ``num_cells`` unit-length centroids to the unit vectors in ``points``.

    A centroid is dropped if its cosine similarity to an earlier one is at least ``max_cosine``.
    Otherwise a large group of near duplicates would be split across many cells, and links between
    those cells would be missed.
    """
    centroids = points[random.choice(len(points), num_cells, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, nearest := _find_nearest_cells(points, centroids, 1)[:, 0], points
        )
        centroids = _l2_normalize(sums[np.unique(nearest)])
        is_distinct = [
            (centroids[:i] @ c < max_cosine).all() for i, c in enumerate(centroids)
        ]
        centroids = centroids[is_distinct]
    return centroids


def _assign_cells(
    vectors: DataFrame, originals: DataFrame, search: CosineSearchConfig
) -> DataFrame:
    """Assign each vector in ``originals`` to its nearest ``cells`` and materialise the result."""
    count, width = originals.agg(
        F.count("*"), mode("length", deterministic=True)
    ).first()
    width = width or 1
    # Scaling the cell count with sqrt(rows) balances the costs of assignment and comparison.
    sample_size = math.ceil(2 * math.sqrt(count)) * _SAMPLES_PER_CELL
    in_sample = sampled(
        originals, "id", max(1, min(sample_size, search.sample_values // width))
    )
    rows = vectors.join(originals.select("id", "copies"), "id")
    sample = rows.where(in_sample).select(
        "id", F.slice("embedding", 1, width).alias("embedding")
    )
    points = _to_unit_vectors(
        sample.toArrow().sort_by("id")["embedding"].combine_chunks(), width
    )

    centroids, probes = np.ones((1, width), np.float32), 1
    if len(points) >= 2 * _SAMPLES_PER_CELL:
        random = np.random.default_rng(search.seed)
        num_cells = len(points) // _SAMPLES_PER_CELL
        centroids = spherical_kmeans(points, num_cells, search.threshold, random)
        pair_sets = (
            pair_fn(points, search.threshold, random)
            for pair_fn in (_find_sample_pairs, _generate_threshold_pairs)
        )
        probes = max(
            _estimate_num_probes(pairs, centroids, search.recall) for pairs in pair_sets
        )
    log.info("Each of %d vectors joins %d of %d cells.", count, probes, len(centroids))
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    schema = f"{rows.schema.toDDL()}, cells array<int>"
    return store(
        map_batches(
            rows, partial(_add_cells, centroids=centroids_bc, probes=probes), schema
        )
    )


def _estimate_num_probes(pairs: Pairs, centroids: np.ndarray, recall: float) -> int:
    """Estimate the probes needed for a ``recall`` fraction of ``pairs`` to share a cell."""
    required_probes = [1]
    for pair in pairs:
        ranks = [np.argsort(np.argsort(centroids @ -vector)) for vector in pair]
        required_probes.append(np.maximum(*ranks).min() + 1)
    return int(np.quantile(required_probes, recall, method="higher"))


def _find_sample_pairs(
    points: np.ndarray, threshold: float, random: np.random.Generator
) -> Pairs:
    """Yield similar pairs in the sample, found by brute-force search from random query points."""
    query_indices = random.permutation(len(points))[:_CALIBRATION_PAIRS]
    for rows in np.array_split(
        query_indices, math.ceil(len(query_indices) * len(points) / _COSINE_BATCH_SIZE)
    ):
        for row, is_linked in zip(rows, points[rows] @ points.T >= threshold):
            is_linked[row] = False
            if is_linked.any():
                yield points[row], points[random.choice(np.flatnonzero(is_linked))]


def _generate_threshold_pairs(
    points: np.ndarray, threshold: float, random: np.random.Generator
) -> Pairs:
    """Generate synthetic pairs exactly at the threshold, since the sample contains too few.

    Each pair is centred midway between two sampled points, because the training points lie further
    from cell boundaries than unseen points do.
    """
    first, second, third = points[
        random.integers(len(points), size=(3, _CALIBRATION_PAIRS))
    ]
    midpoints = _l2_normalize(first + second)
    tangents = _l2_normalize(
        third - (third * midpoints).sum(axis=1, keepdims=True) * midpoints
    )
    half_angle = math.acos(threshold) / 2
    parallel = math.cos(half_angle) * midpoints
    orthogonal = math.sin(half_angle) * tangents
    return zip(parallel + orthogonal, parallel - orthogonal)


def _compare_in_cells(assignments: DataFrame, search: CosineSearchConfig) -> DataFrame:
    cell_key = ["length", "cell"]
    rows = assignments.select(
        "*", size("embedding").alias("length"), explode("cells").alias("cell")
    )
    block_counts = rows.groupBy(*cell_key).agg(
        ceil(F.count("*") / search.block_rows).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    rows = lookup_join(rows, store(block_counts.where("blocks > 1")), cell_key, "left")
    rows = rows.withColumn("block", pmod(xxhash64("id"), num_blocks))
    tiles = replicate_to_tiles(rows, sequence(lit(0), num_blocks - 1)).drop("blocks")
    compare = partial(_compare_tile, threshold=search.threshold)
    return map_groups(tiles, [*cell_key, *TILE_KEY], compare, SUMMARY_SCHEMA)


def _add_cells(batches: Batches, centroids: Broadcast, probes: int) -> Batches:
    for batch in batches:
        points = _to_unit_vectors(batch["embedding"], centroids.value.shape[1])
        cells = _find_nearest_cells(points, centroids.value, probes)
        offsets = np.arange(len(batch) + 1) * probes
        yield batch.append_column(
            "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
        )


def _compare_tile(table: pa.Table, threshold: float) -> pa.Table:
    tile = Tile(table)
    vectors, cells = (
        tile.rows[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        for name in ("embedding", "cells")
    )
    vectors = _l2_normalize(vectors.astype(np.float64))
    earlier_cells = np.where(cells < tile.rows["cell"][0].as_py(), cells, -1)
    for row_idx, col_idx, pair_mask in tile.strips():
        left, right = np.nonzero(
            (vectors[row_idx] @ vectors[col_idx].T >= threshold) & pair_mask
        )
        left, right = row_idx[left], col_idx[right]
        for cell in earlier_cells.T:
            is_new = (cell[left, None] != cells[right]).all(axis=1)
            left, right = left[is_new], right[is_new]
        tile.link(left, right)
    return tile.summary()


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    nearest = np.empty((len(points), k), np.int32)
    batch_size = max(1, _COSINE_BATCH_SIZE // len(centroids))
    for start in range(0, len(points), batch_size):
        cosines = points[start : start + batch_size] @ centroids.T
        for rank in range(k):
            best = nearest[start : start + batch_size, rank] = cosines.argmax(axis=1)
            cosines[np.arange(len(best)), best] = -np.inf
    return nearest


def _to_unit_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Truncate or zero-pad embeddings to ``width`` and normalise them for cell assignment."""
    lengths = embeddings.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = concat_ranges(lengths)
    in_bounds = columns < width
    points = np.zeros((len(lengths), width))
    points[rows[in_bounds], columns[in_bounds]] = embeddings.flatten().to_numpy()[
        in_bounds
    ]
    return _l2_normalize(points).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length without overflow. All-zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = np.ldexp(vectors, -np.frexp(max_abs)[1])
    return scaled / np.where(
        max_abs > 0, np.linalg.norm(scaled, axis=1, keepdims=True), 1
    )
