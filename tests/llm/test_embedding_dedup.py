"""Test embedding deduplication against the full cosine similarity matrix."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ampcast.llm.embedding_dedup import CosineSearchConfig, near_duplicates
from ampcast.runtime.session import create_small_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    expected_similarity_classes,
)


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    directions = rng.normal(size=vectors.shape)
    directions = l2_normalise(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * directions


def found(spark, rows, **config_kwargs):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    df = df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "cells", "length"], lit("extra"))
    )
    result = collect_by_id(
        near_duplicates(df, CosineSearchConfig(**config_kwargs)), "vec_id"
    )
    return {
        n: (row["n_links"], row["component_id"], row["kept"])
        for n, row in result.items()
    }


def brute_force(vectors):
    links = np.argwhere(
        np.triu(l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9, 1)
    )
    return expected_similarity_classes(range(len(vectors)), links.tolist())


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    points = l2_normalise(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [points, rotate_vectors(points, np.tile([0.9001, 0.8999], 1500), rng)]
    )
    rows = found(spark, enumerate(vectors.tolist()))
    expected = brute_force(vectors)
    assert all(rows[n][0] <= expected[n][0] for n in expected)
    assert sum(row[0] for row in rows.values()) >= 0.93 * sum(
        row[0] for row in expected.values()
    )


def test_tiling_oversized_cell_counts_each_link_once(spark, slice_rows):
    slice_rows(100)
    rng = np.random.default_rng(2)
    points = l2_normalise(rng.normal(size=(300, 24)))
    dense_cluster = rotate_vectors(points[[0] * 300], np.full(300, 0.999), rng)
    vectors = np.vstack([points, dense_cluster, points[[1] * 300], points[2:9] * 7.5])
    assert found(spark, enumerate(vectors.tolist()), block_rows=64) == brute_force(
        vectors
    )


@pytest.mark.parametrize("cosine", [0.995, 0.95])
def test_high_recall_with_skewed_cluster_sizes(spark, cosine):
    rng = np.random.default_rng(3)
    points = l2_normalise(rng.normal(size=(4000, 64)))
    vectors = np.vstack(
        [points, rotate_vectors(points[[0] * 2000], np.full(2000, cosine), rng)]
    )
    expected_link_count = np.count_nonzero(vectors @ vectors.T >= 0.9) - len(vectors)
    rows = found(spark, enumerate(vectors.tolist()))
    assert (
        0.99 * expected_link_count
        <= sum(row[0] for row in rows.values())
        <= expected_link_count
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    chain = [[math.cos(angle), math.sin(angle)] for angle in (0.0, 0.4, 0.8)]
    extreme = [[0.0, -1e308], [0.0, -1e-310], [1.0, 0.0, 0.0]]
    rows = [
        *enumerate([*chain, *extreme, *invalid]),
        (0, chain[0]),
        (1, None),
        (None, chain[0]),
    ]
    assert found(spark, rows) == expected_similarity_classes(
        range(18), [(0, 1), (1, 2), (3, 4)]
    )


def test_empty_input(spark):
    assert found(spark, []) == {}
