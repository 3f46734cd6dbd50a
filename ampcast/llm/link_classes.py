"""Shared helpers for similarity joins: exact deduplication, tile summaries and clustering.

A join compares one representative (``original``) per set of identical rows, in *tiles* of bounded
size. Each tile emits per-row link counts and component labels rather than pairs, so its output is
linear rather than quadratic in the size of a dense near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    zeroifnull,
)

from ampcast.llm.components import connected_components, relabel
from ampcast.llm.tables import lookup_join, store

TILE_KEY = ("low_block", "high_block")
SUMMARY_SCHEMA = "id long, links long, root long"
# Number of rows compared per batch within a tile.
_STRIP_ROWS = 256


def mark_exact_duplicates(df: DataFrame) -> DataFrame:
    """Add ``original``, the lowest ``id`` with the same ``digest``, and the number of ``copies``.

    ``df`` should already be materialised. Rows with a null digest are treated as unique.
    """
    duplicate_groups = (
        df.where(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup_join(df, store(duplicate_groups), ["digest"], "left").withColumns(
        {"original": coalesce("original", "id"), "copies": coalesce("copies", lit(1))}
    )


def replicate_to_tiles(df: DataFrame, other_blocks: Column) -> DataFrame:
    """Replicate each row to every tile that pairs its ``block`` with one of ``other_blocks``."""
    ordered_blocks = [least("block", "other"), greatest("block", "other")]
    replicated = df.withColumn("other", explode(other_blocks))
    return replicated.withColumns(dict(zip(TILE_KEY, ordered_blocks))).drop("other")


def assign_duplicate_clusters(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Assign each row from :func:`mark_exact_duplicates` to a duplicate cluster.

    ``summaries`` must be materialised and report every link exactly once.

    Returns:
        ``id``, ``n_links``, the cluster's lowest id as ``component_id``, and ``kept``.
    """
    clusters = connected_components(summaries.select("id", "root").toDF("a", "b"))
    degrees = summaries.groupBy(col("id").alias("original")).agg(
        F.sum("links").alias("links")
    )
    labels = store(
        relabel(degrees.withColumn("class", col("original")), "class", clusters)
    )
    joined = lookup_join(
        members.select("id", "original", "copies"), labels, ["original"], "left"
    )
    return joined.select(
        "id",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("class", "original").alias("component_id"),
    ).withColumn("kept", col("id") == col("component_id"))


class Tile:
    """The rows of one tile sorted by id, with their link counts and union-find state."""

    def __init__(self, table: pa.Table) -> None:
        self.rows = table.sort_by("id").combine_chunks()
        self._copies = self.rows["copies"].to_numpy()
        self._links = np.zeros(len(table), np.int64)
        self._roots = np.arange(len(table))

    def strips(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's left and right row indices and a mask of the pairs to compare."""
        block = self.rows["block"].to_numpy()
        left, right = (
            np.flatnonzero(block == self.rows[key][0].as_py()) for key in TILE_KEY
        )
        for start in range(0, len(left), _STRIP_ROWS):
            batch = left[start : start + _STRIP_ROWS, None]
            yield batch[:, 0], right, (block[batch] != block[right]) | (batch < right)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record a link between each row pair ``left[i]``, ``right[i]`` and merge components."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def summary(self) -> pa.Table:
        """Return ``id``, ``links`` and ``root`` for each linked row.

        ``links`` counts every copy of a neighbour. ``root`` is the lowest connected id in the tile.
        """
        ids = self.rows["id"].to_numpy()
        summary = pa.table({"id": ids, "links": self._links, "root": ids[self._roots]})
        return summary.filter(self._links > 0)
