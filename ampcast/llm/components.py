"""Connected components of an edge list, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ampcast.llm.tables import lookup_join, store, stored

# Every Nth iteration ranks the nodes by hash instead of by id.
_RANDOMIZE_INTERVAL = 3


@stored
def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest reachable node id.

    ``links`` is an edge list with the long columns ``a`` and ``b``. Each iteration contracts every
    node into the lowest-ranked of itself and its neighbours, until no edges remain. Ranking by id
    resolves stars and cliques quickly; random ranking shrinks any graph, including long chains, by
    a constant factor (Bögeholz, Brand and Todor, 2020). To handle skew, the edges of high-degree
    nodes are aggregated before the shuffle and salted in joins.
    """
    links = store(_deduplicate_edges(links))
    mappings = []
    while not links.isEmpty():
        mappings.append(store(_find_min_neighbours(links, len(mappings) + 1)))
        links = store(
            _deduplicate_edges(
                relabel(relabel(links, "a", mappings[-1]), "b", mappings[-1])
            )
        )
    if not mappings:
        return links.toDF("node", "component")

    components = mappings[0]
    for mapping in mappings[1:]:
        components = relabel(components, "component", mapping)
    if len(mappings) < _RANDOMIZE_INTERVAL:
        return components
    components = store(components)
    min_nodes = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return relabel(components, "component", store(min_nodes))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    lookup = components.select(
        col("node").alias(column), col("component").alias("_component")
    )
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_component", column)).select(*df.columns)


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return links.where("a != b").select(*endpoints).distinct()


def _find_min_neighbours(links: DataFrame, iteration: int) -> DataFrame:
    def rank(node: str):
        randomize = iteration % _RANDOMIZE_INTERVAL == 0
        return xxhash64(lit(iteration), node) if randomize else col(node)

    min_node = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    endpoints = links.select(
        explode(array("a", "b")).alias("node"), min_node.alias("first")
    )
    return endpoints.groupBy("node").agg(
        min_by("first", rank("first")).alias("component")
    )
