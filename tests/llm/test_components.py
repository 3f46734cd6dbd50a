"""Test connected components against a set-based reference implementation."""

import random
from itertools import pairwise

from ampcast.llm.components import connected_components
from ampcast.runtime.session import create_small_dataframe
from tests.llm.corpora import components


def found(spark, edges):
    return dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )


def test_matches_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(120)),
        *((700, leaf) for leaf in range(500, 900) if leaf != 700),
    ]
    edges += [tuple(rng.sample(range(-300, 0), 2)) for _ in range(150)]
    assert found(spark, edges * 2) == components(
        {n for edge in edges for n in edge}, edges
    )


def test_salting_high_degree_node_preserves_result(spark, slice_rows):
    slice_rows(20)
    assert found(spark, [(50, n) for n in range(100)]) == dict.fromkeys(range(100), 0)


def test_ignores_self_loops_and_null_endpoints(spark):
    assert found(spark, [(1, 1), (2, None)]) == found(spark, []) == {}
