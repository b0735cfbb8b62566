import random
from collections import defaultdict

import pytest

from earmark.operators.graphs import (
    connected_components,
    pagerank,
    propagate_from_seeds,
)
from tests.brute_force import smallest_in_component
from tests.comparison import rows_of
from tests.samples import plain_frame


def test_pagerank_matches_power_iteration_with_hub_and_dangling_nodes(spark):
    rng = random.Random(3)
    adjacency = {
        0: range(1, 40),
        **{node: rng.sample(range(40), 3) for node in range(1, 25)},
        99: [0],
    }
    edges = [
        (source, target, 1 / len(targets))
        for source, targets in adjacency.items()
        for target in targets
    ]
    scores = dict.fromkeys([*range(40), 99], 1 / 41)
    for _ in range(5):
        contributions = defaultdict(float)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight
        dangling_mass = sum(
            score for node, score in scores.items() if node not in adjacency
        )
        scores = {
            node: 0.15 / 41 + 0.85 * (contributions[node] + dangling_mass / 41)
            for node in scores
        }
    edges_df = plain_frame(spark, "source int, target int, weight double", edges)
    assert dict(
        rows_of(pagerank(edges_df, 5, 0.85, edges_per_chunk=4))
    ) == pytest.approx(scores, rel=1e-12)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(999, leaf) for leaf in range(500, 600)] + [
        (700, 701),
        (701, 702),
        (702, 700),
        (701, 700),
        (800, 800),
    ]
    expected = sorted(
        (node, min_node)
        for node, min_node in smallest_in_component(edges).items()
        if node != min_node
    )
    assert (
        rows_of(
            connected_components(plain_frame(spark, "a int, b int", edges), "a", "b")
        )
        == expected
    )


def test_propagation_selects_top_ranked_previously_visited_neighbour(spark):
    seeds_df = plain_frame(spark, "node string", [("s1",), ("s2",)])
    adjacency = {
        "a": ["b", "s2", "s1"],
        "b": ["s1"],
        "c": ["d", "a", "b"],
        "d": ["c"],
        "s1": ["s2"],
        "x": "y",
        "y": "x",
    }
    edges = [
        (node, neighbour, rank)
        for node, ranked in adjacency.items()
        for rank, neighbour in enumerate(ranked, 1)
    ]
    visited_df = propagate_from_seeds(
        seeds_df, plain_frame(spark, "node string, neighbour string, rank int", edges)
    )
    assert rows_of(visited_df) == [
        ("a", "s2", "s2", 1),
        ("b", "s1", "s1", 1),
        ("c", "a", "s2", 2),
        ("d", "c", "s2", 3),
    ]
