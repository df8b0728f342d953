"""Check graph operators against brute force on topologies missing from the sample data."""

import random
from collections import Counter

import pytest
from revtrail.operators.components import connected_components
from tests.support import to_multiset


@pytest.fixture(scope="module")
def parents():
    """Build a child-to-parent map with randomized IDs.

    Includes a long chain, a star, a random forest, a long cycle with tails, a self-loop and an orphan.
    """
    rng = random.Random(5)
    graph = {node: node - 1 if node else None for node in range(150)}
    graph |= dict.fromkeys(range(150, 250), 40)
    graph |= {
        node: rng.choice([None, *range(node - 20, node)]) for node in range(250, 350)
    }
    graph |= {node: 350 + (node + 1) % 37 for node in range(350, 387)}
    graph |= {node: rng.randrange(node - 10, node) for node in range(387, 420)}
    graph |= {420: 420, 421: 420, 422: 499, 423: 422}
    ids = dict(enumerate(rng.sample(range(-500, 500), 500)))
    return {ids[node]: ids.get(parent) for node, parent in graph.items()}


def get_ancestor_chain(node, parents):
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def test_components_match_brute_force(spark):
    rng = random.Random(8)
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(1_000, node) for node in range(1_001, 1_300)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_multiset(result_df) == Counter(
        (node, min(component)) for node, component in components.items()
    )
