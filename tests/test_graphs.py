"""Tests that compare graph operators with in-memory reference traversals."""

import random

import pytest

from lensmood.operators import graphs
from tests.builders import make_df, to_sorted_tuples


def bfs_distances(edges, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for src, dst in edges:
            if src == node and dst not in distances:
                distances[dst] = distances[node] + 1
                queue.append(dst)
    return distances


def test_find_roots_handles_deep_chain_and_wide_star(spark):
    chain = [(n, n - 1) for n in range(1, 700)]
    star = [(n, 1000) for n in range(1001, 1500)]
    roots_df = graphs.find_roots(make_df(spark, "node int, parent int", chain + star))
    assert set(to_sorted_tuples(roots_df)) == {(n, 0, n) for n, _ in chain} | {
        (n, 1000, 1) for n, _ in star
    }


def test_find_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        graphs.find_roots(
            make_df(spark, "node int, parent int", [(1, 2), (2, 3), (3, 1), (4, 0)])
        )


def test_shortest_paths_with_cycles_and_long_chains(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(40)] + [
        (n, n + 1) for n in range(29, 62)
    ]
    expected = {
        (a, b, distance)
        for a in range(63)
        for b, distance in bfs_distances(edges, a).items()
        if a != b
    }
    paths_df = graphs.shortest_paths(
        make_df(spark, "source int, target int", [*edges, (1, None)])
    )
    assert to_sorted_tuples(paths_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("max_links_in_one_task", [0, 20, 1000])
def test_connected_components_are_independent_of_contraction_threshold(
    spark, max_links_in_one_task
):
    rng = random.Random(1)
    path = rng.sample(range(100, 140), 40)
    edges = [(rng.randrange(100), rng.randrange(100)) for _ in range(60)] + list(
        zip(path, path[1:])
    )
    symmetric_edges = edges + [(b, a) for a, b in edges]
    component_by_node = {
        node: min(bfs_distances(symmetric_edges, node)) for node, _ in symmetric_edges
    }
    components_df = graphs.connected_components(
        make_df(spark, "a int, b int", edges), max_links_in_one_task
    )
    expected = [
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    ]
    assert to_sorted_tuples(components_df, "node", "component") == sorted(
        expected, key=repr
    )
