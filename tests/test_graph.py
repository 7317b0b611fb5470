"""Tests comparing the graph algorithms with breadth-first search on a union of edge-case graphs."""

import random
from collections import defaultdict

import pytest

from registry_lake.operators import graph
from registry_lake.operators.graph.passes import IterationResult
from registry_lake.operators.skew import HOT_KEY_ROWS_OPTION
from registry_lake.session import overriding
from tests.support.rows import columns, to_sorted_tuples


def edge_lists(rng):
    """Yield one list of (child, parent) edges per test graph."""
    yield [(n, n + 1) for n in range(40)]
    yield [(n, 0) for n in range(1, 30)]
    yield [(0, n) for n in range(1, 9)] + [(n, 0) for n in range(9, 18)]
    # A ladder of two-parent nodes, then cycles with tails, both of varying length.
    yield [(n, n + step) for n in range(8) for step in (1, 2)]
    for length in (2, 3, 4, 7, 16, 17):
        cycle = [(n, (n + 1) % length) for n in range(length)]
        tail = [(100 + n, 99 + n) for n in range(1, rng.randint(1, 20))] + [(100, 1)]
        yield cycle + tail
        yield cycle + tail + [(0, 200), (200, 201)]
        yield cycle + tail + [(300, 100), (300, 0), (301, 300)]
    for _ in range(60):
        size = rng.randint(2, 12)
        children = [*range(size), *rng.choices(range(size), k=size // 3)]
        yield [(child, rng.randrange(size + 1)) for child in children]


@pytest.fixture(scope="module")
def links():
    rng, edges = random.Random(3), set()
    for graph_id, edge_list in enumerate(edge_lists(rng)):
        labels = defaultdict(lambda: f"{rng.random():.9f}")
        edges |= {
            (f"{graph_id}:{labels[a]}", f"{graph_id}:{labels[b]}")
            for a, b in edge_list
            if a != b
        }
    return sorted(edges)


def make_edges_df(spark, edges, dst_col="parent"):
    return columns(
        spark, node=[a for a, _ in edges], **{dst_col: [b for _, b in edges]}
    )


def all_pairs_distances(edges):
    """Return the BFS distance from each node to every node it can reach, including itself."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    result = {}
    for src in {node for edge in edges for node in edge}:
        distances, queue = {src: 0}, [src]
        for node in queue:
            unvisited = [
                neighbor
                for neighbor in dict.fromkeys(adjacency[node])
                if neighbor not in distances
            ]
            distances |= dict.fromkeys(unvisited, distances[node] + 1)
            queue += unvisited
        result[src] = distances
    return result


def test_connected_components_are_labelled_by_min_node_id(spark, links):
    distances = all_pairs_distances(links + [(b, a) for a, b in links])
    expected = sorted(
        (node, min(reachable))
        for node, reachable in distances.items()
        if node != min(reachable)
    )
    assert (
        to_sorted_tuples(
            graph.connected_components(make_edges_df(spark, links, "other"))
        )
        == expected
    )


def test_nearest_roots_picks_closest_root_and_breaks_ties_by_min_id(spark, links):
    children = {a for a, _ in links}
    distances = all_pairs_distances(links)

    def find_nearest_root(node):
        roots = [
            (depth, ancestor)
            for ancestor, depth in distances[node].items()
            if ancestor not in children
        ]
        return min(roots, default=(None, None))

    expected = sorted((node, *find_nearest_root(node)) for node in children)
    assert (
        to_sorted_tuples(graph.nearest_roots(make_edges_df(spark, links))) == expected
    )


def assert_ancestor_totals(spark, edges):
    distances = all_pairs_distances(edges)
    rng = random.Random(4)
    weights = {node: rng.randrange(10**6) for node in sorted(distances)}
    weights_df = columns(spark, node=list(weights), weight=list(weights.values()))
    expected = sorted(
        (n, sum(map(weights.get, reachable)) - weights[n])
        for n, reachable in distances.items()
    )
    assert (
        to_sorted_tuples(graph.ancestor_totals(make_edges_df(spark, edges), weights_df))
        == expected
    )


def test_ancestor_totals_count_each_ancestor_once_and_exclude_self(spark, links):
    assert_ancestor_totals(spark, links)


@pytest.fixture
def pass_sizes(monkeypatch):
    """Record the row count of every saved iteration."""
    sizes, original_save = [], IterationResult._save

    def save_and_record_size(*args, **kwargs):
        result = original_save(*args, **kwargs)
        sizes.append(result.gauges.size)
        return result

    monkeypatch.setattr(IterationResult, "_save", staticmethod(save_and_record_size))
    return sizes


def test_hub_ancestors_are_not_duplicated_per_multi_parent_descendant(
    spark, pass_sizes
):
    rng = random.Random(5)
    ancestors = [f"above {n}" for n in range(300)]
    descendants = [f"below {n}" for n in range(300)]
    edges = {("hub", node) for node in ancestors[:200]} | {
        ("twin", node) for node in ancestors[100:]
    }
    edges |= {(node, "hub") for node in descendants[:200]} | {
        (node, "twin") for node in descendants[100:]
    }
    edges |= {
        (node, rng.choice(ancestors + descendants + ["aside"]))
        for node in ancestors[:30] + descendants
    }
    edges = sorted((child, parent) for child, parent in edges if child != parent)
    with overriding(spark, {HOT_KEY_ROWS_OPTION: "100"}):
        assert_ancestor_totals(spark, edges)
    assert max(pass_sizes) <= 3 * len(edges)


def test_ladder_graph_converges_in_few_iterations_of_linear_size(spark, pass_sizes):
    max_node = 2001
    ladder_df = make_edges_df(
        spark, [(n, n - step) for n in range(2, max_node + 1) for step in (1, 2)]
    )
    assert to_sorted_tuples(graph.nearest_roots(ladder_df)) == [
        (n, n // 2, n % 2) for n in range(2, max_node + 1)
    ]
    assert len(pass_sizes) < 40
    weights_df = spark.range(max_node + 1).selectExpr("id AS node", "1L AS one")
    expected = [(0, 0), (1, 0), *((n, n) for n in range(2, max_node + 1))]
    assert to_sorted_tuples(graph.ancestor_totals(ladder_df, weights_df)) == expected
    assert len(pass_sizes) < 80 and max(pass_sizes) <= 5 * max_node


def test_long_chain_converges_in_few_iterations_of_linear_size(spark, pass_sizes):
    length = 1000
    chain_df = make_edges_df(spark, [(n, n - 1) for n in range(1, length + 1)])
    weights_df = spark.range(length + 1).selectExpr("id AS node", "1L AS one")
    assert to_sorted_tuples(graph.ancestor_totals(chain_df, weights_df)) == [
        (n, n) for n in range(length + 1)
    ]
    assert to_sorted_tuples(graph.nearest_roots(chain_df)) == [
        (n, n, 0) for n in range(1, length + 1)
    ]
    assert len(pass_sizes) < 60 and max(pass_sizes) <= 2 * (length + 1)
