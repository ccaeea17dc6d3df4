"""Tests for hierarchy and clustering operators against reference graph traversals in Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from objectframe.operators import hierarchy
from objectframe.operators.duplicates import cluster_by_shared_keys
from tests.support import assert_rows


def make_mixed_graph() -> dict[int, int | None]:
    """Build a node-to-parent mapping with a long chain, cycles and random branches.

    Includes cycle lengths for which pointer doubling could falsely appear to converge.
    """
    rng = random.Random(5)
    ids = iter(rng.sample(range(1000), 1000))
    parents: dict[int, int | None] = {}
    for length, root_parent in [(130, None), (2, -1), (1, None)]:
        chain = [next(ids) for _ in range(length)]
        parents |= zip(chain, [root_parent, *chain])
    for length in (1, 2, 3, 4, 8, 16, 37):
        cycle = [next(ids) for _ in range(length)]
        parents |= zip(cycle, cycle[1:] + cycle[:1])
    for _ in range(300):
        parents[next(ids)] = rng.choice(list(parents))
    return parents


GRAPHS = {
    "tangled": make_mixed_graph(),
    "one_cycle": {n: (n + 1) % 11 for n in range(11)},
    "rising_chain": {n: n - 1 if n else None for n in range(6)},
    "falling_chain": {n: n + 1 if n < 5 else None for n in range(6)},
    "star": {n: 0 if n else None for n in range(6)},
    "single_link": {0: None, 1: 0},
    "forest": {n: n // 3 if n > 2 else None for n in range(1, 40)},
}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    """Return the node followed by its ancestors, stopping before any node repeats."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.fixture(params=GRAPHS)
def parents(request):
    return GRAPHS[request.param]


def test_find_roots(frame, parents):
    paths = [get_ancestor_path(parents, node) for node in parents]
    assert_rows(
        hierarchy.find_roots(frame("id int, up int", *parents.items()), "id", "up"),
        [
            (path[0], path[-1], len(path) - 1)
            for path in paths
            if parents[path[-1]] not in parents
        ],
    )


def test_aggregate_subtrees(frame, parents):
    subtrees = defaultdict(list)
    for node in parents:
        for root in get_ancestor_path(parents, node):
            subtrees[root].append(node)
    nodes_df = frame("id int, up int", *parents.items()).selectExpr(
        "*", "1 AS members", "id AS weight", "if(id % 5 = 0, id, NULL) AS peak"
    )
    assert_rows(
        hierarchy.aggregate_subtrees(
            nodes_df, "id", "up", ["members", "weight"], ["peak"]
        ),
        [
            (
                root,
                len(subtree),
                sum(subtree),
                max((n for n in subtree if n % 5 == 0), default=None),
            )
            for root, subtree in subtrees.items()
        ],
    )


def test_find_descendants(frame, parents):
    seed_ids = [-1, None, *(list(parents)[3::45] or [0]) * 2]
    expected = []
    for node, parent in parents.items():
        seed_ancestors = [
            (n, depth)
            for depth, n in enumerate(get_ancestor_path(parents, node))
            if n in seed_ids
        ]
        expected += [(node, parent, *nearest) for nearest in seed_ancestors[:1]]
    nodes_df = frame("id int, up int", *parents.items())
    seeds_df = frame("key int", *zip(seed_ids))
    assert_rows(hierarchy.find_descendants(nodes_df, "id", "up", seeds_df), expected)


def test_cluster_by_shared_keys(frame, parents):
    # Encode each edge as a record that shares one key with its siblings and one with its children.
    root_paths = {
        node: path
        for node in parents
        if parents[(path := get_ancestor_path(parents, node))[-1]] is None
    }
    records = [
        (node, *((node, parents[node]) if len(path) % 2 else (parents[node], node)))
        for node, path in root_paths.items()
    ]
    nodes_by_root = defaultdict(list)
    for node, path in root_paths.items():
        nodes_by_root[path[-1]].append(node)
    assert_rows(
        cluster_by_shared_keys(
            frame("id int, a int, b int", *records), "id", [F.col("a"), F.col("b")]
        ),
        [
            (node, min(tree), len(tree))
            for tree in nodes_by_root.values()
            for node in tree
        ],
    )


def test_clustering_connects_long_chains_regardless_of_id_order(frame):
    rng = random.Random(8)
    ids = rng.sample(range(400), 400)
    # Adjacent records in the chain alternate between sharing the first and the second key.
    chain = [(ids[n], str(n // 2), str((n + 1) // 2)) for n in range(100)]
    keys = [None] * 200 + list(map(str, range(1000, 1300)))
    records = chain + [(n, rng.choice(keys), rng.choice(keys)) for n in ids[100:]]

    cluster_by_id = {record[0]: record[0] for record in records}
    for left in records:
        for right in records:
            if any(x is not None and x == y for x, y in zip(left[1:], right[1:])):
                target, source = sorted(
                    (cluster_by_id[left[0]], cluster_by_id[right[0]])
                )
                cluster_by_id = {
                    n: target if c == source else c for n, c in cluster_by_id.items()
                }
    cluster_sizes = Counter(cluster_by_id.values())

    actual_df = cluster_by_shared_keys(
        frame("id int, a string, b string", *records), "id", [F.col("a"), F.col("b")]
    )
    assert_rows(actual_df, [(n, c, cluster_sizes[c]) for n, c in cluster_by_id.items()])
