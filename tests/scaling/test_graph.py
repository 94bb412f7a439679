"""Tests for graph algorithms, checked against a pure-Python breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise

from auditlens.scaling.graph import connected_components, bfs_hop_counts
from tests.builders import make_df, collect_sorted_rows


def compute_shortest_distances(edges, start):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_handles_long_paths_hubs_and_self_loops(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(200, 400), 200)),
        *((499, leaf) for leaf in range(400, 499)),
        *((rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)),
        (900, 900),
    ]
    component_by_node = {
        node: min(compute_shortest_distances(edges, node))
        for edge in edges
        for node in edge
    }
    expected = sorted(
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, edges * 2, "a int, b int"))
        )
        == expected
    )


def test_bfs_returns_hop_count_and_nearest_origin(spark):
    rng = random.Random(6)
    memberships = [
        (f"m{rng.randrange(120)}", f"g{rng.randrange(120)}") for _ in range(190)
    ]
    origins = [f"g{index}" for index in range(8)] + ["g0", "unused", None]

    candidates_by_member = defaultdict(list)
    for origin in filter(None, origins):
        for node, distance in compute_shortest_distances(memberships, origin).items():
            if distance % 2:
                candidates_by_member[node].append(((distance + 1) // 2, origin))
    expected = sorted(
        (member, *min(candidates))
        for member, candidates in candidates_by_member.items()
    )
    assert max(hops for _, hops, _ in expected) > 4

    memberships_df = make_df(spark, memberships, "member string, group string")
    hops_df = bfs_hop_counts(
        memberships_df, make_df(spark, zip(origins), "group string")
    )
    assert collect_sorted_rows(hops_df, "member", "hops", "origin") == expected
