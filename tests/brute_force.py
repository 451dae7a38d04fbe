"""Brute-force reference implementations of the graph algorithms, used to verify the Spark operators."""

from __future__ import annotations

import heapq

import numpy as np

Edges = list[tuple[int, int]]
Adjacency = dict[int, set[int]]


def build_directed_adjacency(edges: Edges) -> Adjacency:
    adjacency = {node: set() for edge in edges for node in edge}
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def build_undirected_adjacency(edges: Edges) -> Adjacency:
    symmetric_adjacency = build_directed_adjacency(
        [*edges, *((dst, src) for src, dst in edges)]
    )
    return {
        node: neighbours - {node} for node, neighbours in symmetric_adjacency.items()
    }


def compute_distances(adjacency: Adjacency, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def strongly_connected_components(edges: Edges) -> dict[int, frozenset[int]]:
    forward = build_directed_adjacency(edges)
    backward = build_directed_adjacency([(dst, src) for src, dst in edges])
    components = {}
    for node in forward:
        if node not in components:
            may_be_in_cycle = forward[node] and backward[node]
            members = (
                compute_distances(forward, node).keys()
                & compute_distances(backward, node).keys()
                if may_be_in_cycle
                else {node}
            )
            components |= dict.fromkeys(members, frozenset(members))
    return components


def core_numbers(adjacency: Adjacency) -> dict[int, int]:
    degrees = {node: len(neighbours) for node, neighbours in adjacency.items()}
    heap = sorted((degree, node) for node, degree in degrees.items())
    cores, current_core = {}, 0
    while heap:
        degree, node = heapq.heappop(heap)
        if node not in cores:
            cores[node] = current_core = max(current_core, degree)
            for neighbour in adjacency[node]:
                degrees[neighbour] -= 1
                heapq.heappush(heap, (degrees[neighbour], neighbour))
    return cores


def pagerank(edges: Edges) -> dict[int, float]:
    nodes, src, dst = _index_edges(edges)
    out_degree = np.bincount(src, minlength=len(nodes))
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(dst, score[src] / out_degree[src], len(nodes))
        score = 0.15 / len(nodes) + 0.85 * (
            contributions + score[out_degree == 0].sum() / len(nodes)
        )
    return dict(zip(nodes, score.tolist()))


def compute_hits(edges: Edges, iterations: int = 20) -> list[tuple[int, float, float]]:
    nodes, src, dst = _index_edges(edges)
    hub = np.ones(len(nodes))
    for _ in range(iterations):
        authority = np.bincount(dst, hub[src], len(nodes))
        hub = np.bincount(src, authority[dst], len(nodes))
    return list(
        zip(nodes, (hub / hub.sum()).tolist(), (authority / authority.sum()).tolist())
    )


def summarize_all_pairs(
    edges: Edges, max_hops: int = 15
) -> tuple[dict[int, float], list[int]]:
    """Return each node's betweenness and the cumulative counts of ordered pairs within 1 to ``max_hops`` hops."""
    nodes, src, dst = _index_edges([*edges, *((b, a) for a, b in edges)])
    n = len(nodes)
    betweenness = np.zeros(n)
    pair_counts = np.zeros(max_hops + 1, int)
    for source in range(n):
        depth = np.full(n, -1)
        n_paths = np.zeros(n)
        levels = []
        depth[source], n_paths[source] = 0, 1
        for hops in range(1, max_hops + 1):
            frontier_edges = np.flatnonzero((depth[src] == hops - 1) & (depth[dst] < 0))
            depth[dst[frontier_edges]] = hops
            n_paths += np.bincount(dst[frontier_edges], n_paths[src[frontier_edges]], n)
            levels.append((src[frontier_edges], dst[frontier_edges]))
        dependency = np.zeros(n)
        for parents, children in reversed(levels[1:]):
            dependency += np.bincount(
                parents,
                n_paths[parents] / n_paths[children] * (1 + dependency[children]),
                n,
            )
        betweenness += dependency
        pair_counts += np.bincount(depth[depth >= 0], minlength=max_hops + 1)
    return (
        dict(zip(nodes, (betweenness / max(n * (n - 1), 1)).tolist())),
        pair_counts.cumsum()[1:].tolist(),
    )


def _index_edges(edges: Edges) -> tuple[list[int], np.ndarray, np.ndarray]:
    nodes, indices = np.unique(
        np.array(sorted(set(edges)), dtype=np.int64), return_inverse=True
    )
    src, dst = indices.reshape(-1, 2).T
    return nodes.tolist(), src, dst
