"""Brute-force reference implementations of graph algorithms on `(src, dst)` edge lists."""

from __future__ import annotations

from collections import Counter, defaultdict


def get_vertices(edges) -> set:
    return {vertex for edge in edges for vertex in edge}


def reverse_edges(edges) -> list:
    return [(dst, src) for src, dst in edges]


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def bfs_distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for successor in adjacency[vertex] - distances.keys():
            distances[successor] = distances[vertex] + 1
            queue.append(successor)
    return distances


def label_strong_components(edges) -> dict:
    successors = build_adjacency(edges)
    predecessors = build_adjacency(reverse_edges(edges))
    labels = {}
    for vertex in sorted(get_vertices(edges)):
        if vertex not in labels:
            component = (
                bfs_distances(successors, vertex).keys()
                & bfs_distances(predecessors, vertex).keys()
            )
            labels |= dict.fromkeys(component, vertex)
    return labels


def label_weak_components(edges) -> dict:
    return label_strong_components([*edges, *reverse_edges(edges)])


def pagerank(edges, iterations: int, vertices=None) -> dict:
    out_degrees = Counter(src for src, _ in edges)
    edge_weights = Counter(edges)
    ranks = dict.fromkeys(vertices or get_vertices(edges), 1.0)
    for _ in range(iterations):
        next_ranks = dict.fromkeys(ranks, 0.15)
        for (src, dst), weight in edge_weights.items():
            next_ranks[dst] += 0.85 * weight * ranks[src] / out_degrees[src]
        ranks = next_ranks
    scale = len(ranks) / sum(ranks.values())
    return {vertex: rank * scale for vertex, rank in ranks.items()}
