"""In-memory reference implementations of the graph algorithms."""

import heapq
from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def page_rank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank from (source, target, weight) edges by solving directly for the stationary distribution."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    if not nodes:
        return {}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transitions.T, teleport
            ).tolist(),
        )
    )


def shortest_distances(edges: Iterable[tuple], start) -> dict:
    """Run Dijkstra's algorithm from ``start`` over (source, target, length) edges."""
    adjacency = defaultdict(list)
    for source, target, length in edges:
        adjacency[source].append((target, length))
    distances, queue = {}, [(0, start)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for target, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, target))
    return distances


def components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    connected_components = []
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        connected_components.append(component)
        unvisited -= component
    return connected_components
