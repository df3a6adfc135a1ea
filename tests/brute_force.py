"""Brute-force reference implementations of the graph algorithms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


def groups_of(edges: Iterable[tuple]) -> list[list]:
    """Return the connected components as a sorted list of sorted node lists."""
    components: list[set] = []
    for edge in edges:
        overlapping = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return sorted(map(sorted, components))


def page_rank(nodes: Sequence, edges: Iterable[tuple], damping: float) -> np.ndarray:
    """Compute the PageRank stationary distribution by solving a dense linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )


def within_one_edit(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most 1."""
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(shorter, longer)) <= 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
