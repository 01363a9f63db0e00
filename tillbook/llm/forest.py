"""A random projection forest over the unit vectors local to one task."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np


class SplitNode(NamedTuple):
    """A splitting hyperplane and its two children, each a split node or a leaf array of row indices."""

    normal: np.ndarray
    offset: float
    below: SplitNode | np.ndarray
    above: SplitNode | np.ndarray


def build_tree(
    vectors: np.ndarray, indices: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> SplitNode | np.ndarray:
    """Recursively split the rows along the direction between two randomly chosen ones until they fit in a leaf.

    Splitting at the median keeps the tree balanced, even with many duplicate vectors.
    """
    if len(indices) <= leaf_size:
        return indices
    pivot_a, pivot_b = vectors[indices[rng.integers(len(indices), size=2)]]
    normal = (
        pivot_a - pivot_b
        if (pivot_a != pivot_b).any()
        else rng.standard_normal(len(pivot_a))
    )
    normal /= np.linalg.norm(normal)
    projections = vectors[indices] @ normal
    mid = len(indices) // 2
    order = np.argpartition(projections, mid)
    below, above = (
        build_tree(vectors, indices[side], leaf_size, rng)
        for side in (order[:mid], order[mid:])
    )
    return SplitNode(normal, float(projections[order[mid]]), below, above)


def iter_leaves_best_first(
    trees: list[SplitNode | np.ndarray], query: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the leaves of all trees in best-first order.

    The trees share one priority queue of unexplored branches. A branch's cost is the sum of squared distances
    from the query to the hyperplanes that must be crossed to reach it.
    """
    tiebreaker = count()
    queue = [(0.0, next(tiebreaker), tree) for tree in trees]
    while queue:
        cost, _, node = heappop(queue)
        while isinstance(node, tuple):
            normal, offset, below, above = node
            margin = float(normal.dot(query)) - offset
            node, far_child = (above, below) if margin >= 0 else (below, above)
            heappush(queue, (cost + margin * margin, next(tiebreaker), far_child))
        yield node
