"""k-d trees for range joins in low-dimensional subspaces (Bentley, 1975)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Cell(NamedTuple):
    number: int
    members: np.ndarray


class SplitNode(NamedTuple):
    """An internal node. ``lower`` holds points whose ``axis`` coordinate is at most ``value``."""

    axis: int
    value: float
    lower: SplitNode | Cell
    upper: SplitNode | Cell


def build_tree(
    points: np.ndarray, members: np.ndarray, max_depth: int, node_id: int = 1
) -> SplitNode | Cell:
    """Build a k-d tree of at most ``max_depth`` levels over ``points[members]``.

    Each node splits at the median of its highest-variance axis.
    """
    if max_depth <= 0 or len(members) < 2:
        return Cell(node_id, members)
    axis = int(points[members].var(axis=0).argmax())
    axis_values = points[members, axis]
    median = float(np.quantile(axis_values, 0.5, method="lower"))
    if median == axis_values.max():
        return Cell(node_id, members)
    return SplitNode(
        axis,
        median,
        build_tree(points, members[axis_values <= median], max_depth - 1, 2 * node_id),
        build_tree(
            points, members[axis_values > median], max_depth - 1, 2 * node_id + 1
        ),
    )


def assign_to_cells(
    tree: SplitNode | Cell,
    points: np.ndarray,
    members: np.ndarray,
    queries: np.ndarray,
    max_sq_distance: float,
) -> Iterator[tuple[Cell, np.ndarray, np.ndarray]]:
    """Yield each cell with the ``members`` inside it and the ``queries`` within range of it.

    Both are indices into ``points``. A query is in range if its squared distance to the cell is at
    most ``max_sq_distance``. Members also act as queries, but only against later cells, because
    searching in both directions would produce duplicate pairs.
    """

    def traverse(
        node: SplitNode | Cell,
        members: np.ndarray,
        queries: np.ndarray,
        bbox: np.ndarray,
    ):
        deltas = points[queries] - np.clip(points[queries], *bbox)
        queries = queries[np.einsum("ij,ij->i", deltas, deltas) <= max_sq_distance]
        if not len(members) and not len(queries):
            return
        if isinstance(node, Cell):
            yield node, members, queries
            return
        in_lower = points[members, node.axis] <= node.value
        lower_bbox, upper_bbox = bbox.copy(), bbox.copy()
        lower_bbox[1, node.axis] = upper_bbox[0, node.axis] = node.value
        upper_queries = np.concatenate((queries, members[in_lower]))
        yield from traverse(node.lower, members[in_lower], queries, lower_bbox)
        yield from traverse(node.upper, members[~in_lower], upper_queries, upper_bbox)

    root_bbox = np.tile(np.array([[-np.inf], [np.inf]], points.dtype), points.shape[1])
    return traverse(tree, members, queries, root_bbox)
