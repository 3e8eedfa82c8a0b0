"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of candidate vantage points evaluated per node.
VANTAGE_CANDIDATES = 4


class LeafNode(NamedTuple):
    number: int
    members: np.ndarray


class SplitNode(NamedTuple):
    """``inner`` has the fingerprints within ``radius`` of ``vantage``, and ``outer`` the rest."""

    vantage: np.uint64
    radius: int
    inner: SplitNode | LeafNode
    outer: SplitNode | LeafNode


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def build_tree(
    points: np.ndarray, indices: np.ndarray, depth: int, node_id: int = 1
) -> SplitNode | LeafNode:
    """Build a tree of at most ``depth`` levels over ``points[indices]``, which must be distinct."""
    if depth <= 0 or len(indices) < 2:
        return LeafNode(node_id, indices)
    node_points = points[indices]
    candidates = node_points[:: -(-len(node_points) // VANTAGE_CANDIDATES)]
    _, vantage, radius = min(
        _find_balanced_split(node_points, vantage) for vantage in candidates
    )
    is_inside = hamming_distance(node_points, vantage) <= radius
    return SplitNode(
        vantage,
        radius,
        build_tree(points, indices[is_inside], depth - 1, 2 * node_id),
        build_tree(points, indices[~is_inside], depth - 1, 2 * node_id + 1),
    )


def _find_balanced_split(
    points: np.ndarray, vantage: np.uint64
) -> tuple[int, np.uint64, int]:
    imbalance = np.abs(
        2 * np.cumsum(np.bincount(hamming_distance(points, vantage))) - len(points)
    )
    return int(imbalance.min()), vantage, int(imbalance.argmin())


def route_to_leaves(
    tree: SplitNode | LeafNode,
    points: np.ndarray,
    primaries: np.ndarray,
    replicas: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[LeafNode, np.ndarray, np.ndarray]]:
    """Yield each leaf with its assigned ``primaries`` and the ``replicas`` that must search it.

    By the triangle inequality, two fingerprints' distances to a vantage point differ by at most the
    distance between them, so a replica can skip a subtree more than ``max_distance`` away. A
    primary point just inside a boundary is replicated to the outer subtree. Replicating in the
    other direction would only find the same pairs again.
    """
    if not len(primaries) and not len(replicas):
        return
    if isinstance(tree, LeafNode):
        yield tree, primaries, replicas
        return
    primary_distances = hamming_distance(points[primaries], tree.vantage)
    replica_distances = hamming_distance(points[replicas], tree.vantage)
    is_inside = primary_distances <= tree.radius
    inner_replicas = replicas[replica_distances <= tree.radius + max_distance]
    outer_replicas = replicas[replica_distances > tree.radius - max_distance]
    new_replicas = primaries[
        is_inside & (primary_distances > tree.radius - max_distance)
    ]
    yield from route_to_leaves(
        tree.inner, points, primaries[is_inside], inner_replicas, max_distance
    )
    yield from route_to_leaves(
        tree.outer,
        points,
        primaries[~is_inside],
        np.concatenate((outer_replicas, new_replicas)),
        max_distance,
    )
