"""Brute-force reference implementations for verifying the distributed algorithms."""

import csv
import io
import math
from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

Point = tuple[float, float]


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b, 1):
            substitution_cost = prev_costs[column - 1] + (char_a != char_b)
            costs.append(min(prev_costs[column] + 1, costs[-1] + 1, substitution_cost))
    return costs[-1]


def find_similar_pairs(
    texts: Iterable[str], threshold: float
) -> list[tuple[str, str, float]]:
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    pairs = combinations(sorted(text for text in trigrams if trigrams[text]), 2)
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def _build_adjacency(edges: Iterable[tuple]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    adjacency = _build_adjacency(edges)
    unvisited = set(nodes)
    components = []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        components.append(component)
    return components


def page_rank(
    edges: Iterable[tuple], iterations: int
) -> list[tuple[Hashable, int, float]]:
    adjacency = _build_adjacency(edges)
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        contributions = {
            node: score / len(adjacency[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(contributions[neighbour] for neighbour in neighbours)
            for node, neighbours in adjacency.items()
        }
    return [(node, len(adjacency[node]), score) for node, score in scores.items()]


def haversine_metres(a: Point, b: Point) -> float:
    hav_lat, hav_lng = (math.sin(math.radians(x - y) / 2) ** 2 for x, y in zip(a, b))
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return (
        2
        * 6_371_000
        * math.asin(min(1.0, math.sqrt(hav_lat + hav_lng * cos_lat_product)))
    )


def find_density_clusters(
    points: set[Point], radius: float, min_points: int
) -> list[tuple]:
    neighbours = {
        a: {b for b in points if haversine_metres(a, b) <= radius} for a in points
    }
    core_points = {point for point in points if len(neighbours[point]) >= min_points}
    edges = [
        (point, neighbour)
        for point in core_points
        for neighbour in neighbours[point] & core_points
    ]
    labels = {
        point: min(cluster)
        for cluster in find_connected_components(core_points, edges)
        for point in cluster
    }
    rows = []
    for point in points:
        label = min(
            (labels[neighbour] for neighbour in neighbours[point] & core_points),
            default=None,
        )
        rows.append(
            (
                *point,
                "core" if point in core_points else "border" if label else "noise",
                label,
            )
        )
    return rows


def parse_csv_records(body: str) -> list[list[str | None]] | None:
    """Parse CSV records with empty cells as None. Return None if malformed (e.g. unclosed quote)."""
    try:
        records = list(csv.reader(io.StringIO(body, newline=""), strict=True))
    except csv.Error:
        return None
    return [[cell or None for cell in cells] for cells in records if cells]
