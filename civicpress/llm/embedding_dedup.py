"""Exact near-duplicate detection for embeddings using a pigeonhole join over subspaces.

Unit vectors with cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``.
After rotating them and splitting the coordinates into blocks, their squared distance in at least
one block is within that block's share of the total. Each block can therefore be range-joined
independently without false negatives, and candidate pairs are verified on the full vectors. Tasks
verify candidates locally and emit link counts and a spanning forest instead of individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from civicpress.llm.kd_tree import assign_to_cells, build_tree
from civicpress.llm.row_ids import id_or_surrogate
from civicpress.llm.sampling import bounded_sample
from civicpress.llm.tiles import UnionFind, Tile, tiled_self_join
from civicpress.operators.graphs import with_connected_component
from civicpress.session import create_literal_df
from civicpress.storage import ScratchTables, checkpointed

MIN_COSINE = 0.9
BLOCK_DIMENSIONS = 8
VECTORS_PER_CELL = 2**14
# Maximum vector components sampled to build the k-d trees, rounded down to whole vectors.
SAMPLE_COMPONENTS = 2**20

# Approximate number of vector components on each side of a tile, regardless of dimensionality.
_COMPONENTS_PER_SIDE = 2**22
_VECTORS_PER_LEAF = 256
_DISTANCES_PER_STEP = 2**17
# Rotated coordinates are quantized to multiples of 1 / _GRID. This makes squared distances exact
# in single precision, so all tasks agree on which block is the first to find a pair.
_GRID = 2**10
_FINE_GRID = 2**24
_LINKS_SCHEMA = "id long, links long, root long"
_EMPTY_INDICES = np.empty(0, np.int64)


class Subspaces(NamedTuple):
    """A rotation matrix, its coordinate ``blocks``, and a squared-distance threshold per block."""

    rotation: np.ndarray
    blocks: list[slice]
    budgets: list[float]
    min_cosine: float

    @classmethod
    def drawn(
        cls, dimensions: int, block_dimensions: int, min_cosine: float
    ) -> Subspaces:
        """Build subspaces with a random rotation, spreading variance so each block is selective."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimensions, dimensions))
        )
        starts = range(0, dimensions, block_dimensions)
        widths = [min(block_dimensions, dimensions - start) for start in starts]
        # Quantization can shift a coordinate difference by slightly more than one grid step.
        radius = _GRID * math.sqrt((2 - 2 * min_cosine) / dimensions) + 1.1
        return cls(
            np.rint(rotation * _FINE_GRID),
            [slice(start, start + width) for start, width in zip(starts, widths)],
            [math.ceil(width * radius**2) for width in widths],
            min_cosine,
        )

    def coordinates(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the rotated unit vectors by block. Integer values keep the product exact."""
        unit_vectors = np.rint(
            vectors * (_FINE_GRID / np.linalg.norm(vectors, axis=1, keepdims=True))
        )
        return [
            np.rint(
                unit_vectors @ self.rotation[:, block] * (_GRID / _FINE_GRID**2)
            ).astype(np.float32)
            for block in self.blocks
        ]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_dimensions: int = BLOCK_DIMENSIONS,
    per_cell: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two ``embedding`` vectors of the same length are linked if their double-precision cosine
    similarity is at least ``min_cosine``. Each connected component is identified by its minimum
    ``vec_id``, which is the one kept. Null, empty and zero vectors have no links, nor do vectors
    with a null or non-finite element. Identical vectors are deduplicated for the search and linked
    to each other; a duplicate row counts as another copy. A null id stays null, and its surrogate
    id (see ``row_ids``) identifies the component if it is the minimum. Other columns are ignored,
    and empty input returns an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    row_id = id_or_surrogate("vec_id", "embedding").alias("own_id")
    vectors_df = embeddings.select(col("vec_id").cast("long"), row_id, "embedding")
    is_valid = expr("""coalesce(forall(embedding, x -> abs(x) < double('inf'))
            AND exists(embedding, x -> x <> 0), false)""")
    with ScratchTables() as scratch:
        distinct_df = scratch.write(
            vectors_df.filter(is_valid)
            .groupBy("embedding")
            .agg(F.min("own_id").alias("id"), count("*").alias("copies"))
        )
        link_dfs = [
            _search_neighbors(
                distinct_df,
                num_vectors,
                Subspaces.drawn(size, block_dimensions, min_cosine),
                per_cell,
            )
            for size, num_vectors in distinct_df.groupBy(F.size("embedding"))
            .count()
            .collect()
            if num_vectors > 1
        ]
        empty_df = create_literal_df(embeddings.sparkSession, [], _LINKS_SCHEMA)
        links_df = scratch.write(reduce(DataFrame.union, link_dfs, empty_df))
        link_counts_df = distinct_df.join(
            links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        components_df = with_connected_component(
            link_counts_df, "id", links_df.selectExpr("id AS a", "root AS b")
        )
        return checkpointed(
            vectors_df.join(components_df, "embedding", "left").selectExpr(
                "vec_id",
                "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
                "coalesce(component, own_id) AS component_id",
                "coalesce(component, own_id) = own_id AS kept",
            )
        )


def _search_neighbors(
    distinct_df: DataFrame, num_vectors: int, subspaces: Subspaces, per_cell: int
) -> DataFrame:
    """Return partial link counts and roots for vectors with the dimensionality of ``subspaces``."""
    dimensions = len(subspaces.rotation)
    num_blocks = len(subspaces.blocks)
    vectors_df = distinct_df.filter(F.size("embedding") == dimensions)
    sample = bounded_sample(
        vectors_df, "id", SAMPLE_COMPONENTS // dimensions, num_vectors
    ).toArrow()
    rows_per_side = min(4 * per_cell, max(_COMPONENTS_PER_SIDE // dimensions, 1))
    depth = math.ceil(math.log2(num_vectors / min(per_cell, rows_per_side)))
    trees = [
        build_tree(points, np.arange(len(sample)), depth)
        for points in subspaces.coordinates(_to_scaled_matrix(sample, dimensions))
    ]

    def assign_shards(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        all_indices = np.arange(len(table))
        for block_index, points in enumerate(
            subspaces.coordinates(_to_scaled_matrix(table, dimensions))
        ):
            tree = trees[block_index]
            max_sq_distance = subspaces.budgets[block_index]
            for cell, members, queries in assign_to_cells(
                tree, points, all_indices, _EMPTY_INDICES, max_sq_distance
            ):
                yield cell.number * num_blocks + block_index, members, queries

    def count_links(tile: Tile) -> pa.Table:
        copies = tile.rows["copies"].to_numpy()
        link_counts = np.zeros(len(copies), np.int64)
        union_find = UnionFind(len(copies))
        for left, right in _verified_pairs(tile, tile.shard % num_blocks, subspaces):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_find.link(left, right)
        result = pa.table(
            {"id": tile.ids, "links": link_counts, "root": tile.ids[union_find.roots()]}
        )
        return result.filter(link_counts > 0)

    return tiled_self_join(
        vectors_df,
        num_vectors,
        sample,
        assign_shards,
        count_links,
        _LINKS_SCHEMA,
        rows_per_side,
    )


def _to_scaled_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two so squaring cannot overflow."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(table), dimensions)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents, out=vectors)


def _verified_pairs(
    tile: Tile, block_index: int, subspaces: Subspaces
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's linked row pairs in bounded batches, skipping those an earlier block finds."""
    if not len(tile.left):
        return
    vectors = _to_scaled_matrix(tile.rows, len(subspaces.rotation))
    norms = np.linalg.norm(vectors, axis=1)
    points = subspaces.coordinates(vectors)

    def in_range(block: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = points[block][left], points[block][right]
        a = np.column_stack(
            (-2 * a, np.einsum("ij,ij->i", a, a), np.ones(len(a), a.dtype))
        )
        b = np.column_stack((b, np.ones(len(b), b.dtype), np.einsum("ij,ij->i", b, b)))
        return a @ b.T <= subspaces.budgets[block]

    tree = build_tree(
        points[block_index],
        tile.left,
        math.ceil(math.log2(len(tile.left) / _VECTORS_PER_LEAF)),
    )
    assignments = assign_to_cells(
        tree,
        points[block_index],
        _EMPTY_INDICES,
        tile.right,
        subspaces.budgets[block_index],
    )
    for cell, _, queries in assignments:
        batch_size = max(_DISTANCES_PER_STEP // len(cell.members), 1)
        for start in range(0, len(queries), batch_size):
            left, right = cell.members, queries[start : start + batch_size]
            left, right, mask = _drop_empty_rows_and_columns(
                left, right, in_range(block_index, left, right)
            )
            left, right, mask = _drop_empty_rows_and_columns(
                left, right, mask & tile.meets(left[:, None], right)
            )
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            left, right, mask = _drop_empty_rows_and_columns(
                left, right, mask & (cosines >= subspaces.min_cosine)
            )
            for earlier_block in range(block_index):
                if len(left):
                    unseen_mask = mask & ~in_range(earlier_block, left, right)
                    left, right, mask = _drop_empty_rows_and_columns(
                        left, right, unseen_mask
                    )
            rows, columns = np.nonzero(mask)
            yield left[rows], right[columns]


def _drop_empty_rows_and_columns(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop all-false rows and columns from a pair mask and its corresponding index arrays."""
    rows, columns = mask.any(axis=1), mask.any(axis=0)
    return left[rows], right[columns], mask[rows][:, columns]
