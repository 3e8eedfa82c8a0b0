"""Self-joins on a table that an index has partitioned into overlapping shards.

Each row has one primary shard, where it is flagged ``resident``, and is replicated to the later
shards that may contain a match. Each shard compares its primary rows against its primary and
replica rows. This work is split into tiles with a bounded number of rows per side, so dense regions
increase the number of tasks rather than their size.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

# Maps a batch of rows to (shard number, primary row indices, replica row indices) tuples.
Router = Callable[[pa.Table], Iterable[tuple[int, np.ndarray, np.ndarray]]]

_TILE_ASSIGNMENT_SCHEMA = (
    "shard long, resident boolean, left_parts long, right_parts long"
)


class Tile:
    """Rows sorted by ``id``, with ``left`` and ``right`` indexing the two sides of the join."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by("id")
        self.shard = rows["shard"][0].as_py()
        self.ids = self.rows["id"].to_numpy()
        self.left = np.flatnonzero(self.rows["on_left"].to_numpy())
        self.right = np.flatnonzero(self.rows["on_right"].to_numpy())
        self._turn = np.where(
            self.rows["resident"].to_numpy(), np.arange(len(rows)), len(rows)
        )

    def meets(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs to keep.

        A pair of primary rows appears in both orders, so only the one in id order is kept.
        """
        return left < self._turn[right]


def tiled_self_join(
    df: DataFrame,
    row_count: int,
    sample: pa.Table,
    route: Router,
    compare: Callable[[Tile], pa.Table],
    schema: str,
    rows_per_side: int,
) -> DataFrame:
    """Apply ``compare`` to every tile of ``df`` and return the combined results.

    ``df`` must have ``row_count`` rows, each with a unique ``id``. ``sample`` is only used to
    choose the number of tiles per shard; all rows are routed.
    """
    scale = row_count / max(len(sample), 1) / rows_per_side
    parts_by_shard = {
        shard: (
            max(math.ceil(len(primaries) * scale), 1),
            max(math.ceil((len(primaries) + len(replicas)) * scale), 1),
        )
        for shard, primaries, replicas in route(sample)
    }

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, primaries, replicas in route(pa.Table.from_batches([batch])):
                rows = batch.take(np.concatenate((primaries, replicas)))
                left_parts, right_parts = parts_by_shard.get(shard, (1, 1))
                assignment = {
                    "shard": np.full(len(rows), shard),
                    "resident": np.arange(len(rows)) < len(primaries),
                    "left_parts": np.full(len(rows), left_parts),
                    "right_parts": np.full(len(rows), right_parts),
                }
                yield pa.record_batch(
                    dict(zip(rows.schema.names, rows.columns)) | assignment
                )

    sharded_df = df.mapInArrow(
        assign_shards,
        StructType([*df.schema, *StructType.fromDDL(_TILE_ASSIGNMENT_SCHEMA)]),
    )
    tile_row = "pmod(xxhash64(id, 0), left_parts)"
    tile_col = "pmod(xxhash64(id, 1), right_parts)"
    tiles_expr = f"""inline(array_union(
        transform(sequence(0L, left_parts - 1), i -> named_struct('i', i, 'j', {tile_col})),
        transform(
            if(resident, sequence(0L, right_parts - 1), array()),
            j -> named_struct('i', {tile_row}, 'j', j))))"""
    side_flags = [
        expr(f"resident AND i = {tile_row}").alias("on_left"),
        expr(f"j = {tile_col}").alias("on_right"),
    ]
    return (
        sharded_df.selectExpr("*", tiles_expr)
        .select(*df.columns, "shard", "i", "j", "resident", *side_flags)
        .groupBy("shard", "i", "j")
        .applyInArrow(lambda rows: compare(Tile(rows)), schema)
    )


class UnionFind:
    """Union-find over the rows of a tile, which reduces any number of edges to one per row."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self._find(a), self._find(b)
            disjoint = a != b
            a, b = a[disjoint], b[disjoint]
            np.minimum.at(self._parents, np.maximum(a, b), np.minimum(a, b))

    def roots(self) -> np.ndarray:
        """Return the smallest row index in each row's connected component."""
        return self._find(np.arange(len(self._parents)))

    def _find(self, nodes: np.ndarray) -> np.ndarray:
        parents = self._parents
        roots = parents[nodes]
        while (parents[roots] != roots).any():
            parents[roots] = parents[parents[roots]]
            roots = parents[roots]
        parents[nodes] = roots
        return roots
