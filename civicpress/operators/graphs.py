"""Iterative graph algorithms, checkpointed to scratch tables to limit the cost of executor loss."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from civicpress.operators.joins import shuffle_skew_join
from civicpress.storage import ScratchTables, checkpointed, checkpoint_with_count

# Maximum number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000
# Approximate size of an adjacency list slice. Slicing spreads high-degree nodes across tasks.
NEIGHBOURS_PER_CHUNK = 10_000
ITERATIONS_PER_CHECKPOINT = 5


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` of undirected edges ``a``-``b`` to the minimum node of its ``component``.

    The minimum node itself and isolated nodes are omitted; see ``with_connected_component``. The
    large-star and small-star steps (Kiveris et al., "Connected components in MapReduce and beyond",
    2014) converge in few iterations even on long chains. Between iterations each task contracts
    its local components, which eliminates most of those iterations.
    """
    scratch = ScratchTables()
    while True:
        edges = scratch.write(_contract_local_components(edges, edges_per_chunk))
        scratch.release(keep_last=1)
        if _is_star_forest(edges):
            return edges.selectExpr("a AS node", "b AS component")
        edges = _small_star(scratch.write(_large_star(edges)))


def with_connected_component(
    nodes: DataFrame, column: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``: the minimum node in the connected component of the node in ``column``."""
    components = connected_components(edges).withColumnRenamed("node", column)
    return nodes.join(components, column, "left").withColumn(
        "component", coalesce("component", column)
    )


def _contract_local_components(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk of edges with one edge from each node to its local component's minimum."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
        nodes = pc.unique(endpoints).sort()
        a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(non_roots), nodes.take(parent[non_roots])], ["a", "b"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), edges_per_chunk):
                batch_slice = batch.slice(start, edges_per_chunk)
                if buffered_rows + len(batch_slice) > edges_per_chunk:
                    yield contract_chunk(pa.Table.from_batches(buffer))
                    buffer, buffered_rows = [], 0
                buffer.append(batch_slice)
                buffered_rows += len(batch_slice)
        if buffer:
            yield contract_chunk(pa.Table.from_batches(buffer))

    non_loop_edges = edges.select("a", "b").filter("a <> b")
    return non_loop_edges.hint("rebalance", "a").mapInArrow(
        contract_partition, non_loop_edges.schema
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(count("*").alias("degree"), F.min("b").alias("b"))
    )
    return nodes.filter("b < a AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. Edges satisfy ``a > b``."""
    min_neighbours = edges.groupBy(col("a").alias("b")).agg(F.min("b").alias("least"))
    joined = shuffle_skew_join(edges, min_neighbours, ["b"], "left")
    return joined.selectExpr("a", "coalesce(least, b) AS b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("least"))
    return shuffle_skew_join(edges, min_neighbours, ["a"]).selectExpr(
        "if(b = least, a, b) AS a", "least AS b"
    )


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    neighbours_per_slice: int = NEIGHBOURS_PER_CHUNK,
) -> DataFrame:
    """Run PageRank on distinct undirected edges ``a``-``b``; return ``node``, ``degree``, ``score``.

    Nodes are assigned integer ids first, so the iterations shuffle only numeric data.
    """
    scratch = ScratchTables()
    directed_edges = _symmetrize_edges(scratch.write(edges))
    nodes, node_count = checkpoint_with_count(
        directed_edges.groupBy(col("a").alias("node"))
        .agg(count("*").alias("degree"))
        .withColumn("id", monotonically_increasing_id())
        .withColumn("slices", ceil(col("degree") / neighbours_per_slice).cast("int"))
    )
    adjacency = checkpointed(
        directed_edges.join(
            nodes.selectExpr("node AS b", "struct(id, slices) AS neighbour"), "b"
        )
        .join(nodes.withColumnRenamed("node", "a"), "a")
        .groupBy("id", "degree", expr("pmod(hash(neighbour.id), slices) AS slice"))
        .agg(collect_list("neighbour").alias("neighbours"))
    )

    uniform_score = 1 / max(node_count, 1)
    new_score = ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
        "score"
    )
    scores = nodes.select("id", "slices", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = (
            scores.selectExpr(
                "id", "explode(sequence(0, slices - 1)) AS slice", "score"
            )
            .join(adjacency, ["id", "slice"])
            .selectExpr("inline(neighbours)", "score / degree AS share")
            .groupBy("id", "slices")
            .agg(new_score)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = scratch.write(scores)
            scratch.release(keep_last=1)
    return nodes.join(scores, "id").select("node", "degree", "score")


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow links from each unique ``source`` to its final ``target``, counting the ``hops``.

    ``target`` and ``hops`` are null for a source that leads into a cycle. Uses pointer jumping:
    each iteration doubles the distance covered and removes resolved chains from the working set.
    If an iteration resolves no chain, only cycles remain.
    """
    chains = links.selectExpr("source", "target", "1L AS hops", "false AS ended")
    resolved = chains.limit(0)
    unresolved_count = None
    scratch = ScratchTables()
    while True:
        successors = resolved.unionByName(chains).selectExpr(
            "source AS target", "struct(target, hops, ended) AS next"
        )
        prev_unresolved_count = unresolved_count
        extended, unresolved_count = scratch.write_counted(
            chains.join(successors, "target", "left").selectExpr(
                "source",
                "coalesce(next.target, target) AS target",
                "hops + coalesce(next.hops, 0) AS hops",
                "coalesce(next.ended, true) AS ended",
            ),
            ~col("ended"),
        )
        scratch.release(keep_last=1)
        if unresolved_count in (0, prev_unresolved_count):
            return resolved.unionByName(extended).selectExpr(
                "source",
                "if(ended, target, NULL) AS target",
                "if(ended, hops, NULL) AS hops",
            )
        resolved = resolved.unionByName(checkpointed(extended.filter("ended")))
        chains = extended.filter("NOT ended")
