"""Near-duplicate document detection using SimHash and exact vantage-point tree search.

A tree built on a sample partitions the distinct fingerprints into shards. Fingerprints near a
boundary are replicated to the shards across it. Each task then builds a local tree. Pruning relies
only on the triangle inequality, so the sample affects performance but never the result.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from civicpress.llm.batches import select_id_and_text, slice_batches, normalize_texts
from civicpress.llm.row_ids import with_surrogate_ids, restore_original_ids
from civicpress.llm.sampling import bounded_sample
from civicpress.llm.tiles import UnionFind, Tile, tiled_self_join
from civicpress.llm.vantage_tree import route_to_leaves, build_tree, hamming_distance
from civicpress.operators.graphs import with_connected_component
from civicpress.storage import checkpointed, checkpoint_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Maximum number of fingerprints sampled to build the sharding tree.
SAMPLE_SIZE = 2**16
FINGERPRINTS_PER_SHARD = 2**18
MIN_SHARDS = 16
FINGERPRINTS_PER_LEAF = 128

_BATCH_BYTES = 2**22
_SHINGLES_PER_BATCH = 2**16
_DISTANCES_PER_BATCH = 2**16
_EMPTY_INDICES = np.empty(0, np.int64)


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit SimHash in ``bits``.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, including repeats. A text shorter than ``shingle_words``
    forms a single shingle, and null or blank text has a fingerprint of zero.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BATCH_BYTES):
            texts = normalize_texts(batch["text"]).cast(pa.large_binary()).to_pylist()
            bits = b"".join(_compute_simhash(text, shingle_words) for text in texts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "bits": np.frombuffer(bits, "<i8")}
            )

    return select_id_and_text(documents).mapInArrow(
        hash_batches, "doc_id long, bits long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    if not text:
        return bytes(8)
    boundaries = np.flatnonzero(np.frombuffer(b" %b " % text, np.uint8) == ord(" "))
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width]
    stops = boundaries[width:] - 1
    bit_counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[chunk].tolist(), stops[chunk].tolist())
        hashes = b"".join(
            [digest(text[start:stop], HASH_SEED) for start, stop in spans]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    return np.packbits(2 * bit_counts > len(starts))[::-1].tobytes()


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    per_shard: int = FINGERPRINTS_PER_SHARD,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return each ``doc_id`` with its hex ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Each connected
    component is identified by its minimum ``doc_id``, which is the document kept. Null and blank
    texts have fingerprint zero and match like any other. Fingerprints are deduplicated for
    matching, but duplicate input rows are preserved in the output. A null id stays null, and its
    surrogate id (see ``row_ids``) identifies the component if there is no smaller id. Other columns
    are ignored, and empty input returns an empty result.
    """
    fingerprints = checkpointed(
        compute_fingerprints(with_surrogate_ids(documents), shingle_words)
    )
    distinct_df, row_count = _deduplicate_fingerprints(fingerprints)

    def find_spanning_edges(tile: Tile) -> pa.Table:
        union_find = UnionFind(len(tile.ids))
        for left, right in _iter_matching_pairs(tile, max_distance):
            union_find.link(left, right)
        roots = tile.ids[union_find.roots()]
        return pa.table({"a": tile.ids, "b": roots}).filter(roots != tile.ids)

    edges = _self_join_shards(
        distinct_df,
        row_count,
        find_spanning_edges,
        max_distance,
        per_shard,
        sample_size,
    )
    groups = fingerprints.join(
        with_connected_component(distinct_df, "id", edges), "bits"
    ).select(
        "doc_id",
        lpad(lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        col("component").alias("component_id"),
        (col("component") == col("doc_id")).alias("kept"),
    )
    return restore_original_ids(groups, documents)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    per_shard: int = FINGERPRINTS_PER_SHARD,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return all matching pairs of distinct fingerprints as ids ``a`` < ``b``.

    Each fingerprint is identified by its minimum ``doc_id``. Use this to inspect why documents were
    grouped; the output is quadratic in the size of a dense group. Rows with a null id are dropped,
    so apply ``with_surrogate_ids`` before fingerprinting to include them.
    """

    def find_all_edges(tile: Tile) -> pa.Table:
        pairs = [
            (_EMPTY_INDICES, _EMPTY_INDICES),
            *_iter_matching_pairs(tile, max_distance),
        ]
        a, b = np.sort(tile.ids[np.concatenate(pairs, axis=1)], axis=0)
        return pa.table({"a": a, "b": b})

    non_null_df = fingerprints.filter("doc_id IS NOT NULL")
    return _self_join_shards(
        *_deduplicate_fingerprints(non_null_df),
        find_all_edges,
        max_distance,
        per_shard,
        sample_size
    )


def _deduplicate_fingerprints(fingerprints: DataFrame) -> tuple[DataFrame, int]:
    return checkpoint_with_count(
        fingerprints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    )


def _self_join_shards(
    distinct_df: DataFrame,
    row_count: int,
    compare: Callable[[Tile], pa.Table],
    max_distance: int,
    per_shard: int,
    sample_size: int,
) -> DataFrame:
    sample = bounded_sample(distinct_df, "id", sample_size, row_count).toArrow()
    depth = math.ceil(math.log2(max(row_count / per_shard, MIN_SHARDS)))
    shard_tree = build_tree(
        _to_fingerprint_array(sample), np.arange(len(sample)), depth
    )

    def route(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        assignments = route_to_leaves(
            shard_tree,
            _to_fingerprint_array(rows),
            np.arange(len(rows)),
            _EMPTY_INDICES,
            max_distance,
        )
        return (
            (leaf.number, primaries, replicas)
            for leaf, primaries, replicas in assignments
        )

    return tiled_self_join(
        distinct_df, row_count, sample, route, compare, "a long, b long", 4 * per_shard
    )


def _to_fingerprint_array(rows: pa.Table) -> np.ndarray:
    return rows["bits"].to_numpy().view(np.uint64)


def _iter_matching_pairs(
    tile: Tile, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of a tile's matching pairs in batches of bounded size."""
    if not len(tile.left):
        return
    points = _to_fingerprint_array(tile.rows)
    tree = build_tree(
        points, tile.left, math.ceil(math.log2(len(tile.left) / FINGERPRINTS_PER_LEAF))
    )
    for leaf, _, queries in route_to_leaves(
        tree, points, _EMPTY_INDICES, tile.right, max_distance
    ):
        leaf_points = points[leaf.members, None]
        batch_size = max(_DISTANCES_PER_BATCH // len(leaf_points), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            matches = np.flatnonzero(
                hamming_distance(leaf_points, points[batch]) <= max_distance
            )
            if len(matches):
                left = leaf.members[matches // len(batch)]
                right = batch[matches % len(batch)]
                keep_mask = tile.meets(left, right)
                yield left[keep_mask], right[keep_mask]
