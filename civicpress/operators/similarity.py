"""Exact edit-distance join that avoids a cross join.

Strings are bucketed so that every matching pair shares a bucket. An oversized bucket, such as all
names ending in "coffee", is split again on the remaining characters, so no candidate is ever
dropped. Each string also carries a 64-bit character bitmask (Sandes et al., "Bitmap filter", 2020).
Similar strings have similar bitmasks, which lets the join condition prune most non-matching pairs
within a bucket.
"""

from collections.abc import Callable, Sequence
from functools import partial
from string import ascii_lowercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, levenshtein, lit, struct, xxhash64

from civicpress.operators.aggregates import union_batches
from civicpress.operators.columns import evaluate_once
from civicpress.operators.filters import drop_nulls
from civicpress.session import run_concurrently
from civicpress.storage import checkpointed, checkpoint_with_count

# Up to this many entries, comparing bitmasks is cheaper than splitting the bucket again.
BUCKET_SIZE = 256

_HAMMING_DISTANCE_EXPR = "bit_count(_probe_bits ^ _entry_bits)"


class _Side(NamedTuple):
    """One side of a join: rows with a ``_bucket`` column and a function that splits the buckets."""

    rows: DataFrame
    split: Callable[[DataFrame], DataFrame]

    def finer(self, df: DataFrame) -> "_Side":
        return _Side(self.split(df), self.split)


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    max_edits: int,
    on: Sequence[str] = (),
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return distinct string pairs with equal ``on`` keys that are at most ``max_edits`` apart.

    The result has the ``on`` columns, both strings and their ``edit_distance``.

    If a string is split into ``max_edits + 1`` segments, at least one is unchanged after
    ``max_edits`` edits and stays near its original position (Li et al., "Pass-Join", 2011).
    Removing that segment preserves the bound, so oversized buckets can be split recursively.
    """
    segments = range(max_edits + 1)
    entry_cuts = [(segment, 0, 0) for segment in segments]
    probe_cuts = [
        (segment, prefix_delta, suffix_delta)
        for segment in segments
        for prefix_delta in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_edits, max_edits - segment + 1)
    ]

    def prepare_side(
        texts: DataFrame, column: str, name: str, cuts: list[tuple[int, int, int]]
    ) -> _Side:
        df = drop_nulls(texts, [*on, column]).select(
            struct(*on, column).alias(name),
            _character_bitmask(column).alias(f"_{name}_bits"),
            xxhash64(lit(0), *on).alias("_bucket"),
            col(column).alias("_rest"),
        )
        side = _Side(df, partial(_explode_segments, cuts=cuts, pieces=len(segments)))
        return side if on else side.finer(df)

    key_conditions = [f"probe.`{key}` = entry.`{key}`" for key in on]
    pairs = _find_candidate_pairs(
        prepare_side(left, left_col, "probe", probe_cuts),
        prepare_side(right, right_col, "entry", entry_cuts),
        may_match=f"{_HAMMING_DISTANCE_EXPR} <= {2 * max_edits}",
        can_split=f"length(_rest) > {max_edits}",
        bucket_size=bucket_size,
    )
    scored_pairs = evaluate_once(
        pairs,
        same_group=expr(" AND ".join(key_conditions) or "true"),
        edit_distance=levenshtein(f"probe.{left_col}", f"entry.{right_col}", max_edits),
    )
    return (
        scored_pairs.filter("same_group AND edit_distance >= 0")
        .select("probe.*", f"entry.{right_col}", "edit_distance")
        .distinct()
    )


def _character_bitmask(column: str) -> Column:
    """Build a bitmask of the a-z and 0-9 characters present. One edit flips at most two bits."""
    bits = [
        f"if(contains(`{column}`, '{character}'), {1 << position}L, 0L)"
        for position, character in enumerate(ascii_lowercase + digits)
    ]
    return expr(" | ".join(bits))


def _explode_segments(
    texts: DataFrame, cuts: list[tuple[int, int, int]], pieces: int
) -> DataFrame:
    """Emit one row per cut, hashing a segment into ``_bucket`` and removing it from ``_rest``.

    Each cut holds a segment index in the target string and the net number of characters inserted
    before and after that segment in this string.
    """
    cut_structs = ", ".join(
        f"struct({segment} AS _piece, {prefix_delta} AS _before, {suffix_delta} AS _after)"
        for segment, prefix_delta, suffix_delta in cuts
    )
    return (
        texts.selectExpr("*", f"inline(array({cut_structs}))")
        .selectExpr(
            "*",
            "length(_rest) - _before - _after AS _length",
            f"int(_length * _piece div {pieces}) + _before AS _start",
            f"int(_length * (_piece + 1) div {pieces}) + _before AS _end",
        )
        .filter("_length >= 0 AND _start >= 0 AND _end <= length(_rest)")
        .selectExpr(
            *texts.drop("_bucket", "_rest").columns,
            "xxhash64(_bucket, _length, _piece, substr(_rest, _start + 1, _end - _start)) _bucket",
            "left(_rest, _start) || substr(_rest, _end + 1) AS _rest",
        )
    )


def _find_candidate_pairs(
    probes: _Side, entries: _Side, may_match: str, can_split: str, bucket_size: int
) -> DataFrame:
    """Return the ``probe`` and ``entry`` pairs that share a bucket and satisfy ``may_match``.

    Oversized buckets are split first. The joins use a sort-merge hint because Spark's size
    estimates do not account for exploded rows.
    """

    def join_on_bucket(probe_df: DataFrame, entry_df: DataFrame) -> DataFrame:
        joined = probe_df.join(entry_df.hint("merge"), "_bucket")
        return joined.filter(may_match).select("probe", "entry")

    candidates = []
    while True:
        bucket_counts = entries.rows.filter(can_split).groupBy("_bucket").count()
        oversized, oversized_count = checkpoint_with_count(
            bucket_counts.filter(col("count") > bucket_size)
        )
        if not oversized_count:
            return union_batches(*candidates, join_on_bucket(probes.rows, entries.rows))
        flagged = entries.rows.join(oversized, "_bucket", "left")
        needs_split = f"count IS NOT NULL AND {can_split}"
        candidates.append(
            join_on_bucket(probes.rows, flagged.filter(f"NOT ({needs_split})"))
        )
        probes_to_split, entries_to_split = run_concurrently(
            oversized.sparkSession,
            partial(
                checkpointed,
                probes.rows.join(oversized, "_bucket", "left_semi").distinct(),
            ),
            partial(checkpointed, flagged.filter(needs_split).drop("count")),
        )
        probes = probes.finer(probes_to_split)
        entries = entries.finer(entries_to_split)
