"""Trigram similarity self-join using MinHash LSH banding and exact verification.

Each string is indexed once per band, so the index has a fixed number of rows per string regardless
of word frequency. Oversized buckets are salted to spread their comparisons across tasks.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

from civicpress.operators.columns import evaluate_once
from civicpress.operators.joins import skew_join
from civicpress.storage import checkpointed

# Probability of missing a pair exactly at the threshold. It drops sharply at higher similarity.
FALSE_NEGATIVE_RATE = 0.002
TEXTS_PER_GROUP = 1024

# Use the longest band in which a pair at the threshold collides with at least this probability.
_BAND_COLLISION_PROBABILITY = 0.1
_MAX_BAND_LENGTH = 16


def trigram_similarity_join(
    df: DataFrame, column: str, threshold: float, texts_per_group: int = TEXTS_PER_GROUP
) -> DataFrame:
    """Find pairs of distinct strings whose trigram Jaccard similarity is at least ``threshold``.

    Returns ``key_a``, ``key_b`` (the greater string) and the exact ``similarity``. No pair below
    the threshold is returned, and one above it is missed with probability at most
    ``FALSE_NEGATIVE_RATE``.
    """
    min_similarity = Fraction(str(threshold))
    if not 0 < min_similarity <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sketches = checkpointed(build_sketches(df, column, threshold))
    pairs = _find_candidate_pairs(sketches, min_similarity, texts_per_group)
    for side in "ab":
        pairs = pairs.join(
            sketches.selectExpr(f"id AS {side}", f"text AS text_{side}"), side
        )
    trigram_pairs = evaluate_once(
        pairs, a=_extract_trigrams("text_a"), b=_extract_trigrams("text_b")
    )
    intersection_size = col("shared").cast("bigint")
    union_size = size("a") + size("b") - intersection_size
    return (
        evaluate_once(trigram_pairs, shared=size(array_intersect("a", "b")))
        .filter(
            intersection_size * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        .select(
            least("text_a", "text_b").alias("key_a"),
            greatest("text_a", "text_b").alias("key_b"),
            (intersection_size / union_size).alias("similarity"),
        )
    )


def build_sketches(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Return each distinct ``text`` with ``id``, ``size`` in trigrams, ``bits`` and ``buckets``.

    Each trigram flips one bit of a 64-bit bitmap, so the Hamming distance of two bitmaps is a lower
    bound on the size of the sets' symmetric difference (Sandes et al., "Bitmap filter", 2020).
    """
    band_lengths = range(1, _MAX_BAND_LENGTH + 1)
    band_length = max(
        (n for n in band_lengths if threshold**n >= _BAND_COLLISION_PROBABILITY),
        default=1,
    )
    num_bands = (
        math.ceil(math.log(FALSE_NEGATIVE_RATE, 1 - threshold**band_length))
        if threshold < 1
        else 1
    )
    multipliers = (
        np.random.default_rng(0).integers(0, 2**64, (num_bands, band_length), np.uint64)
        | 1
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
            sizes = batch["hashes"].value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            buckets = np.zeros((len(batch), num_bands), np.uint64)
            for (band, _), multiplier in np.ndenumerate(multipliers):
                buckets[:, band] += np.minimum.reduceat(hashes * multiplier, starts)
            offsets = np.arange(len(batch) + 1) * num_bands
            yield pa.record_batch(
                {
                    "text": batch["text"],
                    "size": sizes,
                    "bits": np.bitwise_xor.reduceat(1 << (hashes & 63), starts).view(
                        np.int64
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        offsets, buckets.ravel().view(np.int64)
                    ),
                }
            )

    texts = df.select(col(column).alias("text")).filter("length(text) >= 3").distinct()
    return (
        texts.withColumn(
            "hashes",
            transform(_extract_trigrams("text"), lambda trigram: xxhash64(trigram)),
        )
        .mapInArrow(
            sketch_batches, "text string, size int, bits long, buckets array<long>"
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _extract_trigrams(column: str) -> Column:
    return array_distinct(regexp_extract_all(column, lit("(?s)(?=(...)).")))


def _find_candidate_pairs(
    sketches: DataFrame, min_similarity: Fraction, texts_per_group: int
) -> DataFrame:
    """Return the id pairs (``a``, ``b``) that share an LSH bucket and pass the bitmap filter."""
    entries = sketches.selectExpr(
        "struct(id, size, bits) AS entry", "explode(buckets) AS bucket"
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    index = skew_join(entries, shared_buckets, ["bucket"]).withColumn(
        "groups", ceil(col("count") / texts_per_group)
    )
    salted = index.selectExpr(
        "bucket", "pmod(xxhash64(entry.id), groups) AS group", "entry AS a"
    )
    probes = index.selectExpr(
        "bucket", "explode(sequence(0, groups - 1)) AS group", "entry AS b"
    )
    max_diff_ratio = (1 - min_similarity) / (1 + min_similarity)
    return (
        salted.join(probes.hint("merge"), ["bucket", "group"])
        .filter(
            f"""a.id < b.id AND bit_count(a.bits ^ b.bits) * {max_diff_ratio.denominator}L
                <= (a.size + b.size) * {max_diff_ratio.numerator}L"""
        )
        .selectExpr("a.id AS a", "b.id AS b")
        .distinct()
    )
