"""Linear support vector machines over hashed character n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicpress.llm.batches import (
    flatten_to_bytes,
    hash_to_buckets,
    sizes_to_offsets,
    concat_ranges,
    windows,
)

FEATURE_BITS = 18
# N-gram lengths, in UTF-8 bytes.
NGRAM_BYTES = (1, 2, 3, 4, 6)
COST = 4.0
MAX_EPOCHS = 10
TOLERANCE = 0.1

_STEP_BYTES = 2**18
# Keeps lowercase letters and non-ASCII bytes, and maps everything else to a space.
_LETTER_LOOKUP = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_lowercase else 32
        for byte in range(256)
    ],
    np.uint8,
)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row ``i`` starts at ``offsets[i]`` and must not be empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stacked(cls, parts: Iterable[SparseRows]) -> SparseRows:
        features, values, offsets = zip(*parts)
        sizes = np.concatenate([np.diff(part_offsets) for part_offsets in offsets])
        return cls(
            np.concatenate(features), np.concatenate(values), sizes_to_offsets(sizes)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.features) * self.values, self.offsets[:-1]
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            self.features[indices], self.values[indices], sizes_to_offsets(sizes)
        )


def ngram_features(texts: pa.Array) -> SparseRows:
    """Return the square roots of each full text's n-gram frequencies, as rows of unit L2 norm.

    Text is lowercased, and ASCII characters other than letters are treated as spaces.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    data, offsets = flatten_to_bytes(padded)
    data = _LETTER_LOOKUP[data]
    keep_mask = (data != 32) | (np.roll(data, 1) != 32)
    keep_mask[offsets[:-1]] = True
    data = data[keep_mask]
    offsets = sizes_to_offsets(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))

    keys, counts = _count_ngrams(data, offsets, 0)
    for start in range(_STEP_BYTES, len(data), _STEP_BYTES):
        chunk_keys, chunk_counts = _count_ngrams(data, offsets, start)
        keys, inverse = np.unique(
            np.concatenate((keys, chunk_keys)), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate((counts, chunk_counts)))
    row_offsets = np.searchsorted(
        keys >> FEATURE_BITS, np.arange(len(offsets), dtype=keys.dtype)
    )
    totals = np.repeat(np.diff(offsets) * len(NGRAM_BYTES), np.diff(row_offsets))
    features = (keys & (2**FEATURE_BITS - 1)).astype(np.int32)
    return SparseRows(features, np.sqrt(counts / totals, dtype=np.float32), row_offsets)


def _count_ngrams(
    data: np.ndarray, offsets: np.ndarray, start: int
) -> tuple[np.ndarray, ...]:
    """Return sorted (row, feature) keys and counts for the n-grams ending in one chunk of data."""
    overlap = min(start, 8)
    stop = min(start + _STEP_BYTES, len(data))
    chunk_offsets = np.clip(offsets, start - overlap, stop) - start + overlap
    byte_windows = windows(data[start - overlap : stop], chunk_offsets)
    key_type = np.min_scalar_type(len(offsets) << FEATURE_BITS)
    row_bits = np.repeat(
        np.arange(len(offsets) - 1, dtype=key_type) << FEATURE_BITS,
        np.diff(chunk_offsets),
    )
    keys = [
        row_bits
        | hash_to_buckets(byte_windows >> (64 - 8 * size), size, FEATURE_BITS).astype(
            key_type
        )
        for size in NGRAM_BYTES
    ]
    return np.unique(
        np.concatenate([ngram_keys[overlap:] for ngram_keys in keys]),
        return_counts=True,
    )


def fit_svm(rows: SparseRows, positive: np.ndarray) -> np.ndarray:
    """Fit weights that minimize the regularized squared hinge loss, with no bias term.

    Uses dual coordinate descent (Hsieh et al., 2008) with balanced class weights.
    """
    labels = np.where(positive, 1.0, -1.0).tolist()
    class_fractions = np.where(positive, positive.mean(), 1 - positive.mean())
    ridge_terms = (class_fractions / COST).tolist()
    features = np.split(rows.features, rows.offsets[1:-1])
    values = np.split(rows.values, rows.offsets[1:-1])
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(labels)).tolist():
            indices = features[i].astype(np.intp)
            gradient = (
                labels[i] * float(weights[indices] @ values[i])
                - 1
                + ridge_terms[i] * duals[i]
            )
            if delta := max(-gradient / (1 + ridge_terms[i]), -duals[i]):
                duals[i] += delta
                weights[indices] += delta * labels[i] * values[i]
                max_delta = max(max_delta, abs(delta))
        if max_delta < TOLERANCE:
            break
    return weights
