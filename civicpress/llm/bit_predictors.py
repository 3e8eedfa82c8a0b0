"""Encode texts as bit sequences and compute the hashed contexts used to predict each bit."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from civicpress.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    hash_to_buckets,
    sizes_to_offsets,
    concat_ranges,
    normalize_texts,
    windows,
    append_suffix,
)

# Context lengths, in bytes, for the trained predictors. Two more contexts use the current word
# prefix, alone and combined with the previous word.
BYTE_ORDERS = (3, 4, 5)
NUM_CONTEXTS = len(BYTE_ORDERS) + 2
# Context length for the match model, which searches earlier in the same text.
MATCH_BYTES = 7
# Logits are quantized to one byte, with this many steps per unit.
LOGIT_SCALE = 12

# Normalized text contains no newlines, so a newline can serve as the end-of-text marker.
_END_OF_TEXT = "\n"
_MIN_COUNT_PER_TREE = 64
_MAX_TREES = 511
# Smooth each tree with the global byte frequencies and a probability floor for every byte,
# which keeps code lengths within _WORD_BITS.
_GLOBAL_PRIOR_WEIGHT = 0.03
_MIN_PROBABILITY = 2**-16
_WORD_BITS = 32
_GROUP_BYTES = 2**18
_SEQUENCE_OVERHEAD = 384


class PrefixCode(NamedTuple):
    """Huffman trees with a leaf for every byte value. The two preceding bytes select the tree.

    A symbol identifies a tree and a byte. Its path has ``lengths[symbol]`` steps, stored from index
    ``starts[symbol]``. For each step, ``nodes`` holds the node, ``depths`` its depth and ``bits``
    the branch taken. ``words`` packs the same bits into a left-aligned codeword. Huffman coding
    averages under three bits per byte.
    """

    trees: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    depths: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray) -> PrefixCode:
        """Fit a prefix code to the ``sample`` windows. Unseen windows can still be encoded.

        The most frequent two-byte contexts each get their own tree; all others share tree 0.
        """
        pair_counts = np.bincount(_preceding_byte_pairs(sample), minlength=2**16)
        frequent_pairs = np.argsort(-pair_counts, kind="stable")[
            : min(np.sum(pair_counts >= _MIN_COUNT_PER_TREE), _MAX_TREES)
        ]
        trees = np.zeros(2**16, np.int64)
        trees[frequent_pairs] = np.arange(len(frequent_pairs)) + 1
        counts = np.zeros((len(frequent_pairs) + 1, 256), np.int64)
        np.add.at(counts, (trees[_preceding_byte_pairs(sample)], sample >> 56), 1)
        probs = (
            _normalize_counts(counts)
            + _GLOBAL_PRIOR_WEIGHT * _normalize_counts(counts.sum(axis=0))
            + _MIN_PROBABILITY
        )
        lengths, codewords, nodes, bits = map(
            np.concatenate, zip(*map(_build_huffman_paths, probs))
        )
        depths = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint8)
        return cls(
            trees, sizes_to_offsets(lengths), lengths, codewords, nodes, bits, depths
        )

    def symbols(self, windows: np.ndarray) -> np.ndarray:
        return self.trees.take(_preceding_byte_pairs(windows)) << 8 | (
            windows >> 56
        ).view(np.int64)

    def steps(self, symbols: np.ndarray) -> np.ndarray:
        """Return the indices into ``nodes`` and ``bits`` of every step on the symbols' paths."""
        return concat_ranges(self.starts[symbols], self.lengths[symbols])

    def spelt(
        self, symbols: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Gather one-byte ``values`` at the symbols' ``steps``, along with per-symbol offsets."""
        gathered, offsets = flatten_to_bytes(
            to_binary_array(values, self.starts).take(symbols)
        )
        return gathered.view(values.dtype), offsets

    def shared_decisions(
        self, symbols: np.ndarray, other_symbols: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length of two codes in one tree, or ``_WORD_BITS`` if equal."""
        diff_bits = self.words[symbols] ^ self.words[other_symbols]
        for shift in (1, 2, 4, 8, 16):
            diff_bits |= diff_bits >> shift
        return np.bitwise_count(~diff_bits)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _build_huffman_paths(weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build one Huffman tree and return its code lengths, codewords, nodes and bits."""
    heap = sorted((weight, [byte]) for byte, weight in enumerate(weights.tolist()))
    paths: list[list[int]] = [[] for _ in heap]
    while len(heap) > 1:
        left = heapq.heappop(heap)
        right = heapq.heappop(heap)
        for bit, (_, leaves) in enumerate((left, right)):
            for byte in leaves:
                paths[byte].insert(0, 2 * len(heap) + bit)
        heapq.heappush(heap, (left[0] + right[0], left[1] + right[1]))
    lengths = np.array([len(path) for path in paths])
    nodes, bits = np.divmod(np.concatenate(paths), 2)
    weights = bits << (_WORD_BITS - concat_ranges(np.ones_like(lengths), lengths))
    codewords = np.add.reduceat(weights, sizes_to_offsets(lengths)[:-1])
    return (
        lengths,
        codewords.astype(np.uint32),
        nodes.astype(np.uint8),
        bits.astype(np.int8),
    )


def _preceding_byte_pairs(windows: np.ndarray) -> np.ndarray:
    return (windows >> 40).view(np.int64) & 0xFFFF


class SequenceBatch(NamedTuple):
    """Concatenated texts: byte ``windows``, source byte positions (``places``) and ``rows``."""

    windows: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    places: np.ndarray


class ContextLogits(NamedTuple):
    """Per-bit ``logits`` for one context. Each byte's logits begin at ``starts[position]``."""

    logits: np.ndarray
    starts: np.ndarray


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts, append the end-of-text marker, and return their bytes and offsets."""
    return flatten_to_bytes(append_suffix(normalize_texts(texts), _END_OF_TEXT))


def batch_sequences(
    data: np.ndarray, offsets: np.ndarray, batch_bytes: int = _GROUP_BYTES
) -> Iterator[SequenceBatch]:
    """Batch texts of similar length into about ``batch_bytes`` each, never splitting a text."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    batch_ids = sizes_to_offsets(sizes[order] + _SEQUENCE_OVERHEAD)[:-1] // batch_bytes
    for batch_id in np.unique(batch_ids):
        rows = order[batch_ids == batch_id]
        positions = concat_ranges(starts[rows], sizes[rows])
        batch_offsets = sizes_to_offsets(sizes[rows])
        yield SequenceBatch(
            windows(data[positions], batch_offsets), batch_offsets, rows, positions
        )


def find_recent_matches(batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's predicted byte and its run length of consecutive context matches.

    The match model needs no training. It predicts the byte that followed the previous occurrence
    of the same hashed context in the same text. The run length is 0 if there is no such occurrence.
    """
    windows, offsets = batch.windows, batch.offsets
    positions = np.arange(len(windows))
    context = windows << 8 >> (64 - 8 * MATCH_BYTES)
    hashes = hash_to_buckets(context, NUM_CONTEXTS, 38)
    if len(positions) <= 2**24:
        hash_order = np.sort(hashes << 24 | positions) & (2**24 - 1)
    else:
        hash_order = np.argsort(hashes, kind="stable")
    prev_match = np.full(len(windows), -1)
    prev_match[hash_order[1:]] = (hash_order[:-1] + 1) * (
        np.diff(hashes[hash_order]) == 0
    ) - 1
    unmatched = prev_match < np.repeat(offsets[:-1], np.diff(offsets))
    return (windows[prev_match] >> 56).view(
        np.int64
    ), positions - np.maximum.accumulate(positions * unmatched)
