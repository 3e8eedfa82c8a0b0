"""Split texts into spans: short byte sequences keyed by the hashed context of their first byte.

A word's context grows one byte at a time, so one span represents the contexts of all its bytes,
and a word pair is counted and looked up once rather than once per byte. Fixed-order contexts have
single-byte spans. An n-gram ("gram") is a byte together with its highest-order context.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from civicpress.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from civicpress.llm.bit_predictors import BYTE_ORDERS, PrefixCode

# Longer words are split into several spans, so words sharing a prefix (e.g. URLs) diverge early.
SPAN_BYTES = 16
# Every context includes at least the two preceding bytes, which select the prefix-code tree.
ORDERS = range(2, max(BYTE_ORDERS) + 1)

# Number of low bits dropped from a window to get its n-gram.
_GRAM_SHIFT_BITS = 8 * (7 - ORDERS[-1])
# The multiplier is odd, so a fixed-order stem can be inverted to recover its context.
_HASH_MULTIPLIER = 0x9E3779B97F4B
_PHRASES_PER_STEP = 2**14


class Spans(NamedTuple):
    """Non-empty ``tails`` keyed by ``stems``: a context's 48-bit hash, then its last two bytes."""

    stems: np.ndarray
    tails: pa.Array

    @classmethod
    def joined(cls, parts: Iterable[Spans]) -> Spans:
        stems, tails = zip(*parts)
        return cls(np.concatenate(stems), pa.concat_arrays(tails))

    def take(self, indices: np.ndarray) -> Spans:
        return Spans(self.stems[indices], self.tails.take(indices))

    def part(self, start: int, stop: int) -> Spans:
        return Spans(self.stems[start:stop], self.tails[start:stop])

    def distinct(self) -> tuple[Spans, np.ndarray]:
        """Return the distinct spans sorted by stem, and each input span's index among them."""
        starts = np.flatnonzero(is_run_start(self.stems))
        tails = self.tails.dictionary_encode()
        stem_ids = factorize(self.stems[starts])[1].repeat(
            np.diff(starts, append=len(self.stems))
        )
        indices, span_ids = factorize(
            stem_ids * len(tails.dictionary) + tails.indices.to_numpy()
        )
        return self.take(indices), span_ids

    def symbols(self, code: PrefixCode) -> np.ndarray:
        """Return the prefix-code symbol for every byte of the tails."""
        data, offsets = flatten_to_bytes(self.tails)
        last = np.roll(data, 1)
        last[offsets[:-1]] = self.stems >> 8 & 0xFF
        second_last = np.roll(last, 1)
        second_last[offsets[:-1]] = self.stems & 0xFF
        return code.trees.take(last.astype(np.uint16) << 8 | second_last) << 8 | data

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and n-grams of the spans with the highest context order."""
        contexts = (self.stems >> 16 << 16) * np.uint64(
            pow(_HASH_MULTIPLIER, -1, 2**64)
        )
        mask = (contexts >> 16 & 0xFF == ORDERS[-1]) & (
            contexts >> 48 == self.stems & 0xFFFF
        )
        indices, (data, offsets) = np.flatnonzero(mask), flatten_to_bytes(self.tails)
        prefixes = contexts[indices] >> 64 - 8 * ORDERS[-1]
        return (
            indices,
            data[offsets[indices]].astype(np.uint64) << 8 * ORDERS[-1] | prefixes,
        )


class Grams:
    """Distinct, sorted n-grams expanded into ``spans`` for every context order."""

    def __init__(self, grams: np.ndarray) -> None:
        self._grams, self._by_order = grams, []
        parts, span_ids = [], np.arange(len(grams))
        for order in reversed(ORDERS):
            self._by_order.insert(0, span_ids + sum(len(part.stems) for part in parts))
            parts.append(_byte_spans(grams, order))
            is_new = is_run_start(grams >> 8)
            grams = grams[is_new] >> 8
            span_ids = (np.cumsum(is_new) - 1)[span_ids]
        self.spans = Spans.joined(parts)

    def counts(self, gram_counts: np.ndarray) -> np.ndarray:
        """Aggregate n-gram counts into span counts."""
        counts = np.zeros(len(self.spans.stems), np.int64)
        for span_ids in self._by_order:
            np.add.at(counts, span_ids, gram_counts)
        return counts

    def decisions(self, code: PrefixCode) -> np.ndarray:
        """Return the number of binary decisions that encode each span."""
        return code.lengths[self.spans.symbols(code)]

    def records(self, code: PrefixCode, logits: pa.Array) -> pa.Array:
        """Build one record per n-gram, holding every order's logit and the bit of each decision."""
        bits, bounds = code.spelt(
            code.symbols(self._grams << _GRAM_SHIFT_BITS), code.bits
        )
        columns = [
            flatten_to_bytes(logits.take(ids))[0].view(np.int8)
            for ids in self._by_order
        ]
        return to_binary_array(
            np.stack([*columns, bits], axis=1).ravel(), bounds * (len(ORDERS) + 1)
        )


class Phrases:
    """The spans of the distinct phrases in a batch of texts.

    A phrase is a word on its own (unigram) or following the previous word (bigram). As long as its
    prefix and the preceding space fit in a fixed-order context, that context is used and no span is
    needed. A word includes its trailing space, and a single space acts as the word before a text.

    ``word_bounds`` holds the word offsets and ``uses`` each word's two phrase ids. ``leads`` is the
    previous word's length, capped at the highest order. ``pieces`` is the number of spans per
    phrase; ``stems``, ``places`` and ``sizes`` give each span's key, byte offset and length.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        is_word_start = np.append(True, data[:-1] == ord(" "))
        is_word_start[offsets[:-1]] = True
        self.word_bounds = np.append(np.flatnonzero(is_word_start), len(data))
        self._data = np.append(data, np.full(SPAN_BYTES, ord(" "), np.uint8))
        encoded = to_binary_array(
            self._data, np.append(self.word_bounds, len(data) + 1)
        )
        encoded = encoded.dictionary_encode()
        pa.default_memory_pool().release_unused()
        ids = encoded.indices.to_numpy()
        vocab = _Vocabulary.of(encoded.dictionary)
        word_ids = ids[:-1]
        prev_ids = np.roll(ids[:-1], 1)
        prev_ids[np.searchsorted(self.word_bounds, offsets[:-1])] = ids[-1]
        self.leads = np.minimum(vocab.sizes, ORDERS[-1]).astype(np.uint8)[prev_ids]

        unigram_indices = np.empty(word_ids.max() + 1, np.int64)
        unigram_indices[word_ids] = np.arange(len(word_ids))
        bigram_indices, bigram_ids = factorize(
            prev_ids * np.int64(len(vocab.sizes)) + vocab.ranks[word_ids]
        )
        self.uses = word_ids, (bigram_ids + len(unigram_indices)).astype(np.int32)
        parts = []
        for indices, is_bigram in ((unigram_indices, False), (bigram_indices, True)):
            for chunk in np.array_split(indices, 1 + len(indices) // _PHRASES_PER_STEP):
                starts = self.word_bounds[chunk]
                parts.append(
                    vocab.spans(word_ids[chunk], prev_ids[chunk], starts, is_bigram)
                )
        self.pieces, self.stems, self.places, self.sizes = map(
            np.concatenate, zip(*parts)
        )

    def spans(self) -> Spans:
        windows = np.ndarray(
            len(self._data) - SPAN_BYTES, f"V{SPAN_BYTES}", self._data, strides=(1,)
        )
        padded = windows[self.places]
        mask = np.tri(SPAN_BYTES, dtype=bool).take(self.sizes - 1, axis=0).ravel()
        return Spans(
            self.stems,
            to_binary_array(padded.view(np.uint8)[mask], sizes_to_offsets(self.sizes)),
        )

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each span."""
        return np.bincount(np.concatenate(self.uses)).repeat(self.pieces)


class _Vocabulary(NamedTuple):
    """Concatenated distinct words, with the prefix hash and last two bytes at every offset.

    ``ranks`` makes words with a common prefix adjacent, which improves compression.
    """

    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    ranks: np.ndarray
    sums: np.ndarray
    endings: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> _Vocabulary:
        data, bounds = flatten_to_bytes(words)
        starts = bounds[:-1]
        sums = _prefix_hashes(data, bounds)
        prev_bytes = np.roll(data, 1)
        prev_bytes[starts] = ord(" ")
        padded = np.append(data, np.zeros(8, np.uint8))
        ranks = np.empty_like(starts)
        prefixes = np.ndarray(len(data), ">u8", padded, strides=(1,))[starts] >> 24
        ranks[_sort_with_indices(prefixes)[0]] = np.arange(len(starts))
        endings = data.astype(np.uint16) << 8 | prev_bytes
        return cls(
            starts, np.diff(bounds), _mix64(np.diff(sums[bounds])), ranks, sums, endings
        )

    def spans(
        self,
        word_ids: np.ndarray,
        prev_ids: np.ndarray,
        offsets: np.ndarray,
        is_bigram: bool,
    ) -> tuple[np.ndarray, ...]:
        """Return the number of spans per phrase, and each span's stem, byte offset and size."""
        skipped = np.maximum(ORDERS[-1] - self.sizes[prev_ids] * is_bigram, 0)
        num_spans = -((skipped - self.sizes[word_ids]) // SPAN_BYTES)
        phrase_ids = np.repeat(np.arange(len(word_ids)), num_spans)
        word_ids = word_ids[phrase_ids]
        prev_ids = prev_ids[phrase_ids]
        skipped = skipped[phrase_ids] + SPAN_BYTES * concat_ranges(
            np.zeros_like(num_spans), num_spans
        )
        contexts = self.hashes[prev_ids] * is_bigram
        prev_offsets = self.starts[prev_ids] + self.sizes[prev_ids] - 1
        mid_word = np.flatnonzero(skipped)
        word_starts = self.starts[word_ids[mid_word]]
        contexts[mid_word] += (
            self.sums[word_starts + skipped[mid_word]] - self.sums[word_starts]
        )
        prev_offsets[mid_word] = word_starts + skipped[mid_word] - 1
        stems = _mix64(contexts) >> 16 << 16 | self.endings[prev_offsets]
        sizes = np.minimum(self.sizes[word_ids] - skipped, SPAN_BYTES).astype(np.uint8)
        return num_spans.astype(np.int32), stems, offsets[phrase_ids] + skipped, sizes


def grams_of(windows: np.ndarray) -> np.ndarray:
    return windows >> _GRAM_SHIFT_BITS


def argsort_stems(stems: np.ndarray) -> np.ndarray:
    """Return a deterministic sort order by the stems' high bits, which determine their shards."""
    return _sort_with_indices((stems >> 24).view(np.int64))[0]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value in ascending value order, and each value's dense rank."""
    order, values = _sort_with_indices(values)
    is_new = is_run_start(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    return order.compress(is_new), ranks


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of non-negative values, and the sorted values.

    Small values are packed with their indices, as a plain sort is several times faster than argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(values, kind="stable")
        return order, values[order]
    packed = values.view(np.int64) << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed & 2**index_bits - 1, packed >> index_bits


def _byte_spans(grams: np.ndarray, order: int) -> Spans:
    """Build single-byte spans from n-grams that pack a byte above its ``order`` context bytes."""
    contexts = grams << 64 - 8 * order
    tails = to_binary_array(
        (grams >> 8 * order).astype(np.uint8), np.arange(len(grams) + 1)
    )
    return Spans(
        (contexts | order << 16) * np.uint64(_HASH_MULTIPLIER) | contexts >> 48, tails
    )


def _prefix_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return exclusive prefix sums of the bytes, each hashed with its position within its run."""
    sizes = np.diff(offsets)
    sums = np.zeros(len(data) + 1, np.uint64)
    packed = concat_ranges(np.zeros_like(sizes), sizes) << 8 | data
    np.cumsum(_mix64(packed.view(np.uint64)), out=sums[1:])
    return sums


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, using the SplitMix64 constants."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed
