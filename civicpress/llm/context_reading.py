"""Build context-count lookups for a batch of texts and align the returned logits with the texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from civicpress.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    hash_to_buckets,
    sizes_to_offsets,
    concat_ranges,
    windows,
)
from civicpress.llm.bit_predictors import (
    BYTE_ORDERS,
    NUM_CONTEXTS,
    ContextLogits,
    PrefixCode,
)
from civicpress.llm.context_spans import (
    ORDERS,
    Grams,
    Phrases,
    Spans,
    grams_of,
    argsort_stems,
)

_BYTES_PER_STEP = 2**16
_WORDS_PER_STEP = 2**13


class CommonGrams(NamedTuple):
    """Distinct ``grams`` in descending order of frequency, with their ``Grams.records``.

    ``levels`` holds hash tables of indices. An n-gram evicted by a collision goes to a later table.
    """

    grams: np.ndarray
    records: pa.Array
    levels: list[np.ndarray]

    @classmethod
    def of(cls, grams: np.ndarray, records: pa.Array) -> CommonGrams:
        levels = []
        pending = np.arange(len(grams) - 1, -1, -1)
        while len(pending):
            bits = (2 * len(pending) - 1).bit_length()
            buckets = hash_to_buckets(grams[pending], len(levels), bits)
            slots = np.zeros(2**bits, np.int32)
            slots[buckets] = pending
            levels.append(slots)
            pending = pending[slots[buckets] != pending]
        return cls(grams, records, levels)

    @classmethod
    def none(cls) -> CommonGrams:
        return cls.of(np.zeros(0, np.uint64), pa.array([], pa.large_binary()))

    def find(self, grams: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the index of each n-gram among the common n-grams, or -1 if it is absent."""
        if level == len(self.levels):
            return np.full(len(grams), -1, np.int32)
        slots = self.levels[level]
        indices = slots.take(hash_to_buckets(grams, level, len(slots).bit_length() - 1))
        misses = np.flatnonzero(self.grams.take(indices) != grams)
        indices[misses] = self.find(grams[misses], level + 1)
        return indices


class TextContexts:
    """A batch of texts decomposed into phrases, ``common`` n-grams and rare n-grams."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, common: CommonGrams
    ) -> None:
        self._phrases = Phrases(data, offsets)
        self._common = common
        self._data, self._offsets = data, offsets
        indices, misses = [], []
        for grams in map(grams_of, self._steps()):
            indices.append(common.find(grams))
            misses.append(grams[indices[-1] < 0])
        rare, rare_ids = np.unique(np.concatenate(misses), return_inverse=True)
        self._grams = np.concatenate(indices)
        self._grams[self._grams < 0] = len(common.grams) + rare_ids
        self._rare = Grams(rare)

    def spans(self) -> Spans:
        """Return the spans to look up in the counts table."""
        return Spans.joined([self._phrases.spans(), self._rare.spans])

    def counts(self) -> np.ndarray:
        """Return the count of each span, excluding occurrences in the common n-grams."""
        rare_counts = np.bincount(self._grams)[len(self._common.grams) :]
        return np.append(self._phrases.counts(), self._rare.counts(rare_counts))

    def opinions(
        self, code: PrefixCode, flat_logits: np.ndarray
    ) -> list[ContextLogits]:
        """Return each context's logits for every byte, given the logits looked up for the spans."""
        phrases = self._phrases
        code_lengths = code.lengths.astype(np.uint8)
        lengths = np.concatenate(
            [code_lengths.take(code.symbols(chunk)) for chunk in self._steps()]
        )
        starts = np.zeros(
            len(lengths) + 1, np.int32 if lengths.sum() < 2**31 else np.int64
        )
        starts[1:] = lengths
        starts.cumsum(dtype=starts.dtype, out=starts)
        records, phrase_logits = self._sorted_out(code, flat_logits, starts)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

        logits = np.empty((NUM_CONTEXTS, starts[-1]), np.int8)
        num_words = len(phrases.leads)
        for first, last in pairwise([*range(0, num_words, _WORDS_PER_STEP), num_words]):
            bounds = phrases.word_bounds[first : last + 1]
            run = slice(bounds[0], bounds[-1])
            sizes = np.diff(bounds)
            record_bytes = flatten_to_bytes(records.take(self._grams[run]))[0].view(
                np.int8
            )
            *by_order, bits = record_bytes.reshape(-1, len(ORDERS) + 1).T.copy()
            by_context = [by_order[ORDERS.index(order)] for order in BYTE_ORDERS]
            selected_orders = _select_byte_orders(
                sizes, phrases.leads[first:last], lengths[run]
            )
            for orders, phrase_ids in zip(selected_orders, phrases.uses):
                row = sum(
                    column * (orders == order)
                    for order, column in zip(ORDERS, by_order)
                )
                span_logits = flatten_to_bytes(
                    phrase_logits.take(phrase_ids[first:last])
                )[0]
                row[orders > ORDERS[-1]] = span_logits.view(np.int8)
                by_context.append(row)
            logits[:, starts[run.start] : starts[run.stop]] = np.stack(by_context) * (
                2 * bits - 1
            )
        return [ContextLogits(row, starts) for row in logits]

    def _sorted_out(
        self, code: PrefixCode, flat_logits: np.ndarray, starts: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Return the records of all n-grams and the span logits grouped by phrase."""
        phrases, rare = self._phrases, self._rare
        bit_lengths = starts[phrases.places + phrases.sizes] - starts[phrases.places]
        stems = np.append(phrases.stems, rare.spans.stems)
        logits = group_logits_by_span(
            flat_logits, stems, np.append(bit_lengths, rare.decisions(code))
        )
        records = [
            self._common.records,
            rare.records(code, logits[len(phrases.stems) :]),
        ]
        logits, bounds = flatten_to_bytes(logits)
        return pa.concat_arrays(records), to_binary_array(
            logits, bounds[sizes_to_offsets(phrases.pieces)]
        )

    def _steps(self) -> Iterator[np.ndarray]:
        """Yield byte windows in chunks aligned to text boundaries."""
        data, offsets = self._data, self._offsets
        split_points = np.searchsorted(
            offsets, [*range(0, len(data), _BYTES_PER_STEP), len(data)]
        )
        for first, last in pairwise(np.unique(split_points)):
            bounds = offsets[first : last + 1]
            yield windows(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def group_logits_by_span(
    logits: np.ndarray, stems: np.ndarray, bit_lengths: np.ndarray
) -> pa.Array:
    """Split flat logits, given in request order, into one entry per span in ``stems`` order."""
    if bit_lengths.sum() != len(logits):
        raise ValueError("the answers do not belong to these texts")
    order = argsort_stems(stems)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return to_binary_array(logits, sizes_to_offsets(bit_lengths[order])).take(
        inverse_order
    )


def _select_byte_orders(
    word_sizes: np.ndarray, prev_word_sizes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context orders that cover each decision's word prefix and word-pair prefix."""
    sentinel = ORDERS[-1] + 1
    unigram = np.minimum(
        concat_ranges(np.ones_like(word_sizes), word_sizes), sentinel
    ).astype(np.uint8)
    bigram = unigram + prev_word_sizes.repeat(word_sizes)
    packed = (
        unigram.clip(ORDERS[0], sentinel) << 4 | bigram.clip(ORDERS[0], sentinel)
    ).repeat(lengths)
    return packed >> 4, packed & 0xF
