"""Online logistic mixing of bit predictors (Mahoney, "Adaptive weighing of context models", 2005).

Each text starts from the same weights and keeps updating its own copy until it ends. Weights are
updated after each block of binary decisions, so a prediction depends only on earlier text, and the
sequences in a batch can be processed together with vectorized operations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from civicpress.llm.batches import sizes_to_offsets
from civicpress.llm.bit_predictors import (
    NUM_CONTEXTS,
    LOGIT_SCALE,
    ContextLogits,
    PrefixCode,
    SequenceBatch,
    find_recent_matches,
)

BLOCK_DECISIONS = 512
MIXER_RATE = 0.002
REFINER_RATE = 0.006
# Clip each block's weight update so that out-of-distribution text cannot destabilize the mixer.
MAX_WEIGHT_STEP = 0.15
MAX_LOGIT = 12

# The inputs are the trained predictors plus the match model.
_INPUTS = NUM_CONTEXTS + 1
# The gate selects a separate weight set for each of these states.
_IN_WORD, _WORD_START, _SHORT_MATCH, _LONG_MATCH = _GATES = np.arange(4, dtype=np.int8)
_LONG_MATCH_BYTES = 8
# Nodes are numbered from the root down, and map to refiner rows modulo this count.
_REFINED_NODES = 16
_BUCKETS = 2 * MAX_LOGIT + 1


class Mixer(NamedTuple):
    """``weights`` by gate and input, and the refiner's ``corrections`` by node and mixed logit."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        """Return a mixer that averages the predictors and weights long matches heavily."""
        weights = np.full((len(_GATES), _INPUTS), 1 / NUM_CONTEXTS, np.float32)
        weights[_LONG_MATCH, -1] = 3
        return cls(weights, np.zeros((_REFINED_NODES, _BUCKETS), np.float32))


def read(
    sequences: SequenceBatch,
    code: PrefixCode,
    context_logits: list[ContextLogits],
    mixer: Mixer,
) -> tuple[np.ndarray, Mixer]:
    """Return each sequence's code length in bits, and the mean of the sequences' final mixers."""
    num_sequences = len(sequences.rows)
    weights = np.tile(mixer.weights, (num_sequences, 1, 1))
    corrections = np.tile(mixer.corrections.ravel(), num_sequences)
    nats = np.zeros(num_sequences)
    for active, inputs, gates, nodes, signs in _iter_decision_blocks(
        sequences, code, context_logits
    ):
        gate_mask = (gates[:, None] == _GATES[:, None]).astype(np.float32)
        gate_logits = (weights[active, :, None] @ inputs[:, None])[:, :, 0]
        mixed_logits = np.einsum("lgd,lgd->ld", gate_logits, gate_mask)
        mixed_logits.clip(-MAX_LOGIT, MAX_LOGIT, out=mixed_logits)
        correction_indices = (nodes & _REFINED_NODES - 1) * _BUCKETS + (
            mixed_logits + MAX_LOGIT
        ).astype(np.int8)
        correction_indices = (
            correction_indices + active[:, None] * mixer.corrections.size
        )
        inverse_probs = 1 + np.exp(
            -signs * (mixed_logits + corrections.take(correction_indices))
        ) * np.abs(signs)
        nats[active] += np.log(inverse_probs).sum(axis=1)

        errors = signs - signs / inverse_probs
        gate_mask *= errors[:, None]
        step = MIXER_RATE * np.vecdot(gate_mask[:, :, None], inputs[:, None])
        weights[active] += step.clip(-MAX_WEIGHT_STEP, MAX_WEIGHT_STEP)
        corrections += REFINER_RATE * np.bincount(
            correction_indices.ravel(), errors.ravel(), len(corrections)
        )
    final_corrections = corrections.reshape(num_sequences, *mixer.corrections.shape)
    return nats / math.log(2), Mixer(
        weights.mean(axis=0), final_corrections.mean(axis=0)
    )


def _iter_decision_blocks(
    sequences: SequenceBatch, code: PrefixCode, context_logits: list[ContextLogits]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the next block of decisions for every active sequence, until all are exhausted.

    Yields the indices of those sequences, and each decision's predictor inputs, gate, node and
    sign. The sign is 1 or -1 for the observed bit, and 0 in the padding after a sequence ends.
    """
    columns, offsets = _build_decision_inputs(sequences, code, context_logits)
    blocks = sliding_window_view(columns, BLOCK_DECISIONS, 1)
    block_positions = np.arange(BLOCK_DECISIONS)
    sizes = np.diff(offsets)
    for block_start in range(0, sizes.max(), BLOCK_DECISIONS):
        active = np.flatnonzero(block_start < sizes)
        block = blocks.swapaxes(0, 1)[offsets[active] + block_start]
        inputs = block[:, :_INPUTS].astype(np.float32, order="C")
        inputs *= 1 / LOGIT_SCALE
        gates, nodes, signs = block[:, _INPUTS:].swapaxes(0, 1)
        remaining = sizes[active] - block_start
        if len(padded_rows := np.flatnonzero(remaining < BLOCK_DECISIONS)):
            signs[padded_rows] *= block_positions < remaining[padded_rows, None]
        yield active, inputs, gates, nodes.astype(np.int16), signs.astype(
            np.float32, order="C"
        )


def _build_decision_inputs(
    sequences: SequenceBatch, code: PrefixCode, context_logits: list[ContextLogits]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inputs, gates, nodes and signs of all decisions, and the sequence offsets."""
    symbols = code.symbols(sequences.windows)
    lengths = code.lengths.take(symbols)
    steps = code.steps(symbols)
    offsets = sizes_to_offsets(np.add.reduceat(lengths, sequences.offsets[:-1]))
    columns = np.zeros((_INPUTS + 3, offsets[-1] + BLOCK_DECISIONS), np.int8)
    *context_inputs, match_input, gates, nodes, signs = columns[:, : offsets[-1]]
    for column, (logits, starts) in zip(context_inputs, context_logits, strict=True):
        sequence_starts = starts[sequences.places[sequences.offsets[:-1]]]
        ranges = zip(
            sequence_starts.tolist(), (sequence_starts + np.diff(offsets)).tolist()
        )
        np.concatenate([logits[start:stop] for start, stop in ranges], out=column)
    nodes[:], signs[:] = code.nodes.take(steps), 2 * code.bits.take(steps) - 1

    # The match model predicts the code bits of its byte, and outputs 0 after the first mismatch.
    predicted_bytes, match_lengths = find_recent_matches(sequences)
    match_depths = (
        code.shared_decisions(symbols, symbols & ~0xFF | predicted_bytes) + 1
    ) * (match_lengths > 0)
    after_space = (sequences.windows >> 48).astype(np.uint8) == ord(" ")
    # Pack the match depth, the long-match flag and the word-start flag into one byte.
    flags = (
        4 * match_depths
        + 2 * (match_lengths > _LONG_MATCH_BYTES).view(np.uint8)
        + after_space
    )
    flags = flags.repeat(lengths)
    remaining_depths = (flags // 4 - code.depths.take(steps)).view(np.int8)
    in_match = remaining_depths > 0
    match_input[:] = (
        ((remaining_depths > 1).view(np.int8) * 2 - in_match) * signs * LOGIT_SCALE
    )
    match_gates = _SHORT_MATCH + (flags & 2 > 0)
    word_gates = _WORD_START * (flags & 1 > 0)
    gates[:] = np.maximum(word_gates, match_gates * in_match)
    return columns, offsets
