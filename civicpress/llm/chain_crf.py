"""A linear-chain conditional random field with two labels (Lafferty et al., 2001).

Vectorized over a batch: step ``t`` processes position ``t`` of every chain that is long enough.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ITERATIONS = 80
LEARNING_RATE = 0.3
L2_PENALTY = 0.1

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


class Chains(NamedTuple):
    """A batch of concatenated sequences, where chain ``c`` starts at ``offsets[c]``.

    Position ``p`` has one or more ``features`` starting at ``feature_offsets[p]``. Its relation to
    the previous position, ``relations[p]``, selects the transition weights.
    """

    features: np.ndarray
    feature_offsets: np.ndarray
    relations: np.ndarray
    offsets: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the position indices across all chains for each time step after the first."""
        sizes = np.diff(self.offsets)
        return [
            self.offsets[:-1][sizes > t] + t for t in range(1, sizes.max(initial=0))
        ]


class CRFModel(NamedTuple):
    """Emission ``weights`` for label 1, and ``transitions[relation, previous_label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, chains: Chains) -> np.ndarray:
        scores = np.add.reduceat(
            self.weights[chains.features], chains.feature_offsets[:-1]
        )
        return np.column_stack((np.zeros_like(scores), scores))

    def viterbi(self, chains: Chains) -> np.ndarray:
        """Decode the most probable label sequence for each chain. Ties resolve to label 0."""
        best_scores = self.emissions(chains)
        steps = chains.steps()
        backpointers = np.zeros(best_scores.shape, np.int8)
        for idx in steps:
            candidate_scores = (
                best_scores[idx - 1, :, None] + self.transitions[chains.relations[idx]]
            )
            backpointers[idx] = candidate_scores.argmax(axis=1)
            best_scores[idx] += candidate_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in reversed(steps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def marginals(
        self, chains: Chains, steps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute P(label = 1) and P(previous label, label) per position by forward-backward."""
        emissions = self.emissions(chains)
        transitions = self.transitions[chains.relations]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in steps:
            forward[idx] += np.logaddexp(
                *(forward[idx - 1, :, None] + transitions[idx]).swapaxes(0, 1)
            )
        suffix_scores = transitions + emissions[:, None]
        for idx in reversed(steps):
            suffix_scores[idx] += backward[idx, None]
            backward[idx - 1] = np.logaddexp(
                suffix_scores[idx, :, 0], suffix_scores[idx, :, 1]
            )
        label_scores = forward + backward
        log_partition = np.logaddexp(*label_scores.T)
        pair_probs = np.zeros_like(transitions)
        for idx in steps:
            pair_probs[idx] = np.exp(
                forward[idx - 1, :, None]
                + suffix_scores[idx]
                - log_partition[idx, None, None]
            )
        return np.exp(label_scores[:, 1] - log_partition), pair_probs


def fit(
    chains: Chains, labels: np.ndarray, n_features: int, n_relations: int
) -> CRFModel:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with Adam."""
    steps = chains.steps()
    observed_pairs = np.zeros((len(labels), 2, 2))
    for idx in steps:
        observed_pairs[idx, labels[idx - 1], labels[idx]] = 1
    transition_indices = n_features + 4 * chains.relations[:, None] + np.arange(4)
    param_indices = np.concatenate((chains.features, transition_indices.ravel()))

    parameters, first_moment, second_moment = np.zeros(
        (3, n_features + 4 * n_relations)
    )
    model = CRFModel(parameters[:n_features], parameters[n_features:].reshape(-1, 2, 2))
    for iteration in range(1, ITERATIONS + 1):
        label_probs, pair_probs = model.marginals(chains, steps)
        feature_residuals = np.repeat(
            labels - label_probs, np.diff(chains.feature_offsets)
        )
        residuals = np.concatenate(
            (feature_residuals, (observed_pairs - pair_probs).ravel())
        )
        gradient = (
            np.bincount(param_indices, residuals, len(parameters))
            - L2_PENALTY * parameters
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - _SCALE_MEMORY**iteration)) + 1e-8
        parameters += (
            LEARNING_RATE * first_moment / (1 - _MOMENTUM**iteration) / gradient_rms
        )
    return model
