"""A batched linear-chain conditional random field (Lafferty et al. 2001).

Sequences are concatenated, with sequence i spanning tokens `bounds[i]` to `bounds[i + 1]`. Viterbi
and forward-backward both process all sequences together, one position per step. Label 0 is the
background label and also serves as the start state of every sequence.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import counts_to_bounds, ranges, mix64

# Context window: a token's score depends on the features of the tokens at these offsets.
OFFSETS = (-2, -1, 0, 1, 2)


@dataclass(frozen=True)
class CrfSettings:
    """Training hyperparameters. Features seen fewer than `min_count` times are dropped."""

    epochs: int = 6
    batch_sequences: int = 128
    learning_rate: float = 0.3
    l2: float = 0.003
    min_count: int = 4
    seed: int = 0


@dataclass(frozen=True)
class Crf:
    """A CRF where `weights[o, f, k]` scores label k given feature f at offset `OFFSETS[o]`.

    `vocabulary` holds the sorted 64-bit features. Out-of-vocabulary features share an extra row of
    zero weights.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        allowed: np.ndarray,
        settings: CrfSettings = CrfSettings(),
    ) -> Self:
        """Maximize the L2-regularized log likelihood with AdaGrad.

        `features` has shape (n_feature_types, n_tokens). Label j may follow i if `allowed[i, j]`.
        """
        unique_features, counts = np.unique(features, return_counts=True)
        vocabulary = unique_features[counts >= min(settings.min_count, counts.max())]
        weights = np.zeros(
            (len(OFFSETS), len(vocabulary) + 1, len(allowed)), np.float32
        )
        model = cls(
            vocabulary, weights, np.where(allowed, 0, -np.inf).astype(np.float32)
        )
        parameters = model.weights, model.transitions
        accumulators = [np.full(param.shape, 1e-2) for param in parameters]
        rng = np.random.default_rng(settings.seed)
        lengths = np.diff(bounds)
        n_batches = -(-len(lengths) // settings.batch_sequences)
        for _ in range(settings.epochs):
            for batch in np.array_split(rng.permutation(len(lengths)), n_batches):
                tokens = ranges(bounds[batch], lengths[batch])
                grads = model.gradient(
                    features[:, tokens],
                    counts_to_bounds(lengths[batch]),
                    labels[tokens],
                )
                for param, grad, accumulator in zip(parameters, grads, accumulators):
                    grad -= settings.l2 * np.nan_to_num(param, neginf=0)
                    accumulator += grad**2
                    param += settings.learning_rate * grad / np.sqrt(accumulator)
        return model

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the token labels on the most likely path through each sequence."""
        return viterbi(self.emissions(features, bounds), self.transitions, bounds)

    def emissions(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Score each token and label, summing weights once per combination of known features."""
        feature_ids = self._numbers(features)
        token_hashes = np.zeros(features.shape[1], np.uint64)
        for row in feature_ids:
            token_hashes = mix64(token_hashes + row.astype(np.uint64) + np.uint64(1))
        distinct, codes = _factorize(token_hashes)
        representatives = np.zeros(len(distinct), np.intp)
        representatives[codes] = np.arange(len(codes))
        tables = np.pad(
            self.weights[:, feature_ids[:, representatives]].sum(axis=1),
            [(0, 0), (0, 1), (0, 0)],
        )
        scores = np.zeros((len(codes), len(self.transitions)), np.float32)
        for table, offset in zip(tables, OFFSETS):
            scores += table.take(
                _shift_within_sequences(codes, bounds, offset, len(distinct)), axis=0
            )
        return scores

    def gradient(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weight and transition log-likelihood gradients (observed minus expected counts)."""
        expected, expected_pairs = marginals(
            self.emissions(features, bounds), self.transitions, bounds
        )
        n_labels = len(self.transitions)
        oov_id = len(self.vocabulary)
        residuals = np.tile(
            (np.eye(n_labels)[labels] - expected).ravel(), len(features)
        )
        feature_ids = self._numbers(features)
        weight_grad = np.zeros(self.weights.shape)
        for grad, offset in zip(weight_grad, OFFSETS):
            rows = np.concatenate(
                [
                    _shift_within_sequences(row, bounds, offset, oov_id)
                    for row in feature_ids
                ]
            )
            flat_indices = (rows[:, None] * n_labels + np.arange(n_labels)).ravel()
            grad[:-1] = np.bincount(flat_indices, residuals, grad.size).reshape(
                grad.shape
            )[:-1]
        transition_grad = -expected_pairs
        np.add.at(
            transition_grad, (_shift_within_sequences(labels, bounds, -1, 0), labels), 1
        )
        return weight_grad, transition_grad

    def _numbers(self, features: np.ndarray) -> np.ndarray:
        """Map each feature to its row index in `weights`."""
        indices = pc.index_in(features.ravel(), pa.array(self.vocabulary))
        return (
            indices.fill_null(len(self.vocabulary)).to_numpy().reshape(features.shape)
        )


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label path for each sequence."""
    labels = np.zeros(len(emissions), np.intp)
    steps = _token_indices_by_step(
        *_find_candidate_sequences(emissions, transitions, bounds)
    )
    trellis = []
    for tokens in steps:
        if trellis:
            incoming = (
                trellis[-1][:, None, : len(tokens)] + transitions[:, :, None]
            ).max(axis=0)
        else:
            incoming = transitions[0][:, None]
        trellis.append(np.add(incoming, emissions[tokens].T, order="C"))
    next_labels = np.zeros(0, np.intp)
    for tokens, scores in zip(reversed(steps), reversed(trellis)):
        scores[:, : len(next_labels)] += transitions[:, next_labels]
        labels[tokens] = next_labels = scores.argmax(axis=0)
    return labels


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with forward-backward."""
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True), dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    steps = _token_indices_by_step(bounds[:-1], np.diff(bounds))
    prev_forward = np.zeros_like(potentials)
    forward = np.zeros_like(potentials)
    scales = np.zeros((len(potentials), 1))
    for position, tokens in enumerate(steps):
        prev_forward[tokens] = (
            forward[tokens - 1] if position else np.eye(len(exp_transitions))[0]
        )
        unnormalized = prev_forward[tokens] @ exp_transitions * potentials[tokens]
        scales[tokens] = unnormalized.sum(axis=1, keepdims=True)
        forward[tokens] = unnormalized / scales[tokens]
    backward = np.ones_like(potentials)
    for tokens in reversed(steps[1:]):
        backward[tokens - 1] = (
            potentials[tokens] * backward[tokens] / scales[tokens]
        ) @ exp_transitions.T
    return (
        forward * backward,
        np.einsum("ti,tj->ij", prev_forward, potentials * backward / scales)
        * exp_transitions,
    )


def _find_candidate_sequences(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and lengths of sequences where a path could beat the all-background path.

    A sequence is pruned if no label can outscore the background at any token, even with its best
    incoming and outgoing transitions.
    """
    transition_gains = transitions - transitions[0, 0]
    max_gain = transition_gains.max(axis=0) + np.maximum(transition_gains[:, 0], 0)
    max_gain[0] = 0
    candidate_tokens = np.flatnonzero(emissions + max_gain > emissions[:, :1]) // len(
        transitions
    )
    sequences = np.unique(np.searchsorted(bounds, candidate_tokens, "right") - 1)
    return bounds[sequences], np.diff(bounds)[sequences]


def _token_indices_by_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of the sequences active at each step, longest sequence first."""
    sorted_starts = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [
        sorted_starts[:count] + position
        for position, count in enumerate(active_counts.tolist())
    ]


def _shift_within_sequences(
    values: np.ndarray, bounds: np.ndarray, offset: int, fill_value: int
) -> np.ndarray:
    """Return the value at `offset` from each token, or `fill_value` if outside its sequence."""
    shifted = np.roll(values, -offset)
    fill_indices = (
        bounds[:, None] + np.arange(min(-offset, 0), max(-offset, 0))
    ).ravel()
    shifted[fill_indices[(fill_indices >= 0) & (fill_indices < len(values))]] = (
        fill_value
    )
    return shifted


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values` without sorting, returning the distinct values and the codes."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
