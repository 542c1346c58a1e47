"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tickerloom.llm.fitting import sigmoid, minimize
from tickerloom.llm.words import concat_ranges


@dataclass(frozen=True)
class LabelledSequences:
    """Labelled sequences concatenated into flat arrays.

    ``lengths`` has one entry per sequence; ``adjoining`` and ``labels`` have one per item. Features
    are stored sparsely: item ``owners[i]`` has the feature ``names[features[i]]``.
    """

    lengths: np.ndarray
    adjoining: np.ndarray
    labels: np.ndarray
    owners: np.ndarray
    features: np.ndarray
    names: Sequence[str]


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature weights for label 1, and transition scores indexed as ``transitions[adjoining][previous label][label]``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def vote(self, feature_names: Sequence[str]) -> float:
        """Return an item's emission score for label 1: the sum of its feature weights."""
        return sum([self.weights.get(name, 0.0) for name in feature_names])

    def decode(
        self, features: Iterable[Sequence[str]], adjoining: Sequence[bool]
    ) -> list[bool]:
        """Return the most likely labels for a sequence using Viterbi decoding. Ties resolve to 0."""
        score_0, score_1, backpointers = 0.0, 0.0, []
        for feature_names, is_adjacent in zip(features, adjoining):
            (trans_00, trans_01), (trans_10, trans_11) = (
                self.transitions[is_adjacent] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                score_0 + trans_01, score_1 + trans_11
            ) + self.vote(feature_names)
        labels, label = [], score_1 > score_0
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_crf(
    sequences: LabelledSequences,
    l2_penalty: float = 0.3,
    steps: int = 80,
    max_length: int = 128,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood.

    Forward-backward is vectorized across sequences. Sequences longer than ``max_length`` are split
    into chunks, which keeps every item and drops only the transitions at chunk boundaries.
    """
    n_features = len(sequences.names)
    n_items = len(sequences.labels)
    positions = (
        concat_ranges(np.zeros(len(sequences.lengths), int), sequences.lengths)
        % max_length
    )
    items_by_timestep = [
        np.flatnonzero(positions == t) for t in range(1, positions.max(initial=0) + 1)
    ]
    successors = np.flatnonzero(positions > 0)
    adjacency = sequences.adjoining.astype(int)
    labels = sequences.labels.astype(int)
    observed_counts = np.bincount(
        4 * adjacency[successors] + 2 * labels[successors - 1] + labels[successors],
        minlength=8,
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(
            np.bincount(sequences.owners, weights[sequences.features], n_items).clip(
                -30, 30
            )
        )
        forward = np.stack([1 - probs, probs], axis=1)
        backward = np.ones((n_items, 2))
        potentials = (
            np.exp(weights[n_features:].reshape(2, 2, 2))[adjacency]
            * forward[:, None, :]
        )
        for items in items_by_timestep:
            forward[items] = _normalize_rows(
                np.einsum("ia,iab->ib", forward[items - 1], potentials[items])
            )
        for items in reversed(items_by_timestep):
            backward[items - 1] = _normalize_rows(
                np.einsum("iab,ib->ia", potentials[items], backward[items])
            )
        residuals = _normalize_rows(forward * backward)[:, 1] - labels
        pair_marginals = _normalize_rows(
            (
                forward[successors - 1, :, None]
                * potentials[successors]
                * backward[successors, None, :]
            ).reshape(-1, 4)
        )
        expected_counts = np.concatenate(
            [
                pair_marginals[adjacency[successors] == value].sum(axis=0)
                for value in (0, 1)
            ]
        )
        feature_gradient = np.bincount(
            sequences.features, residuals[sequences.owners], n_features
        )
        return (
            np.append(feature_gradient, expected_counts - observed_counts)
            + l2_penalty * weights
        )

    weights = minimize(compute_gradient, n_features + 8, steps, rate=0.3)
    return LinearChainCRF(
        dict(zip(sequences.names, weights.tolist())),
        weights[n_features:].reshape(2, 2, 2).tolist(),
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
