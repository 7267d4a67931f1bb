"""A binary linear-chain conditional random field (CRF), vectorized over many chains.

The score of a labelling is the sum of the unary scores of the items labelled 1, plus ``coupling``
for each adjacent pair with the same label. Its probability is proportional to ``exp(score)``.
"""

from typing import NamedTuple

import numpy as np

from zonelab.llm.training import minimize, sigmoid


class Inference(NamedTuple):
    """Each item's marginal probability of label 1, and two totals over all chains for training."""

    marginals: np.ndarray
    log_partition: float
    expected_agreements: float


class ChainBatch:
    """Concatenated chains: chain ``i`` holds the items from ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, bounds: np.ndarray):
        longest_first = np.argsort(-np.diff(bounds), kind="stable")
        self._firsts = bounds[:-1][longest_first]
        self._lasts = bounds[1:][longest_first] - 1
        lengths = np.diff(bounds)[longest_first]
        # The number of chains that still have a next item at each step.
        self._going_on = np.searchsorted(
            -lengths, -np.arange(1, lengths.max(initial=0))
        )
        has_next = np.ones(bounds[-1], bool)
        has_next[self._lasts[lengths > 0]] = False
        self.followed = np.flatnonzero(has_next)
        self.ends = np.flatnonzero(~has_next)

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Append the previous and next items' features (zero at chain ends) and a bias column."""
        prev_features = np.zeros_like(features)
        next_features = np.zeros_like(features)
        prev_features[self.followed + 1] = features[self.followed]
        next_features[self.followed] = features[self.followed + 1]
        return np.column_stack(
            (features, prev_features, next_features, np.ones(len(features)))
        )

    def fields(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute unary scores ``with_neighbours(features) @ weights`` without the wider matrix."""
        unary_scores, to_next, to_prev = (
            sum(column * weight for column, weight in zip(features.T, weight_group))
            for weight_group in weights[:-1].reshape(3, -1)
        )
        unary_scores[self.followed + 1] += to_next[self.followed]
        unary_scores[self.followed] += to_prev[self.followed + 1]
        return unary_scores + weights[-1]

    def infer(self, unary_scores: np.ndarray, coupling: float) -> Inference:
        """Run forward-backward. Messages are log-odds for numerical stability on long chains."""
        forward = self._sweep(unary_scores, coupling, self._firsts, 1)
        backward = self._sweep(unary_scores, coupling, self._lasts, -1)
        left = forward[self.followed]
        right = backward[self.followed + 1]
        agreement_logits = (
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        return Inference(
            sigmoid(forward + backward - unary_scores),
            np.logaddexp(left, coupling).sum()
            + np.logaddexp(forward[self.ends], 0).sum(),
            sigmoid(agreement_logits).sum(),
        )

    def fit(
        self, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> tuple[np.ndarray, float]:
        """Fit the feature weights and the coupling by penalized maximum likelihood."""
        agreements = np.count_nonzero(
            labels[self.followed] == labels[self.followed + 1]
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            unary_scores = features @ parameters[:-1]
            coupling = parameters[-1]
            inference = self.infer(unary_scores, coupling)
            loss = (
                inference.log_partition - unary_scores @ labels - coupling * agreements
            )
            weight_gradient = features.T @ (inference.marginals - labels)
            return loss, np.append(
                weight_gradient, inference.expected_agreements - agreements
            )

        parameters = minimize(objective, features.shape[1] + 1, penalty)
        return parameters[:-1], float(parameters[-1])

    def _sweep(
        self,
        unary_scores: np.ndarray,
        coupling: float,
        positions: np.ndarray,
        step: int,
    ):
        """Pass messages in one direction over all chains at once; return each item's log-odds."""
        beliefs = unary_scores.copy()
        for num_active in self._going_on:
            previous = beliefs[positions[:num_active]]
            positions = positions[:num_active] + step
            beliefs[positions] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
                previous, coupling
            )
        return beliefs
