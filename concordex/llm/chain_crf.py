"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the emissions of items labelled 1, plus a coupling weight for each
adjacent pair with the same label. With binary labels, each forward or backward message is a single log-odds value.
Chains are concatenated into flat arrays and processed together, one position at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from concordex.llm.batches import positions_within_groups

MAX_ITERATIONS = 200
TOLERANCE = 1e-6


class ChainLayout:
    """Index arrays for chains of the given lengths, concatenated into one flat array."""

    def __init__(self, lengths: np.ndarray) -> None:
        positions = positions_within_groups(lengths)
        self.chain_of_item = np.repeat(np.arange(len(lengths)), lengths)
        self.is_last = positions == lengths[self.chain_of_item] - 1
        self.followers = np.flatnonzero(positions)
        # Item indices grouped by position: the second item of every chain, then the third, and so on.
        self.steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]


class ChainCrf(NamedTuple):
    """CRF parameters: the feature weights, and the coupling weight for adjacent items with the same label."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, chains: ChainLayout) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        emissions, forward, backward = self._messages(features, chains)
        return _sigmoid(forward + backward - emissions)

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        chains: ChainLayout,
        chain_weights: np.ndarray,
        l2_penalty: float,
    ) -> ChainCrf:
        """Fit a new model by maximum conditional likelihood, with L2 regularisation towards this model's parameters."""
        initial_params = np.append(self.weights, self.coupling)
        successors = chains.followers
        item_weights = chain_weights[chains.chain_of_item]
        same_label = labels[successors] == labels[successors - 1]

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            coupling = params[-1]
            emissions, forward, backward = ChainCrf(params[:-1], coupling)._messages(
                features, chains
            )
            log_normalisers = np.logaddexp(
                forward, np.where(chains.is_last, 0.0, coupling)
            )
            loss = item_weights @ (log_normalisers - emissions * labels) - coupling * (
                item_weights[successors] @ same_label
            )
            left = forward[successors - 1]
            right = backward[successors]
            same_label_prob = _sigmoid(
                coupling + np.logaddexp(left + right, 0.0) - np.logaddexp(left, right)
            )
            gradient = np.append(
                (item_weights * (_sigmoid(forward + backward - emissions) - labels))
                @ features,
                item_weights[successors] @ (same_label_prob - same_label),
            )
            return loss + l2_penalty * np.sum(
                (params - initial_params) ** 2
            ), gradient + 2 * l2_penalty * (params - initial_params)

        # Initialise BFGS with the Hessian of the loss when both labels are equally likely for every item.
        hessian = np.diag(
            np.append(np.zeros(len(self.weights)), item_weights[successors].sum()) / 4
            + 2 * l2_penalty
        )
        hessian[:-1, :-1] += (features.T * item_weights) @ features / 4
        best_params = _minimize_bfgs(
            loss_and_gradient, initial_params, np.linalg.inv(hessian)
        )
        return ChainCrf(best_params[:-1], float(best_params[-1]))

    def _messages(
        self, features: np.ndarray, chains: ChainLayout
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's emission, forward and backward log-odds. Both messages include the item's own emission."""

        def propagate(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + self.coupling, 0.0) - np.logaddexp(
                log_odds, self.coupling
            )

        emissions = features @ self.weights
        forward = emissions.copy()
        backward = emissions.copy()
        for indices in chains.steps:
            forward[indices] += propagate(forward[indices - 1])
        for indices in reversed(chains.steps):
            backward[indices - 1] += propagate(backward[indices])
        return emissions, forward, backward


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    inverse_hessian: np.ndarray,
) -> np.ndarray:
    """Run BFGS with backtracking line search. ``objective`` must be strictly convex and return (value, gradient)."""
    value, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        while -(gradient @ step) > TOLERANCE * max(value, 1.0):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            return params
        gradient_delta = new_gradient - gradient
        projection = np.eye(len(params)) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        params = params + step
        value = new_value
        gradient = new_gradient
    return params
