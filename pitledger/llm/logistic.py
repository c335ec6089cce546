"""Logistic regression on a bounded sample of sparse rows, with calibrated probabilities."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from pitledger.llm.ragged import Ragged

MAX_ITERATIONS = 40

# Every nth row of each class is held out from training for calibration.
HOLDOUT_INTERVAL = 4

_LBFGS_HISTORY_SIZE = 6


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix with row ``i``'s column indices in ``features[i]`` and values in ``amounts``."""

    features: Ragged
    amounts: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return self.features.sums(
            weights.take(self.features.values) * self.amounts, np.float64
        )

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        weighted_values = np.repeat(row_weights, self.features.lengths) * self.amounts
        return np.bincount(self.features.values, weighted_values, n_features)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_calibrated(
    blocks: Sequence[SparseRows], labels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that give calibrated positive-class probabilities via :func:`sigmoid`.

    Applies Platt scaling ("Probabilistic outputs for support vector machines") on held-out rows,
    unless a class is too small for a holdout set. If either class is missing, the model predicts
    the smoothed positive rate for every row.
    """
    class_indices = np.flatnonzero(~labels), np.flatnonzero(labels)
    if not all(map(len, class_indices)):
        return np.zeros(n_features), float(
            np.log((len(class_indices[1]) + 1) / (len(class_indices[0]) + 1))
        )
    holdout_mask = np.zeros(len(labels), bool)
    if min(map(len, class_indices)) >= HOLDOUT_INTERVAL:
        holdout_mask[
            np.concatenate([rows[::HOLDOUT_INTERVAL] for rows in class_indices])
        ] = True

    weights, bias = _fit(blocks, labels, ~holdout_mask, n_features, penalty)
    if not holdout_mask.any():
        return weights, bias
    logits = np.concatenate([block.times(weights) for block in blocks]) + bias
    n_negative, n_positive = np.bincount(labels[holdout_mask])
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    single_feature = Ragged(np.zeros(len(labels), np.int64), np.arange(len(labels) + 1))
    (slope,), intercept = _fit(
        [SparseRows(single_feature, logits)], targets, holdout_mask, 1, 0.0
    )
    return slope * weights, slope * bias + intercept


def _fit(
    blocks: Sequence[SparseRows],
    targets: np.ndarray,
    train_mask: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    sample_weights = train_mask / train_mask.sum()
    block_ends = np.cumsum([len(block.features) for block in blocks])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = np.concatenate([block.times(weights) for block in blocks]) + bias
        loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        errors = sample_weights * (sigmoid(logits) - targets)
        gradient = penalty * weights
        for block, block_errors in zip(blocks, np.split(errors, block_ends)):
            gradient += block.weighted_sum(block_errors, n_features)
        return loss + penalty / 2 * (weights @ weights), np.r_[gradient, errors.sum()]

    solution = _minimise(loss_and_gradient, np.zeros(n_features + 1))
    return solution[:-1], float(solution[-1])


def _minimise(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = _newton_step(gradient, history)
        if -(step @ gradient) < 1e-4 * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
