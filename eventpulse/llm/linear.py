"""Linear models fitted by Newton's method on a bounded number of examples."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 1024
_MAX_ITERATIONS = 50

# Maps margins to the per-example loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Fit a logistic regression to ``targets``, which may be probabilities."""

    def log_loss(margins: np.ndarray):
        probs = sigmoid(margins)
        return (
            np.logaddexp(0, margins) - targets * margins,
            probs - targets,
            probs * (1 - probs),
        )

    return _minimize(features, log_loss, penalty)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> LinearModel:
    """Fit a support vector machine to +1/-1 labels with a sample-weighted squared hinge loss."""

    def squared_hinge_loss(margins: np.ndarray):
        slack = np.maximum(1 - labels * margins, 0)
        return (
            sample_weights * slack**2,
            -2 * sample_weights * labels * slack,
            2 * sample_weights * (slack > 0),
        )

    return _minimize(features, squared_hinge_loss, penalty=1.0)


def _minimize(features: np.ndarray, loss_fn: Loss, penalty: float) -> LinearModel:
    """Minimize the total loss plus an L2 term of ``penalty / 2`` times the squared weights."""
    batches = [
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, len(features) or 1, _ROW_BATCH_SIZE)
    ]
    # Regularize the bias just enough to keep it finite when all examples belong to one class.
    l2_penalties = np.append(np.full(features.shape[1], penalty), penalty / 100)
    weights, margins = np.zeros(len(l2_penalties)), np.zeros(len(features))

    def objective(weights: np.ndarray, margins: np.ndarray) -> float:
        return loss_fn(margins)[0].sum() + l2_penalties @ weights**2 / 2

    for _ in range(_MAX_ITERATIONS):
        _, loss_grad, loss_hess = loss_fn(margins)
        gradient = l2_penalties * weights
        hessian = np.diag(l2_penalties)
        for batch in batches:
            gradient += np.append(
                loss_grad[batch] @ features[batch], loss_grad[batch].sum()
            )
            is_active = loss_hess[batch] > 1e-6
            rows = np.pad(
                features[batch][is_active], ((0, 0), (0, 1)), constant_values=1
            )
            rows = rows * np.sqrt(loss_hess[batch][is_active, None])
            hessian += rows.T @ rows
        step, current_objective = np.linalg.solve(hessian, gradient), objective(
            weights, margins
        )
        if gradient @ step <= 1e-4 * (1 + current_objective):
            break
        margin_step = np.concatenate(
            [features[batch] @ step[:-1] + step[-1] for batch in batches]
        )
        while objective(weights - step, margins - margin_step) > current_objective:
            step, margin_step = step / 2, margin_step / 2
        weights, margins = weights - step, margins - margin_step
    return LinearModel(weights[:-1], float(weights[-1]))
