"""Logistic regression for training classifiers on a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 300
_REMEMBERED_STEPS = 12
_TOLERANCE = 1e-6

# The lasso penalty is smoothed within this distance of zero so that it is differentiable everywhere.
_ROUNDING = 0.01


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports left and right multiplication by a vector."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def dense(self) -> np.ndarray:
        """Convert the matrix to a dense array."""
        matrix = np.zeros(self.shape)
        matrix[self.rows, self.columns] = self.values
        return matrix


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    ridge: np.ndarray | float = 1.0,
    lasso: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the weights that minimise the regularised log loss. ``targets`` are probabilities; no intercept is fitted.

    ``sample_weight`` may be given per row, and the ``ridge`` and ``lasso`` penalties per feature.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        smooth_abs = np.hypot(weights, _ROUNDING)
        loss = np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
        gradient = (sample_weight * (sigmoid(logits) - targets)) @ features
        return loss + np.sum(
            ridge / 2 * weights**2 + lasso * smooth_abs
        ), gradient + weights * (ridge + lasso / smooth_abs)

    return _minimise_lbfgs(objective, np.zeros(features.shape[1]))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective`` returning ``(value, gradient)``, using L-BFGS with backtracking."""
    value, gradient = objective(point)
    history = deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MAX_STEPS):
        if np.linalg.norm(gradient) < _TOLERANCE:
            break
        step = -_newton_direction(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        point, improvement, (value, gradient) = point + step, value - trial[0], trial
        if improvement <= _TOLERANCE * max(value, 1):
            break
    return point


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``gradient`` by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
