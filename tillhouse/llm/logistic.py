"""Logistic regression on soft labels, for samples and aggregates of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

MAX_STEPS = 200
HISTORY_SIZE = 20
CONVERGENCE_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    matvec: Callable[[np.ndarray], np.ndarray],
    rmatvec: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    penalties: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the weights that minimise cross-entropy plus L2 ``penalties``, using L-BFGS.

    The feature matrix is accessed through two callables, so it can use any storage format:
    ``matvec`` multiplies it by the weights, and ``rmatvec`` multiplies its transpose by residuals.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = matvec(weights)
        loss = np.sum(sample_weights * (np.logaddexp(0, margins) - targets * margins))
        gradient = rmatvec(sample_weights * (sigmoid(margins) - targets))
        return loss + penalties @ weights**2 / 2, gradient + penalties * weights

    weights = np.zeros(len(penalties))
    loss, gradient = compute_loss_and_gradient(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        weights += step
        if loss - trial[0] <= CONVERGENCE_TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return weights


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
