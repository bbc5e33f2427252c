"""Numerical routines for fitting a linear model to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

from matinee.llm.hashed_text import SparseRows

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 6
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def abs_log_count_ratio(features: SparseRows, is_positive: np.ndarray) -> np.ndarray:
    """Compute each feature's absolute log-count ratio between the positive and negative rows.

    Scaling features by it (Wang and Manning, 2012) lets a few discriminative words outweigh many uninformative ones.
    """
    pos_counts, neg_counts = (
        features.presence().weighted_sum(mask) for mask in (is_positive, ~is_positive)
    )
    pos_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    # The prior adds a pseudocount of two to the minority class, and proportionally more to the majority class.
    prior = 2 / min(pos_rate, 1 - pos_rate)
    return np.abs(
        np.log((pos_counts / pos_rate + prior) / (neg_counts / (1 - pos_rate) + prior))
    )


def minimise(
    objective: Objective,
    x0: np.ndarray,
    max_iterations: int = 60,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS (Nocedal, 1980). ``objective`` returns its value and gradient."""
    x = x0
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_newton_step(gradient, history)
        slope, step_size = _dot(gradient, direction), 1.0
        while True:
            new_loss, new_gradient = objective(x + step_size * direction)
            if new_loss <= loss + _SUFFICIENT_DECREASE * step_size * slope:
                break
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return x
        step = step_size * direction
        gradient_diff = new_gradient - gradient
        if (curvature := _dot(step, gradient_diff)) > 0:
            history.append((step, gradient_diff, curvature))
        x = x + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return x


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("i,i", left, right))


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient, using the L-BFGS two-loop recursion over ``history``."""
    if not history:
        return gradient / max(1.0, np.sqrt(_dot(gradient, gradient)))
    result, alphas = gradient.copy(), []
    for step, gradient_diff, curvature in reversed(history):
        alphas.append(_dot(step, result) / curvature)
        result -= alphas[-1] * gradient_diff
    _, gradient_diff, curvature = history[-1]
    result *= curvature / _dot(gradient_diff, gradient_diff)
    for step, gradient_diff, curvature in history:
        result += (alphas.pop() - _dot(gradient_diff, result) / curvature) * step
    return result
