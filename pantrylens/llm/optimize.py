"""L-BFGS optimiser used to fit the classifiers on size-limited samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    max_iter: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth objective that returns its value and gradient, using L-BFGS with backtracking line search."""
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            return params
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params, gradient, loss, improvement = (
            params + step,
            new_gradient,
            new_loss,
            loss - new_loss,
        )
        if improvement <= tolerance * abs(loss):
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff / (grad_diff @ grad_diff))
    for step, grad_diff in history:
        gradient = (
            gradient + (alphas.pop() - grad_diff @ gradient / (step @ grad_diff)) * step
        )
    return gradient
