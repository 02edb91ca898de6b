"""Gradient-based optimizers for models trained in NumPy."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _MEMORY, _FLOOR = 0.9, 0.99, 1e-8
_HISTORY, _HALVINGS, _LEAST_GAIN = 12, 40, 1e-4


class Adam:
    """Updates a flat parameter array in place with per-parameter adaptive learning rates (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        # The offset keeps the moments of zero-gradient parameters out of the subnormal range, where arithmetic is slow.
        gradient = gradient + _FLOOR**2
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _MEMORY) * (gradient * gradient - self._square)
        learning_rate *= (1 - _MEMORY**self._steps) ** 0.5 / (
            1 - _MOMENTUM**self._steps
        )
        self._parameters -= (
            learning_rate * self._mean / (np.sqrt(self._square) + _FLOOR)
        )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    l1_weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize `objective` plus the L1 penalty `l1_weights @ abs(x)` using OWL-QN (Andrew and Gao, 2007).

    `objective` returns a value and its gradient. Converges when no pseudo-gradient component exceeds `tolerance`
    in magnitude. A penalized coordinate is clipped to 0 if a step would change its sign.
    """
    (value, gradient), history, is_penalized = (
        objective(x),
        deque(maxlen=_HISTORY),
        l1_weights > 0,
    )
    while True:
        pseudo_gradient = gradient + np.where(
            x == 0, -gradient.clip(-l1_weights, l1_weights), l1_weights * np.sign(x)
        )
        if np.abs(pseudo_gradient).max() <= tolerance:
            return x
        direction = -_lbfgs_direction(pseudo_gradient, history)
        orthant = np.sign(np.where(x == 0, -pseudo_gradient, x))
        for num_backtracks in range(_HALVINGS):
            new_x = x + direction / 2**num_backtracks
            new_x[is_penalized & (new_x * orthant <= 0)] = 0
            new_value, new_gradient = objective(new_x)
            decrease = value - new_value + l1_weights @ (np.abs(x) - np.abs(new_x))
            if decrease > _LEAST_GAIN * abs(pseudo_gradient @ (x - new_x)):
                break
        else:
            return x
        step = new_x - x
        gradient_diff = (new_gradient - gradient) * (new_x != x)
        if step @ gradient_diff > 0:
            history.append((step, gradient_diff))
        x = new_x
        value = new_value
        gradient = new_gradient


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian using the L-BFGS two-loop recursion (Nocedal, 1980)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    alphas = []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_diff))
        gradient = gradient - alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    gradient = gradient * (step @ gradient_diff / (gradient_diff @ gradient_diff))
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        gradient = (
            gradient
            + (alpha - gradient_diff @ gradient / (step @ gradient_diff)) * step
        )
    return gradient
