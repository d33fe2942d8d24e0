"""Logistic regression on sparse, scaled indicator features, using Newton's method with conjugate gradients (Newton-CG).

A word's n-grams almost always co-occur, so first-order methods are still far from the optimum after hundreds of
iterations. This follows Lin, Weng and Keerthi (2008), with a line search in place of the trust region.
"""

from collections.abc import Callable

import numpy as np

from marginbook.llm.arrays import offsets_to_segment_ids

_NEWTON_STEPS = 30
_INNER_STEPS = 50
_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    indices: np.ndarray,
    offsets: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit and return the coefficients and intercept, with balanced class weights and an L2 penalty on the coefficients.

    Example i has the value `scales[j]` for every feature j in `indices[offsets[i]:offsets[i + 1]]`, and 0 elsewhere.
    """
    row_ids = offsets_to_segment_ids(offsets)
    weights = 0.5 / np.bincount(labels)[labels]
    penalties = np.append(np.full(len(scales), l2_penalty), 0.0)

    def forward(params: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_ids, (params[:-1] * scales)[indices], len(labels))
            + params[-1]
        )

    def backward(values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(indices, values[row_ids], len(scales)) * scales, values.sum()
        )

    def loss(params: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * forward(params))
            + penalties @ params**2 / 2
        )

    def compute_newton_step(params: np.ndarray) -> tuple[np.ndarray, float]:
        probabilities = sigmoid(forward(params))
        gradient = backward(weights * (probabilities - labels)) + penalties * params
        curvature = weights * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda vector: backward(curvature * forward(vector)) + penalties * vector,
            gradient,
        )
        return step, step @ gradient

    solution = np.zeros(len(scales) + 1)
    for _ in range(_NEWTON_STEPS):
        step, squared_decrement = compute_newton_step(solution)
        if squared_decrement < _TOLERANCE:
            break
        while loss(solution - step) > loss(solution):
            step /= 2
        solution -= step
    return solution[:-1], float(solution[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve `matvec(x) = rhs`, where `matvec` is a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_INNER_STEPS):
        if (squared_norm := residual @ residual) <= 1e-3 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
