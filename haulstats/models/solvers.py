"""NumPy solvers that run inside Spark tasks to fit models from aggregated statistics."""

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def minimize_lasso(gram: np.ndarray, target: np.ndarray, lasso: float) -> np.ndarray:
    """Return the ``beta`` that minimizes ``beta'G beta/2 - t'beta + lasso*|beta|`` for a positive definite ``G``.

    Uses an active-set method, which, unlike coordinate descent, stays exact for nearly collinear features.
    """
    beta = np.zeros(len(target))
    signs = np.zeros(len(target))
    for _ in range(20 * len(target)):
        neg_gradient = np.where(signs == 0, target - gram @ beta, 0.0)
        entering = np.abs(neg_gradient).argmax()
        if not abs(neg_gradient[entering]) > lasso:
            break
        signs[entering] = np.sign(neg_gradient[entering])
        while signs.any():
            active = signs != 0
            candidate = np.zeros(len(target))
            candidate[active] = np.linalg.lstsq(
                gram[np.ix_(active, active)], (target - lasso * signs)[active], None
            )[0]
            zero_crossings = np.flatnonzero(candidate * signs < 0)
            if not zero_crossings.size:
                beta = candidate
                break
            # Step only to the first zero crossing, and remove that coefficient from the active set.
            step_sizes = beta[zero_crossings] / (
                beta[zero_crossings] - candidate[zero_crossings]
            )
            beta += step_sizes.min() * (candidate - beta)
            leaving = zero_crossings[step_sizes.argmin()]
            beta[leaving] = signs[leaving] = 0
    return beta


def minimize_in_plane(
    value_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    radius: float,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Minimize a non-negative convex function of two variables whose minimum is within ``radius`` of 0.

    Uses the ellipsoid method, which handles non-smooth functions and yields a lower bound. Returns the
    best point and that bound. The value at that point is within the relative ``tolerance`` of the bound.
    """
    centre, axes = np.zeros(2), radius * np.eye(2)
    best_point = centre
    best_value = np.inf
    lower_bound = 0.0
    for _ in range(1000):
        value, gradient = value_and_gradient(centre)
        if value < best_value:
            best_point, best_value = centre, value
        direction = axes.T @ gradient
        norm = np.hypot(*direction)
        lower_bound = max(lower_bound, min(value - norm, best_value))
        if not best_value - lower_bound > tolerance * best_value:
            break
        direction /= norm
        centre = centre - axes @ direction / 3
        axes = 2 / np.sqrt(3) * axes + (2 / 3 - 2 / np.sqrt(3)) * np.outer(
            axes @ direction, direction
        )
    return best_point, lower_bound
