"""Levenberg-Marquardt least-squares fitting of ``y = 1 / (1 + exp(a + b x))``.

Each iteration needs only six sums over the points, which can be computed by NumPy or by a Spark aggregation.
With fitted value ``f``, ``r = f - y`` and ``s = f (1 - f)``, the summed terms are ``r², s², s² x, s² x², s r, s r x``.
"""

from collections.abc import Callable

import numpy as np

MAX_STEPS, TOLERANCE = 200, 1e-10


def minimise(
    compute_sums: Callable[[np.ndarray], np.ndarray], initial_params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise a batch of ``(a, b)`` rows and return them with their sums of squared errors (SSE).

    Stops when no row's predicted relative SSE reduction exceeds ``TOLERANCE``, or after ``MAX_STEPS`` iterations.
    """
    params = initial_params.copy()
    sums = compute_sums(initial_params)
    damping = np.full(len(initial_params), 1e-6)
    for _ in range(MAX_STEPS):
        sse, h_aa, h_ab, h_bb, neg_grad_a, neg_grad_b = sums.T
        h_aa = h_aa * (1 + damping) + 1e-100
        h_bb = h_bb * (1 + damping) + 1e-100
        step = (
            np.column_stack(
                [
                    h_bb * neg_grad_a - h_ab * neg_grad_b,
                    h_aa * neg_grad_b - h_ab * neg_grad_a,
                ]
            )
            / (h_aa * h_bb - h_ab**2)[:, None]
        )
        if np.all(
            step[:, 0] * neg_grad_a + step[:, 1] * neg_grad_b <= TOLERANCE * sse + 1e-13
        ):
            break
        trial_sums = compute_sums(params + step)
        improved = trial_sums[:, 0] < sse
        params[improved] += step[improved]
        sums[improved] = trial_sums[improved]
        damping = np.clip(damping * np.where(improved, 0.2, 10), 1e-12, 1e30)
    return params, sums[:, 0]


def fit(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic curve to a small set of ascending cumulative-share points and return ``(a, b, sse)``.

    The SSE can have several local minima, so the fit uses multiple starts with varying midpoints and slopes.
    """

    def compute_sums(params: np.ndarray) -> np.ndarray:
        y_pred = (1 - np.tanh((params[:, :1] + params[:, 1:] * x) / 2)) / 2
        r, s = y_pred - y, y_pred * (1 - y_pred)
        return np.column_stack(
            [
                term @ weights
                for term in (r * r, s * s, s * s * x, (s * x) ** 2, s * r, s * r * x)
            ]
        )

    initial_params = []
    for upper_index in np.unique(
        np.clip(np.searchsorted(y, np.linspace(0.1, 0.9, 5)), 1, len(x) - 1)
    ):
        spacing = x[upper_index] - x[upper_index - 1]
        x_range = x[-1] - x[0]
        for scale in np.geomspace(max(spacing, 1e-12) / 4, max(x_range, 1e-12), 5):
            initial_params += [
                (midpoint / scale, -1 / scale)
                for midpoint in x[upper_index - 1 : upper_index + 1]
            ]
    params, errors = minimise(compute_sums, np.array(initial_params))
    a, b = params[errors.argmin()]
    return float(a), float(b), float(errors.min())
