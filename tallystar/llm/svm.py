"""A linear support vector machine on sparse rows, small enough to be fitted inside one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_EPOCHS = 60
_TOLERANCE = 0.02
_BIAS_FEATURE = 0.1


def fit_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    width: int,
    cost: float,
) -> np.ndarray:
    """Weights, and last a bias, that give the log odds of sign +1 for rows ``(features, values)`` of unit length.

    The squared hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(width + 1)
    duals = np.zeros(len(rows))
    ridge = 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        largest = 0.0
        for row in order.permutation(len(rows)):
            features, values = rows[row]
            slope = (
                signs[row] * (weights[features] @ values + weights[-1])
                - 1
                + ridge * duals[row]
            )
            step = max(-slope / (1 + _BIAS_FEATURE**2 + ridge), -duals[row])
            if step:
                duals[row] += step
                weights[features] += step * signs[row] * values
                weights[-1] += step * signs[row] * _BIAS_FEATURE**2
                largest = max(largest, abs(step))
        if largest < _TOLERANCE:
            break
    margins = (
        np.array([weights[features] @ values for features, values in rows])
        + weights[-1]
    )
    return weights * _platt_slope(margins * signs)


def _platt_slope(margins: np.ndarray) -> float:
    """The factor that turns margins into log odds, fitted to smoothed targets so that it stays finite."""
    slopes = np.geomspace(0.1, 20, 60)
    odds = np.outer(slopes, margins)
    doubt = 1 / (len(margins) + 2)
    return slopes[np.argmin((np.logaddexp(0, -odds) + doubt * odds).sum(axis=1))]
