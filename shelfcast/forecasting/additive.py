"""A piecewise-linear trend plus weekly and yearly Fourier terms (Taylor and Letham 2018).

Fitted by weighted ridge regression, with the level and overall slope unpenalised. Time is measured
in days relative to the last observation. A model is stored as the vector (sigma, level, final
slope, Fourier coefficients).
"""

from collections.abc import Sequence

import numpy as np

YEAR = 365.25
WEEKLY_TERMS = 3
YEARLY_TERMS = 2
# With less history than this, yearly seasonality cannot be separated from the trend.
YEARLY_MIN_DAYS = 500
CHANGEPOINT_DAYS = 28
WEIGHT_DECAY = 0.995
CHANGE_PENALTY = 0.03
WEEKLY_PENALTY = 0.01
YEARLY_PENALTY = 3.0
RESIDUAL_DAYS = 84


def _fourier_terms(days: np.ndarray) -> np.ndarray:
    frequencies = np.concatenate(
        [np.arange(1, WEEKLY_TERMS + 1) / 7, np.arange(1, YEARLY_TERMS + 1) / YEAR]
    )
    angles = 2 * np.pi * days[:, None] * frequencies
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(len(days), -1)


def _design_matrix(days: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(days)), days / YEAR, _fourier_terms(days)])


def _fit_series(history: np.ndarray) -> np.ndarray:
    days = np.arange(1 - len(history), 1)
    changepoints = np.arange(-CHANGEPOINT_DAYS, days[0], -CHANGEPOINT_DAYS)
    # Hinge features are non-zero only before their changepoint, so prediction does not need them.
    hinge_features = np.minimum(days[:, None] - changepoints, 0) / YEAR
    base_features = _design_matrix(days)
    yearly_penalty = YEARLY_PENALTY if len(history) >= YEARLY_MIN_DAYS else 1e12
    penalties = np.repeat(
        [1e-9, WEEKLY_PENALTY, yearly_penalty, CHANGE_PENALTY],
        [2, 2 * WEEKLY_TERMS, 2 * YEARLY_TERMS, len(changepoints)],
    )
    design = np.hstack([base_features, hinge_features])
    weighted_design_t = design.T * WEIGHT_DECAY ** (-days)
    gram = weighted_design_t @ design + np.diag(penalties)
    coefficients = np.linalg.solve(gram, weighted_design_t @ (history - history.mean()))
    coefficients[0] += history.mean()
    residuals = (history - design @ coefficients)[-RESIDUAL_DAYS:]
    return np.concatenate(
        [[np.sqrt(np.mean(residuals**2))], coefficients[: base_features.shape[1]]]
    )


def fit(histories: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Fit a model to each series in a batch."""
    return [_fit_series(history) for history in histories]


def predict(model: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast mean and standard deviation for each of the next `horizon` days."""
    days = np.arange(1, horizon + 1)
    trend_uncertainty = 1 + days / RESIDUAL_DAYS
    return _design_matrix(days) @ model[1:], model[0] * np.sqrt(trend_uncertainty)
