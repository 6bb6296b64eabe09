"""Additive Holt-Winters smoothing with a damped trend and weekly seasonality.

Follows Winters (1960), in the error-correction form of Hyndman et al. (2008). A model is stored as
the vector (alpha, beta, gamma, sigma, level, trend, the next seven seasonal terms).
"""

import itertools
from collections.abc import Sequence

import numpy as np

SEASON = 7
DAMPING = 0.9
START_WEEKS = 4
# Daily decay factor for the squared errors used to select parameters and estimate sigma.
ERROR_DECAY = 0.99
# Search grid: alpha for the level, beta as a fraction of alpha, gamma for seasonality.
PARAM_GRID = np.array(
    [
        (alpha, alpha * beta_ratio, gamma)
        for alpha, beta_ratio, gamma in itertools.product(
            (0.02, 0.04, 0.08, 0.16), (0.0, 0.05), (0.02, 0.05, 0.1)
        )
    ]
)


def fit(histories: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Fit a batch of series by grid search, vectorised across series and parameter sets."""
    num_days = max(map(len, histories))
    demand = np.full((len(histories), num_days), np.nan)
    level = np.zeros((len(histories), len(PARAM_GRID)))
    season = np.zeros((SEASON, *level.shape))
    for row, history in enumerate(histories):
        start_day = num_days - len(history)
        demand[row, start_day:] = history
        initial_profile = np.resize(history, (START_WEEKS, SEASON)).mean(axis=0)
        level[row] = initial_profile.mean()
        season[:, row] = np.roll(initial_profile - initial_profile.mean(), start_day)[
            :, None
        ]

    alpha, beta, gamma = PARAM_GRID.T
    trend = np.zeros_like(level)
    squared_error = np.zeros_like(level)
    for day in range(num_days):
        trend *= DAMPING
        level += trend
        error = np.nan_to_num(demand[:, day, None] - level - season[day % SEASON])
        level += alpha * error
        trend += beta * error
        season[day % SEASON] += gamma * error
        squared_error = ERROR_DECAY * squared_error + error**2

    next_season = np.roll(season, -num_days, axis=0)
    models = []
    for row, best_idx in enumerate(squared_error.argmin(axis=1)):
        total_weight = (1 - ERROR_DECAY ** len(histories[row])) / (1 - ERROR_DECAY)
        state = [
            np.sqrt(squared_error[row, best_idx] / total_weight),
            level[row, best_idx],
            trend[row, best_idx],
        ]
        models.append(
            np.concatenate([PARAM_GRID[best_idx], state, next_season[:, row, best_idx]])
        )
    return models


def predict(model: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast mean and standard deviation for each of the next `horizon` days."""
    (alpha, beta, gamma, sigma, level, trend), season = model[:6], model[6:]
    steps = np.arange(1, horizon + 1)
    trend_steps = np.cumsum(DAMPING**steps)
    error_weights = alpha + beta * trend_steps + gamma * (steps % SEASON == 0)
    variance = np.cumsum(np.concatenate([[1.0], error_weights[:-1] ** 2]))
    return level + trend * trend_steps + np.resize(season, horizon), sigma * np.sqrt(
        variance
    )
