"""Poisson regression of one item's daily demand on covariates known in advance.

Fitted by iteratively reweighted least squares (McCullagh and Nelder 1989) with a ridge penalty.
The model allows a level shift every four weeks and forecasts from the latest level. Observations
are used as is, including spikes and returns, and forecasts are not capped.
"""

import numpy as np
import pandas as pd

LEVEL_DAYS = 28
ITERATIONS = 12
MAX_STEP_HALVINGS = 30
# Prevents overflow in exp(). The limit is far above any demand that fits in a 64-bit count.
LOG_RANGE = 100
PENALTY = 10.0
DISPERSION_DAYS = 112


def _design_matrix(
    days: pd.DataFrame, categorical_cols: list[str], numeric_cols: list[str]
) -> np.ndarray:
    step = days["step"].to_numpy()
    level_shifts = step[:, None] <= np.arange(-LEVEL_DAYS, step.min(), -LEVEL_DAYS)
    indicators = pd.get_dummies(days[categorical_cols].astype(object))
    centred = days[numeric_cols] - days.loc[step <= 0, numeric_cols].mean()
    return np.column_stack(
        [np.ones(len(days)), level_shifts, indicators, centred]
    ).astype(float)


def fit_and_predict(
    days: pd.DataFrame, categorical_cols: list[str], numeric_cols: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on `units` where `step` <= 0; return the mean and standard deviation of later steps."""
    is_train = days["step"].to_numpy() <= 0
    design = _design_matrix(days, categorical_cols, numeric_cols)
    train_design = design[is_train]
    demand = days.loc[is_train, "units"].to_numpy()
    if demand.sum() <= 0:
        # The log link needs positive net sales, so fall back to the historical mean.
        return np.full((~is_train).sum(), demand.mean()), np.full(
            (~is_train).sum(), demand.std()
        )

    def inverse_link(log_mean: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(log_mean, -LOG_RANGE, LOG_RANGE))

    def loss(coefficients: np.ndarray) -> float:
        log_mean = train_design @ coefficients
        return (
            inverse_link(log_mean).sum()
            - demand @ log_mean
            + penalty @ coefficients**2 / 2
        )

    penalty = np.array([0.0] + [PENALTY] * (design.shape[1] - 1))
    coefficients = np.eye(len(penalty))[0] * np.log(demand.mean())
    for _ in range(ITERATIONS):
        mean = inverse_link(train_design @ coefficients)
        gradient = train_design.T @ (mean - demand) + penalty * coefficients
        newton_step = np.linalg.solve(
            (train_design.T * mean) @ train_design + np.diag(penalty), gradient
        )
        # A demand spike can make a full step overshoot, so halve it until the loss decreases.
        candidates, current_loss = (
            coefficients - newton_step / 2**n for n in range(MAX_STEP_HALVINGS)
        ), loss(coefficients)
        accepted = next(
            (candidate for candidate in candidates if loss(candidate) < current_loss),
            None,
        )
        if accepted is None:
            break
        coefficients = accepted
    mean = inverse_link(train_design @ coefficients)

    recent = slice(-DISPERSION_DAYS, None)
    dispersion = ((demand - mean)[recent] ** 2).sum() / mean[recent].sum()
    forecast = inverse_link(design[~is_train] @ coefficients)
    level_drift = 1 + np.arange(1, len(forecast) + 1) / (2 * LEVEL_DAYS)
    return forecast, np.sqrt(dispersion * forecast * level_drift)
