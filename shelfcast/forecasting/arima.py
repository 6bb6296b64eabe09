"""ARIMA(p, d, q) with a constant, fitted by two least-squares passes (Hannan and Rissanen 1982).

The series is differenced d times, then regressed on its own lags and on lagged innovations, which
are estimated by an initial AR-only pass. Forecasts are integrated to undo the differencing, as is
the impulse response, which determines the prediction intervals.

If no order is given, the AR lags are the last seven days and the same weekday in each of the last
eight weeks, and a series is differenced only if it shows no mean reversion.

A model is stored as the vector (constant, sigma, estimation error ratio, p, d, q, AR coefficients,
latest deviations, latest levels, MA coefficients, latest innovations).
"""

from collections.abc import Sequence

import numpy as np

WEEKLY_AR_LAGS = np.array([1, 2, 3, 4, 5, 6, 7, 14, 21, 28, 35, 42, 49, 56])
WEEKLY_MA_LAGS = np.array([1, 7])
# Minimum number of lags in the initial AR pass when an explicit order is given.
INNOVATION_AR_LAGS = 28
# Demand drifts over the years, so an undifferenced process reverts to this trailing window's mean.
MEAN_DAYS = 28
WEIGHT_DECAY = 0.995
# Shrinkage biases levels towards their mean, which is safe, but biases a differenced model towards
# a random walk, which is not.
LEVEL_RIDGE, CHANGE_RIDGE = 0.3, 0.003
# Assume a unit root if the absolute slope of daily changes on the lagged level is below this.
UNIT_ROOT_MARGIN = 0.03


def _lag_matrix(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Build a matrix with one column per lag, zero-padded before the start of the series."""
    max_lag = lags.max(initial=0)
    return np.concatenate([np.zeros(max_lag), values])[
        np.arange(len(values))[:, None] + max_lag - lags
    ]


def _padded_tail(values: np.ndarray, count: int) -> np.ndarray:
    return np.concatenate([np.zeros(count), values])[len(values) :]


def _dense_coefficients(coefficients: np.ndarray, lags: np.ndarray) -> np.ndarray:
    return np.bincount(lags, coefficients, minlength=1)[1:].astype(float)


def _fit_weighted_ridge(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray, ridge: float
):
    gram = design.T @ (design * weights[:, None])
    penalty = ridge * np.trace(gram) / max(len(gram), 1) + 1e-9
    return np.linalg.solve(
        gram + penalty * np.eye(len(gram)), design.T @ (target * weights)
    )


def _stabilise_ar(ar: np.ndarray) -> np.ndarray:
    """Scale the AR coefficients so that no characteristic root lies outside the unit circle."""
    radius = np.abs(np.roots([1, *-ar])).max(initial=1.0)
    return ar / radius ** np.arange(1, len(ar) + 1)


def has_unit_root(history: np.ndarray) -> bool:
    """Check if changes are unrelated to the lagged level, as in a random walk or linear trend."""
    level = history[:-1] - history[:-1].mean()
    return bool(abs(level @ np.diff(history)) < UNIT_ROOT_MARGIN * (level @ level))


def _fit_series(history: np.ndarray, order: Sequence[int]) -> np.ndarray:
    if order:
        p, d, q = order
        ar_lags, ma_lags, initial_ar_lags = (
            np.arange(1, n + 1) for n in (p, q, max(p + q, INNOVATION_AR_LAGS))
        )
    else:
        d = int(has_unit_root(history))
        ar_lags = WEEKLY_AR_LAGS
        ma_lags = WEEKLY_MA_LAGS
        initial_ar_lags = WEEKLY_AR_LAGS
    values = np.diff(history, d)
    ridge = CHANGE_RIDGE if d and order else LEVEL_RIDGE
    constant = values.mean() if d else values[-MEAN_DAYS:].mean()
    deviations = innovations = values - constant
    weights = WEIGHT_DECAY ** np.arange(len(values))[::-1]
    if len(ma_lags):
        lagged = _lag_matrix(deviations, initial_ar_lags)
        innovations = deviations - lagged @ _fit_weighted_ridge(
            lagged, deviations, weights, ridge
        )
    design = np.hstack(
        [_lag_matrix(deviations, ar_lags), _lag_matrix(innovations, ma_lags)]
    )
    ar, ma = np.split(
        _fit_weighted_ridge(design, deviations, weights, ridge), [len(ar_lags)]
    )
    # Without differencing, capping the AR L1 norm at 1 also keeps forecasts in the observed range.
    ar = (
        _stabilise_ar(_dense_coefficients(ar, ar_lags))
        if d
        else _dense_coefficients(ar, ar_lags) / max(np.abs(ar).sum(), 1.0)
    )
    if design.size:
        residuals = deviations - design @ np.concatenate([ar[ar_lags - 1], ma])
        sigma = np.sqrt(np.average(residuals**2, weights=weights**2))
        estimation_error = 1 / len(values)
    else:
        sigma, estimation_error = values.std(ddof=1), 0.0
    ma = _dense_coefficients(ma, ma_lags)
    levels = [np.diff(history, diff_order)[-1] for diff_order in range(d)]
    components = (
        ar,
        _padded_tail(deviations, len(ar)),
        levels,
        ma,
        _padded_tail(innovations, len(ma)),
    )
    return np.concatenate(
        [[constant, sigma, estimation_error, len(ar), d, len(ma)], *components]
    )


def fit(histories: Sequence[np.ndarray], order: Sequence[int] = ()) -> list[np.ndarray]:
    """Fit a model to each series in a batch, using `order` (p, d, q) if given."""
    return [_fit_series(history, order) for history in histories]


def predict(model: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast mean and standard deviation for each of the next `horizon` days."""
    (constant, sigma, estimation_error), (p, d, q) = model[:3], model[3:6].astype(int)
    ar, deviations, levels, ma, innovations = np.split(
        model[6:], np.cumsum([p, p, d, q])
    )

    def simulate_arma(
        values: np.ndarray, past_innovations: np.ndarray, next_innovation: float
    ) -> np.ndarray:
        path = np.concatenate([values, np.zeros(horizon)])
        impulses = np.concatenate(
            [past_innovations, [next_innovation], np.zeros(horizon - 1)]
        )
        ma_terms = np.convolve(impulses, [1, *ma], "valid")
        for step in range(horizon):
            path[p + step] = ar[::-1] @ path[step : p + step] + ma_terms[step]
        return path[p:]

    mean = constant + simulate_arma(deviations, innovations, 0.0)
    # The impulse response gives the weights used to accumulate the forecast error variance.
    impulse_response = simulate_arma(np.zeros(p), np.zeros(q), 1.0)
    for level in levels[::-1]:
        mean = level + np.cumsum(mean)
        impulse_response = np.cumsum(impulse_response)
    variance = np.cumsum(impulse_response**2) * (
        1 + estimation_error * np.arange(1, horizon + 1)
    )
    return mean, sigma * np.sqrt(variance)
