"""Forecast errors and accuracy metrics.

Error is defined as actual minus forecast, so a positive error or bias means under-forecasting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, rint, sqrt, when

from shelfcast.functions.numbers import ratio

STANDARD_METRICS = ("mae", "rmse", "wape", "bias")


def error_columns(actual: str, forecast: str) -> list[Column]:
    """Return five row-level error columns. The two percentage errors are null at zero demand."""
    error = col(actual) - col(forecast)
    return [
        F.abs(error).alias("absolute_error"),
        (error * error).alias("squared_error"),
        error.alias("signed_error"),
        ratio(F.abs(error), actual).alias("absolute_percentage_error"),
        ratio(error, actual).alias("signed_percentage_error"),
    ]


def accuracy_metrics(
    actual: str, forecast: str, metric_names: tuple[str, ...] = STANDARD_METRICS
) -> list[Column]:
    """Return aggregate expressions for the requested metrics, in the order given.

    `wape` and `bias` are fractions of total demand, so zero-demand days still count.
    `mape` only includes days with positive demand.
    """
    error = col(actual) - col(forecast)
    # Signed errors mostly cancel, so sum the integer parts separately: that is exact in any order.
    net_error = F.sum(rint(error)) + F.sum(error - rint(error))
    metrics = {
        "mean_error": ratio(net_error, count(error)),
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
        "wape": ratio(F.sum(F.abs(error)), F.sum(actual)),
        "bias": ratio(net_error, F.sum(actual)),
        "mape": avg(when(col(actual) > 0, ratio(F.abs(error), actual))),
    }
    return [metrics[name].alias(name) for name in metric_names]
