"""Per-item ARIMA order selection based on holdout error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    row_number,
    substring_index,
    when,
)

from shelfcast.forecasting import per_series
from shelfcast.forecasting.forecaster import Forecaster
from shelfcast.forecasting.series import HORIZON, has_enough_history, training_series
from shelfcast.forecasting.validation import Holdout, skipped_series, with_actuals
from shelfcast.functions.accuracy import accuracy_metrics

# Random walk with drift, AR(7) on levels, and AR(7) on first differences with an MA(1) term.
ORDERS = ((0, 1, 0), (7, 0, 0), (7, 1, 1))


def select_orders(
    demand: DataFrame,
    orders: Sequence[tuple[int, int, int]] = ORDERS,
    horizon: int = HORIZON,
) -> Holdout:
    """Evaluate every order (p, d, q) per item, holding out the last `horizon` days.

    Returns one row per item and order with total actual and forecast units, `mae`, and the width
    of the 95% prediction interval on the first and last day. `is_best` flags the lowest error;
    ties go to the order listed first.
    """
    methods = list(dict.fromkeys(map(per_series.arima_method, orders)))
    series = training_series(demand, [horizon], horizon)
    candidates = series.where(has_enough_history()).select(
        "*", posexplode(lit(methods)).alias("place", "method")
    )
    forecasts = with_actuals(
        Forecaster(per_series.fit(candidates), tuple(methods)).forecast(horizon)
    )

    def interval_width(step: int) -> Column:
        return F.max(when(col("step") == step, col("upper_bound") - col("lower_bound")))

    arima_order = substring_index("method", per_series.OPTIONS_SEPARATOR, -1).alias(
        "arima_order"
    )
    scores = forecasts.groupBy("item_id", "place", arima_order).agg(
        F.sum("actual_units").alias("actual_units"),
        F.sum("forecast").alias("forecast_units"),
        *accuracy_metrics("actual_units", "forecast", ("mae",)),
        interval_width(1).alias("first_width"),
        interval_width(horizon).alias("last_width"),
    )
    is_best = (
        row_number().over(Window.partitionBy("item_id").orderBy("mae", "place")) == 1
    )
    return Holdout(
        scores.withColumn("is_best", is_best).drop("place"), skipped_series(series)
    )
