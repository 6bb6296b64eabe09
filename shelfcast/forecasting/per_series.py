"""Fit and predict with per-series model families, using pandas UDFs over Arrow batches."""

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, lit, pandas_udf, sequence

from shelfcast.forecasting import additive, arima, smoothing
from shelfcast.forecasting.series import MIN_HISTORY_DAYS

FAMILIES = {"additive": additive, "arima": arima, "smoothing": smoothing}
# Separates the model family from the optional order in a method name, e.g. `arima:7,1,1`.
OPTIONS_SEPARATOR = ":"

# Pickle the model modules by value, so executors need NumPy but not this package.
for _family in FAMILIES.values():
    cloudpickle.register_pickle_by_value(_family)


def arima_method(order: Sequence[int]) -> str:
    """Validate an ARIMA order (p, d, q) and return its method name."""
    if len(order) != 3 or min(order) < 0 or order[1] > MIN_HISTORY_DAYS - 2:
        raise ValueError(f"{order} is not an order (p, d, q) that can be fitted.")
    return f"arima{OPTIONS_SEPARATOR}{','.join(map(str, order))}"


def fit(series: DataFrame) -> DataFrame:
    """Fit the model family named in each row's `method`, replacing `history` with `model`."""

    @pandas_udf("array<double>")
    def fit_batch(methods: pd.Series, histories: pd.Series) -> pd.Series:
        models = {}
        for method, batch in histories.groupby(methods):
            family, _, order = method.partition(OPTIONS_SEPARATOR)
            options = {"order": list(map(int, order.split(",")))} if order else {}
            fitted_models = FAMILIES[family].fit(list(batch), **options)
            models.update(zip(batch.index, fitted_models, strict=True))
        return pd.Series([models[row] for row in histories.index], dtype=object)

    return series.withColumn("model", fit_batch("method", "history")).drop("history")


def predict(models: DataFrame, horizon: int) -> DataFrame:
    """Forecast each row's `model`, producing `horizon` rows of `step`, `mean` and `deviation`."""

    @pandas_udf("mean array<double>, deviation array<double>")
    def predict_batch(methods: pd.Series, fitted_models: pd.Series) -> pd.DataFrame:
        forecast_paths = [
            FAMILIES[method.partition(OPTIONS_SEPARATOR)[0]].predict(model, horizon)
            for method, model in zip(methods, fitted_models, strict=True)
        ]
        return pd.DataFrame(forecast_paths, columns=["mean", "deviation"])

    steps = sequence(lit(1), lit(horizon)).alias("step")
    exploded_steps = inline(arrays_zip(steps, "path.mean", "path.deviation"))
    predictions = models.withColumn("path", predict_batch("method", "model"))
    return predictions.select(
        "*", exploded_steps.alias("step", "mean", "deviation")
    ).drop("model", "path")
