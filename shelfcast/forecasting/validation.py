"""Holdout evaluation, cross-validation and per-series model selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, get, lit, row_number

from shelfcast.forecasting import boosted_trees, per_series
from shelfcast.forecasting.forecaster import METHODS, TREES, Forecaster, require_method
from shelfcast.forecasting.series import HORIZON, has_enough_history, training_series
from shelfcast.functions.accuracy import accuracy_metrics
from shelfcast.operators.frames import stack
from shelfcast.session import map_concurrently
from shelfcast.sources.tables import ParquetTable

FOLDS = 3
HOLDOUT_COLUMNS = (
    "forecast_date",
    "actual_units",
    "forecast",
    "lower_bound",
    "upper_bound",
)


@dataclass(frozen=True)
class Holdout:
    """Holdout forecasts with their actuals, and the series skipped for insufficient history."""

    forecasts: DataFrame
    skipped: DataFrame

    def store(self, output_dir: str) -> DataFrame:
        """Write each DataFrame to a table in `output_dir` and return the stored forecasts."""
        spark = self.forecasts.sparkSession

        def write_table(name: str) -> DataFrame:
            return ParquetTable(spark, f"{output_dir}/{name}").overwrite(
                getattr(self, name)
            )

        return map_concurrently(spark, write_table, vars(self))[0]


def skipped_series(series: DataFrame) -> DataFrame:
    """Return the series with too little history to fit, and their observed day counts."""
    return series.where(~has_enough_history()).select("series_id", "history_days")


def with_actuals(forecasts: DataFrame) -> DataFrame:
    """Add `actual_units` for each holdout day and rename `series_id` to `item_id`."""
    actual = get("actuals", col("step") - 1)
    return forecasts.withColumn("actual_units", actual).withColumnRenamed(
        "series_id", "item_id"
    )


def holdout_forecast(demand: DataFrame, method: str, horizon: int = HORIZON) -> Holdout:
    """Train one model family with the last `horizon` days held out, then forecast those days."""
    series = training_series(demand, [horizon], horizon)
    forecasts = Forecaster.fit(series.where(has_enough_history()), method).forecast(
        horizon
    )
    return Holdout(
        with_actuals(forecasts).select("item_id", *HOLDOUT_COLUMNS),
        skipped_series(series),
    )


def fold_holdouts(folds: int = FOLDS, horizon: int = HORIZON) -> list[int]:
    """Return holdout lengths for consecutive test windows ending on the last demand date."""
    return [fold * horizon for fold in range(1, folds + 1)]


def fold_forecasts(
    series: DataFrame,
    holdouts: list[int],
    horizon: int,
    methods: Sequence[str] = METHODS,
) -> DataFrame:
    """Return each method's point forecasts and the actuals for the given folds of `series`."""
    series = series.where(has_enough_history() & col("holdout").isin(holdouts))
    for method in methods:
        require_method(method)

    def fit_fold_trees(holdout: int) -> Forecaster:
        # Trees are trained across series, so each fold needs its own model to avoid data leakage.
        fold = series.where(col("holdout") == holdout).withColumn("method", lit(TREES))
        return Forecaster(
            boosted_trees.fit(fold, None), (TREES,), boosted_trees.train(fold)
        )

    forecasters = map_concurrently(
        series.sparkSession, fit_fold_trees, holdouts if TREES in methods else []
    )
    if families := tuple(method for method in methods if method != TREES):
        candidates = series.withColumn("method", explode(lit(list(families))))
        forecasters.append(Forecaster(per_series.fit(candidates), families))
    forecasts = stack(forecaster.forecast(horizon) for forecaster in forecasters)
    return with_actuals(forecasts).drop("lower_bound", "upper_bound")


def score_folds(
    series: DataFrame, holdouts: list[int], horizon: int = HORIZON
) -> DataFrame:
    """Compute accuracy per item and method over the given folds, and flag each item's best."""
    rank_window = Window.partitionBy("item_id").orderBy("mae", "method")
    return (
        fold_forecasts(series, holdouts, horizon)
        .groupBy("item_id", "method")
        .agg(
            count_if(col("step") == 1).cast("int").alias("folds"),
            count("*").alias("observations"),
            F.sum("actual_units").alias("actual_units"),
            *accuracy_metrics("actual_units", "forecast"),
        )
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def cross_validate(
    demand: DataFrame, folds: int = FOLDS, horizon: int = HORIZON
) -> DataFrame:
    """Run rolling-origin cross-validation on every model family; flag each item's lowest MAE."""
    holdouts = fold_holdouts(folds, horizon)
    return score_folds(training_series(demand, holdouts, horizon), holdouts, horizon)
