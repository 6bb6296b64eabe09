"""A fitted forecaster with one model row per series, which can be saved and loaded for scoring."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from shelfcast.forecasting import boosted_trees, per_series
from shelfcast.forecasting.series import CONFIDENCE, HORIZON, interval_columns
from shelfcast.operators.frames import stack
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import ParquetTable

TREES = "boosted_trees"
METHODS = tuple(sorted([*per_series.FAMILIES, TREES]))


def require_method(method: str) -> None:
    """Raise ValueError if `method` does not belong to a supported model family."""
    if method.partition(per_series.OPTIONS_SEPARATOR)[0] not in METHODS:
        raise ValueError(f"Unknown method {method!r}; choose from {METHODS}.")


def train_trees(series: DataFrame) -> tuple[GBTRegressionModel | None, DataFrame]:
    """Return a GBT model trained on the full history and the holdout errors for its intervals."""
    tasks = partial(boosted_trees.train, series), partial(
        boosted_trees.held_out_errors, series
    )
    return tuple(run_concurrently(series.sparkSession, *tasks))


@dataclass(frozen=True)
class Forecaster:
    """Fitted forecasting models for a set of series.

    `models` holds each series' `method` and `model`. `methods` lists the methods it may contain.
    """

    models: DataFrame
    methods: tuple[str, ...]
    trees: GBTRegressionModel | None = None

    @classmethod
    def fit(cls, series: DataFrame, method: str) -> "Forecaster":
        """Fit one model family to all `series`. They must share a cutoff and have enough history."""
        require_method(method)
        series = series.withColumn("method", lit(method))
        if method != TREES:
            return cls(per_series.fit(series), (method,))
        trees, errors = train_trees(series)
        return cls(boosted_trees.fit(series, errors), (TREES,), trees)

    @classmethod
    def fit_chosen(
        cls, series: DataFrame, trees: GBTRegressionModel | None, errors: DataFrame
    ) -> "Forecaster":
        """Fit each series with the family in its `method` column, reusing `train_trees` output."""
        uses_trees = col("method") == TREES
        per_series_models = per_series.fit(series.where(~uses_trees))
        return cls(
            per_series_models.unionByName(
                boosted_trees.fit(series.where(uses_trees), errors)
            ),
            METHODS,
            trees,
        )

    def forecast(
        self, horizon: int = HORIZON, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return the model metadata, forecast and prediction interval per series and horizon day."""
        if horizon < 1:
            raise ValueError("The horizon must be at least one day.")
        uses_trees = col("method") == TREES
        predictions = []
        if TREES in self.methods:
            predictions.append(
                boosted_trees.predict(
                    self.models.where(uses_trees), self.trees, horizon
                )
            )
        if self.methods != (TREES,):
            predictions.append(
                per_series.predict(self.models.where(~uses_trees), horizon)
            )
        forecast_date = date_add("trained_through", "step").alias("forecast_date")
        bounds = interval_columns(col("mean"), col("deviation"), confidence)
        return (
            stack(predictions)
            .select("*", forecast_date, *bounds)
            .drop("mean", "deviation")
        )

    def save(self, folder: str) -> None:
        """Save the forecaster. Any previous version stays available until the write completes."""
        trees_path = self.trees and f"trees/{uuid.uuid4().hex}"
        if trees_path:
            self.trees.write().save(f"{folder}/{trees_path}")
        table = ParquetTable(self.models.sparkSession, f"{folder}/series")
        metadata = {"methods": self.methods, "trees": trees_path}
        table.overwrite(self.models.drop("holdout", "actuals"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forecaster":
        """Load a saved forecaster. It can forecast without access to the sales data."""
        table = ParquetTable(spark, f"{folder}/series")
        metadata = table.notes()
        if not metadata:
            raise FileNotFoundError(
                f"There is no completely saved forecaster at {folder}."
            )
        trees = metadata["trees"] and GBTRegressionModel.load(
            f"{folder}/{metadata['trees']}"
        )
        return cls(table.read(), tuple(metadata["methods"]), trees)
