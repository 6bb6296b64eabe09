"""Train and publish the forecast, then refresh the downstream fact table and mart."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shelfcast.errors import ChecksFailedError
from shelfcast.forecasting.forecaster import Forecaster, train_trees
from shelfcast.forecasting.series import HORIZON, has_enough_history, training_series
from shelfcast.forecasting.validation import fold_holdouts, score_folds, skipped_series
from shelfcast.plans.build import build
from shelfcast.plans.catalog import Warehouse
from shelfcast.quality.reconciliation import verify_forecast
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import ParquetTable

MODES = ("best", "fast")
# Used in fast mode, and for items with too little history for cross-validation.
DEFAULT_METHOD = "smoothing"
FORECAST_MODELS = ("fact_forecast_daily", "forecast_vs_actual")


def to_raw_forecast(forecasts: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert forecaster output to the raw forecast schema, passing through `extra_columns`."""
    return forecasts.select(
        col("series_id").alias("series"),
        col("forecast_date").cast("timestamp_ntz").alias("ts"),
        *extra_columns,
        "forecast",
        "lower_bound",
        "upper_bound",
    )


def train(demand: DataFrame, folder: str, mode: str = "best") -> Forecaster:
    """Fit a model per item on its full history, save to `<folder>/model` and return it reloaded.

    'best' cross-validates the four model families, writes the results to `metrics` and selects the
    best family per item; 'fast' fits one family. Items with insufficient history go to `skipped`.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {MODES}.")
    spark = demand.sparkSession
    holdouts = fold_holdouts() if mode == "best" else []
    series = training_series(demand, [0, *holdouts])
    full_series = series.where(col("holdout") == 0)
    eligible_series = full_series.where(has_enough_history())
    ParquetTable(spark, f"{folder}/skipped").overwrite(skipped_series(full_series))

    def cross_validate() -> DataFrame:
        return ParquetTable(spark, f"{folder}/metrics").overwrite(
            score_folds(series, holdouts)
        )

    if mode == "fast":
        forecaster = Forecaster.fit(eligible_series, DEFAULT_METHOD)
    else:
        metrics, trees = run_concurrently(
            spark, cross_validate, lambda: train_trees(eligible_series)
        )
        best_methods = metrics.where("is_best").select(
            col("item_id").alias("series_id"), "method"
        )
        series_with_method = eligible_series.join(
            best_methods, "series_id", "left"
        ).fillna(DEFAULT_METHOD, "method")
        forecaster = Forecaster.fit_chosen(series_with_method, *trees)
    forecaster.save(f"{folder}/model")
    return Forecaster.load(spark, f"{folder}/model")


def train_and_publish(
    demand: DataFrame, folder: str, horizon: int = HORIZON, mode: str = "best"
) -> DataFrame:
    """Train, then overwrite `<folder>/forecast` if the new forecast covers every series' horizon."""
    forecaster = train(demand, folder, mode)
    model_count, last_date = forecaster.models.agg(
        count("*"), F.max("trained_through")
    ).first()
    expected = (
        model_count * horizon,
        model_count,
        *[last_date and last_date + timedelta(days) for days in (1, horizon)],
    )

    def verify(written_df: DataFrame) -> None:
        day = col("ts").cast("date")
        summary = written_df.agg(
            count("*"), count_distinct("series"), F.min(day), F.max(day)
        )
        if (actual := tuple(summary.first())) != expected:
            raise ChecksFailedError(
                f"The forecast's rows, series, first and last date are {actual}, not {expected}."
            )

    forecast_df = to_raw_forecast(forecaster.forecast(horizon), "method")
    return ParquetTable(demand.sparkSession, f"{folder}/forecast").overwrite(
        forecast_df, verify=verify
    )


def refresh_forecast(
    warehouse: Warehouse, horizon: int = HORIZON, mode: str = "best"
) -> DataFrame:
    """Retrain on warehouse demand, rebuild the forecast fact and mart, and return gate results.

    The raw forecast and its model are stored under `<root>/forecast`, and the quality gate results
    in the `forecast_gates` audit table.
    """
    train_and_publish(
        warehouse.read("forecast_input"), warehouse.forecast_folder, horizon, mode
    )
    build(warehouse, FORECAST_MODELS)
    gate_results = verify_forecast(warehouse.read, horizon)
    return warehouse.audit_table("forecast_gates").overwrite(gate_results)
