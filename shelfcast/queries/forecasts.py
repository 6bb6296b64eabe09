"""Queries that generate forecasts and report on the published forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.forecasting import (
    calibration,
    item_store,
    orders,
    price_and_events,
    validation,
)
from shelfcast.forecasting.per_series import arima_method
from shelfcast.forecasting.series import CONFIDENCE, HORIZON
from shelfcast.operators import demand, evaluation, forecast_marts
from shelfcast.operators.frames import stack
from shelfcast.plans.build import build
from shelfcast.plans.forecast import (
    to_raw_forecast,
    refresh_forecast,
    train,
    train_and_publish,
)
from shelfcast.plans.replay import ForecastHistory
from shelfcast.queries.context import (
    load_catalog,
    create_scratch_warehouse,
    load_tables,
)
from shelfcast.session import make_scratch_path
from shelfcast.sources.tables import ParquetTable


def _read_demand(spark: SparkSession, folder: str) -> DataFrame:
    return load_catalog(spark, folder).read("forecast_input")


def _create_output_folder(spark: SparkSession) -> str:
    return make_scratch_path(spark, "forecast")


def _run_holdout_forecast(spark: SparkSession, folder: str, method: str) -> DataFrame:
    return validation.holdout_forecast(_read_demand(spark, folder), method).store(
        _create_output_folder(spark)
    )


def forecast_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each item's 28-day holdout period with Holt-Winters smoothing."""
    return _run_holdout_forecast(spark, folder, "smoothing")


def forecast_arima(
    spark: SparkSession, folder: str, order: Sequence[int] = ()
) -> DataFrame:
    """Forecast each item's 28-day holdout period with a per-item ARIMA model."""
    return _run_holdout_forecast(
        spark, folder, arima_method(order) if order else "arima"
    )


def arima_order_selection(
    spark: SparkSession,
    folder: str,
    candidates: Sequence[tuple[int, int, int]] = orders.ORDERS,
) -> DataFrame:
    """Score candidate ARIMA orders on a 28-day holdout to find items that need differencing."""
    return orders.select_orders(_read_demand(spark, folder), candidates).store(
        _create_output_folder(spark)
    )


def forecast_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each item's 28-day holdout period with an additive trend and seasonality model."""
    return _run_holdout_forecast(spark, folder, "additive")


def forecast_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each item's 28-day holdout period with one boosted tree model for all items."""
    return _run_holdout_forecast(spark, folder, "boosted_trees")


def forecast_with_price_and_events(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each item's 28-day holdout period from past demand and planned prices and events."""
    input_dfs = load_tables(
        spark, folder, "forecast_input", "stage_prices", "stage_calendar"
    )
    return price_and_events.holdout_forecast(*input_dfs).store(
        _create_output_folder(spark)
    )


def forecast_item_store(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the 28-day holdout period for each item-store series."""
    sales_df = load_catalog(spark, folder).read("stage_sales")
    return item_store.holdout_forecast(sales_df).store(_create_output_folder(spark))


def forecast_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate four model families over three folds and identify the best for each item."""
    metrics_df = validation.cross_validate(_read_demand(spark, folder))
    return ParquetTable(spark, _create_output_folder(spark)).overwrite(metrics_df)


def forecast_interval_calibration(
    spark: SparkSession,
    folder: str,
    method: str = "boosted_trees",
    level: float = CONFIDENCE,
) -> DataFrame:
    """Forecast three folds, calibrating the last fold's intervals on each item's earlier errors."""
    calibrated = calibration.calibrate_intervals(
        _read_demand(spark, folder), method, level
    )
    return calibrated.store(_create_output_folder(spark))


def forecast_from_saved_model(
    spark: SparkSession, folder: str, periods: Sequence[int] = (7, HORIZON)
) -> DataFrame:
    """Save a fast-mode model per item, then forecast each horizon without rereading sales."""
    saved_model = train(
        _read_demand(spark, folder), _create_output_folder(spark), mode="fast"
    )
    forecasts_df = stack(
        saved_model.forecast(horizon).withColumn("periods", lit(horizon))
        for horizon in periods
    )
    output_df = to_raw_forecast(
        forecasts_df, "periods", "history_days", "trained_through"
    )
    return output_df.select(
        "series", "periods", *output_df.drop("series", "periods").columns
    )


def forecast_train_publish(
    spark: SparkSession, folder: str, horizon: int = HORIZON, mode: str = "best"
) -> DataFrame:
    """Train the best model family per item and publish forecasts with 95% prediction intervals."""
    return train_and_publish(
        _read_demand(spark, folder), _create_output_folder(spark), horizon, mode
    )


def forecast_refresh(spark: SparkSession, folder: str, mode: str = "best") -> DataFrame:
    """Train, price and validate a forecast, then return actual and forecast totals per item."""
    warehouse = create_scratch_warehouse(spark, folder)
    build(warehouse, ["stage_prices", "stage_sales"])
    refresh_forecast(warehouse, mode=mode)
    mart_df = warehouse.read("forecast_vs_actual")
    fact_df = warehouse.read("fact_daily_sales")
    return forecast_marts.item_outlook(mart_df, fact_df)


def forecast_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay ten historical forecasts using sales as of each publication, alongside actuals."""
    history = ForecastHistory(load_catalog(spark, folder), _create_output_folder(spark))
    return history.publish(history.past_origins())


def forecast_replay_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accuracy of the ten replayed forecasts and whether it improves between origins."""
    history = ForecastHistory(load_catalog(spark, folder), _create_output_folder(spark))
    history.publish(history.past_origins())
    return history.accuracy.read()


def dense_item_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand for every item and calendar day to date, filling missing days with zero."""
    return demand.dense_item_demand(
        *load_tables(spark, folder, "forecast_input", "stage_calendar")
    )


def backtest_bias_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return backtest bias by category, department, forecast origin and holiday."""
    input_dfs = load_tables(
        spark, folder, "forecast_backtest", "dim_item", "dim_calendar"
    )
    return evaluation.backtest_bias_by_segment(*input_dfs)


def backtest_bias_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return backtest bias for low-, medium- and high-volume items."""
    return evaluation.backtest_bias_by_volume(
        load_catalog(spark, folder).read("forecast_backtest")
    )


def backtest_with_future_days(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backtest over the full calendar dimension, treating future days as zero demand."""
    input_dfs = load_tables(spark, folder, "forecast_input", "dim_calendar")
    return evaluation.forecast_backtest(*input_dfs, include_future=True)


def recent_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's mean price over the last 29 days, used to compute forecast revenue."""
    lookback_days = forecast_marts.RECENT_PRICE_DAYS
    priced_sales_df = load_catalog(spark, folder).read_recent(
        "sales_with_prices", lookback_days
    )
    return forecast_marts.recent_prices(priced_sales_df, lookback_days)


def forecast_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast units and revenue, per date and in total."""
    catalog = load_catalog(spark, folder)
    return forecast_marts.forecast_timeline(
        catalog.star(), catalog.read("fact_forecast_daily")
    )


def forecast_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual, forecast and total units and revenue per category."""
    catalog = load_catalog(spark, folder)
    return forecast_marts.forecast_matrix(
        catalog.star(), catalog.read("fact_forecast_daily")
    )


def score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Score each published item forecast against actual demand."""
    raw_forecast_df, *other_dfs = load_tables(
        spark, folder, "forecast_raw_output", "forecast_input", "dim_item"
    )
    return forecast_marts.score_forecast(
        forecast_marts.clean_daily_forecasts(raw_forecast_df), *other_dfs
    )


def accuracy_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published forecast's accuracy and interval coverage by category and week."""
    calendar_df = load_catalog(spark, folder).read("stage_calendar")
    return forecast_marts.accuracy_by_segment(
        score_forecast(spark, folder), calendar_df
    )


def forecast_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's published prediction interval width and implied safety stock."""
    raw_forecast_df, items_df = load_tables(
        spark, folder, "forecast_raw_output", "dim_item"
    )
    return forecast_marts.forecast_uncertainty(
        forecast_marts.clean_daily_forecasts(raw_forecast_df), items_df
    )
