"""Single-model and multi-model warehouse builds. Tables are materialized and tested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfcast.plans.build import build, build_inventory
from shelfcast.plans.catalog import Warehouse
from shelfcast.plans.models import GATED_MODELS
from shelfcast.plans.serving import publish_dashboard
from shelfcast.queries.context import load_catalog, create_scratch_warehouse
from shelfcast.session import make_scratch_path
from shelfcast.sources.base import FolderSource


def _publish_and_read(
    spark: SparkSession, folder: str, model: str, *checked_against: str
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, folder)
    build(warehouse, [model, *checked_against])
    return warehouse.read(model)


def stage_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw calendar with a parsed date column."""
    return _publish_and_read(spark, folder, "stage_calendar")


def stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest price per store, item and fiscal week."""
    return _publish_and_read(spark, folder, "stage_prices")


def stage_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest sales record per item, store and day code, with its sale date."""
    return _publish_and_read(spark, folder, "stage_sales")


def sales_with_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return a view of staged sales enriched with weekly prices and revenue."""
    return load_catalog(spark, folder).read("sales_with_prices")


def forecast_input(spark: SparkSession, folder: str) -> DataFrame:
    """Return a view of daily units per item, summed across stores."""
    return load_catalog(spark, folder).read("forecast_input")


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension, extending 60 days past the end of the raw calendar."""
    return _publish_and_read(spark, folder, "dim_calendar")


def dim_item(spark: SparkSession, folder: str) -> DataFrame:
    """Build the item dimension with each item's key, department and category."""
    return _publish_and_read(spark, folder, "dim_item")


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store dimension with each store's key and state."""
    return _publish_and_read(spark, folder, "dim_store")


def fact_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return units, price and revenue per item, store and date, with surrogate keys."""
    return _publish_and_read(spark, folder, "fact_daily_sales")


def fact_forecast_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw forecast with keys added, floored at zero and valued at recent prices."""
    return _publish_and_read(spark, folder, "fact_forecast_daily", "dim_item")


def agg_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily units, revenue and counts of items and stores with sales."""
    return _publish_and_read(spark, folder, "agg_sales_daily")


def agg_sales_daily_item_cat(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily units, revenue and counts of items and stores with sales, per category."""
    return _publish_and_read(spark, folder, "agg_sales_daily_item_cat")


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales, price statistics and calendar attributes per category and department."""
    return _publish_and_read(spark, folder, "sales_by_category")


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales, mean price and calendar attributes per store."""
    return _publish_and_read(spark, folder, "sales_by_store")


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Combine daily item actuals and forecasts in one table."""
    return _publish_and_read(spark, folder, "forecast_vs_actual")


def forecast_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each item's daily demand with its mean over the preceding 28 days."""
    return _publish_and_read(spark, folder, "forecast_evaluation")


def evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the trailing mean's accuracy as a one-day-ahead forecast, overall and per item."""
    return _publish_and_read(spark, folder, "evaluation_summary")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each item's trailing mean over a 28-day horizon, with an origin every 28 days."""
    return _publish_and_read(spark, folder, "forecast_backtest")


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize backtest accuracy, overall and per horizon day."""
    return _publish_and_read(spark, folder, "backtest_summary")


def warehouse_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, register and test all nineteen models, and return an inventory of their contents."""
    warehouse = create_scratch_warehouse(spark, folder, name_prefix="")
    build(warehouse)
    return build_inventory(warehouse)


def declared_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Build all nineteen models and return the result of every declared check."""
    warehouse = create_scratch_warehouse(spark, folder)
    build(warehouse)
    return warehouse.audit_table("check_results").read()


def gated_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build core models from sales with known day codes, skipping any downstream of a failure."""
    source = FolderSource(spark, folder)
    day_codes_df = broadcast(source.read("calendar").select("d"))
    filtered_source = source.replacing(
        sales_train=source.read("sales_train").join(day_codes_df, "d", "left_semi")
    )
    warehouse = Warehouse(
        filtered_source, make_scratch_path(spark, "warehouse"), GATED_MODELS
    )
    build(warehouse, strict=True)
    return warehouse.audit_table("build_outcomes").read()


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five dashboard tables and return match counts for each relationship."""
    return publish_dashboard(
        load_catalog(spark, folder), make_scratch_path(spark, "dashboard")
    )
