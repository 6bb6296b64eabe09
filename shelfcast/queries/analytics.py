"""Chain-wide sales analytics queries. The underlying operators also accept filters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    availability,
    dashboard,
    pricing,
    quantiles,
    rankings,
    seasonality,
    segments,
    sketches,
    star,
)
from shelfcast.operators.star import Filters
from shelfcast.queries.context import load_star_schema, load_tables
from shelfcast.session import make_scratch_path
from shelfcast.sources.tables import ParquetTable

LAST_QUARTER_STAPLES = Filters(
    date(2024, 10, 1),
    date(2024, 12, 31),
    states=("CA", "TX"),
    categories=("FOODS", "HOUSEHOLD"),
)


def star_slice(
    spark: SparkSession, folder: str, filters: Filters = LAST_QUARTER_STAPLES
) -> DataFrame:
    """Return fact rows matching the dashboard filters, with item, store and date attributes."""
    return star.star_slice(load_star_schema(spark, folder), filters)


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, units, active stores and active items per state and category selection."""
    return dashboard.executive_kpis(load_star_schema(spark, folder))


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily units and revenue with a 30-day moving average, per category and overall."""
    return dashboard.revenue_trend(load_star_schema(spark, folder))


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up units, revenue and revenue share from item level to the grand total."""
    return dashboard.hierarchy_rollup(load_star_schema(spark, folder))


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten items by revenue."""
    return dashboard.top_items(load_star_schema(spark, folder))


def item_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top item's units and revenue by date and store."""
    return dashboard.item_detail(load_star_schema(spark, folder))


def snap_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue on SNAP (food benefit) days and non-SNAP days."""
    return dashboard.snap_split(load_star_schema(spark, folder))


def weekend_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekday and weekend revenue."""
    return dashboard.weekend_split(load_star_schema(spark, folder))


def holiday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten holiday events by revenue."""
    return dashboard.holiday_revenue(load_star_schema(spark, folder))


def monthly_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot revenue by year and month, with totals."""
    return dashboard.monthly_heatmap(load_star_schema(spark, folder))


def revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly revenue year over year."""
    return dashboard.revenue_yoy(load_star_schema(spark, folder))


def revenue_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendar year-to-date revenue, per state and overall."""
    return dashboard.revenue_ytd(load_star_schema(spark, folder))


def calendar_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's mean daily sales by weekday, week, holiday and SNAP day."""
    return dashboard.calendar_effects(load_star_schema(spark, folder))


def seasonal_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trend, weekday, month, holiday and SNAP effects, with confidence intervals."""
    return seasonality.seasonal_significance(load_star_schema(spark, folder))


def shelf_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-shelf availability periods per item and store, with the reason for each gap."""
    return availability.shelf_availability(
        *load_tables(spark, folder, "fact_daily_sales")
    )


def price_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean selling price and revenue per category and department."""
    return pricing.price_revenue(load_star_schema(spark, folder))


def price_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each department's mean price week over week."""
    return pricing.price_momentum(load_star_schema(spark, folder))


def price_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's weekly price quartile and changes in price and demand."""
    return pricing.price_signals(load_star_schema(spark, folder))


def price_cut_response(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's demand uplift in weeks with a price cut."""
    return pricing.price_cut_response(load_star_schema(spark, folder))


def price_demand_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation between weekly demand and price for each item."""
    return pricing.price_demand_correlation(load_star_schema(spark, folder))


def price_volume_split(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose monthly revenue change per category into volume, price and assortment effects."""
    return pricing.price_volume_split(load_star_schema(spark, folder))


def top_performers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten and bottom ten items per category and week."""
    return rankings.top_performers(load_star_schema(spark, folder))


def demand_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all items by revenue, with cumulative shares."""
    return rankings.demand_concentration(load_star_schema(spark, folder))


def store_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all stores by units sold, with their shares of the total."""
    return rankings.store_ranking(load_star_schema(spark, folder))


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group stores into four segments by demand volume and volatility."""
    return segments.store_segments(
        *load_tables(spark, folder, "stage_sales", "dim_store")
    )


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct items and pairs with sales per state and month from stored daily sketches."""
    daily_sketches_df = sketches.daily_activity_sketches(
        *load_tables(spark, folder, "stage_sales", "dim_store")
    )
    materialized_df = ParquetTable(
        spark, make_scratch_path(spark, "sketches")
    ).overwrite(daily_sketches_df)
    return sketches.active_counts(materialized_df)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of daily units, price and revenue per category."""
    return quantiles.value_quantiles(load_star_schema(spark, folder))
