"""Analyze price changes and their relationship to demand and revenue.

These are observed associations, not causal elasticities. Every window runs over one item's or
one department's weeks, so its size is bounded by the calendar.

Week-over-week and month-over-month measures look back before the filter's start date. They return
every period with a row in the date range, and the first period is included in full.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    greatest,
    grouping,
    least,
    lit,
    ntile,
    stddev_pop,
    when,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import MONEY, exact_mean, or_zero, ratio, rounded_ratio
from shelfcast.operators.marts import sales_totals
from shelfcast.operators.star import NO_FILTERS, Filters, StarSchema
from shelfcast.operators.weeks import aggregate_weekly, aggregate_weekly_with_lookback


def _mean_price() -> Column:
    return rounded_ratio(F.sum("sell_price"), count("sell_price"), 4, 10).alias(
        "avg_price"
    )


def _priced_sales(star: StarSchema, filters: Filters) -> DataFrame:
    return star.sales(filters).where(col("sell_price").isNotNull())


def _weekly_means() -> list[Column]:
    return [_mean_price(), exact_mean("units_sold").alias("avg_units_sold")]


def price_revenue(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return total revenue and the unweighted mean of positive prices by category and department."""
    positive_price = when(col("sell_price") > 0, col("sell_price"))
    department_totals = (
        star.sales(filters, "cat_id", "dept_id")
        .groupBy("cat_id", "dept_id")
        .agg(
            F.sum(positive_price).alias("prices"),
            count(positive_price).alias("priced_rows"),
            *sales_totals(),
        )
    )
    level = when(grouping("dept_id") == 1, "category").otherwise("department")
    return (
        department_totals.groupingSets(
            [["cat_id"], ["cat_id", "dept_id"]], "cat_id", "dept_id"
        )
        .agg(
            level.alias("level"),
            ratio(F.sum("prices"), F.sum("priced_rows")).alias("avg_selling_price"),
            F.sum("total_revenue_usd").cast(MONEY).alias("total_revenue_usd"),
        )
        .select("level", "cat_id", "dept_id", "avg_selling_price", "total_revenue_usd")
    )


def price_momentum(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return weekly sales, mean price and week-over-week price change per department."""
    department_window = Window.partitionBy("cat_id", "dept_id").orderBy("week_start")
    return (
        aggregate_weekly_with_lookback(
            star, filters, ["cat_id", "dept_id"], [*sales_totals(), _mean_price()]
        )
        .withColumn(
            "price_change",
            col("avg_price") - F.lag("avg_price").over(department_window),
        )
        .where("is_shown")
        .drop("is_shown")
    )


def price_signals(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return the price quartile and relative price and demand changes per item and priced week.

    Quartiles are computed over the item's returned weeks, excluding the lookback.
    """
    item_window = Window.partitionBy("item_id")

    def compute_relative_change(column: str) -> Column:
        prior_value = F.lag(column).over(item_window.orderBy("week_start"))
        return ratio(col(column) - prior_value, prior_value)

    change_cols = {
        "price_change_pct": compute_relative_change("avg_price"),
        "demand_change_pct": compute_relative_change("avg_units_sold"),
    }
    mean_cols = ("avg_price", "avg_units_sold")
    quartile = (
        ntile(4)
        .over(item_window.orderBy("avg_price", "week_start"))
        .alias("price_bucket")
    )
    return (
        aggregate_weekly_with_lookback(
            star, filters, ["item_id"], _weekly_means(), priced_only=True
        )
        .join(star.items, "item_id")
        .withColumns(change_cols)
        .where("is_shown")
        .select("item_id", "week_start", "cat_id", *mean_cols, quartile, *change_cols)
    )


def price_cut_response(
    star: StarSchema, filters: Filters = NO_FILTERS, min_cut_pct: int = 5
) -> DataFrame:
    """Measure each item's demand lift from store-level price cuts of at least `min_cut_pct`.

    Each week is compared with the same store's previous priced week, so a high-priced store closing
    is not mistaken for a price cut. `cut_weeks` counts weeks with a cut in any store. `demand_lift`
    is pooled across all cuts, so a single week with zero sales does not make it infinite.
    """
    series_key = ["item_id", "store_id"]
    series_window = Window.partitionBy(series_key).orderBy("week_start")
    price = col("avg_price")
    prior_price = col("price_before")
    return (
        aggregate_weekly_with_lookback(
            star, filters, series_key, _weekly_means(), priced_only=True
        )
        .withColumn("price_before", F.lag("avg_price").over(series_window))
        .withColumn("units_before", F.lag("avg_units_sold").over(series_window))
        .where("is_shown")
        .where((price > 0) & (price * 100 <= prior_price * (100 - min_cut_pct)))
        .groupBy("item_id")
        .agg(
            count_distinct("week_start").alias("cut_weeks"),
            avg(ratio(prior_price - price, prior_price)).alias("avg_price_cut"),
            (ratio(F.sum("avg_units_sold"), F.sum("units_before")) - 1).alias(
                "demand_lift"
            ),
        )
        .join(star.items, "item_id")
        .select("item_id", "cat_id", "cut_weeks", "avg_price_cut", "demand_lift")
    )


def price_demand_correlation(
    star: StarSchema, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Compute each item's Pearson correlation of weekly price and demand; null if either is constant."""
    price = col("avg_price").cast("double")
    demand = col("avg_units_sold")
    # Comparing min and max is exact, whereas a constant's floating-point variance may be nonzero.
    both_vary = (F.min(price) < F.max(price)) & (F.min(demand) < F.max(demand))
    correlation = ratio(
        covar_pop(price, demand), stddev_pop(price) * stddev_pop(demand)
    )
    clamped_correlation = greatest(least(correlation, lit(1.0)), lit(-1.0))
    return (
        aggregate_weekly(star, filters, ["item_id"], _weekly_means(), priced_only=True)
        .groupBy("item_id")
        .agg(
            count("*").alias("week_count"),
            F.min("avg_price").alias("min_price"),
            F.max("avg_price").alias("max_price"),
            when(both_vary, clamped_correlation).alias("correlation"),
        )
        .join(star.items, "item_id")
        .select(
            "item_id", "cat_id", "week_count", "min_price", "max_price", "correlation"
        )
    )


def price_volume_split(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price and assortment effects.

    For an item that sold in both months, the volume effect is its change in units times the prior
    month's revenue per unit, and the price effect is the remainder. Any other item's change is an
    assortment effect. The three effects sum exactly to the revenue change.
    """
    prior_month_start = filters.start and (
        filters.start.replace(day=1) - timedelta(1)
    ).replace(day=1)
    sales = _priced_sales(star, replace(filters, start=prior_month_start))
    sales_by_month = sales.groupBy("item_id", month_start("sale_date"))
    monthly_totals = sales_by_month.agg(*sales_totals(), filters.shows())
    # Emit each item-month twice: as the current month, and as the next month's prior month.
    expanded = monthly_totals.withColumn("age", explode(lit([0, 1])))

    def get_value_at_lag(lag: int, column: str) -> Column:
        return or_zero(F.max(when(col("age") == lag, col(column))))

    month_pairs = expanded.groupBy(
        "item_id", add_months("month_start", "age").alias("month_start")
    ).agg(
        F.max((col("age") == 0) & col("is_shown")).alias("has_rows"),
        get_value_at_lag(0, "total_units_sold").alias("units"),
        get_value_at_lag(1, "total_units_sold").alias("prior_units"),
        get_value_at_lag(0, "total_revenue_usd").alias("revenue"),
        get_value_at_lag(1, "total_revenue_usd").alias("prior_revenue"),
    )
    units = col("units")
    prior_units = col("prior_units")
    revenue_change = col("revenue") - col("prior_revenue")
    sold_in_both_months = (units > 0) & (prior_units > 0)
    volume_effect = rounded_ratio(
        (units - prior_units) * col("prior_revenue"), prior_units, 2
    )
    amounts = {
        "revenue_usd": col("revenue"),
        "prior_revenue_usd": col("prior_revenue"),
        "volume_effect_usd": when(sold_in_both_months, volume_effect),
        "price_effect_usd": when(sold_in_both_months, revenue_change - volume_effect),
        "assortment_effect_usd": when(~sold_in_both_months, revenue_change),
    }
    return (
        month_pairs.join(star.items, "item_id")
        .groupBy("cat_id", "month_start")
        .agg(
            F.max("has_rows").alias("has_rows"),
            *[
                or_zero(F.sum(amount)).cast(MONEY).alias(name)
                for name, amount in amounts.items()
            ],
        )
        .where("has_rows")
        .drop("has_rows")
    )
