"""The four sales marts. Each aggregates by date before adding date keys or calendar attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfcast.functions.dates import weekday_name
from shelfcast.functions.keys import surrogate_key
from shelfcast.functions.numbers import exact_mean, rounded_ratio
from shelfcast.operators.frames import aggregate_daily_groups, join_dimension
from shelfcast.operators.star import join_calendar
from shelfcast.schemas import SNAP_FLAGS

ACTIVITY_COLUMNS = (
    "total_units_sold",
    "total_revenue_usd",
    "active_item_count",
    "active_store_count",
)


def sales_totals() -> list[Column]:
    """Return aggregates for total units and revenue. Revenue is null if no row has a price."""
    return [
        F.sum("units_sold").alias("total_units_sold"),
        F.sum("revenue_amount_usd").alias("total_revenue_usd"),
    ]


def _aggregate_daily_activity(fact: DataFrame, *group_cols: str) -> DataFrame:
    has_sales = col("units_sold") > 0
    activity = aggregate_daily_groups(
        fact,
        "sale_date",
        group_cols,
        sales_totals(),
        active_item_count=when(has_sales, col("item_id")),
        active_store_count=when(has_sales, col("store_id")),
    )
    return activity.select(
        surrogate_key("sale_date").alias("date_key"), *group_cols, *ACTIVITY_COLUMNS
    )


def _with_item_attributes(
    fact: DataFrame, items: DataFrame, *attributes: str
) -> DataFrame:
    items = items.select("item_id", *attributes)
    return join_dimension(fact, items, "item_id", "sale_date", "store_id")


def _revenue_per_unit() -> Column:
    return rounded_ratio("total_revenue_usd", "total_units_sold", 2).alias(
        "avg_revenue_per_unit"
    )


def agg_sales_daily(fact: DataFrame) -> DataFrame:
    """Aggregate units and revenue per date, counting distinct items and stores with sales."""
    return _aggregate_daily_activity(fact)


def agg_sales_daily_item_cat(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate units and revenue per date and category, counting items and stores with sales."""
    return _aggregate_daily_activity(
        _with_item_attributes(fact, items, "cat_id"), "cat_id"
    )


def sales_by_category(
    fact: DataFrame, items: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return sales, price statistics and calendar attributes per date, category and department.

    In this mart, any item with a fact row counts as active, even if it sold no units.
    """
    sales = _with_item_attributes(fact, items, "cat_id", "dept_id")
    measures = [
        *sales_totals(),
        exact_mean("sell_price").alias("avg_price"),
        F.max("sell_price").alias("max_price"),
        F.min("sell_price").alias("min_price"),
    ]
    group_cols = ["cat_id", "dept_id"]
    daily = aggregate_daily_groups(
        sales, "sale_date", group_cols, measures, active_item_count=col("item_id")
    )
    calendar_cols = ("week_of_year", *SNAP_FLAGS.values())
    return join_calendar(
        daily, calendar, "date_key", "event_name_1", *calendar_cols
    ).select(
        "date_key",
        "sale_date",
        col("cat_id").alias("category_name"),
        col("dept_id").alias("department_name"),
        "total_units_sold",
        "total_revenue_usd",
        "active_item_count",
        "avg_price",
        "max_price",
        "min_price",
        _revenue_per_unit(),
        col("event_name_1").alias("event_name"),
        weekday_name("sale_date").alias("weekday"),
        *calendar_cols,
    )


def sales_by_store(
    fact: DataFrame, items: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return sales of known items, their mean price and calendar attributes per date and store.

    The fact table's grain is item, store and date, so the row count is the distinct item count.
    """
    daily = (
        _with_item_attributes(fact, items)
        .groupBy("sale_date", "store_id")
        .agg(
            count("*").alias("active_item_count"),
            *sales_totals(),
            exact_mean("sell_price").alias("avg_price"),
        )
    )
    with_calendar = join_calendar(
        daily, calendar, "date_key", "is_holiday", "event_name_1"
    )
    return with_calendar.join(stores, "store_id").select(
        "date_key",
        "sale_date",
        "store_id",
        "state_id",
        "active_item_count",
        "total_units_sold",
        "total_revenue_usd",
        _revenue_per_unit(),
        "avg_price",
        weekday_name("sale_date").alias("weekday"),
        "is_holiday",
        col("event_name_1").alias("event_name"),
    )
