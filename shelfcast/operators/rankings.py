"""Item and store rankings: weekly top and bottom performers, and demand concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, explode, lit, row_number, when

from shelfcast.functions.numbers import MONEY, exact_mean, or_zero, ratio
from shelfcast.operators.frames import with_running_total
from shelfcast.operators.marts import sales_totals
from shelfcast.operators.star import (
    NO_FILTERS,
    Filters,
    StarSchema,
    join_calendar,
    with_week_start,
)
from shelfcast.operators.weeks import split_weeks
from shelfcast.session import checkpointed


def top_performers(
    star: StarSchema, filters: Filters = NO_FILTERS, count: int = 10
) -> DataFrame:
    """Return the top and bottom items per category and fiscal week, with week-over-week change.

    Spark applies the rank limit within each task before the shuffle, so a large category does not
    send all its items to one partition. The first selected week is ranked in full and compared
    with the previous week, even though that week is excluded from the output.
    """
    week_number = dense_rank().over(Window.orderBy("week_start"))
    weeks = with_week_start(star.calendar).withColumn("week_number", week_number)
    previous_week = (
        Window.partitionBy("item_id").orderBy("week_number").rangeBetween(-1, -1)
    )
    revenue, (expanded_filters, _) = col("revenue_usd"), split_weeks(star, filters)
    item_weeks = (
        join_calendar(star.sales(expanded_filters), weeks, "week_start", "week_number")
        .groupBy("item_id", "week_start", "week_number")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue_amount_usd").alias("revenue_usd"),
            exact_mean("sell_price").alias("avg_price"),
            filters.shows(),
        )
        .where(revenue.isNotNull())
        .withColumn(
            "revenue_change_usd",
            (revenue - F.max(revenue).over(previous_week)).cast(MONEY),
        )
        .where("is_shown")
        .join(star.items, "item_id")
    )
    sort_key = when(col("side") == "top", -revenue).otherwise(revenue)
    rank_window = Window.partitionBy("week_start", "cat_id", "side").orderBy(
        sort_key, "item_id"
    )
    return (
        item_weeks.withColumn("side", explode(lit(["top", "bottom"])))
        .withColumn("revenue_rank", row_number().over(rank_window))
        .where(col("revenue_rank") <= count)
        .select(
            "cat_id",
            "week_start",
            "side",
            "revenue_rank",
            "item_id",
            "dept_id",
            "units_sold",
            "revenue_usd",
            "avg_price",
            "revenue_change_usd",
        )
    )


def demand_concentration(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Rank all items by revenue, with cumulative shares of revenue and item count."""
    revenue = or_zero(F.sum("revenue_amount_usd")).alias("revenue_usd")
    totals = star.sales(filters).groupBy("item_id").agg(revenue)
    items = checkpointed(star.items.select("item_id", "cat_id").join(totals, "item_id"))
    order_by = [desc("revenue_usd"), "item_id"]
    ranked = with_running_total(
        items, order_by, "revenue_usd", "revenue_rank", "cumulative_revenue_usd"
    )
    cumulative = col("cumulative_revenue_usd")
    return ranked.withColumns(
        {
            "cumulative_revenue_usd": cumulative.cast(MONEY),
            "cumulative_share": ratio(
                cumulative, items.agg(F.sum("revenue_usd")).scalar()
            ),
            "item_share": ratio("revenue_rank", items.agg(F.count("*")).scalar()),
        }
    )


def store_ranking(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Rank all stores by units sold, with individual and cumulative shares of the total."""
    totals = star.sales(filters).groupBy("store_id").agg(*sales_totals())
    stores = checkpointed(
        star.stores.select("store_id", "state_id").join(totals, "store_id")
    )
    order_by = [desc("total_units_sold"), "store_id"]
    total_units = stores.agg(F.sum("total_units_sold")).scalar()
    return with_running_total(
        stores, order_by, "total_units_sold", "units_rank", "so_far"
    ).select(
        *stores.columns,
        "units_rank",
        ratio("total_units_sold", total_units).alias("units_share"),
        ratio("so_far", total_units).alias("cumulative_share"),
    )
