"""Build the sales dashboard tables, filtered by date, state and category.

Functions take filters rather than a pre-filtered fact table because some measures need rows outside
them: moving and running sums look back before the start date, and shares ignore the category
filter. Windows run only over daily or monthly totals, so the calendar length bounds their size.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    grouping,
    lit,
    month,
    struct,
    unix_date,
    when,
    year,
)

from shelfcast.functions.dates import in_range, month_start
from shelfcast.functions.filters import is_in
from shelfcast.functions.numbers import MONEY, exact_mean, ratio
from shelfcast.operators.demand import collect_calendar_dates
from shelfcast.operators.frames import rank_top_n, aggregate_with_total, join_dimension
from shelfcast.operators.marts import sales_totals
from shelfcast.operators.star import (
    NO_FILTERS,
    Filters,
    StarSchema,
    join_calendar,
    with_day_labels,
)
from shelfcast.schemas import SNAP_FLAGS
from shelfcast.session import checkpointed

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
MOVING_AVERAGE_DAYS = 30


def _sum_revenue(condition: Column | None = None) -> Column:
    """Sum pre-aggregated revenue, optionally restricted to rows matching `condition`."""
    revenue = col("total_revenue_usd")
    return F.sum(revenue if condition is None else when(condition, revenue)).cast(MONEY)


def _sum_totals() -> list[Column]:
    return [
        F.sum("total_units_sold").alias("total_units_sold"),
        _sum_revenue().alias("total_revenue_usd"),
    ]


def _aggregate_daily(star: StarSchema, filters: Filters, *attributes: str) -> DataFrame:
    return (
        star.sales(filters, *attributes)
        .groupBy(*attributes, "sale_date")
        .agg(*sales_totals())
    )


def _aggregate_daily_with_overall(
    star: StarSchema, filters: Filters, attribute: str
) -> DataFrame:
    """Return daily totals by `attribute`, plus overall totals with a null `attribute`."""
    grouping_sets = [[attribute, "sale_date"], ["sale_date"]]
    daily = _aggregate_daily(star, filters, attribute)
    return daily.groupingSets(grouping_sets, attribute, "sale_date").agg(*_sum_totals())


def executive_kpis(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Compute KPIs for every combination of state and category, where null means all values.

    Active items are those with a row on the slice's latest date. The fact table is scanned once
    and pre-aggregated by item and store; every slice is computed from that result.
    """
    item_stores = (
        star.sales(filters)
        .groupBy("item_id", "store_id")
        .agg(*sales_totals(), F.max("sale_date").alias("latest_sale_date"))
    )
    item_stores = join_dimension(
        item_stores, star.items.select("item_id", "cat_id"), "item_id", "store_id"
    )
    item_stores = join_dimension(
        item_stores, star.stores.select("store_id", "state_id"), "store_id", "item_id"
    )
    slice_keys = [
        struct(state.alias("state_id"), category.alias("cat_id"))
        for state in (col("state_id"), lit(None))
        for category in (col("cat_id"), lit(None))
    ]
    sliced = checkpointed(item_stores).withColumn("slice", explode(array(*slice_keys)))
    totals = sliced.groupBy("slice").agg(
        *_sum_totals(), count_distinct("store_id").alias("active_stores")
    )
    latest = (
        sliced.groupBy("slice", "latest_sale_date")
        .agg(count_distinct("item_id").alias("active_items"))
        .groupBy("slice")
        .agg(F.max(struct("latest_sale_date", "active_items")).alias("latest"))
    )
    return totals.join(latest, "slice").select(
        "slice.*", "total_revenue_usd", "total_units_sold", "active_stores", "latest.*"
    )


def _find_categories_with_sales(
    star: StarSchema, filters: Filters, seen: DataFrame
) -> DataFrame:
    """Return categories with sales on any date, scanning other dates only if `seen` lacks one."""
    all_time_filters = replace(filters, start=None, end=None)
    seen = seen.select("cat_id").distinct()
    if filters == all_time_filters:
        return seen
    is_indexed = star.item_periods is not None
    candidates = filters.on_categories(star.item_periods if is_indexed else star.items)
    candidates = candidates.select("cat_id").distinct()
    if (is_indexed and filters.states is None) or candidates.subtract(seen).isEmpty():
        return candidates
    return star.sales(all_time_filters, "cat_id").select("cat_id").distinct()


def revenue_trend(
    star: StarSchema, filters: Filters = NO_FILTERS, days: int = MOVING_AVERAGE_DAYS
) -> DataFrame:
    """Return units, revenue and its moving average per calendar date, by category and overall.

    Days without revenue are excluded from the average rather than treated as 0. Categories with
    no sales in the selected date range are still included.
    """
    lookback_filters = replace(
        filters, start=filters.start and filters.start - timedelta(days - 1)
    )
    daily = checkpointed(
        _aggregate_daily_with_overall(star, lookback_filters, "cat_id")
    )
    loaded_dates = star.calendar.where(col("d").isNotNull()).agg(
        collect_list("calendar_date")
    )
    date_spine = (
        aggregate_with_total(
            _find_categories_with_sales(star, filters, daily), "cat_id"
        )
        .select("cat_id", loaded_dates.scalar().alias("dates"))
        .select("cat_id", explode("dates").alias("sale_date"))
    )
    rolling_window = Window.partitionBy("cat_id").orderBy(unix_date("sale_date"))
    rolling_window = rolling_window.rangeBetween(1 - days, 0)
    revenue = col("total_revenue_usd")
    moving_avg = ratio(
        F.sum(revenue).over(rolling_window), F.count(revenue).over(rolling_window)
    )
    trend = (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("cat_id", "sale_date")
        .agg(*_sum_totals())
        .withColumn(f"revenue_{days}d_ma", moving_avg)
    )
    return filters.on_dates(trend, "sale_date").withColumnRenamed(
        "sale_date", "calendar_date"
    )


def _aggregate_by_item(star: StarSchema, filters: Filters) -> tuple[DataFrame, Column]:
    """Return item totals for the selected categories, and a share-of-all-items revenue column."""
    all_category_filters = replace(filters, categories=None)
    totals = star.sales(all_category_filters).groupBy("item_id").agg(*sales_totals())
    totals = checkpointed(totals.join(star.items, "item_id"))
    share = ratio("total_revenue_usd", totals.agg(_sum_revenue()).scalar())
    return filters.on_categories(totals), share.alias("revenue_share")


def hierarchy_rollup(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Roll up units, revenue and revenue share by item, department, category and grand total."""
    totals, share = _aggregate_by_item(star, filters)
    hierarchy_cols = ("cat_id", "dept_id", "item_id")
    level = (
        when(grouping("cat_id") == 1, "total")
        .when(grouping("dept_id") == 1, "category")
        .when(grouping("item_id") == 1, "department")
        .otherwise("item")
    )
    rollup = totals.rollup(*hierarchy_cols).agg(level.alias("level"), *_sum_totals())
    return rollup.select(
        "level", *hierarchy_cols, "total_units_sold", "total_revenue_usd", share
    )


def top_items(
    star: StarSchema, filters: Filters = NO_FILTERS, count: int = 10
) -> DataFrame:
    """Return the top items by revenue with their shares, breaking ties by ascending item id."""
    totals, share = _aggregate_by_item(star, filters)
    priced_items = totals.where(col("total_revenue_usd").isNotNull())
    top = rank_top_n(
        priced_items, [desc("total_revenue_usd"), "item_id"], count, "revenue_rank"
    )
    return top.select("revenue_rank", "item_id", "cat_id", "total_revenue_usd", share)


def item_detail(
    star: StarSchema, item_id: str | None = None, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return an item's units and revenue by date and store. Defaults to the top item by revenue."""
    if item_id is None:
        top_item = top_items(star, filters, count=1).select("item_id").first()
        item_id = top_item.item_id if top_item else None
    item_sales = star.sales(filters).where(col("item_id") == lit(item_id))
    return item_sales.join(star.stores, "store_id").select(
        "item_id",
        "sale_date",
        "store_id",
        "state_id",
        col("units_sold").cast("bigint").alias("total_units_sold"),
        col("revenue_amount_usd").cast(MONEY).alias("total_revenue_usd"),
    )


def _aggregate_by_day_label(
    star: StarSchema, filters: Filters, label_col: str
) -> DataFrame:
    global_window = Window.partitionBy()
    return (
        join_calendar(
            _aggregate_daily(star, filters), with_day_labels(star.calendar), label_col
        )
        .groupBy(label_col)
        .agg(F.count("*").alias("day_count"), _sum_revenue().alias("total_revenue_usd"))
        .withColumns(
            {
                "day_share": ratio("day_count", F.sum("day_count").over(global_window)),
                "revenue_per_day": ratio("total_revenue_usd", "day_count"),
                "revenue_share": ratio(
                    "total_revenue_usd", F.sum("total_revenue_usd").over(global_window)
                ),
            }
        )
    )


def snap_split(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return revenue for SNAP and non-SNAP days, with each group's share of days and revenue."""
    return _aggregate_by_day_label(star, filters, "snap_day_type").select(
        "snap_day_type", "day_count", "day_share", "total_revenue_usd", "revenue_share"
    )


def weekend_split(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return total revenue, revenue per day and revenue share for weekdays and weekends."""
    return _aggregate_by_day_label(star, filters, "day_type").select(
        "day_type", "day_count", "total_revenue_usd", "revenue_per_day", "revenue_share"
    )


def holiday_revenue(
    star: StarSchema, filters: Filters = NO_FILTERS, count: int = 10
) -> DataFrame:
    """Return the top holiday events by revenue, summed across years.

    Holidays are grouped by `event_name_1`, so days with only a second event share a null name.
    """
    holidays = star.calendar.where("is_holiday")
    sales = star.sales(filters).where(
        is_in("sale_date", collect_calendar_dates(holidays))
    )
    events = (
        join_calendar(
            sales.groupBy("sale_date").agg(*sales_totals()), holidays, "event_name_1"
        )
        .groupBy(col("event_name_1").alias("event_name"))
        .agg(
            F.count("*").alias("day_count"), _sum_revenue().alias("holiday_revenue_usd")
        )
        .where(col("holiday_revenue_usd").isNotNull())
    )
    sort_order = [desc("holiday_revenue_usd"), asc_nulls_last("event_name")]
    return rank_top_n(events, sort_order, count, "revenue_rank")


def monthly_heatmap(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Pivot revenue to one row per year and one column per month, with row and column totals."""
    daily = _aggregate_daily(star, filters).withColumn("year", year("sale_date"))
    month_cols = [
        _sum_revenue(month("sale_date") == number).alias(name)
        for number, name in enumerate(MONTHS, start=1)
    ]
    return aggregate_with_total(
        daily, "year", *month_cols, _sum_revenue().alias("total")
    ).drop("is_total")


def revenue_yoy(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Compare monthly revenue with the full prior-year month, by category and overall."""
    start = filters.start
    lookback_filters = replace(
        filters, start=start and date(start.year - 1, start.month, 1)
    )
    in_date_range = in_range(col("sale_date"), start, filters.end)
    monthly = (
        _aggregate_daily_with_overall(star, lookback_filters, "cat_id")
        .groupBy("cat_id", month_start("sale_date"))
        .agg(
            _sum_revenue().alias("whole_month"),
            _sum_revenue(in_date_range).alias("revenue_usd"),
            F.max(in_date_range).alias("is_shown"),
        )
    )
    # Use a range frame because lag would be misaligned by months without sales.
    month_number = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("cat_id").orderBy(month_number).rangeBetween(-12, -12)
    )
    current = col("revenue_usd")
    prior = col("revenue_py_usd")
    change = coalesce(current - prior, current, -prior).cast(MONEY)
    return (
        monthly.withColumn(
            "revenue_py_usd", F.max("whole_month").over(prior_year_window)
        )
        .where("is_shown")
        .select(
            "cat_id",
            "month_start",
            current,
            prior,
            change.alias("yoy_usd"),
            ratio(change, prior).alias("yoy_pct"),
        )
    )


def revenue_ytd(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return daily and calendar year-to-date revenue, by state and overall."""
    lookback_filters = replace(
        filters, start=filters.start and date(filters.start.year, 1, 1)
    )
    ytd_window = Window.partitionBy("state_id", year("sale_date")).orderBy("sale_date")
    running_totals = _aggregate_daily_with_overall(
        star, lookback_filters, "state_id"
    ).select(
        "state_id",
        "sale_date",
        col("total_revenue_usd").alias("revenue_usd"),
        F.sum("total_revenue_usd")
        .over(ytd_window)
        .cast(MONEY)
        .alias("revenue_ytd_usd"),
    )
    return filters.on_dates(running_totals, "sale_date")


def calendar_effects(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Average each state's daily sales by weekday, week of year, holiday and its own SNAP flag."""
    calendar_cols = ("day_name", "week_of_year", "is_holiday", *SNAP_FLAGS.values())
    daily = join_calendar(
        _aggregate_daily(star, filters, "state_id"), star.calendar, *calendar_cols
    )
    flags = [
        when(col("state_id") == state, col(flag)) for state, flag in SNAP_FLAGS.items()
    ]
    is_state_snap_day = coalesce(*flags) == 1
    effect_cols = [
        col("day_name").alias("weekday"),
        col("week_of_year").cast("string").alias("week_of_year"),
        col("is_holiday").cast("string").alias("holiday"),
        is_state_snap_day.cast("string").alias("snap"),
    ]
    base_cols = ["state_id", "total_units_sold", "total_revenue_usd"]
    return (
        daily.select(*base_cols, *effect_cols)
        .unpivot(base_cols, None, "effect", "effect_value")
        .where(col("effect_value").isNotNull())
        .groupBy("state_id", "effect", "effect_value")
        .agg(
            F.count("*").alias("day_count"),
            exact_mean("total_units_sold").alias("avg_units_sold"),
            exact_mean("total_revenue_usd").alias("avg_revenue_usd"),
        )
    )
