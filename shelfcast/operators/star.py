"""The star schema: three dimensions, the sales fact table, and filtered reads across them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    date_add,
    dayname,
    dayofmonth,
    explode,
    month,
    monthname,
    quarter,
    sequence,
    weekday,
    weekofyear,
    when,
    year,
)

from shelfcast.functions.dates import in_range
from shelfcast.functions.keys import last_loaded_row, surrogate_key
from shelfcast.operators.frames import rank_top_n, join_dimension
from shelfcast.operators.gathering import get_task_columns
from shelfcast.operators.staging import with_prices_by_series
from shelfcast.schemas import EVENT_COLUMNS, SNAP_FLAGS

FUTURE_DAYS = 60
FACT_KEY = ["sale_date", "store_id", "item_id"]
FOREIGN_KEYS = {"item_key": "item_id", "store_key": "store_id", "date_key": "sale_date"}
FACT_MEASURES = ("units_sold", "sell_price", "revenue_amount_usd")
MEMBER_ATTRIBUTES = {"item_id": ("dept_id", "cat_id"), "store_id": ("state_id",)}


def extend_calendar(calendar: DataFrame, days: int = FUTURE_DAYS) -> DataFrame:
    """Append `days` dates after the last calendar date, with nulls in all other columns."""
    if days <= 0:
        return calendar
    max_date = F.max("calendar_date")
    future = calendar.agg(
        sequence(date_add(max_date, 1), date_add(max_date, days)).alias("dates")
    )
    future_dates = future.select(explode("dates").alias("calendar_date"))
    return calendar.unionByName(future_dates, allowMissingColumns=True)


def dim_calendar(calendar: DataFrame, future_days: int = FUTURE_DAYS) -> DataFrame:
    """Add a surrogate key and date attributes to the staged calendar, extended for forecasts."""
    day = col("calendar_date")
    day_of_week = weekday(day) + 1
    return extend_calendar(calendar, future_days).select(
        surrogate_key("calendar_date").alias("date_key"),
        "calendar_date",
        "d",
        "wm_yr_wk",
        *EVENT_COLUMNS,
        *SNAP_FLAGS.values(),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        monthname(day).alias("month_name"),
        dayofmonth(day).alias("day_of_month"),
        day_of_week.alias("day_of_week"),
        dayname(day).alias("day_name"),
        weekofyear(day).alias("week_of_year"),
        (day_of_week >= 6).alias("is_weekend"),
        coalesce("event_name_1", "event_name_2").isNotNull().alias("is_holiday"),
    )


def with_day_labels(calendar: DataFrame) -> DataFrame:
    """Add the dashboard's day labels to the calendar dimension.

    A SNAP day is one on which any state pays out food benefits. Null flags are treated as false.
    """
    flags = array(*SNAP_FLAGS.values())
    is_snap_day = array_contains(flags, 1).eqNullSafe(True)
    return calendar.withColumns(
        {
            "day_type": when(col("is_weekend"), "Weekend").otherwise("Weekday"),
            "is_snap_day": is_snap_day,
            "snap_day_type": when(is_snap_day, "SNAP Day").otherwise("Non-SNAP Day"),
        }
    )


def with_week_start(calendar: DataFrame) -> DataFrame:
    """Add each fiscal week's earliest date as `week_start`, dropping dates with no fiscal week.

    Week codes are opaque, so weeks are ordered by this date and never by code.
    """
    week_start = F.min("calendar_date").over(Window.partitionBy("wm_yr_wk"))
    return calendar.where(col("wm_yr_wk").isNotNull()).withColumn(
        "week_start", week_start
    )


def join_calendar(
    df: DataFrame, calendar: DataFrame, *attributes: str, on: str = "sale_date"
) -> DataFrame:
    """Join calendar attributes on the date column `on`, dropping rows with unmatched dates."""
    return df.join(
        broadcast(calendar.select(col("calendar_date").alias(on), *attributes)), on
    )


def get_attribute_versions(
    sales: DataFrame, natural_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each distinct attribute set per natural key in landed sales, with its last load time."""
    return sales.groupBy(natural_key, *attributes).agg(
        F.max("loaded_at").alias("loaded_at")
    )


def _build_dimension(
    sales: DataFrame, surrogate_key_name: str, natural_key: str
) -> DataFrame:
    attributes = MEMBER_ATTRIBUTES[natural_key]
    versions = get_attribute_versions(sales, natural_key, attributes)
    latest = versions.groupBy(natural_key).agg(
        last_loaded_row(*attributes).alias("current")
    )
    return latest.select(
        surrogate_key(natural_key).alias(surrogate_key_name),
        natural_key,
        *[f"current.{name}" for name in attributes],
    )


def dim_item(sales: DataFrame) -> DataFrame:
    """Return one row per item in landed sales, with its last-loaded department and category."""
    return _build_dimension(sales, "item_key", "item_id")


def dim_store(sales: DataFrame) -> DataFrame:
    """Return one row per store in landed sales, with its last-loaded state."""
    return _build_dimension(sales, "store_key", "store_id")


def sale_key() -> dict[str, Column]:
    """Return the fact's primary key, which is unique per row and best computed after shuffles."""
    return {"sale_key": surrogate_key("item_id", "store_id", "sale_date")}


def foreign_keys() -> dict[str, Column]:
    """Return the fact's foreign keys, each hashed from a natural key in the same row."""
    return {name: surrogate_key(column) for name, column in FOREIGN_KEYS.items()}


def fact_daily_sales(priced: DataFrame, *carried: str) -> DataFrame:
    """Add surrogate keys to dated, priced sales, passing through any `carried` columns.

    A foreign key is hashed only for rows that do not already have it.
    """
    keys = sale_key()
    for name, hash_expr in foreign_keys().items():
        keys[name] = coalesce(name, hash_expr) if name in priced.columns else hash_expr
    dated_sales = priced.where(col("sale_date").isNotNull()).withColumns(keys)
    fact_columns = ("item_id", "store_id", "sale_date", *FACT_MEASURES)
    return dated_sales.select(*keys, *fact_columns, *carried, *get_task_columns(priced))


def fact_by_series(*staged: DataFrame, strategy: str) -> DataFrame:
    """Build the fact table from staged sales, prices and calendar using `with_prices_by_series`."""
    return fact_daily_sales(with_prices_by_series(*staged, strategy))


@dataclass(frozen=True)
class Filters:
    """The dashboard's filters. Dates are inclusive, and None means no filter."""

    start: date | None = None
    end: date | None = None
    states: Sequence[str] | None = None
    categories: Sequence[str] | None = None

    def on_dates(self, df: DataFrame, column: str) -> DataFrame:
        return df.where(in_range(col(column), self.start, self.end))

    def shows(self, column: str = "sale_date") -> Column:
        """Return an aggregate that is true if any row in the group falls within the date range."""
        return F.max(in_range(col(column), self.start, self.end)).alias("is_shown")

    def on_states(self, df: DataFrame) -> DataFrame:
        return _filter_by_values(df, "state_id", self.states)

    def on_categories(self, df: DataFrame) -> DataFrame:
        return _filter_by_values(df, "cat_id", self.categories)


NO_FILTERS = Filters()


def _filter_by_values(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    return df if values is None else df.where(col(column).isin(list(values)))


class StarSchema:
    """The sales fact table and its dimensions, loaded lazily by name through `tables`.

    The optional `fact_between` reads a date range of the fact table, allowing partition pruning.
    The optional `item_periods` returns, without scanning the fact table, the `first_date` to
    `last_date` ranges in which each `item_key` has rows, and whether any has a price (`is_priced`).
    """

    def __init__(
        self,
        tables: Callable[[str], DataFrame],
        fact_between: Callable[[date | None, date | None], DataFrame] | None = None,
        item_periods: Callable[[], DataFrame | None] = lambda: None,
    ):
        self._tables = tables
        self._fact_between = fact_between
        self._item_periods = item_periods

    @cached_property
    def items(self) -> DataFrame:
        return self._tables("dim_item")

    @cached_property
    def stores(self) -> DataFrame:
        return self._tables("dim_store")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._tables("dim_calendar")

    @cached_property
    def item_periods(self) -> DataFrame | None:
        """The periods in which each item has rows, with the item's attributes; None if unknown."""
        periods = self._item_periods()
        return None if periods is None else periods.join(self.items, "item_key")

    def sales(self, filters: Filters, *attributes: str) -> DataFrame:
        """Return filtered fact rows, adding `cat_id`, `dept_id` and `state_id` as requested.

        A dimension is joined only if an attribute or a filter needs it.
        """
        if self._fact_between:
            df = self._fact_between(filters.start, filters.end)
        else:
            df = filters.on_dates(self._tables("fact_daily_sales"), "sale_date")
        item_attributes = [name for name in attributes if name != "state_id"]
        if item_attributes or filters.categories is not None:
            items = filters.on_categories(self.items).select(
                "item_id", *item_attributes
            )
            df = join_dimension(df, items, "item_id", "sale_date", "store_id")
        store_attributes = [name for name in attributes if name == "state_id"]
        if store_attributes or filters.states is not None:
            stores = filters.on_states(self.stores).select(
                "store_id", *store_attributes
            )
            df = join_dimension(df, stores, "store_id", "sale_date", "item_id")
        return df


def star_slice(star: StarSchema, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return fact rows matching the dashboard's filters, with item, store and day attributes."""
    attributes = ("cat_id", "dept_id", "state_id")
    day_labels = ("day_type", "is_snap_day", "snap_day_type", "is_holiday")
    df = join_calendar(
        star.sales(filters, *attributes), with_day_labels(star.calendar), *day_labels
    )
    return df.select(
        "item_id", "store_id", "sale_date", *attributes, *day_labels, *FACT_MEASURES
    )


def spot_check_rows(
    star: StarSchema, num_rows: int = 5, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the earliest rows with sales and a price, joined to all dimensions for spot checks."""
    priced_sales = star.sales(filters).where(
        (col("units_sold") > 0) & col("sell_price").isNotNull()
    )
    sample = rank_top_n(
        priced_sales.select(*FACT_KEY, *FACT_MEASURES), FACT_KEY, num_rows, "sample_no"
    )
    return (
        join_calendar(sample, star.calendar, "day_name", "is_weekend")
        .join(star.items, "item_id")
        .join(star.stores, "store_id")
        .select(
            "sample_no",
            "sale_date",
            "day_name",
            "is_weekend",
            "cat_id",
            "dept_id",
            "item_id",
            "state_id",
            "store_id",
            *FACT_MEASURES,
        )
    )
