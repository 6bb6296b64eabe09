"""Build daily item demand in long format, as one array per series, or as a dense grid.

Sales are aggregated across stores first. This leaves even the best-selling item with one row per
date, so the work per series is bounded by the calendar length.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    date_add,
    datediff,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    zip_with,
)

from shelfcast.functions.keys import last_loaded
from shelfcast.functions.numbers import or_zero
from shelfcast.operators.gathering import get_task_columns
from shelfcast.operators.staging import BY_ITEM, with_sale_date
from shelfcast.operators.star import join_calendar

# SQL definition of the `forecast_input` view, for consumers that query it by name.
FORECAST_INPUT_VIEW = """
    SELECT item_id AS series_id, sale_date, sum(units_sold) AS units_sold
    FROM {stage_sales}
    WHERE sale_date IS NOT NULL
    GROUP BY item_id, sale_date
"""


def forecast_input(sales: DataFrame, series: Sequence[str] = ("item_id",)) -> DataFrame:
    """Sum units by series and date from staged or fact sales. Missing days are not filled.

    Multiple `series` columns are concatenated with `|` into one `series_id`.
    """
    return (
        sales.where(col("sale_date").isNotNull())
        .groupBy(concat_ws("|", *series).alias("series_id"), "sale_date")
        .agg(F.sum("units_sold").alias("units_sold"))
    )


def get_point_in_time_demand(
    sales: DataFrame, calendar: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return current (`units_sold`) and point-in-time (`known`) item demand from raw sales.

    `known` has one element per cutoff, based on rows loaded before it, or null if there were none.
    """
    as_of_names = [f"known_{index}" for index in range(len(cutoffs))]
    as_of_aggs = [
        last_loaded("sales", cutoff).alias(as_of_names[i])
        for i, cutoff in enumerate(cutoffs)
    ]
    dated_sales = with_sale_date(sales, calendar)
    # The versions kept for five cutoffs take about as much memory as the row itself.
    dated_sales = BY_ITEM.fitted(dated_sales, weight=1 + len(cutoffs) // 5)(dated_sales)
    return (
        dated_sales.groupBy(
            "sale_date",
            "store_id",
            col("item_id").alias("series_id"),
            *get_task_columns(dated_sales),
        )
        .agg(last_loaded("sales").alias("units_sold"), *as_of_aggs)
        .groupBy("series_id", "sale_date", *get_task_columns(dated_sales))
        .agg(
            F.sum("units_sold").alias("units_sold"),
            array(*map(F.sum, as_of_names)).cast("array<bigint>").alias("known"),
        )
        .drop(*get_task_columns(dated_sales))
    )


def last_sale_date(df: DataFrame) -> date | None:
    """Return the latest `sale_date`, or None if the DataFrame is empty."""
    return df.agg(F.max("sale_date")).first()[0]


def _null_padding(length: Column) -> Column:
    return array_repeat(lit(None).cast("bigint"), length)


def pack_series(
    demand: DataFrame,
    end: Column | date | None,
    start: date | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series with a daily `units` array, using null for missing days.

    The array runs from `start` (by default the series' first date) through `end`. The range must
    cover all of `demand`. Columns in `by` are extra grouping keys that identify series versions.
    """
    days = col("days")
    packed = demand.groupBy("series_id", *by).agg(
        sort_array(collect_list(struct("sale_date", "units_sold"))).alias("days")
    )
    end_exclusive = date_add(lit(end).cast("date"), 1)
    next_dates = array_append(F.slice(days.sale_date, 2, size(days)), end_exclusive)
    padded_segments = zip_with(
        days,
        next_dates,
        lambda day, next_date: array_prepend(
            _null_padding(datediff(next_date, day.sale_date) - 1), day.units_sold
        ),
    )
    units = flatten(padded_segments)
    if start is not None:
        units = concat(_null_padding(datediff(days[0].sale_date, lit(start))), units)
    return packed.select("series_id", *by, units.alias("units"))


def collect_calendar_dates(calendar: DataFrame) -> list[date]:
    """Collect the calendar dates to the driver in ascending order."""
    return sorted(row[0] for row in calendar.select("calendar_date").collect())


def dense_item_demand(demand: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return a row per item and calendar date through the last demand date, zero-filling gaps."""
    start = calendar.agg(F.min("calendar_date")).first()[0]
    daily_units = pack_series(demand, last_sale_date(demand), start).select(
        "series_id", posexplode("units").alias("offset", "units")
    )
    grid = daily_units.select(
        col("series_id").alias("item_id"),
        date_add(lit(start).cast("date"), "offset").alias("sale_date"),
        or_zero("units").alias("actual_units"),
        col("units").isNull().alias("is_filled"),
    )
    return join_calendar(grid, calendar).select(grid.columns)
