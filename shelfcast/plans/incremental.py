"""Incremental loads of the sales fact table, by lookback window or by load-time watermark."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from shelfcast.functions.dates import in_range
from shelfcast.operators.frames import join_changes
from shelfcast.operators.gathering import get_task_columns
from shelfcast.operators.staging import (
    get_latest_sales,
    stage_copartitioned_prices,
    stage_calendar,
    staged_together,
    with_prices,
    with_sale_date,
)
from shelfcast.operators.star import FACT_KEY, FACT_MEASURES, fact_daily_sales
from shelfcast.quality.reconciliation import find_fact_drift
from shelfcast.session import map_concurrently, stored
from shelfcast.sources.base import SLICE_COLUMNS, Source
from shelfcast.sources.tables import ParquetTable

LOOKBACK_DAYS = 7


def get_lookback_start(
    target: ParquetTable, lookback_days: int = LOOKBACK_DAYS
) -> date | None:
    """Return the first date of the lookback window, or None if the target is missing or empty."""
    last_date = target.last_date() if target.exists() else None
    return last_date and last_date - timedelta(lookback_days - 1)


def merge_recent(
    target: ParquetTable,
    fact: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> None:
    """Upsert the rows of `fact` dated after the target's last date minus `lookback_days`.

    Older corrections are ignored and nothing is deleted. All rows are loaded on a full refresh or
    if the target is missing or empty. The cutoff is a literal, so it is pushed down to the scan.
    """
    if full_refresh:
        target.overwrite(fact)
    else:
        is_recent = in_range(
            col("sale_date"), get_lookback_start(target, lookback_days), None
        )
        target.upsert(fact.where(is_recent), FACT_KEY)


def find_drift_from_source(fact: DataFrame, source: Source) -> DataFrame:
    """Compare a stored fact table with a full rebuild from the source, using `find_fact_drift`.

    The stored rows are co-partitioned with the rebuilt ones, so each side is shuffled only once.
    """
    calendar = stage_calendar(source.read("calendar"))
    dated_sales = with_sale_date(source.read("sales_train"), calendar, "left")
    prices, copartition = stage_copartitioned_prices(
        source.read("sell_prices"), calendar, dated_sales, fact
    )
    current_df = fact_daily_sales(
        with_prices(get_latest_sales(copartition(dated_sales)), prices, calendar)
    )
    return find_fact_drift(copartition(fact), current_df)


def get_high_watermarks(source: Source, tables: Iterable[str]) -> dict[str, str]:
    """Return the high watermark of each non-empty table, from which the next run reads new rows."""
    watermarks = zip(
        tables, map_concurrently(source.spark, source.arrival_mark, tables), strict=True
    )
    return {
        table: watermark.isoformat() for table, watermark in watermarks if watermark
    }


def arrivals(source: Source, table: str, reached: Mapping[str, str]) -> DataFrame:
    """Return the rows loaded since the table's watermark, or all rows if it has none.

    `reached` is the output of `get_high_watermarks` from a previous run.
    """
    watermark = reached.get(table)
    return (
        source.arrived_since(table, datetime.fromisoformat(watermark))
        if watermark
        else source.read(table)
    )


def merge_by_load_time(target: ParquetTable, source: Source) -> DataFrame:
    """Merge all sales and price rows loaded since the last merge, regardless of sale date.

    The result matches a full rebuild unless rows were deleted from the source. Returns the written
    rows with a `change_type` of 'inserted' or 'updated'. Watermarks are committed together with
    the data, so an interrupted run is safe to retry.
    """
    watermarks = get_high_watermarks(source, SLICE_COLUMNS)
    calendar = stage_calendar(source.read("calendar"))
    if target.exists():
        changes = _find_changed_rows(target, source, calendar)
        target.upsert(changes.drop("change_type"), FACT_KEY, watermarks)
    else:
        sales = source.read("sales_train")
        prices = source.read("sell_prices")
        staged = staged_together(sales, prices, calendar, target.grouping())
        written_df = target.overwrite(
            fact_daily_sales(with_prices(*staged, calendar)), watermarks
        )
        changes = written_df.withColumn("change_type", lit("inserted"))
    return changes


def with_change_type(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each row of a merged fact table as 'inserted', 'updated' or 'unchanged'."""
    change_types = changes.select(*FACT_KEY, "change_type")
    counts_by_date = dict(change_types.groupBy("sale_date").count().collect())
    return (
        join_changes(fact, change_types, FACT_KEY, "left", "sale_date", counts_by_date)
        .fillna("unchanged", "change_type")
        .select(
            "sale_key",
            "item_id",
            "store_id",
            "sale_date",
            *FACT_MEASURES,
            "change_type"
        )
    )


def _find_changed_rows(
    target: ParquetTable, source: Source, calendar: DataFrame
) -> DataFrame:
    """Return new and updated fact rows, reading only the affected dates.

    The changes are materialized once, without surrogate keys, which would dominate their size.
    """
    read_new_rows = partial(arrivals, source, reached=target.notes())

    def get_calendar_keys(df: DataFrame, column: str) -> set:
        matched_df = df.join(broadcast(calendar), column, "left_semi")
        return {row[0] for row in matched_df.select(column).distinct().collect()}

    # Reprocess older sales that had no sale date until a late-arriving calendar row was loaded.
    backfill_sales = source.read_slices(
        "sales_train", get_calendar_keys(read_new_rows("calendar"), "d")
    )
    sales = read_new_rows("sales_train").unionByName(backfill_sales)
    day_codes = get_calendar_keys(sales, "d")
    weeks = get_calendar_keys(read_new_rows("sell_prices"), "wm_yr_wk")
    affected_days = [
        day for day in calendar.collect() if day.d in day_codes or day.wm_yr_wk in weeks
    ]

    units = col("units_sold")
    price = col("sell_price")
    existing_df = target.read_slices({day.calendar_date for day in affected_days})
    previous_df = existing_df.select(
        *FACT_KEY, units.alias("old_units"), price.alias("old_price")
    )
    dated_sales = with_sale_date(sales, calendar, "left")
    prices = source.read_slices("sell_prices", {day.wm_yr_wk for day in affected_days})
    prices, copartition = stage_copartitioned_prices(
        prices, calendar, dated_sales, previous_df
    )
    incoming_df = get_latest_sales(copartition(dated_sales))
    previous_df = copartition(previous_df)
    # Spark loses the output partitioning after a full outer join, so repartition for the price join.
    joined_df = copartition(
        incoming_df.join(
            previous_df, [*FACT_KEY, *get_task_columns(previous_df)], "full"
        )
    )
    current_df = joined_df.withColumn("units_sold", coalesce(units, "old_units"))
    is_unchanged = (units == col("old_units")) & price.eqNullSafe(col("old_price"))
    change_type = when(col("old_units").isNull(), "inserted").when(
        ~is_unchanged, "updated"
    )
    compared_df = with_prices(current_df, prices, calendar).withColumn(
        "change_type", change_type
    )
    changed_df = compared_df.where(change_type.isNotNull())
    materialized_df = stored(
        changed_df.select(*FACT_KEY, *FACT_MEASURES, "change_type"), "changes"
    )
    return fact_daily_sales(materialized_df, "change_type")
