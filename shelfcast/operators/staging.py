"""Staging: deduplicate landed rows and their corrections to the latest record per key.

Throughout the library the calendar is broadcast without a size check. It has one row per date,
so its size does not depend on the number of items, stores or sales.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    explode_outer,
    reverse,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.keys import last_loaded, last_loaded_row, surrogate_key
from shelfcast.operators.frames import create_local_df
from shelfcast.operators.gathering import (
    TASK_COLUMN,
    Copartitioner,
    Grouping,
    is_small,
    join_copartitioned,
    get_task_columns,
)
from shelfcast.operators.repeated_keys import split_duplicate_candidates
from shelfcast.schemas import EVENT_COLUMNS, SNAP_FLAGS

SERIES_KEY = ("store_id", "item_id")
# The numeric column comes first because Spark sorts fastest on a selective sort prefix.
PRICE_KEY = ["wm_yr_wk", *SERIES_KEY]
SALES_KEY = ["sale_date", *SERIES_KEY, "d"]
# Columns that can differ between versions of a sale, in tie-break order for equal load times.
_SALES_VALUE_COLUMNS = ("sales", "id", "dept_id", "cat_id", "state_id")
# Partitioning by item lets sums across stores be partially aggregated in the deduplication task.
BY_ITEM = Grouping(["item_id"])

# SQL definition of the `sales_with_prices` view, for consumers that query it by name.
SALES_WITH_PRICES_VIEW = """
    SELECT id, item_id, store_id, d, sale_date, wm_yr_wk, units_sold, sell_price,
           units_sold * sell_price AS revenue_amount_usd
    FROM {stage_sales}
    LEFT JOIN (SELECT calendar_date AS sale_date, wm_yr_wk FROM {stage_calendar}) USING (sale_date)
    LEFT JOIN {stage_prices} USING (wm_yr_wk, store_id, item_id)
"""


def stage_calendar(calendar: DataFrame) -> DataFrame:
    """Stage the landed calendar with a date-typed `calendar_date`, dropping the load time."""
    return calendar.select(
        col("date").cast("date").alias("calendar_date"),
        "wm_yr_wk",
        "weekday",
        "wday",
        "month",
        "year",
        "d",
        *EVENT_COLUMNS,
        *SNAP_FLAGS.values(),
    )


def stage_prices(prices: DataFrame) -> DataFrame:
    """Return the last-loaded price per store, item and fiscal week, taking the highest on a tie."""
    versions = prices.groupBy(*PRICE_KEY, *get_task_columns(prices))
    latest = versions.agg(last_loaded("sell_price").alias("sell_price"))
    return latest.select(
        "store_id", "item_id", "wm_yr_wk", "sell_price", *get_task_columns(prices)
    )


def with_sale_date(
    sales: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Resolve day codes to `sale_date`. An inner join drops rows with unknown codes."""
    dates = calendar.select("d", col("calendar_date").alias("sale_date"))
    return sales.join(broadcast(dates), "d", how)


def stage_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the last-loaded row per item, store and day code, with its staged calendar date.

    Ties are broken by highest units, then attributes. Rows with unknown day codes get a null date.
    Dates are joined first so that a date filter on the result is pushed below the shuffle. Units
    are aggregated separately so that queries reading only units can prune the attributes.
    """
    dated_sales = with_sale_date(sales, calendar, "left")
    return get_latest_sales(BY_ITEM.fitted(dated_sales)(dated_sales)).drop(TASK_COLUMN)


def staged_together(
    sales: DataFrame,
    prices: DataFrame,
    calendar: DataFrame,
    grouping: Grouping | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of `stage_sales` and `stage_prices`, co-partitioned for `with_prices`.

    For large inputs, both results and the derived priced and fact rows include the task column.
    """
    dated_sales = with_sale_date(sales, calendar, "left")
    prices, copartition = stage_copartitioned_prices(
        prices, calendar, dated_sales, grouping=grouping
    )
    return get_latest_sales(copartition(dated_sales)), prices


def stage_copartitioned_prices(
    prices: DataFrame,
    calendar: DataFrame,
    *dated_dfs: DataFrame,
    grouping: Grouping | None = None,
) -> tuple[DataFrame, Copartitioner]:
    """Return staged prices and a function that co-partitions `dated_dfs` with them.

    Deduplication and the price join then share one shuffle, partitioned `BY_ITEM` by default.
    Each price is replicated to every date block that its week overlaps.
    """
    if all(map(is_small, dated_dfs)):
        return stage_prices(prices), lambda df: df
    grouping = grouping or BY_ITEM
    dates = calendar.select("wm_yr_wk", col("calendar_date").alias("sale_date"))
    date_blocks = dates.select("*", grouping.block("sale_date")).collect()
    week_block_dates = {
        (week, block): (week, day) for week, day, block in date_blocks
    }.values()
    week_blocks = create_local_df(
        prices.sparkSession, week_block_dates, dates.schema.toNullable().toDDL()
    )
    replicated_prices = prices.join(broadcast(week_blocks), "wm_yr_wk", "left")
    copartition = grouping.fitted(*dated_dfs, replicated_prices)
    return stage_prices(copartition(replicated_prices)), copartition


def get_latest_sales(dated_sales: DataFrame) -> DataFrame:
    """Deduplicate dated sales as in `stage_sales`, preserving any co-partitioning."""
    task_columns = get_task_columns(dated_sales)
    latest = dated_sales.groupBy(*SALES_KEY, *task_columns).agg(
        last_loaded("sales").alias("sales"),
        last_loaded_row(*_SALES_VALUE_COLUMNS).alias("latest"),
    )
    attributes = [f"latest.{name}" for name in _SALES_VALUE_COLUMNS[1:]]
    return _select_staged_columns(latest.select("*", *attributes), *task_columns)


def stage_sales_to_store(
    sales: DataFrame, calendar: DataFrame, grouping: Grouping | None = None
) -> DataFrame:
    """Return the rows of `stage_sales`, using a plan optimised for reading all columns.

    Deduplicating full rows requires a sort. Given the `grouping` of the output files, large inputs
    are sorted within their write partitions and keep the task column. Otherwise only duplicate
    keys are sorted, and they are partially aggregated before any shuffle, however often they were
    resent. Both paths scan the keys eagerly.
    """
    dated_sales = with_sale_date(sales, calendar, "left")
    if grouping and not is_small(dated_sales):
        return _deduplicate_sales(grouping.fitted(dated_sales)(dated_sales))
    unknown_code = when(col("sale_date").isNull(), col("d"))
    unique_sales, duplicate_candidates = split_duplicate_candidates(
        dated_sales, [*SERIES_KEY, unknown_code], "sale_date"
    )
    latest = duplicate_candidates.groupBy(SALES_KEY).agg(
        last_loaded_row(*_SALES_VALUE_COLUMNS).alias("latest")
    )
    return _select_staged_columns(unique_sales).union(
        _select_staged_columns(latest.select(*SALES_KEY, "latest.*"))
    )


def stage_sales_in_place(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the rows of `stage_sales`, with no shuffle if landed sales are bucketed by series."""
    return _deduplicate_sales(with_sale_date(sales, calendar, "left"))


def _deduplicate_sales(dated_sales: DataFrame) -> DataFrame:
    """Deduplicate sales in series hash order, which sorts quickly and compresses well."""
    versions = dated_sales.groupBy(
        xxhash64(*SERIES_KEY).alias("_series"),
        *SALES_KEY,
        *get_task_columns(dated_sales),
    )
    latest = versions.agg(last_loaded_row(*_SALES_VALUE_COLUMNS).alias("latest"))
    return _select_staged_columns(
        latest.select("*", "latest.*"), *get_task_columns(dated_sales)
    )


def sort_by_series(df: DataFrame) -> DataFrame:
    """Sort co-partitioned rows by series and date so that repeated keys and prices compress."""
    return (
        df.sortWithinPartitions(xxhash64(*SERIES_KEY), "sale_date")
        if get_task_columns(df)
        else df
    )


def _select_staged_columns(sales: DataFrame, *extra_columns: str) -> DataFrame:
    id_columns = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
    return sales.select(
        *id_columns, "d", "sale_date", col("sales").alias("units_sold"), *extra_columns
    )


def find_undated_sales(sales: DataFrame) -> DataFrame:
    """Return the staged or priced rows whose day code is missing from the calendar."""
    return sales.where(col("sale_date").isNull())


def with_fiscal_week(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `wm_yr_wk` for each `sale_date` if the column is absent. Undated rows get null."""
    weeks = calendar.select(col("calendar_date").alias("sale_date"), "wm_yr_wk")
    join_keys = [name for name in weeks.columns if name in sales.columns]
    return sales.join(broadcast(weeks), join_keys, "left")


def with_prices(sales: DataFrame, prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the staged weekly price and the revenue. Both are null for weeks without a price.

    Both sides are unique at their grain, so a join key matches at most one price and a week of
    daily rows, which rules out skew. The price table grows with the retail chain, so Spark
    broadcasts it only if it is small enough.
    """
    sales_with_week = with_fiscal_week(sales, calendar)
    return _with_revenue(join_copartitioned(sales_with_week, prices, PRICE_KEY, "left"))


def _with_revenue(priced: DataFrame) -> DataFrame:
    return priced.withColumn(
        "revenue_amount_usd", col("units_sold") * col("sell_price")
    )


def sales_with_prices(
    sales: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Left join staged daily sales to staged weekly prices, keeping each sales row once.

    Duplicate price keys fan out the matching sales rows, which then fail their own test.
    """
    return _select_priced_columns(with_prices(sales, prices, calendar))


def with_prices_by_series(
    sales: DataFrame, prices: DataFrame, calendar: DataFrame, strategy: str
) -> DataFrame:
    """Add prices like `with_prices`, with no shuffle if both sides are bucketed by series.

    Spark uses buckets only when the join keys match the bucket columns exactly, so each series'
    prices are first collected into one row, bounded in size by the number of calendar weeks.
    `strategy` is the join hint.

    Also adds surrogate keys, hashed once per date and series. They are null for unmatched rows.
    """
    sale_date = col("calendar_date").alias("sale_date")
    dates = calendar.select(
        sale_date, "wm_yr_wk", surrogate_key("calendar_date").alias("date_key")
    )
    prices_by_series = (
        prices.join(broadcast(dates), "wm_yr_wk", "left_semi")
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("wm_yr_wk", "sell_price"))).alias("by_week")
        )
        .select(
            *SERIES_KEY,
            col("by_week.sell_price").alias("prices"),
            col("by_week.wm_yr_wk").alias("weeks"),
            reverse("by_week.wm_yr_wk").alias("weeks_backward"),
            surrogate_key("item_id").alias("item_key"),
            surrogate_key("store_id").alias("store_key"),
        )
    )
    first_pos, reverse_pos = (
        array_position(name, col("wm_yr_wk")) for name in ("weeks", "weeks_backward")
    )
    match_count = size("weeks") + 2 - col("first") - reverse_pos
    matching_prices = when(
        col("first") > 0, F.slice("prices", col("first"), match_count)
    )
    return _with_revenue(
        sales.join(broadcast(dates), "sale_date", "left")
        .join(prices_by_series.hint(strategy), list(SERIES_KEY), "left")
        .withColumn("first", first_pos)
        .withColumn("sell_price", explode_outer(matching_prices))
    )


def sales_with_prices_by_series(*staged: DataFrame, strategy: str) -> DataFrame:
    """Return the rows of `sales_with_prices`, computed using `with_prices_by_series`."""
    return _select_priced_columns(with_prices_by_series(*staged, strategy))


def _select_priced_columns(df: DataFrame) -> DataFrame:
    key_columns = ("id", "item_id", "store_id", "d", "sale_date", "wm_yr_wk")
    return df.select(
        *key_columns,
        "units_sold",
        "sell_price",
        "revenue_amount_usd",
        *get_task_columns(df),
    )
