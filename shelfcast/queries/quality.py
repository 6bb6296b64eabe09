"""Data quality checks for the raw tables and their downstream layers."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.operators import star
from shelfcast.operators.forecast_marts import has_forecast_key
from shelfcast.operators.frames import prepend_labels, stack
from shelfcast.plans import audit
from shelfcast.plans.build import build
from shelfcast.quality import reconciliation, timeliness, violations
from shelfcast.quality.checks import run_checks
from shelfcast.quality.profiling import profile_anomalies
from shelfcast.quality.suite import HEALTH_CHECKS, fact_rules
from shelfcast.quality.violations import Relationship
from shelfcast.queries.context import (
    load_catalog,
    create_scratch_warehouse,
    build_staged_catalog,
    load_star_schema,
    load_tables,
)
from shelfcast.schemas import CATEGORIES, EVENT_TYPES, SNAP_FLAGS, STATES
from shelfcast.sources.base import SLICE_COLUMNS, DateWindow
from shelfcast.sources.csv_files import LAYOUTS

LANDED_RELATIONSHIPS = {
    "sales_day": Relationship("sales_train", "d", "calendar", "d"),
    "price_week": Relationship("sell_prices", "wm_yr_wk", "calendar", "wm_yr_wk"),
    "price_item": Relationship("sell_prices", "item_id", "sales_train", "item_id"),
    "price_store": Relationship("sell_prices", "store_id", "sales_train", "store_id"),
    "forecast_item": Relationship(
        "forecast_raw_output", "series", "sales_train", "item_id"
    ),
}
ALLOWED_VALUES = {
    "sales_train": {"cat_id": CATEGORIES, "state_id": STATES},
    "calendar": {
        "event_type_1": EVENT_TYPES,
        "event_type_2": EVENT_TYPES,
        **dict.fromkeys(SNAP_FLAGS.values(), (0, 1)),
    },
}
# The source table and target model for each step.
LAYER_STEPS = {
    "calendar_staging": ("calendar", "stage_calendar"),
    "prices_staging": ("sell_prices", "stage_prices"),
    "sales_staging": ("sales_train", "stage_sales"),
    "sales_pricing": ("stage_sales", "sales_with_prices"),
    "sales_fact": ("sales_with_prices", "fact_daily_sales"),
    "forecast_fact": ("forecast_raw_output", "fact_forecast_daily"),
}
# Expected assortment and store counts, as reported by the retail chain.
CHAIN_SIZES = reconciliation.ExpectedSizes(
    items=3049, categories=3, departments=7, stores_by_state={"CA": 4, "TX": 3, "WI": 3}
)


def _with_report_keys(df: DataFrame, period: Column | str) -> DataFrame:
    """Standardize sales, price and forecast report keys to `item_id`, `store_id` and `period`."""
    if "series" in df.columns:
        df = df.withColumns(
            {"item_id": col("series"), "store_id": lit(None).cast("string")}
        )
    return df.withColumn("period", col(period) if isinstance(period, str) else period)


def _format_report(df: DataFrame, table: str, *columns: str) -> DataFrame:
    formatted_df = df.withColumn("period", col("period").cast("string"))
    return prepend_labels(formatted_df.select(*columns), table_name=table)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find null dates in staged sales and nulls in any raw forecast column."""
    sales_df, raw_forecast_df = load_tables(
        spark, folder, "stage_sales", "forecast_raw_output"
    )
    violations_by_table = {
        "stage_sales": violations.find_null_values(
            _with_report_keys(sales_df, "d"), ["sale_date"]
        ),
        "forecast_raw_output": violations.find_null_values(
            _with_report_keys(raw_forecast_df, col("ts").cast("date")),
            raw_forecast_df.columns,
        ),
    }
    report_columns = ("column_name", "item_id", "store_id", "period")
    return stack(
        _format_report(df, table, *report_columns)
        for table, df in violations_by_table.items()
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in raw sales, prices and forecasts."""
    sales_df, prices_df, raw_forecast_df = load_tables(
        spark, folder, "sales_train", "sell_prices", "forecast_raw_output"
    )
    inputs_by_table = {
        "sales_train": (_with_report_keys(sales_df, "d"), "sales"),
        "sell_prices": (_with_report_keys(prices_df, "wm_yr_wk"), "sell_price"),
        "forecast_raw_output": (
            _with_report_keys(
                raw_forecast_df.where(has_forecast_key()), col("ts").cast("date")
            ),
            "forecast",
        ),
    }
    key_columns = ("item_id", "store_id", "period")
    return stack(
        _format_report(
            violations.duplicate_keys(df, key_columns, value_column), table, "*"
        )
        for table, (df, value_column) in inputs_by_table.items()
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity of day codes, weeks, items and stores across the raw tables."""
    return violations.find_all_orphans(
        load_catalog(spark, folder).read, LANDED_RELATIONSHIPS
    )


def check_price_fanout(
    spark: SparkSession, folder: str, prices: str = "sell_prices"
) -> DataFrame:
    """Find sales that would fan out in a join to raw prices, with the excess units and revenue."""
    warehouse = create_scratch_warehouse(spark, folder)
    return audit.check_price_fanout(warehouse, warehouse.read(prices))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find categories, states, event types and flags outside their allowed sets."""
    read_table = load_catalog(spark, folder).read
    return stack(
        prepend_labels(
            violations.find_unexpected_values(read_table(table), allowed_values),
            table_name=table,
        )
        for table, allowed_values in ALLOWED_VALUES.items()
    )


def check_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows that violate each required-value or maximum-length constraint."""
    read_table = load_catalog(spark, folder).read
    return stack(
        prepend_labels(
            profile_anomalies(read_table(layout.table), layout.limits()),
            table_name=layout.table,
        )
        for layout in LAYOUTS
    )


def check_fact_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows with negative units, a non-positive price, or a sale without a price."""
    fact_df = load_catalog(spark, folder).read("fact_daily_sales")
    sales_df = fact_df.select(
        "item_id", "store_id", "sale_date", "units_sold", "sell_price"
    )
    return violations.find_rule_violations(sales_df, fact_rules())


def source_freshness(
    spark: SparkSession, folder: str, now: datetime = datetime(2025, 3, 7)
) -> DataFrame:
    """Return the time since each raw table was last loaded, as of `now`."""
    read_table = load_catalog(spark, folder).read
    return timeliness.source_freshness(
        {table: read_table(table) for table in SLICE_COLUMNS}, now
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the lag in days from sale to arrival, for initial records and corrections."""
    return timeliness.late_arrival_profile(
        *load_tables(spark, folder, "sales_train", "stage_calendar")
    )


def fact_health_checks(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Run the date lag, price sparsity, row coverage, weekend rate and negative units checks."""
    results_df = run_checks(HEALTH_CHECKS, load_catalog(spark, folder).read, strict)
    return results_df.drop("table_name", "row_count")


def verify_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Report each hierarchy node's size and its members with conflicting source attributes."""
    input_dfs = load_tables(spark, folder, "sales_train", "dim_item", "dim_store")
    return reconciliation.verify_dimensions(*input_dfs)


def check_dimension_sizes(
    spark: SparkSession, folder: str, sizes: reconciliation.ExpectedSizes = CHAIN_SIZES
) -> DataFrame:
    """Compare actual and expected counts of items, categories, departments, stores and states."""
    warehouse = create_scratch_warehouse(spark, folder)
    dimension_names = ["dim_item", "dim_store"]
    build(warehouse, dimension_names)
    return reconciliation.compare_dimension_sizes(
        *map(warehouse.read, dimension_names), sizes
    )


def verify_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the forecast layer's quality checks, from its input through to its mart."""
    return reconciliation.verify_forecast(build_staged_catalog(spark, folder).read)


def spot_check_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five earliest rows with sales and a price, joined to all dimensions."""
    return star.spot_check_rows(load_star_schema(spark, folder))


def layer_row_parity(
    spark: SparkSession,
    folder: str,
    dates: tuple[date, date] | None = None,
    expected: Mapping[str, int] | None = None,
) -> DataFrame:
    """Reconcile row counts between layers, optionally within an inclusive range of `dates`.

    Each table in `expected` is also compared with its expected count in a `<table>_expected` step.
    """
    catalog = load_catalog(spark, folder)
    window = dates and DateWindow.resolve(catalog.source, *dates)

    def read_table(table: str) -> DataFrame:
        return catalog.read_window(table, window) if window else catalog.read(table)

    steps = {
        step: (read_table(source), read_table(target))
        for step, (source, target) in LAYER_STEPS.items()
    }
    for table, expected_count in (expected or {}).items():
        steps[f"{table}_expected"] = (expected_count, read_table(table))
    return reconciliation.row_parity(steps)


def check_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every active item-store series has a sales row on each calendar date."""
    return reconciliation.rows_per_day(
        *load_tables(spark, folder, "sales_train", "stage_calendar")
    )


def reconcile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Check that at least 95% of raw rows reached the fact table for each date with sales."""
    input_dfs = load_tables(
        spark, folder, "sales_train", "fact_daily_sales", "stage_calendar"
    )
    return reconciliation.reconcile_daily(*input_dfs)
