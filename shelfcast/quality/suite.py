"""Data quality check definitions for each warehouse model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shelfcast.operators.evaluation import BASELINE_DAYS
from shelfcast.operators.forecast_marts import SERIES_TYPES
from shelfcast.operators.marts import ACTIVITY_COLUMNS
from shelfcast.quality.checks import (
    WARN,
    Check,
    CheckContext,
    accepted_values,
    date_lag,
    found_in,
    grain,
    not_negative,
    not_null,
    rate_in_range,
    row_coverage,
    row_rule,
    unique,
    in_range,
    bounded_by_dimension_size,
)
from shelfcast.quality.summaries import Summary
from shelfcast.quality.violations import is_out_of_range
from shelfcast.schemas import CATEGORIES, STATES

_TOTAL_COLUMNS = ("total_units_sold", "total_revenue_usd")
_ERROR_COLUMNS = (
    "actual_units",
    "baseline_forecast_units",
    "absolute_error",
    "squared_error",
)
_SUMMARY_COLUMNS = ("aggregation_level", "evaluated_observations", "mae", "rmse")
_FORECAST_VALUE_COLUMNS = (
    "forecast_units",
    "forecast_revenue_usd",
    "forecast_units_lower_95",
    "forecast_units_upper_95",
)


def _count_missing_day_codes(evidence: CheckContext) -> Column:
    max_staged_date = (
        evidence.tables("stage_calendar").agg(F.max("calendar_date")).scalar()
    )
    is_missing_code = col("d").isNull() & (col("calendar_date") <= max_staged_date)
    return evidence.rows.agg(count_if(is_missing_code)).scalar()


def _sales_mart_checks(*grain_columns: str) -> list[Check]:
    return [
        unique("date_key", *grain_columns),
        found_in("date_key", "dim_calendar"),
        *not_null("date_key", *grain_columns),
        *not_negative(*_TOTAL_COLUMNS),
    ]


_ACTIVITY_CHECKS = [
    *not_null(*ACTIVITY_COLUMNS),
    bounded_by_dimension_size("active_item_count", "dim_item"),
    bounded_by_dimension_size("active_store_count", "dim_store"),
]

_IS_UNPRICED = "sell_price IS NULL"
# Stored per period so that whole-table checks on the fact table scan only changed periods.
FACT_SUMMARY = Summary(
    ("item_key", "store_key", "date_key"), {"unpriced_rows": _IS_UNPRICED}
)

# Fact table thresholds for freshness, the usual null price rate and row coverage.
_FACT_THRESHOLDS = [
    date_lag("sale_date", "stage_calendar", max_days=1),
    rate_in_range("null_price_pct", _IS_UNPRICED, 25, 75),
    row_coverage("stage_sales", min_percent=95),
]

MODEL_CHECKS: dict[str, list[Check]] = {
    "stage_calendar": [
        unique("calendar_date"),
        unique("d"),
        *not_null("calendar_date", "d"),
    ],
    "stage_prices": [
        unique("store_id", "item_id", "wm_yr_wk"),
        *not_null("store_id", "item_id", "wm_yr_wk", "sell_price"),
    ],
    "stage_sales": not_null(
        "id", "item_id", "store_id", "d", "sale_date", "units_sold"
    ),
    "sales_with_prices": [
        unique("item_id", "store_id", "sale_date", large=True),
        *not_null(
            "id", "item_id", "store_id", "d", "sale_date", "wm_yr_wk", "units_sold"
        ),
    ],
    "forecast_input": not_null("series_id", "sale_date", "units_sold"),
    "dim_calendar": [
        unique("date_key"),
        unique("calendar_date"),
        *not_null("date_key", "calendar_date", "is_weekend", "is_holiday"),
        # Columns from the source calendar may be null only for the appended future dates.
        Check("not_null(d)", _count_missing_day_codes, needs=("stage_calendar",)),
        *not_null("wm_yr_wk", "snap_ca", "snap_tx", "snap_wi", where="d IS NOT NULL"),
    ],
    "dim_item": [
        unique("item_key"),
        unique("item_id"),
        *not_null("item_key", "item_id", "dept_id", "cat_id"),
    ],
    "dim_store": [
        unique("store_key"),
        unique("store_id"),
        *not_null("store_key", "store_id", "state_id"),
    ],
    "fact_daily_sales": [
        unique("sale_key", large=True),
        unique("item_id", "store_id", "sale_date", large=True),
        found_in("item_key", "dim_item"),
        found_in("store_key", "dim_store"),
        found_in("date_key", "dim_calendar"),
        *not_null("sale_key", "item_key", "store_key", "date_key"),
        *not_null("item_id", "store_id", "sale_date", "units_sold"),
        *not_negative("units_sold"),
        *_FACT_THRESHOLDS,
    ],
    "fact_forecast_daily": [
        unique("forecast_key"),
        unique("item_id", "forecast_date"),
        found_in("item_key", "dim_item"),
        *not_null("forecast_key", "item_key", "date_key", "item_id", "forecast_date"),
        *not_null(*_FORECAST_VALUE_COLUMNS),
        *not_negative(*_FORECAST_VALUE_COLUMNS),
    ],
    "agg_sales_daily": [*_sales_mart_checks(), *_ACTIVITY_CHECKS],
    "agg_sales_daily_item_cat": [
        *_sales_mart_checks("cat_id"),
        *_ACTIVITY_CHECKS,
        accepted_values("cat_id", CATEGORIES),
    ],
    "sales_by_category": [
        *_sales_mart_checks("category_name", "department_name"),
        grain("date_key", "category_name", "department_name"),
        *not_null("sale_date", "active_item_count", *_TOTAL_COLUMNS),
        *not_negative("active_item_count"),
        accepted_values("category_name", CATEGORIES),
    ],
    "sales_by_store": [
        *_sales_mart_checks("store_id"),
        grain("date_key", "store_id"),
        *not_null("sale_date", "state_id", "active_item_count", *_TOTAL_COLUMNS),
        *not_negative("active_item_count"),
        accepted_values("state_id", STATES),
    ],
    "forecast_vs_actual": [
        unique("item_id", "observation_date", "series_type", large=True),
        found_in("item_key", "dim_item"),
        *not_null(
            "date_key",
            "item_key",
            "observation_date",
            "item_id",
            "units",
            "series_type",
        ),
        *not_negative("units"),
        accepted_values("series_type", SERIES_TYPES),
    ],
    "forecast_evaluation": [
        unique("item_id", "evaluation_date"),
        *not_null("item_id", "evaluation_date", *_ERROR_COLUMNS),
    ],
    "evaluation_summary": [
        *not_null(*_SUMMARY_COLUMNS),
        accepted_values("aggregation_level", ("overall", "item")),
    ],
    "forecast_backtest": [
        unique("item_id", "forecast_origin_date", "horizon_day"),
        *not_null("item_id", "forecast_origin_date", "horizon_day", "forecast_date"),
        *not_null(*_ERROR_COLUMNS, "signed_error"),
        in_range("horizon_day", 1, BASELINE_DAYS),
    ],
    "backtest_summary": [
        *not_null(*_SUMMARY_COLUMNS, "forecast_origins", "items_evaluated"),
        accepted_values("aggregation_level", ("overall", "horizon")),
    ],
}

# One critical check per core model. A failure invalidates all downstream models.
GATE_CHECKS: dict[str, list[Check]] = {
    "stage_calendar": not_null("calendar_date"),
    "stage_prices": not_null("sell_price"),
    "stage_sales": not_null("sale_date"),
    "dim_item": [unique("item_key")],
    "dim_store": [unique("store_key")],
    "sales_with_prices": not_null("wm_yr_wk"),
    "fact_daily_sales": not_negative("units_sold"),
    "agg_sales_daily": [
        row_rule("has_revenue", "total_revenue_usd IS NULL OR total_revenue_usd < 0"),
    ],
    "agg_sales_daily_item_cat": [accepted_values("cat_id", CATEGORIES)],
}

# Quick warehouse health checks. About 2/7 of dates should fall on a weekend.
HEALTH_CHECKS: dict[str, list[Check]] = {
    "fact_daily_sales": [
        *_FACT_THRESHOLDS,
        row_rule("negative_unit_rows", "units_sold < 0"),
    ],
    "dim_calendar": [rate_in_range("weekend_pct", "is_weekend", 27, 30, WARN)],
}


def fact_rules() -> dict[str, Column]:
    """Return the row-level violation predicates for the sales fact table, keyed by rule name."""
    return {
        "negative_units": is_out_of_range("units_sold", low=0),
        "nonpositive_price": is_out_of_range("sell_price", low=0, inclusive=False),
        "sold_without_price": (col("units_sold") > 0) & col("sell_price").isNull(),
    }
