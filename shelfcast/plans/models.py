"""Definitions of the nineteen warehouse models, with their dependencies and materialization."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from shelfcast.operators import demand, evaluation, forecast_marts, marts, staging, star
from shelfcast.quality.checks import Check, TableReader
from shelfcast.quality.suite import FACT_SUMMARY, GATE_CHECKS, MODEL_CHECKS
from shelfcast.quality.summaries import Summary

FACT_TABLE = "fact_daily_sales"
STAGING_MODELS = ("stage_sales", "stage_prices", "stage_calendar")
# In these marts, each date's rows depend only on that date's fact rows and the dimensions.
SALES_MARTS = (
    "agg_sales_daily",
    "agg_sales_daily_item_cat",
    "sales_by_category",
    "sales_by_store",
)


@dataclass(frozen=True)
class Model:
    """The definition of a warehouse table or view.

    Attributes:
        build: Transformation called with the raw tables and models listed in `inputs`.
        gated_by: Additional models whose checks must pass first in a strict build.
        sliced_by: Time column to partition by, set when a window of output depends only on the
            same window of input. Sliced models can be refreshed incrementally and share the same
            bucketing by store and item.
        derived: Derived column expressions, passed to the model's table.
        foreign_keys: Foreign key expressions, passed to the model's table.
        set_aside: Returns the rejected input rows, which are quarantined for inspection.
        recent_days: Limits sliced inputs to the last sale date and this many preceding days.
        build_to_store: Equivalent of `build` that is faster when all columns are read. Also takes
            the `grouping` of the table's files, if known.
        build_by_bucket: Shuffle-free equivalent of `build` over the three `STAGING_MODELS`, used
            once staged sales and prices are stored as bucketed tables.
        summary: Summary statistics maintained for each stored period.
        statement: SQL that defines a view in the session catalog, with its inputs in braces.
        row_days: Number of days that one row covers.
        stages_inputs: Stages raw sales and prices together for `build` when neither staging table
            is stored.
        follows: Input that is passed to `build` with its task column if it was repartitioned.
        build_in_place: Equivalent of `build` for a batch of periods of the first input, when that
            input is already bucketed by store and item.
        gathers: Raw tables that are shuffled in full when the model reads them.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    checks: Sequence[Check] = ()
    kind: str = "table"
    gated_by: tuple[str, ...] = ()
    sliced_by: str | None = None
    derived: Callable[[], dict[str, Column]] = dict
    foreign_keys: Callable[[], dict[str, Column]] = dict
    set_aside: Callable[[TableReader], DataFrame] | None = None
    recent_days: int | None = None
    build_to_store: Callable[..., DataFrame] | None = None
    build_by_bucket: Callable[..., DataFrame] | None = None
    summary: Summary | None = None
    statement: str | None = None
    row_days: int = 1
    stages_inputs: Callable[..., tuple[DataFrame, DataFrame]] | None = None
    follows: str | None = None
    build_in_place: Callable[..., DataFrame] | None = None
    gathers: tuple[str, ...] = ()


def _define_model(
    layer: str, build: Callable[..., DataFrame], *inputs: str, **options
) -> Model:
    name = build.__name__
    return Model(name, layer, build, inputs, MODEL_CHECKS[name], **options)


# Topologically sorted: each model comes after its inputs and the models its checks reference.
MODELS = (
    _define_model("staging", staging.stage_calendar, "calendar"),
    _define_model(
        "staging", staging.stage_prices, "sell_prices", sliced_by="wm_yr_wk", row_days=7
    ),
    _define_model(
        "staging",
        staging.stage_sales,
        "sales_train",
        "stage_calendar",
        sliced_by="d",
        build_to_store=staging.stage_sales_to_store,
        build_in_place=staging.stage_sales_in_place,
        gathers=("sales_train",),
    ),
    _define_model(
        "intermediate",
        staging.sales_with_prices,
        "stage_sales",
        "stage_prices",
        "stage_calendar",
        kind="view",
        sliced_by="d",
        build_by_bucket=staging.sales_with_prices_by_series,
        statement=staging.SALES_WITH_PRICES_VIEW,
        stages_inputs=staging.staged_together,
        gathers=("sales_train", "sell_prices"),
    ),
    _define_model(
        "intermediate",
        demand.forecast_input,
        "stage_sales",
        kind="view",
        statement=demand.FORECAST_INPUT_VIEW,
    ),
    _define_model("warehouse", star.dim_calendar, "stage_calendar"),
    # Dimension attributes come from the latest load, and only raw rows have the load timestamp.
    _define_model("warehouse", star.dim_item, "sales_train", gated_by=("stage_sales",)),
    _define_model(
        "warehouse", star.dim_store, "sales_train", gated_by=("stage_sales",)
    ),
    _define_model(
        "warehouse",
        star.fact_daily_sales,
        "sales_with_prices",
        sliced_by="sale_date",
        derived=star.sale_key,
        foreign_keys=star.foreign_keys,
        build_by_bucket=star.fact_by_series,
        build_in_place=star.fact_daily_sales,
        follows="sales_with_prices",
        summary=FACT_SUMMARY,
        set_aside=lambda read_table: staging.find_undated_sales(
            read_table("stage_sales")
        ),
    ),
    _define_model(
        "warehouse",
        forecast_marts.fact_forecast_daily,
        "forecast_raw_output",
        "sales_with_prices",
        set_aside=lambda read_table: forecast_marts.find_forecasts_missing_key(
            read_table("forecast_raw_output")
        ),
        recent_days=forecast_marts.RECENT_PRICE_DAYS,
    ),
    _define_model("marts", marts.agg_sales_daily, FACT_TABLE),
    _define_model("marts", marts.agg_sales_daily_item_cat, FACT_TABLE, "dim_item"),
    _define_model(
        "marts", marts.sales_by_category, FACT_TABLE, "dim_item", "dim_calendar"
    ),
    _define_model(
        "marts",
        marts.sales_by_store,
        FACT_TABLE,
        "dim_item",
        "dim_store",
        "dim_calendar",
    ),
    _define_model(
        "marts",
        forecast_marts.forecast_vs_actual,
        FACT_TABLE,
        "fact_forecast_daily",
        follows=FACT_TABLE,
    ),
    _define_model("marts", evaluation.forecast_evaluation, "forecast_input"),
    _define_model("marts", evaluation.evaluation_summary, "forecast_evaluation"),
    _define_model(
        "marts", evaluation.forecast_backtest, "forecast_input", "dim_calendar"
    ),
    _define_model("marts", evaluation.backtest_summary, "forecast_backtest"),
)

# The nine core models, materialized as tables, each with only its build-blocking check.
GATED_MODELS = tuple(
    replace(model, checks=GATE_CHECKS[model.name], kind="table", set_aside=None)
    for model in MODELS
    if model.name in GATE_CHECKS
)
