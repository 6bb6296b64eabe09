"""Conform raw forecasts to the star schema, price them, union them with actuals and score them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lit,
    struct,
    when,
)

from shelfcast.functions.accuracy import accuracy_metrics
from shelfcast.functions.keys import surrogate_key
from shelfcast.functions.numbers import MONEY, exact_mean, floor_at_zero, or_zero, ratio
from shelfcast.operators.frames import aggregate_with_total
from shelfcast.operators.gathering import TASK_COLUMN, get_task_columns
from shelfcast.operators.star import (
    NO_FILTERS,
    Filters,
    StarSchema,
    join_calendar,
    with_week_start,
)

RECENT_PRICE_DAYS = 28
SERIES_TYPES = ("actual", "forecast")


def recent_prices(
    priced: DataFrame, lookback_days: int = RECENT_PRICE_DAYS
) -> DataFrame:
    """Return each item's unweighted mean price over the last sale date and `lookback_days` before it."""
    start_date = priced.agg(date_sub(F.max("sale_date"), lookback_days)).scalar()
    return (
        priced.where((col("sale_date") >= start_date) & col("sell_price").isNotNull())
        .groupBy("item_id")
        .agg(
            count("*").alias("price_rows"),
            exact_mean("sell_price").alias("avg_recent_price"),
        )
    )


def has_forecast_key() -> Column:
    """Return a predicate matching raw forecast rows with a non-null series and timestamp."""
    return col("series").isNotNull() & col("ts").isNotNull()


def find_forecasts_missing_key(raw: DataFrame) -> DataFrame:
    """Return raw forecast rows that cannot be loaded because their series or timestamp is null."""
    return raw.where(~has_forecast_key())


def clean_daily_forecasts(raw: DataFrame) -> DataFrame:
    """Deduplicate forecasts by item and date, flooring units and bounds at 0.

    Keeps the highest forecast, breaking ties by the highest bounds. `raw_units` is not floored.
    """
    deduplicated = (
        raw.where(has_forecast_key())
        .groupBy(
            col("ts").cast("date").alias("forecast_date"),
            col("series").alias("item_id"),
        )
        .agg(F.max(struct("forecast", "lower_bound", "upper_bound")).alias("raw"))
    )
    return deduplicated.select(
        "item_id",
        "forecast_date",
        col("raw.forecast").alias("raw_units"),
        floor_at_zero("raw.forecast").alias("forecast_units"),
        floor_at_zero("raw.lower_bound").alias("forecast_units_lower_95"),
        floor_at_zero("raw.upper_bound").alias("forecast_units_upper_95"),
    )


def fact_forecast_daily(raw: DataFrame, priced: DataFrame) -> DataFrame:
    """Build the forecast fact table. Revenue uses the item's recent mean price, or 0 if missing."""
    revenue = floor_at_zero(col("raw_units") * or_zero("avg_recent_price"))
    forecasts = clean_daily_forecasts(raw).join(
        recent_prices(priced), "item_id", "left"
    )
    return forecasts.select(
        surrogate_key("item_id", "forecast_date").alias("forecast_key"),
        surrogate_key("item_id").alias("item_key"),
        surrogate_key("forecast_date").alias("date_key"),
        "item_id",
        "forecast_date",
        "forecast_units",
        revenue.alias("forecast_revenue_usd"),
        "forecast_units_lower_95",
        "forecast_units_upper_95",
    )


def forecast_vs_actual(fact: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union daily item actuals and forecasts, labeled by `series_type`.

    If the fact table is already co-partitioned by item, the aggregation needs no shuffle.
    """
    observation_date = col("sale_date").alias("observation_date")
    actuals = fact.groupBy(observation_date, "item_id", *get_task_columns(fact)).agg(
        F.sum("units_sold").cast("double").alias("units"),
        F.sum("revenue_amount_usd").cast("double").alias("revenue_usd"),
        lit("actual").alias("series_type"),
    )
    predictions = forecasts.select(
        col("forecast_date").alias("observation_date"),
        "item_id",
        col("forecast_units").alias("units"),
        col("forecast_revenue_usd").alias("revenue_usd"),
        col("forecast_units_lower_95").alias("units_lower_95"),
        col("forecast_units_upper_95").alias("units_upper_95"),
        lit("forecast").alias("series_type"),
    )
    return predictions.unionByName(
        actuals.drop(TASK_COLUMN), allowMissingColumns=True
    ).select(
        surrogate_key("observation_date").alias("date_key"),
        surrogate_key("item_id").alias("item_key"),
        "*",
    )


def _sum_actuals() -> list[Column]:
    return [
        F.sum("units_sold").alias("actual_units"),
        F.sum("revenue_amount_usd").alias("actual_revenue_usd"),
    ]


def item_outlook(mart: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarize sales to date and forecast sales per item in the forecast-vs-actual mart.

    The mart stores revenue as floating point, so exact actual revenue comes from the fact table.
    """
    is_actual, is_forecast = (
        col("series_type") == series_type for series_type in SERIES_TYPES
    )
    actual_revenue = fact.select("item_id", "revenue_amount_usd")
    return (
        mart.unionByName(actual_revenue, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            count_if(is_actual).alias("actual_days"),
            F.sum(when(is_actual, col("units").cast("bigint"))).alias("actual_units"),
            F.sum("revenue_amount_usd").alias("actual_revenue_usd"),
            count_if(is_forecast).alias("forecast_days"),
            F.min(when(is_forecast, col("observation_date"))).alias(
                "first_forecast_date"
            ),
            F.sum(when(is_forecast, col("units"))).alias("forecast_units"),
            F.sum(when(is_forecast, col("revenue_usd"))).alias("forecast_revenue_usd"),
        )
    )


def _filter_forecasts(
    star: StarSchema, forecasts: DataFrame, filters: Filters
) -> DataFrame:
    if filters.states is not None:
        raise ValueError(
            "Forecasts are for all stores together and have no state to filter on."
        )
    forecasts = filters.on_dates(forecasts, "forecast_date")
    if filters.categories is None:
        return forecasts
    return forecasts.join(filters.on_categories(star.items), "item_id", "left_semi")


def forecast_timeline(
    star: StarSchema, forecasts: DataFrame, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Sum actual and forecast units and revenue per date, plus a grand total with a null date.

    The bounds are sums of the item-level bounds, so they are wider than a 95% interval of the sum.
    """
    sales_by_date = star.sales(filters).groupBy(
        col("sale_date").alias("observation_date")
    )
    predictions = _filter_forecasts(star, forecasts, filters)
    combined = sales_by_date.agg(*_sum_actuals()).unionByName(
        predictions.withColumnRenamed("forecast_date", "observation_date"),
        allowMissingColumns=True,
    )
    return aggregate_with_total(
        combined,
        "observation_date",
        F.sum("actual_units").alias("actual_units"),
        F.sum("actual_revenue_usd").cast(MONEY).alias("actual_revenue_usd"),
        F.sum("forecast_units").alias("forecast_units"),
        F.sum("forecast_revenue_usd").alias("forecast_revenue_usd"),
        F.sum("forecast_units_lower_95").alias("forecast_lower_95"),
        F.sum("forecast_units_upper_95").alias("forecast_upper_95"),
    ).drop("is_total")


def forecast_matrix(
    star: StarSchema, forecasts: DataFrame, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return actual, forecast and combined units and revenue, per category and overall.

    Forecasts for items with no sales history are grouped under a null category.
    """
    actuals = star.sales(filters).groupBy("item_id").agg(*_sum_actuals())
    predictions = _filter_forecasts(star, forecasts, filters)
    combined = actuals.unionByName(predictions, allowMissingColumns=True)
    measures = ("units", "revenue_usd")
    measure_cols = [
        f"{series_type}_{measure}"
        for series_type in SERIES_TYPES
        for measure in measures
    ]
    matrix = aggregate_with_total(
        combined.join(star.items.select("item_id", "cat_id"), "item_id", "left"),
        "cat_id",
        *[F.sum(name).cast("double").alias(name) for name in measure_cols],
    )

    def build_total(measure: str) -> Column:
        actual = col(f"actual_{measure}")
        forecast = col(f"forecast_{measure}")
        return coalesce(actual + forecast, actual, forecast).alias(f"total_{measure}")

    level = when(col("is_total"), "total").otherwise("category")
    return matrix.select(
        level.alias("level"), "cat_id", *measure_cols, *map(build_total, measures)
    )


def filter_to_forecast_dates(df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Filter sales or demand rows to the forecast date range, inclusive.

    The bounds are literals, so the predicate is pushed down below every shuffle upstream of `df`.
    """
    start_date, end_date = forecasts.agg(
        F.min("forecast_date"), F.max("forecast_date")
    ).first()
    return df.where(col("sale_date").between(lit(start_date), lit(end_date)))


def score_forecast(
    forecasts: DataFrame, demand: DataFrame, items: DataFrame
) -> DataFrame:
    """Score each known item's daily forecast against actual demand, where available.

    Demand is already aggregated across stores, so the join does not fan out.
    """
    actuals = filter_to_forecast_dates(demand, forecasts).select(
        col("series_id").alias("item_id"),
        col("sale_date").alias("forecast_date"),
        col("units_sold").alias("actual_units"),
    )
    actual = col("actual_units")
    lower = col("forecast_units_lower_95")
    upper = col("forecast_units_upper_95")
    error = actual - col("forecast_units")
    return (
        forecasts.join(items.select("item_id", "cat_id"), "item_id")
        .join(actuals, ["forecast_date", "item_id"], "left")
        .select(
            "item_id",
            "forecast_date",
            "cat_id",
            "forecast_units",
            lower.alias("lower_ci_95"),
            upper.alias("upper_ci_95"),
            "actual_units",
            error.alias("error"),
            F.abs(error).alias("abs_error"),
            when(actual > 0, ratio(F.abs(error), actual)).alias("percentage_error"),
            when(actual.between(lower, upper), 1).otherwise(0).alias("in_ci_95"),
        )
    )


def accuracy_by_segment(scored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute accuracy and interval coverage by category and fiscal week; null keys mark totals."""
    observed = scored.where(col("error").isNotNull())
    metrics = ("mae", "rmse", "mean_error", "wape", "bias", "mape")
    return (
        join_calendar(
            observed, with_week_start(calendar), "week_start", on="forecast_date"
        )
        .cube("cat_id", "week_start")
        .agg(
            count("*").alias("observations"),
            *accuracy_metrics("actual_units", "forecast_units", metrics),
            (100 * avg("in_ci_95")).alias("coverage_pct"),
        )
    )


def forecast_uncertainty(forecasts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each item's prediction interval width and the safety stock its upper bounds imply.

    Only days whose forecast lies within its bounds are included.
    """
    units = col("forecast_units")
    lower = col("forecast_units_lower_95")
    upper = col("forecast_units_upper_95")
    item_totals = (
        forecasts.where(units.between(lower, upper))
        .groupBy("item_id")
        .agg(
            count("*").alias("forecast_days"),
            F.sum(units).alias("forecast_units"),
            F.sum(upper - units).alias("buffer_units"),
            F.sum(upper - lower).alias("interval_width"),
        )
    )
    return item_totals.join(items, "item_id", "left").select(
        "item_id",
        "cat_id",
        "forecast_days",
        "forecast_units",
        "buffer_units",
        "interval_width",
        ratio("interval_width", "forecast_units").alias("relative_width"),
    )
