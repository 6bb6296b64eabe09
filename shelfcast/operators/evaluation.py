"""Evaluate the trailing-mean demand forecast, the baseline that trained models must beat."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    floor,
    lit,
    log10,
    posexplode,
    unix_date,
    when,
)

from shelfcast.functions.accuracy import (
    STANDARD_METRICS,
    accuracy_metrics,
    error_columns,
)
from shelfcast.functions.numbers import or_zero, ratio
from shelfcast.operators.demand import (
    collect_calendar_dates,
    last_sale_date,
    pack_series,
)
from shelfcast.operators.frames import aggregate_with_total
from shelfcast.operators.star import join_calendar

BASELINE_DAYS = 28

_SCORED_COLUMNS = ("actual_units", "baseline_forecast_units")


def forecast_evaluation(demand: DataFrame, history: int = BASELINE_DAYS) -> DataFrame:
    """Score each item-day against the item's mean demand over the previous `history` days.

    Missing days are excluded from the mean, and days with an empty trailing window are dropped.
    """
    series_window = Window.partitionBy("series_id").orderBy(unix_date("sale_date"))
    trailing_mean = avg("units_sold").over(series_window.rangeBetween(-history, -1))
    baselines = demand.select(
        col("series_id").alias("item_id"),
        col("sale_date").alias("evaluation_date"),
        col("units_sold").alias("actual_units"),
        trailing_mean.alias("baseline_forecast_units"),
    )
    scored = baselines.where(col("baseline_forecast_units").isNotNull())
    return scored.select("*", *error_columns(*_SCORED_COLUMNS))


def _summarize_accuracy(
    scored: DataFrame, key: str, level: str, *extra_counts: Column
) -> DataFrame:
    observation_count = count("actual_units").alias("evaluated_observations")
    summary = aggregate_with_total(
        scored,
        key,
        observation_count,
        *extra_counts,
        *accuracy_metrics(*_SCORED_COLUMNS),
    )
    label = when(col("is_total"), "overall").otherwise(level)
    return summary.select(label.alias("aggregation_level"), "*").drop("is_total")


def evaluation_summary(evaluation: DataFrame) -> DataFrame:
    """Summarize the accuracy of the one-day-ahead baseline, overall and per item."""
    return _summarize_accuracy(evaluation, "item_id", "item")


def forecast_origins(
    dates: Sequence[date], history: int, horizon: int, step: int
) -> list[date]:
    """Select origins every `step` days from sorted dates, requiring a full history and horizon."""
    available_dates = set(dates)
    return [
        origin
        for origin in dates
        if (origin - dates[0]).days % step == 0
        and (dates[-1] - origin).days >= horizon
        and all(
            origin - timedelta(lag) in available_dates for lag in range(1, history + 1)
        )
    ]


def forecast_backtest(
    demand: DataFrame,
    calendar: DataFrame,
    history: int = BASELINE_DAYS,
    horizon: int = BASELINE_DAYS,
    step: int = BASELINE_DAYS,
    include_future: bool = False,
) -> DataFrame:
    """Run a rolling-origin backtest, scoring each origin's trailing mean on every horizon day.

    Missing demand is treated as 0, and the origin date is excluded from both the history and the
    horizon. The date range ends at the last demand date; `include_future` extends it to the end of
    `calendar`, treating demand on those days as 0 too. Both windows are sliced from a per-item
    array, which avoids join fan-out.
    """
    dates = collect_calendar_dates(calendar)
    if not include_future:
        last_date = last_sale_date(demand)
        dates = [day for day in dates if last_date and day <= last_date]
    start, end = (dates[0], dates[-1]) if dates else (None, None)
    offsets = [
        (origin - start).days
        for origin in forecast_origins(dates, history, horizon, step)
    ]

    offset = col("offset")
    history_units = aggregate(
        F.slice("units", offset - history + 1, history),
        lit(0).cast("bigint"),
        lambda acc, units: acc + or_zero(units),
    )
    origins = (
        pack_series(demand, end, start)
        .withColumn("offset", explode(lit(offsets).cast("array<int>")))
        .select(
            col("series_id").alias("item_id"),
            date_add(lit(start).cast("date"), offset).alias("forecast_origin_date"),
            (history_units / history).alias("baseline_forecast_units"),
            F.slice("units", offset + 2, horizon).alias("ahead"),
        )
    )
    daily_forecasts = origins.select(
        "*", posexplode("ahead").alias("position", "units")
    ).withColumns(
        {
            "horizon_day": col("position") + 1,
            "forecast_date": date_add("forecast_origin_date", col("position") + 1),
            "actual_units": or_zero("units"),
        }
    )
    return join_calendar(daily_forecasts, calendar, on="forecast_date").select(
        "item_id",
        "forecast_origin_date",
        "horizon_day",
        "forecast_date",
        *_SCORED_COLUMNS,
        *error_columns(*_SCORED_COLUMNS),
    )


def backtest_summary(backtest: DataFrame) -> DataFrame:
    """Summarize backtest accuracy, overall and per horizon day."""
    return _summarize_accuracy(
        backtest,
        "horizon_day",
        "horizon",
        count_distinct("forecast_origin_date").alias("forecast_origins"),
        count_distinct("item_id").alias("items_evaluated"),
    )


def backtest_bias_by_segment(
    backtest: DataFrame, items: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute accuracy, bias and error share by category, department, origin and holiday flag."""
    with_calendar = join_calendar(backtest, calendar, "is_holiday", on="forecast_date")
    segments = with_calendar.join(items, "item_id").select(
        *_SCORED_COLUMNS,
        "absolute_error",
        col("cat_id").alias("category"),
        col("dept_id").alias("department"),
        col("forecast_origin_date").cast("string").alias("origin"),
        col("is_holiday").cast("string").alias("holiday"),
    )
    total_error = F.sum("error").over(Window.partitionBy("segment_type"))
    return (
        segments.unpivot(
            [*_SCORED_COLUMNS, "absolute_error"], None, "segment_type", "segment"
        )
        .groupBy("segment_type", "segment")
        .agg(
            count("*").alias("evaluated_observations"),
            *accuracy_metrics(*_SCORED_COLUMNS, ("mean_error", *STANDARD_METRICS)),
            F.sum("absolute_error").alias("error"),
        )
        .withColumn("error_share", ratio("error", total_error))
        .drop("error")
    )


def backtest_bias_by_volume(backtest: DataFrame) -> DataFrame:
    """Compute accuracy and bias by sales volume at the origin, bucketed by powers of ten.

    `min_daily_units` is the bucket's lower bound; 0 means less than one unit per day. Bucketing on
    the baseline rather than the actuals avoids the selection bias of conditioning on the outcome.
    """
    baseline = col("baseline_forecast_units")
    volume_bucket = when(baseline >= 1, F.pow(10, floor(log10(baseline)))).otherwise(0)
    return backtest.groupBy(volume_bucket.cast("bigint").alias("min_daily_units")).agg(
        count("*").alias("evaluated_observations"),
        count_distinct("item_id").alias("items_evaluated"),
        *accuracy_metrics(*_SCORED_COLUMNS),
    )
