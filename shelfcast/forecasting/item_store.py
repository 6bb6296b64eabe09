"""Forecasts for the many sparse item-store series, computed using only aggregations.

Each forecast is the series' exponentially weighted mean times a weekday factor shrunk towards 1.
Both are weighted sums to which missing days contribute zero, so no sorting, gap filling,
collecting into arrays or Python UDFs are needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
)

from shelfcast.forecasting.series import HORIZON, has_enough_history, interval_columns
from shelfcast.forecasting.validation import HOLDOUT_COLUMNS, Holdout
from shelfcast.functions.numbers import floor_at_zero, or_zero
from shelfcast.operators.demand import last_sale_date
from shelfcast.session import checkpointed

SERIES = ["item_id", "store_id"]
DAILY_LEVEL_DECAY = 0.96
WEEKLY_PATTERN_DECAY = 0.97
# Pseudo-count added to each weekday's units to smooth the weekday factors of sparse series.
PATTERN_PRIOR_UNITS = 20.0


def _fit(sales: DataFrame, cutoff: Column) -> DataFrame:
    """Compute weighted sales aggregates per series, up to and including `cutoff`."""
    days_back = datediff(cutoff, "sale_date")
    age = col("age")
    units = col("units_sold").cast("double")
    weighted_sales = (
        sales.where(col("sale_date").isNotNull())
        .withColumn("age", when(days_back >= 0, days_back))
        .withColumn("level_part", F.pow(DAILY_LEVEL_DECAY, age) * units)
        .withColumn(
            "pattern_part",
            F.pow(WEEKLY_PATTERN_DECAY, floor(age / 7)) * floor_at_zero(units),
        )
    )
    total_weight = (1 - F.pow(DAILY_LEVEL_DECAY, F.max(age) + 1)) / (
        1 - DAILY_LEVEL_DECAY
    )
    weekday_units = [
        F.sum(when(age % 7 == weekday, col("pattern_part"))) for weekday in range(7)
    ]
    return weighted_sales.groupBy(SERIES).agg(
        count(age).alias("history_days"),
        (F.sum("level_part") / total_weight).alias("level"),
        (F.sum(col("level_part") * units) / total_weight).alias("mean_square"),
        array(*weekday_units).alias("weekday_units"),
        (F.sum("pattern_part") / 7).alias("usual_units"),
    )


def _predict(models: DataFrame, cutoff: Column, horizon: int) -> DataFrame:
    step, level = col("step"), col("level")
    weekday_units = or_zero(get("weekday_units", pmod(-step, lit(7))))
    weekday_factor = (weekday_units + PATTERN_PRIOR_UNITS) / (
        col("usual_units") + PATTERN_PRIOR_UNITS
    )
    variance = floor_at_zero(col("mean_square") - level * level)
    return models.withColumn("step", explode(sequence(lit(1), lit(horizon)))).select(
        *SERIES,
        date_add(cutoff, step).alias("sale_date"),
        *interval_columns(level * weekday_factor, sqrt(variance * weekday_factor)),
    )


def holdout_forecast(sales: DataFrame, horizon: int = HORIZON) -> Holdout:
    """Hold out and forecast the last `horizon` days of the fact table or staged sales."""
    cutoff = date_sub(lit(last_sale_date(sales)).cast("date"), horizon)
    models = checkpointed(_fit(sales, cutoff))
    predictions = (
        _predict(models.where(has_enough_history()), cutoff, horizon)
        .join(sales.where(col("sale_date") > cutoff), ["sale_date", *SERIES], "left")
        .withColumnRenamed("sale_date", "forecast_date")
        .withColumn("actual_units", or_zero("units_sold").cast("bigint"))
    )
    skipped = models.where(~has_enough_history()).select(*SERIES, "history_days")
    return Holdout(predictions.select(*SERIES, *HOLDOUT_COLUMNS), skipped)
