"""Training series: each item's history as a single array, truncated at one or more cutoffs."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    col,
    concat,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    size,
    transform,
)

from shelfcast.functions.numbers import or_zero
from shelfcast.operators.demand import pack_series
from shelfcast.session import checkpointed

HORIZON = 28
MIN_HISTORY_DAYS = 56
CONFIDENCE = 0.95


def num_fit_partitions(spark: SparkSession) -> int:
    """Return the partition count for fitting, which is too CPU-heavy to coalesce by data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def training_series(
    demand: DataFrame, holdouts: Sequence[int] = (0,), horizon: int = HORIZON
) -> DataFrame:
    """Build one row per series and `holdout`, the number of trailing days excluded from training.

    `history` runs from the series' first date through `trained_through`, with missing days filled
    with 0, and `history_days` counts its observed days. `actuals` holds the next `horizon` days,
    where available. Demand is checkpointed, so reusing the result does not recompute it.
    """
    by_series = demand.repartition(num_fit_partitions(demand.sparkSession), "series_id")
    series_end = F.max("sale_date").over(Window.partitionBy("series_id"))
    by_series = by_series.withColumn("end", series_end)
    packed = checkpointed(pack_series(by_series, col("end"), by=["end"]))
    max_date = packed.agg(F.max("end")).first()[0]
    null_padding = array_repeat(
        lit(None).cast("bigint"), datediff(lit(max_date), "end")
    )
    padded = packed.withColumn("units", concat("units", null_padding))
    train_length = greatest(size("units") - col("holdout"), lit(0))
    train_units = F.slice("units", 1, train_length)
    return padded.withColumn("holdout", explode(lit(list(holdouts)))).select(
        "series_id",
        "holdout",
        date_sub(lit(max_date).cast("date"), "holdout").alias("trained_through"),
        *_history_columns(train_units),
        transform(F.slice("units", train_length + 1, horizon), or_zero).alias(
            "actuals"
        ),
    )


def training_series_by_cutoff(
    demand: DataFrame, end: str, *group_cols: str
) -> DataFrame:
    """Build training series for each cutoff date in column `end`. No `sale_date` may exceed it.

    Demand already partitioned by `series_id` is fitted in those partitions without another shuffle.
    """
    packed = checkpointed(pack_series(demand, col(end), by=[end, *group_cols]))
    trained_through = col(end).alias("trained_through")
    return packed.select(
        "series_id", end, *group_cols, trained_through, *_history_columns(col("units"))
    )


def _history_columns(units: Column) -> list[Column]:
    return [
        size(array_compact(units)).cast("bigint").alias("history_days"),
        transform(units, or_zero).cast("array<double>").alias("history"),
    ]


def has_enough_history() -> Column:
    """Check whether a series has enough observed days to fit. Others are reported as skipped."""
    return col("history_days") >= MIN_HISTORY_DAYS


def interval_columns(
    mean: Column, deviation: Column, confidence: float = CONFIDENCE
) -> list[Column]:
    """Return `forecast` and the `lower_bound` and `upper_bound` of a normal prediction interval."""
    margin = deviation * NormalDist().inv_cdf((1 + confidence) / 2)
    return [
        mean.alias("forecast"),
        (mean - margin).alias("lower_bound"),
        (mean + margin).alias("upper_bound"),
    ]
