"""A global gradient-boosted tree model (Friedman 2001) shared by all series.

The target is daily demand divided by the series' level at the forecast origin, so high- and
low-volume items can be pooled. Each horizon day is predicted directly rather than recursively.

Features are bucketed into coarse integers. Under squared loss, examples with identical features
can be aggregated into one weighted example without changing the fit. The full history is therefore
scanned once, and boosting iterates over a table whose size is bounded by the feature grid.

Per-series state is the vector (sigma, recent weeks of demand). In-sample residuals would give
intervals that are too narrow because the trees overfit. Sigma is therefore estimated on each
series' last eight weeks, using a second model trained with those weeks held out.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    avg,
    col,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    rint,
    sequence,
    size,
    sqrt,
    transform,
)

from shelfcast.functions.numbers import or_zero, ratio
from shelfcast.session import checkpointed

LEVEL_DAYS = 28
ORIGIN_STEP = 28
RECENT_WEEKS = 16
HELD_OUT_ORIGINS = 2
FEATURES = (
    "weekday",
    "month_part",
    "week_ahead",
    "size",
    "last_week",
    "long_run",
    "same_weekday",
)
# Fixed partitioning of the aggregated examples makes training reproducible on any cluster.
TRAINING_TASKS = 4
GBT_PARAMS = {
    "maxIter": 8,
    "maxDepth": 4,
    "stepSize": 0.5,
    "minWeightFractionPerNode": 0.002,
    "seed": 42,
}


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _recent_weeks(length: Column) -> Column:
    """Return the most recent full weeks within the first `length` days of the history."""
    num_days = least(length - length % 7, lit(7 * RECENT_WEEKS))
    return F.slice("history", length - num_days + 1, num_days)


def _bucketise(value: Column, buckets_per_unit: int, max_bucket: int) -> Column:
    return least(
        greatest(rint(or_zero(value) * buckets_per_unit), lit(0.0)),
        lit(float(max_bucket)),
    )


def _build_horizon_features(origins: DataFrame, horizon: int) -> DataFrame:
    """Expand each `origin` date and its `recent` weeks into one feature row per horizon day."""
    recent, level = col("recent"), col("level")

    def weekday_mean(weekday: Column) -> Column:
        return (
            _array_sum(F.filter(recent, lambda _, i: i % 7 == weekday))
            * 7
            / size(recent)
        )

    origin_stats = origins.withColumns(
        {
            "level_total": _array_sum(F.slice(recent, -LEVEL_DAYS, LEVEL_DAYS)),
            "last_week": _array_sum(F.slice(recent, -7, 7)) / 7,
            "long_run": _array_sum(recent) / size(recent),
            "weekday_means": transform(sequence(lit(0), lit(6)), weekday_mean),
        }
    ).withColumn("level", col("level_total") / LEVEL_DAYS)
    step = col("step")
    forecast_date = date_add("origin", step)
    horizon_df = origin_stats.withColumn(
        "step", explode(sequence(lit(1), lit(horizon)))
    )
    return horizon_df.withColumns(
        {
            "weekday": F.weekday(forecast_date),
            "month_part": floor((dayofmonth(forecast_date) - 1) / 8),
            "week_ahead": floor((step - 1) / 7),
            "size": _bucketise(log1p(level), 1, 6),
            "last_week": _bucketise(ratio("last_week", level), 4, 8),
            "long_run": _bucketise(ratio("long_run", level), 4, 8),
            "same_weekday": _bucketise(
                ratio(get("weekday_means", (step - 1) % 7), "long_run"), 6, 12
            ),
        }
    )


def _build_training_examples(series: DataFrame) -> DataFrame:
    """Pair each historical day's `units` with features computed at the preceding origin."""
    num_origins = floor((size("history") - LEVEL_DAYS) / ORIGIN_STEP).cast("int")
    days_back = col("origin_no") * ORIGIN_STEP
    length = size("history") - days_back
    origins = series.withColumn(
        "origin_no", explode(sequence(lit(1), num_origins))
    ).select(
        "series_id",
        "origin_no",
        date_sub("trained_through", days_back).alias("origin"),
        _recent_weeks(length).alias("recent"),
        F.slice("history", length + 1, ORIGIN_STEP).alias("ahead"),
    )
    return _build_horizon_features(origins, ORIGIN_STEP).withColumn(
        "units", get("ahead", col("step") - 1)
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def _with_predicted_mean(df: DataFrame, trees: GBTRegressionModel | None) -> DataFrame:
    if trees is None:
        return df.withColumn("mean", col("level"))
    predictions = trees.transform(_assemble_features(df))
    return predictions.withColumn("mean", col("level") * col("prediction"))


def train(series: DataFrame, held_out_origins: int = 0) -> GBTRegressionModel | None:
    """Train on all `series`, excluding the last `held_out_origins`. Return None if no demand."""
    training_df = checkpointed(
        _build_training_examples(series)
        .where((col("level_total") > 0) & (col("origin_no") > held_out_origins))
        .groupBy(*FEATURES)
        .agg(
            F.sum("units").alias("units"),
            (F.sum("level_total") / LEVEL_DAYS).alias("weight"),
        )
        .withColumn("label", col("units") / col("weight"))
        .repartition(TRAINING_TASKS, *FEATURES)
        .sortWithinPartitions(*FEATURES)
    )
    if training_df.isEmpty():
        return None
    return GBTRegressor(weightCol="weight", **GBT_PARAMS).fit(
        _assemble_features(training_df)
    )


def held_out_errors(series: DataFrame) -> DataFrame:
    """Return actual `units` and the out-of-sample forecast `mean` for each series' holdout days."""
    holdout_df = _build_training_examples(series).where(
        col("origin_no") <= HELD_OUT_ORIGINS
    )
    predictions = _with_predicted_mean(holdout_df, train(series, HELD_OUT_ORIGINS))
    return predictions.select("series_id", "origin", "step", "units", "mean")


def fit(series: DataFrame, errors: DataFrame | None) -> DataFrame:
    """Replace each series' `history` with its `model`. Prediction intervals require `errors`."""
    state_df = series.withColumn("recent", _recent_weeks(size("history"))).drop(
        "history"
    )
    if errors is None:
        state_df = state_df.withColumn("sigma", lit(None).cast("double"))
    else:
        sigma = sqrt(avg((col("units") - col("mean")) ** 2)).alias("sigma")
        state_df = state_df.join(errors.groupBy("series_id").agg(sigma), "series_id")
    model = array_prepend("recent", col("sigma"))
    return state_df.withColumn("model", model).drop("recent", "sigma")


def predict(
    models: DataFrame, trees: GBTRegressionModel | None, horizon: int
) -> DataFrame:
    """Expand each row's `model` into `horizon` rows of `step`, `mean` and `deviation`."""
    origins = models.withColumns(
        {
            "origin": col("trained_through"),
            "deviation": get("model", 0),
            "recent": F.slice("model", 2, size("model")),
        }
    )
    predictions = _with_predicted_mean(_build_horizon_features(origins, horizon), trees)
    return predictions.select(
        *models.drop("model").columns, "step", "mean", "deviation"
    )
