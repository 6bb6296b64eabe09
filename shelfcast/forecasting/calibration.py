"""Prediction intervals calibrated on out-of-sample errors (split conformal prediction).

Parametric intervals are too narrow for spiky demand, so a model family is refitted at rolling
cutoffs instead. Each item's errors in the earlier folds give a distribution-free margin, and the
last fold measures its empirical coverage.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    try_element_at,
    when,
)

from shelfcast.forecasting.series import CONFIDENCE, HORIZON, training_series
from shelfcast.forecasting.validation import (
    FOLDS,
    Holdout,
    fold_forecasts,
    fold_holdouts,
    skipped_series,
)
from shelfcast.functions.numbers import ratio
from shelfcast.session import checkpointed

# Allowed miscoverage as multiples of the nominal rate: 90% to 98% coverage at the 95% level.
MISS_RATE_TOLERANCE = (Decimal(2), Decimal("0.4"))


@dataclass(frozen=True)
class Calibration(Holdout):
    """Holdout results with per-item margins and a one-row summary of actual vs. target coverage."""

    margins: DataFrame
    coverage: DataFrame


def calibrate_intervals(
    demand: DataFrame,
    method: str,
    level: float = CONFIDENCE,
    folds: int = FOLDS,
    horizon: int = HORIZON,
) -> Calibration:
    """Forecast every fold and calibrate the last fold's intervals on the earlier folds' errors.

    Folds are numbered oldest first. An item's margin is the k-th smallest of its n absolute errors,
    where k = ceil(`level` * (n + 1)), or infinity if there are too few errors for the level. Items
    with too little history for two folds are skipped and reported with their history as of the
    second-to-last cutoff.
    """
    if not 0 < level < 1 or folds < 2:
        raise ValueError(
            "The level must lie between 0 and 1, and there must be two folds."
        )
    holdouts = fold_holdouts(folds, horizon)
    decimal_level = Decimal(str(level))
    series = training_series(demand, holdouts, horizon)
    fold = (folds + 1 - col("holdout") / horizon).cast("int").alias("fold")
    predictions = fold_forecasts(series, holdouts, horizon, [method])
    predictions = checkpointed(
        predictions.select("item_id", "forecast_date", fold, "actual_units", "forecast")
    )

    forecast = col("forecast")
    is_test_fold = col("fold") == folds
    sorted_errors = sort_array(collect_list(F.abs(col("actual_units") - forecast)))
    rank = ceil((count("*") + 1) * decimal_level).cast("int")
    margin = coalesce(try_element_at(sorted_errors, rank), lit(float("inf"))).alias(
        "margin"
    )
    margins = (
        predictions.where(~is_test_fold)
        .groupBy("item_id")
        .agg(count("*").alias("errors"), margin)
    )

    margin = when(is_test_fold, col("margin"))
    bounds = (forecast - margin).alias("lower_bound"), (forecast + margin).alias(
        "upper_bound"
    )
    intervals = predictions.join(margins, "item_id").select(
        *predictions.columns, *bounds
    )
    skipped = skipped_series(series.where(col("holdout") == holdouts[1]))
    return Calibration(
        intervals,
        skipped,
        margins,
        _summarise_coverage(intervals.where(is_test_fold), decimal_level),
    )


def _summarise_coverage(test_df: DataFrame, level: Decimal) -> DataFrame:
    low, high = (
        float(max(1 - (1 - level) * multiplier, 0))
        for multiplier in MISS_RATE_TOLERANCE
    )
    is_covered = col("actual_units").between(col("lower_bound"), col("upper_bound"))
    coverage = ratio(count_if(is_covered), count("*"))
    return test_df.agg(
        lit(float(level)).alias("level"),
        count("*").alias("observations"),
        coverage.alias("coverage"),
        lit(low).alias("target_low"),
        lit(high).alias("target_high"),
        coverage.between(low, high).alias("is_on_target"),
    )
