"""Tests for ARIMA orders with differencing and prediction intervals built from held-out errors."""

import math

import numpy as np
import pandas as pd
import pytest

from shelfcast.forecasting import arima, boosted_trees
from shelfcast.forecasting.calibration import calibrate_intervals
from shelfcast.forecasting.orders import select_orders
from shelfcast.forecasting.series import has_enough_history, training_series
from shelfcast.queries import forecasts
from shelfcast.sources.tables import ParquetTable
from tests.builders import make_demand_panel
from tests.comparison import assert_same_rows, collect_rows
from tests.test_forecasting import WEEK, make_mixed_demand, run_reference_query

STEPS = np.arange(1, 29)


def fit_and_predict(history: np.ndarray, order=()) -> tuple[np.ndarray, np.ndarray]:
    return arima.predict(arima.fit([history], order)[0], 28)


@pytest.mark.parametrize(
    "order", [(), (0, 1, 0), (7, 1, 1), (0, 1, 3), (2, 2, 0), (80, 1, 0)]
)
@pytest.mark.parametrize("days", [56, 700])
def test_differencing_extrapolates_linear_trend(order, days):
    trend = 900 - 1.5 * np.arange(days + 28)
    assert fit_and_predict(trend[:days], order)[0] == pytest.approx(
        trend[days:], abs=1e-6
    )


def test_second_order_differencing_extrapolates_quadratic_trend():
    squares = np.arange(128.0) ** 2
    assert fit_and_predict(squares[:100], (1, 2, 1))[0] == pytest.approx(squares[100:])


def test_random_walk_forecast_follows_drift_and_intervals_grow_with_sqrt_horizon():
    walk = np.random.default_rng(0).normal(0.5, 3, 700).cumsum()
    mean, stddev = fit_and_predict(walk, (0, 1, 0))
    assert mean == pytest.approx(walk[-1] + STEPS * np.diff(walk).mean())
    assert stddev == pytest.approx(np.diff(walk).std(ddof=1) * np.sqrt(STEPS))
    for order in ((), (7, 1, 1)):
        assert fit_and_predict(walk, order)[1] == pytest.approx(
            3 * np.sqrt(STEPS), rel=0.3
        )
    assert arima.has_unit_root(walk) and not arima.has_unit_root(np.diff(walk))


def test_arima_recovers_known_ma_coefficient():
    shocks = np.random.default_rng(1).normal(size=3000)
    stddev = fit_and_predict((shocks[1:] - 0.7 * shocks[:-1]).cumsum(), (0, 1, 1))[1]
    assert stddev == pytest.approx(np.sqrt(1 + (STEPS - 1) * 0.3**2), rel=0.2)


@pytest.mark.parametrize("order", [(0, 0, 0), (7, 0, 0), (7, 1, 1), (3, 2, 2)])
def test_pathological_series_give_finite_forecasts_and_nondecreasing_interval_widths(
    order,
):
    spike = np.eye(90)[-1] * 1e9
    alternating = np.resize([1e6, -1e6], 57)
    for history in (1.3 ** np.arange(70), spike, alternating, np.zeros(56)):
        mean, stddev = fit_and_predict(history, order)
        assert np.isfinite([mean, stddev]).all() and (np.diff(stddev) >= 0).all()


def test_selects_best_order_per_item_and_first_candidate_on_ties(spark):
    days = range(200)
    series = {
        "line": {n: 3 * n for n in days},
        "flat": dict.fromkeys(days, 4),
        "new": {199: 1},
    }
    series["weekly"] = {n: int(WEEK[n % 7]) for n in days}
    result = select_orders(make_demand_panel(spark, series), [(7, 0, 0), (0, 1, 0)])
    best = result.forecasts.where("is_best").select("item_id", "arima_order")
    assert dict(best.collect()) == {"line": "0,1,0", "flat": "7,0,0", "weekly": "7,0,0"}
    assert collect_rows(result.skipped) == [("new", 0)]
    with pytest.raises(ValueError, match="not an order"):
        select_orders(make_demand_panel(spark, series), [(1, -1, 0)])


def trailing_mean_errors(folder: str, holdout_days: int) -> pd.Series:
    demand = run_reference_query(folder, "forecast_input")
    units = demand.pivot(
        index="sale_date", columns="series_id", values="units_sold"
    ).asfreq("D")
    train = units.iloc[:-holdout_days]
    test = units.iloc[-holdout_days:].iloc[:28].fillna(0)
    return (test - train.iloc[-28:].fillna(0).mean()).abs().sum()[train.count() >= 56]


def test_order_selection_on_sample_data(spark, medium_folder):
    scores = forecasts.arima_order_selection(spark, medium_folder).toPandas()
    baseline = trailing_mean_errors(medium_folder, 28)
    assert sorted(scores[scores.is_best].item_id) == sorted(baseline.index)
    assert (
        len(scores) == 3 * len(baseline)
        and (scores.first_width <= scores.last_width).all()
    )
    errors = 28 * scores.groupby("arima_order").mae.sum()
    assert errors[["7,0,0", "7,1,1"]].max() <= 1.15 * baseline.sum()


def test_boosted_tree_intervals_use_only_out_of_sample_errors(spark):
    def compute_errors(holdout_multiplier: int):
        series = training_series(make_mixed_demand(spark, holdout_multiplier)).where(
            has_enough_history()
        )
        return boosted_trees.held_out_errors(series), series

    (baseline, series), (tripled, _) = compute_errors(1), compute_errors(3)
    assert_same_rows(
        collect_rows(baseline.drop("units")), collect_rows(tripled.drop("units"))
    )
    first_origin = min(row.origin for row in baseline.collect())
    truncated_series = training_series(
        make_mixed_demand(spark).where(f"sale_date <= '{first_origin}'")
    )
    reference_model = boosted_trees.train(truncated_series.where("size(history) >= 56"))
    holdout_model = boosted_trees.train(series, boosted_trees.HELD_OUT_ORIGINS)
    assert (
        reference_model.toDebugString.partition("\n")[2]
        == holdout_model.toDebugString.partition("\n")[2]
    )


def assert_margins_are_order_statistics(
    predictions: pd.DataFrame, level_percent: int
) -> None:
    assert (
        predictions[predictions.fold < 3][["lower_bound", "upper_bound"]]
        .isna()
        .all(axis=None)
    )
    for _, item_df in predictions.groupby("item_id"):
        is_test_fold = item_df.fold == 3
        errors = sorted((item_df.actual_units - item_df.forecast)[~is_test_fold].abs())
        margin = errors[math.ceil(level_percent * (len(errors) + 1) / 100) - 1]
        assert list(
            (item_df.upper_bound - item_df.forecast)[is_test_fold]
        ) == pytest.approx([margin] * 28)
        assert list(
            (item_df.forecast - item_df.lower_bound)[is_test_fold]
        ) == pytest.approx([margin] * 28)


def test_interval_calibration_on_sample_data(spark, medium_folder):
    predictions = forecasts.forecast_interval_calibration(
        spark, medium_folder
    ).toPandas()
    assert_margins_are_order_statistics(predictions, 95)
    fold_errors = [
        trailing_mean_errors(medium_folder, holdout_days)
        for holdout_days in (84, 56, 28)
    ]
    assert set(predictions.item_id) == set(fold_errors[1].index)
    baseline = sum(
        errors[errors.index.isin(predictions.item_id)].sum() for errors in fold_errors
    )
    assert (
        predictions.actual_units - predictions.forecast
    ).abs().sum() <= 1.25 * baseline
    test_fold = predictions[predictions.fold == 3]
    coverage = test_fold.actual_units.between(
        test_fold.lower_bound, test_fold.upper_bound
    ).mean()
    assert 0.75 <= coverage <= 0.995


def test_calibrates_and_stores_intervals_for_custom_method_and_level(spark, tmp_path):
    def read_table(name: str):
        return ParquetTable(spark, f"{tmp_path}/{name}").read()

    calibrated = calibrate_intervals(make_mixed_demand(spark), "arima:7,0,0", level=0.8)
    predictions = calibrated.store(str(tmp_path)).toPandas()
    assert_margins_are_order_statistics(predictions, 80)
    assert {row.series_id for row in read_table("skipped").collect()} == {
        "young",
        "younger",
        "new",
    }
    assert read_table("margins").count() == predictions.item_id.nunique() == 8
    report = read_table("coverage").first()
    assert (report.observations, report.target_low, report.target_high) == (
        8 * 28,
        0.6,
        0.92,
    )
    assert report.is_on_target
    unbounded = calibrate_intervals(make_mixed_demand(spark), "smoothing", level=0.999)
    assert {row.margin for row in unbounded.margins.collect()} == {math.inf}
