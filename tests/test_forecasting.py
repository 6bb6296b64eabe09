"""Tests for forecast signal recovery, accuracy against a trailing-mean baseline, and data leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shelfcast.errors import ChecksFailedError
from shelfcast.forecasting import (
    additive,
    arima,
    item_store,
    poisson,
    price_and_events,
    smoothing,
)
from shelfcast.forecasting.forecaster import METHODS, Forecaster
from shelfcast.forecasting.validation import cross_validate, holdout_forecast
from shelfcast.plans.forecast import to_raw_forecast, train_and_publish
from shelfcast.plans.replay import ForecastHistory
from shelfcast.queries import forecasts
from shelfcast.queries.statements import load_sql_statements
from shelfcast.sources.tables import ParquetTable
from tests.builders import (
    calendar_row,
    make_catalog,
    day,
    make_demand_panel,
    loaded,
    make_price,
    make_sale,
)
from tests.comparison import assert_same_rows, connect, collect_rows

WEEK = np.array([30.0, 25, 4, 5, 6, 0, 12])
HOLDOUT_QUERIES = {
    forecasts.forecast_smoothing: 1.05,
    forecasts.forecast_arima: 1.15,
    forecasts.forecast_additive: 1.25,
    forecasts.forecast_boosted_trees: 1.25,
    forecasts.forecast_with_price_and_events: 1.05,
    forecasts.forecast_item_store: 1.1,
}


def fit_and_predict(family, history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return family.predict(family.fit([history])[0], 28)


@pytest.mark.parametrize("family", [smoothing, arima, additive])
@pytest.mark.parametrize("level", [0.0, 7.0, -3.0, 2e9])
def test_constant_series_gives_constant_forecast(family, level):
    mean, stddev = fit_and_predict(family, np.full(56, level))
    assert mean == pytest.approx(level, abs=0.01)
    assert stddev == pytest.approx(0, abs=0.01)


def test_smoothing_forecasts_weekly_series_of_different_lengths_in_one_batch():
    lengths = [56, 60, 100, 731]
    models = smoothing.fit([np.resize(WEEK, length) for length in lengths])
    for length, model in zip(lengths, models, strict=True):
        expected = np.resize(WEEK, length + 28)[-28:]
        assert smoothing.predict(model, 28)[0] == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("length", [56, 732])
def test_additive_model_extrapolates_linear_trend_with_weekly_seasonality(length):
    series = 20 + 0.5 * np.arange(length + 28) + np.resize(WEEK, length + 28)
    assert fit_and_predict(additive, series[:length])[0] == pytest.approx(
        series[length:], rel=0.01
    )


def test_arima_captures_weekly_seasonality_and_intervals_widen():
    noisy = np.resize(WEEK, 700) + np.random.default_rng(1).normal(size=700)
    mean, stddev = fit_and_predict(arima, noisy)
    assert mean == pytest.approx(np.resize(WEEK, 28), abs=4)
    assert (np.diff(stddev) > 0).all()


@pytest.mark.parametrize("family", [smoothing, arima, additive])
def test_explosive_and_spiky_series_give_bounded_forecasts(family):
    for history in (
        1.3 ** np.arange(70),
        np.eye(90)[-1] * 1e9,
        np.resize([1e6, -1e6], 57),
    ):
        mean, stddev = fit_and_predict(family, history)
        assert np.abs(mean).max() <= 3 * history.max() and np.isfinite(stddev).all()


def run_reference_query(folder: str, name: str) -> pd.DataFrame:
    with connect(folder) as connection:
        return connection.sql(load_sql_statements()[name]).df()


@pytest.mark.parametrize("query, allowed_error", HOLDOUT_QUERIES.items())
def test_holdout_accuracy_and_coverage(spark, medium_folder, query, allowed_error):
    result = query(spark, medium_folder).toPandas()
    series_keys = [column for column in ("item_id", "store_id") if column in result]
    fact = run_reference_query(medium_folder, "fact_daily_sales")
    units = fact.pivot_table("units_sold", series_keys, "sale_date", "sum")
    units = units.reindex(
        columns=pd.date_range(fact.sale_date.min(), fact.sale_date.max())
    )
    units = units[units.iloc[:, :-28].count(axis=1) >= 56].fillna(0)
    actuals = units.iloc[:, -28:]

    reported = result.pivot(
        index=series_keys, columns="forecast_date", values="actual_units"
    )
    assert list(reported.columns) == list(actuals.columns.date)
    assert (
        reported.index.equals(actuals.index)
        and (reported.to_numpy() == actuals.to_numpy()).all()
    )
    assert result.forecast.between(result.lower_bound, result.upper_bound).all()
    baseline_error = (
        actuals.sub(units.iloc[:, -56:-28].mean(axis=1), axis=0).abs().to_numpy().sum()
    )
    assert (
        result.actual_units - result.forecast
    ).abs().sum() <= allowed_error * baseline_error
    coverage = result.actual_units.between(
        result.lower_bound, result.upper_bound
    ).mean()
    assert 0.75 <= coverage <= 0.995


def make_mixed_demand(spark, holdout_multiplier: int = 1):
    rng = np.random.default_rng(3)

    def make_weekly_series(start_day: int, scale: float) -> dict[int, int]:
        units = {
            n: int(rng.poisson(scale * WEEK[n % 7])) for n in range(start_day, 200)
        }
        return {
            n: sold * (holdout_multiplier if n >= 172 else 1)
            for n, sold in units.items()
        }

    series = {f"item {i}": make_weekly_series(i * 5, 0.5 + i) for i in range(6)}
    series |= {
        "young": make_weekly_series(100, 1),
        "younger": make_weekly_series(140, 1),
        "new": make_weekly_series(190, 1),
    }
    series |= {
        "zero": dict.fromkeys(range(200), 0),
        "dropped": dict.fromkeys(range(60), 5),
    }
    return make_demand_panel(spark, series)


@pytest.mark.parametrize("method", METHODS)
def test_holdout_demand_does_not_leak_into_forecast(spark, method):
    baseline, tripled = (
        holdout_forecast(make_mixed_demand(spark, factor), method) for factor in (1, 3)
    )
    assert_same_rows(
        *[
            collect_rows(run.forecasts.drop("actual_units"))
            for run in (baseline, tripled)
        ]
    )
    assert_same_rows(collect_rows(baseline.skipped), [("younger", 32), ("new", 0)])


def test_cross_validation_scores_only_folds_with_enough_history(spark):
    metrics = cross_validate(make_mixed_demand(spark)).toPandas()
    folds = dict(zip(metrics.item_id, metrics.folds, strict=True))
    assert (folds["item 0"], folds["young"], folds.get("younger")) == (3, 1, None)
    assert (metrics.observations == 28 * metrics.folds).all()
    assert (metrics.mae <= metrics.rmse).all()
    for _, item_df in metrics.groupby("item_id"):
        assert sorted(item_df.method) == list(METHODS)
        assert list(item_df.sort_values(["mae", "method"]).is_best) == [
            True,
            False,
            False,
            False,
        ]


def test_published_forecast_is_reproducible_from_saved_model(spark, tmp_path):
    published = train_and_publish(make_mixed_demand(spark), str(tmp_path), horizon=10)
    rows = published.collect()
    assert set(Counter(row.series for row in rows).values()) == {10}
    assert {row.ts.date() for row in rows} == {
        day(offset) for offset in range(200, 210)
    }
    assert all(abs(row.forecast) < 0.01 for row in rows if row.series == "zero")
    assert collect_rows(ParquetTable(spark, f"{tmp_path}/skipped").read()) == [
        ("new", 10)
    ]
    best = ParquetTable(spark, f"{tmp_path}/metrics").read().where("is_best")
    methods = {row.series: row.method for row in rows}
    assert methods == {"younger": "smoothing"} | dict(
        best.select("item_id", "method").collect()
    )

    extended_df = Forecaster.load(spark, f"{tmp_path}/model").forecast(40)
    assert_same_rows(
        collect_rows(to_raw_forecast(extended_df.where("step <= 10"), "method")), rows
    )

    retrained = train_and_publish(make_mixed_demand(spark), str(tmp_path), mode="fast")
    assert {row.method for row in retrained.collect()} == {"smoothing"}


def test_forecast_with_missing_days_is_not_published(spark, tmp_path, monkeypatch):
    original_rows = collect_rows(
        train_and_publish(make_mixed_demand(spark), str(tmp_path), mode="fast")
    )
    original_forecast = Forecaster.forecast
    monkeypatch.setattr(
        Forecaster, "forecast", lambda self, days: original_forecast(self, days - 1)
    )
    with pytest.raises(ChecksFailedError):
        train_and_publish(make_mixed_demand(spark, 3), str(tmp_path), mode="fast")
    assert_same_rows(
        collect_rows(ParquetTable(spark, f"{tmp_path}/forecast").read()), original_rows
    )


def test_planned_price_cut_and_event_increase_forecast(spark):
    def is_discounted(week: int) -> bool:
        return week % 3 == 1

    def simulate_demand(offset: int) -> int:
        return (
            40
            * (2 if is_discounted(offset // 7) else 1)
            * (3 if offset % 20 == 0 else 1)
        )

    calendar = [
        calendar_row(n, event_name_1=None if n % 20 else "Fair") for n in range(280)
    ]
    prices = [
        make_price(week, "1.5" if is_discounted(week) else "2") for week in range(40)
    ]
    sales = [
        make_sale(offset, simulate_demand(offset) if offset < 252 else 0)
        for offset in range(280)
    ]
    catalog = make_catalog(spark, calendar, sales, prices)
    inputs = map(catalog.read, ["forecast_input", "stage_prices", "stage_calendar"])
    result = price_and_events.holdout_forecast(*inputs).forecasts.orderBy(
        "forecast_date"
    )
    expected = [simulate_demand(offset) for offset in range(252, 280)]
    assert [row.forecast for row in result.collect()] == pytest.approx(
        expected, rel=0.05
    )


def test_price_move_captures_clearance_but_ignores_single_store_outlier(spark):
    regular = [
        make_price(week, "10", store=store) for week in range(4) for store in "abc"
    ]
    changed = [make_price(4, "3.5", store=store) for store in "abc"] + [
        make_price(3, "9999", store="a")
    ]
    prices = make_catalog(spark, 1, prices=regular + changed).read("stage_prices")
    features_df = price_and_events.weekly_price_features(prices)
    moves = dict(features_df.select("wm_yr_wk", "price_move").collect())
    assert (moves[103], moves[104]) == pytest.approx((0, np.log(0.35)))


@pytest.mark.parametrize(
    "week", [[9000, 1, 1, 1, 1, 1, 1], [30, -2, 5, 5, 5, 5, 5], [-1] * 7]
)
def test_poisson_regression_preserves_total_with_spikes_and_returns(week):
    steps = np.arange(-139, 29)
    daily_df = pd.DataFrame(
        {"step": steps, "units": np.resize(week, 168), "weekday": steps % 7}
    )
    mean, stddev = poisson.fit_and_predict(daily_df, ["weekday"], [])
    assert (
        mean.sum() == pytest.approx(4 * sum(week), rel=0.01)
        and np.isfinite(stddev).all()
    )


def test_publish_uses_point_in_time_data_and_overwrites_on_rerun(spark, tmp_path):
    sales = [make_sale(n, 4) for n in range(130)] + [
        make_sale(n, 1, "pear") for n in range(40, 130)
    ]
    sales += [make_sale(n, 10, loaded_at=loaded(90)) for n in range(130)]
    history = ForecastHistory(make_catalog(spark, 130, sales), str(tmp_path))
    assert history.past_origins(2) == [day(73), day(101)]
    history.publish([day(73), day(89)])
    rows = history.publish([day(89), day(90)]).where("item_id = 'apple'").collect()
    levels = Counter((row.published_at.date(), round(row.forecast, 2)) for row in rows)
    assert levels == {(day(74), 4): 28, (day(90), 4): 28, (day(91), 10): 28}
    assert collect_rows(
        history.skipped.read().select("item_id", "history_days").orderBy("origin")
    ) == [("pear", days) for days in (34, 50, 51)]
    accuracy = history.accuracy.read().orderBy("published_at").collect()
    assert accuracy[2].wape_change == pytest.approx(6 / 4 - 6 / (10 + 27 * 4))


def test_replayed_forecast_error_is_within_tolerance_of_trailing_mean_baseline(
    spark, medium_folder
):
    result = forecasts.forecast_replay(spark, medium_folder).toPandas()
    demand = run_reference_query(medium_folder, "forecast_input")
    units = demand.pivot(index="sale_date", columns="series_id", values="units_sold")
    trailing_mean = units.asfreq("D").fillna(0).rolling(28).mean().stack()
    origins = result.published_at.dt.normalize() - pd.Timedelta(days=1)
    baseline = trailing_mean.loc[
        list(zip(origins, result.item_id, strict=True))
    ].to_numpy()
    errors = [
        (result.actual_units - predicted).abs().sum()
        for predicted in (result.forecast, baseline)
    ]
    assert origins.nunique() == 10 and errors[0] <= 1.05 * errors[1]
    coverage = result.actual_units.between(
        result.lower_bound, result.upper_bound
    ).mean()
    assert 0.75 <= coverage <= 0.995


@pytest.mark.parametrize("method", METHODS)
def test_accuracy_at_cutoff_not_used_for_tuning(spark, medium_folder, method):
    demand = run_reference_query(medium_folder, "forecast_input")
    demand = demand[demand.sale_date <= demand.sale_date.max() - pd.Timedelta(days=425)]
    panel = spark.createDataFrame(demand.assign(sale_date=demand.sale_date.dt.date))
    result = holdout_forecast(panel, method).forecasts.toPandas()
    units = demand.pivot(index="sale_date", columns="series_id", values="units_sold")
    baseline = result.item_id.map(units.asfreq("D").fillna(0).iloc[-56:-28].mean())
    errors = [
        (result.actual_units - predicted).abs().sum()
        for predicted in (result.forecast, baseline)
    ]
    assert (
        errors[0]
        <= HOLDOUT_QUERIES[getattr(forecasts, f"forecast_{method}")] * errors[1]
    )
    coverage = result.actual_units.between(
        result.lower_bound, result.upper_bound
    ).mean()
    assert 0.75 <= coverage <= 0.995


def test_item_store_forecast_preserves_level_and_weekly_seasonality(spark):
    sales = [make_sale(n, 70 * (n % 7 == 2)) for n in range(140)]
    sales += [make_sale(n, 0, store="idle") for n in range(140)] + [
        make_sale(139, 1, store="new")
    ]
    result = item_store.holdout_forecast(
        make_catalog(spark, 140, sales).read("stage_sales")
    )
    for row in result.forecasts.collect():
        if row.store_id == "idle":
            assert (row.lower_bound, row.upper_bound) == (0, 0)
        else:
            assert row.forecast == pytest.approx(row.actual_units, rel=0.25, abs=2)
    assert collect_rows(result.skipped) == [("apple", "new", 0)]


def test_saved_model_is_consistent_across_horizons_and_tracks_recent_demand(
    spark, medium_folder
):
    result = forecasts.forecast_from_saved_model(spark, medium_folder).toPandas()
    short, long = (
        result[result.periods == days].set_index(["series", "ts"]) for days in (7, 28)
    )
    assert len(long) == 4 * len(short) and short.forecast.equals(
        long.forecast[short.index]
    )
    demand = run_reference_query(medium_folder, "forecast_input")
    recent = demand[demand.sale_date > demand.sale_date.max() - pd.Timedelta(days=28)]
    recent = recent[recent.series_id.isin(result.series)]
    assert long.forecast.sum() == pytest.approx(recent.units_sold.sum(), rel=0.3)


def test_refreshed_forecast_revenue_uses_recent_prices(spark, awkward_folder):
    outlook = forecasts.forecast_refresh(spark, awkward_folder).collect()
    prices = (
        run_reference_query(awkward_folder, "recent_prices")
        .set_index("item_id")
        .avg_recent_price
    )
    with connect(awkward_folder) as connection:
        actuals = connection.sql(
            "SELECT item_id, count(DISTINCT sale_date), sum(units_sold), sum(revenue_amount_usd) "
            f"FROM ({load_sql_statements()['fact_daily_sales']}) GROUP BY item_id"
        ).fetchall()
    assert_same_rows([item[:4] for item in outlook], actuals)
    for item in outlook:
        assert item.forecast_days == (28 if item.actual_days >= 56 else 0)
        if item.forecast_days and prices.get(item.item_id, 0) >= 0:
            expected_revenue = item.forecast_units * prices.get(item.item_id, 0)
            assert item.forecast_revenue_usd == pytest.approx(expected_revenue)


@pytest.mark.parametrize(
    "query",
    [
        *HOLDOUT_QUERIES,
        forecasts.arima_order_selection,
        forecasts.forecast_cross_validation,
        forecasts.forecast_interval_calibration,
        forecasts.forecast_from_saved_model,
        forecasts.forecast_train_publish,
        forecasts.forecast_refresh,
        forecasts.forecast_replay,
    ],
)
def test_empty_sales_produce_no_forecasts(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()
