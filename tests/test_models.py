"""Tests for staging, star schema, mart and baseline models on small, hand-verifiable inputs."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from shelfcast.operators.demand import forecast_input
from shelfcast.operators.evaluation import (
    backtest_summary,
    forecast_backtest,
    forecast_evaluation,
)
from tests.builders import (
    calendar_row,
    make_catalog,
    day,
    make_demand_panel,
    forecast,
    loaded,
    make_price,
    make_sale,
)
from tests.comparison import assert_same_rows, collect_rows


def test_deduplication_keeps_latest_load_and_breaks_ties_by_max_value(spark):
    sales = [
        make_sale(0, 9),
        make_sale(0, 2, loaded_at=loaded(5)),
        make_sale(1, 3),
        make_sale(1, 4),
        make_sale(1, 4),
    ]
    staged_df = make_catalog(spark, 7, sales).read("stage_sales")
    assert_same_rows(
        collect_rows(staged_df.select("sale_date", "units_sold")),
        [(day(0), 2), (day(1), 4)],
    )


def test_deduplication_keeps_microsecond_precision_for_extreme_values_and_timestamps(
    spark,
):
    int_min = -(2**31)
    int_max = 2**31 - 1
    microsecond = timedelta(microseconds=1)
    # The second timestamp falls in a DST gap, so it does not exist in the session time zone.
    timestamps = [
        datetime(1, 1, 1),
        datetime(2024, 3, 10, 2, 59, 59, 999_999),
        datetime(9999, 12, 31),
    ]
    sales = [
        make_sale(3, int_min),
        make_sale(3, -1),
        make_sale(4, int_max),
        make_sale(4, int_max - 1),
    ]
    prices = []
    for n, ts in enumerate(timestamps):
        sales += [
            make_sale(n, int_max, loaded_at=ts),
            make_sale(n, int_min, loaded_at=ts + microsecond),
        ]
        prices += [
            make_price(n, "999999.9999", loaded_at=ts),
            make_price(n, "-1", loaded_at=ts + microsecond),
        ]
    catalog = make_catalog(
        spark, 5, sales, [*prices, make_price(3, "1.0001"), make_price(3, "1.0002")]
    )
    units_df = catalog.read("stage_sales").orderBy("d").select("units_sold")
    assert [row[0] for row in units_df.collect()] == [
        int_min,
        int_min,
        int_min,
        -1,
        int_max,
    ]
    prices_df = catalog.read("stage_prices").orderBy("wm_yr_wk").select("sell_price")
    assert [str(row[0]) for row in prices_df.collect()] == ["-1.0000"] * 3 + ["1.0002"]


def test_unpriced_weeks_have_null_revenue_and_fact_excludes_unknown_days(spark):
    sales = [
        make_sale(0, 3),
        make_sale(1, 0),
        make_sale(7, 0),
        make_sale(0, 5, d="d_9999"),
    ]
    catalog = make_catalog(spark, 14, sales, [make_price(0, "2.50")])
    assert_same_rows(
        collect_rows(
            catalog.read("sales_with_prices").select("sale_date", "revenue_amount_usd")
        ),
        [
            (day(0), Decimal("7.5000")),
            (day(1), Decimal("0.0000")),
            (day(7), None),
            (None, None),
        ],
    )
    assert catalog.read("fact_daily_sales").count() == 3


def test_calendar_attributes_follow_iso_weeks(spark):
    calendar_rows = [
        calendar_row(0, date="2011-12-25", event_name_2="Midwinter"),
        calendar_row(1, date="2012-01-01"),
        calendar_row(2, date="2013-03-15"),
    ]
    calendar_df = make_catalog(spark, calendar_rows).read("dim_calendar")
    columns = (
        "year",
        "day_name",
        "day_of_week",
        "week_of_year",
        "is_weekend",
        "is_holiday",
    )
    assert collect_rows(
        calendar_df.where("d IS NOT NULL").orderBy("d").select(*columns)
    ) == [
        (2011, "Sun", 7, 51, True, True),
        (2012, "Sun", 7, 52, True, False),
        (2013, "Fri", 5, 11, False, False),
    ]
    assert calendar_df.where("d IS NULL AND calendar_date > '2013-03-15'").count() == 60


def test_rollups_count_sold_items_and_marts_count_listed_items(spark):
    catalog = make_catalog(
        spark, 7, [make_sale(0, 2), make_sale(0, 0, "pear")], [make_price(0, "1.005")]
    )
    assert catalog.read("agg_sales_daily").first().active_item_count == 1
    for mart_name in ("sales_by_category", "sales_by_store"):
        row = catalog.read(mart_name).first()
        assert (row.active_item_count, row.avg_revenue_per_unit) == (2, Decimal("1.01"))


def test_forecast_input_supports_item_store_grain(spark):
    sales_df = make_catalog(
        spark, 7, [make_sale(0, 2), make_sale(0, 3, store="south")]
    ).read("stage_sales")
    assert collect_rows(forecast_input(sales_df)) == [("apple", day(0), 5)]
    assert_same_rows(
        collect_rows(forecast_input(sales_df, ("item_id", "store_id"))),
        [("apple|north", day(0), 2), ("apple|south", day(0), 3)],
    )


def test_one_day_baseline_uses_28_day_lookback_and_ignores_gaps(spark):
    scored_df = forecast_evaluation(
        make_demand_panel(spark, {"apple": {0: 10, 28: 20, 29: 30, 60: 40}})
    )
    baselines_df = scored_df.select("evaluation_date", "baseline_forecast_units")
    assert_same_rows(collect_rows(baselines_df), [(day(28), 10.0), (day(29), 20.0)])


def test_backtest_on_linear_trend(spark):
    demand_df = make_demand_panel(
        spark, {"apple": {offset: offset for offset in range(85)}}
    )
    calendar_df = make_catalog(spark, 85).read("dim_calendar")
    backtest_df = forecast_backtest(demand_df, calendar_df)
    origins_df = backtest_df.select(
        "forecast_origin_date", "baseline_forecast_units"
    ).distinct()
    assert_same_rows(collect_rows(origins_df), [(day(28), 13.5), (day(56), 41.5)])

    overall = (
        backtest_summary(backtest_df).where("aggregation_level = 'overall'").first()
    )
    assert overall[2:] == pytest.approx(
        (56, 2, 1, 29, 30.103986, 0.513274, 0.513274), abs=1e-6
    )

    extended_df = forecast_backtest(demand_df, calendar_df, include_future=True)
    assert (extended_df.count(), extended_df.where("actual_units = 0").count()) == (
        112,
        56,
    )


def test_backtest_supports_different_history_and_horizon_lengths(spark):
    demand_df = make_demand_panel(
        spark, {"apple": {offset: offset for offset in range(7)}}
    )
    calendar_df = make_catalog(spark, 7).read("stage_calendar")
    backtest_df = forecast_backtest(
        demand_df, calendar_df, history=3, horizon=2, step=2
    )
    scored_df = backtest_df.select(
        "forecast_origin_date", "actual_units", "baseline_forecast_units"
    )
    assert_same_rows(collect_rows(scored_df), [(day(4), 5, 2.0), (day(4), 6, 2.0)])


def test_forecasts_are_clipped_at_zero_and_priced_from_last_29_days(spark):
    sales = [make_sale(6, 1), make_sale(7, 1), make_sale(35, 1)]
    prices = [make_price(0, "1"), make_price(1, "2"), make_price(5, "4")]
    raw_forecasts = [
        forecast(36, 2.0),
        forecast(37, -0.5),
        forecast(38, None),
        forecast(39, 2.0, "pear"),
    ]
    fact_df = make_catalog(spark, 36, sales, prices, raw_forecasts).read(
        "fact_forecast_daily"
    )
    assert [row[5:] for row in collect_rows(fact_df.orderBy("forecast_date"))] == [
        (2.0, 6.0, 1.0, 3.0),
        (0.0, 0.0, 0.0, 0.5),
        (None, None, None, None),
        (2.0, 0.0, 1.0, 3.0),
    ]
