"""Tests for how dashboard measures apply date, state and category filters."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfcast.operators import dashboard, forecast_marts, pricing, rankings
from shelfcast.operators.star import Filters, StarSchema
from shelfcast.queries.context import load_catalog as catalog_in
from shelfcast.session import checkpointed
from tests.builders import make_catalog, day, forecast, make_price, make_sale
from tests.comparison import assert_same_rows, collect_rows


def make_star_with_revenue(spark, revenue_by_day: dict[int, int]) -> StarSchema:
    sales = [make_sale(offset, amount) for offset, amount in revenue_by_day.items()]
    prices = [make_price(offset // 7, "1") for offset in revenue_by_day]
    return make_catalog(spark, max(revenue_by_day) + 1, sales, prices).star()


def test_moving_average_includes_days_before_start_date(spark):
    star = make_star_with_revenue(spark, {0: 10, 29: 20, 30: 60})
    trend = dashboard.revenue_trend(star, Filters(day(29), day(30))).where(
        "cat_id IS NULL"
    )
    averages = trend.select("calendar_date", "revenue_30d_ma")
    assert_same_rows(collect_rows(averages), [(day(29), 15.0), (day(30), 40.0)])


def test_ytd_revenue_accumulates_from_start_of_year(spark):
    star = make_star_with_revenue(spark, {350: 1000, 365: 10, 380: 5})
    ytd_df = dashboard.revenue_ytd(star, Filters(start=day(370))).where(
        "state_id = 'CA'"
    )
    assert collect_rows(ytd_df) == [("CA", day(380), 5, 15)]


def test_yoy_uses_full_prior_year_month_before_start_date(spark):
    star = make_star_with_revenue(spark, {0: 10, 20: 30, 365: 7, 380: 50})
    yoy_df = dashboard.revenue_yoy(star, Filters(start=day(370))).where(
        "cat_id IS NULL"
    )
    assert collect_rows(yoy_df) == [(None, date(2025, 1, 1), 50, 40, 10, 0.25)]


def test_trend_includes_category_with_sales_only_before_start_date(spark):
    star = make_catalog(
        spark, 50, [make_sale(0, 1, "kite", cat_id="HOBBIES"), make_sale(49, 1)]
    ).star()
    trend = dashboard.revenue_trend(star, Filters(start=day(49)))
    units = {row.cat_id: row.total_units_sold for row in trend.collect()}
    assert units == {None: 1, "FOODS": 1, "HOBBIES": None}


def test_price_volume_split_compares_first_selected_month_to_previous_month(spark):
    sales = [make_sale(30, 29), make_sale(60, 31)]
    prices = [make_price(4, "2"), make_price(8, "3")]
    star = make_catalog(spark, 61, sales, prices).star()
    split = pricing.price_volume_split(star, Filters(start=date(2024, 3, 1)))
    assert collect_rows(split) == [("FOODS", date(2024, 3, 1), 93, 58, 4, 31, 0)]


@pytest.fixture(scope="module")
def two_categories(spark):
    sales = [
        make_sale(0, 60),
        make_sale(0, 40, "kite", cat_id="HOBBIES"),
        make_sale(0, 500, store="south", state_id="TX"),
    ]
    prices = [
        make_price(0, "1"),
        make_price(0, "1", "kite"),
        make_price(0, "1", store="south"),
    ]
    raw_forecasts = [forecast(1, 2.0), forecast(2, 3.0), forecast(1, 7.0, "kite")]
    return make_catalog(spark, 7, sales, prices, raw_forecasts)


def test_share_denominator_applies_state_filter_but_not_category_filter(two_categories):
    star = two_categories.star()
    filters = Filters(states=["CA"], categories=["FOODS"])
    assert {
        row.revenue_share for row in dashboard.hierarchy_rollup(star, filters).collect()
    } == {0.6}
    assert collect_rows(dashboard.top_items(star, filters)) == [
        (1, "apple", "FOODS", 60, 0.6)
    ]


def test_item_detail_returns_requested_item(two_categories):
    detail = dashboard.item_detail(two_categories.star(), "kite")
    assert collect_rows(detail) == [("kite", day(0), "north", "CA", 40, 40)]


def test_forecast_pages_filter_by_date_and_category_but_not_by_state(two_categories):
    star = two_categories.star()
    forecasts = two_categories.read("fact_forecast_daily")
    filters = Filters(end=day(1), categories=["FOODS"])
    timeline = forecast_marts.forecast_timeline(star, forecasts, filters)
    total = timeline.where("observation_date IS NULL").first()
    assert (total.actual_units, total.forecast_units) == (560, 2.0)
    matrix = forecast_marts.forecast_matrix(star, forecasts, filters)
    assert_same_rows(
        collect_rows(matrix.select("cat_id", "total_units")),
        [("FOODS", 562.0), (None, 562.0)],
    )
    with pytest.raises(ValueError, match="no state"):
        forecast_marts.forecast_matrix(star, forecasts, Filters(states=["CA"]))


@pytest.fixture(scope="module")
def star_tables(spark, small_folder):
    names = ("fact_daily_sales", "dim_item", "dim_store", "dim_calendar")
    return {
        name: checkpointed(catalog_in(spark, small_folder).read(name)) for name in names
    }


@pytest.mark.parametrize(
    "measure",
    [
        dashboard.executive_kpis,
        dashboard.snap_split,
        dashboard.weekend_split,
        dashboard.holiday_revenue,
        dashboard.monthly_heatmap,
        dashboard.calendar_effects,
        dashboard.item_detail,
        pricing.price_revenue,
        pricing.price_demand_correlation,
        rankings.store_ranking,
    ],
)
def test_filtered_measure_matches_measure_on_prefiltered_fact(star_tables, measure):
    filters = Filters(
        date(2024, 3, 1), date(2024, 11, 30), ["CA", "WI"], ["FOODS", "HOBBIES"]
    )
    filtered_df = (
        star_tables["fact_daily_sales"]
        .where(col("sale_date").between(filters.start, filters.end))
        .join(
            star_tables["dim_store"].where("state_id IN ('CA', 'WI')"),
            "store_key",
            "semi",
        )
        .join(
            star_tables["dim_item"].where("cat_id IN ('FOODS', 'HOBBIES')"),
            "item_key",
            "semi",
        )
    )
    expected = collect_rows(
        measure(StarSchema((star_tables | {"fact_daily_sales": filtered_df}).get))
    )
    assert expected
    assert_same_rows(
        collect_rows(measure(StarSchema(star_tables.get), filters=filters)), expected
    )


@pytest.mark.parametrize(
    "measure", [pricing.price_momentum, pricing.price_signals, rankings.top_performers]
)
def test_weekly_changes_use_weeks_before_start_date(star_tables, measure):
    star = StarSchema(star_tables.get)
    dim_filters = {"states": ["CA", "WI"], "categories": ["FOODS"]}
    expected = measure(star, Filters(**dim_filters)).where(
        col("week_start").between(day(7), day(14))
    )
    actual = measure(star, Filters(day(7), day(20), **dim_filters))
    assert not expected.isEmpty()
    assert_same_rows(
        *(collect_rows(df.drop("price_bucket")) for df in (actual, expected))
    )
