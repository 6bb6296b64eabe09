"""Check reports on seven sales rows against hand-calculated results.

Day 0 is a Saturday, the "Fair" event and a SNAP day in CA; day 2 is a SNAP day in TX.

    day 0   apple north 3 at $2, apple south 2 at $3, kite north 1 at $10
    day 2   apple north 4 at $2, kite north 0 at $10
    day 9   apple north 10 at $1, apple south 5 without a price
"""

from decimal import Decimal

import pytest

from shelfcast.operators import (
    dashboard,
    demand,
    evaluation,
    forecast_marts,
    pricing,
    rankings,
)
from shelfcast.operators.star import Filters, StarSchema, spot_check_rows, star_slice
from shelfcast.quality import reconciliation
from shelfcast.session import checkpointed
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
from tests.comparison import collect_rows

KITE = {"item": "kite", "dept_id": "HOBBIES_1", "cat_id": "HOBBIES"}
SOUTH = {"store": "south", "state_id": "TX"}


def assert_rows(df, *expected: tuple) -> None:
    """Assert that the DataFrame has the expected rows, ignoring row order and numeric types."""

    def normalize_rows(rows) -> list[tuple]:
        def normalize_value(value):
            return (
                round(float(value), 9) + 0.0
                if isinstance(value, int | float | Decimal)
                else value
            )

        return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)

    assert normalize_rows(collect_rows(df)) == normalize_rows(expected)


@pytest.fixture(scope="module")
def read(spark):
    calendar_overrides = {0: {"event_name_1": "Fair", "snap_ca": 1}, 2: {"snap_tx": 1}}
    catalog = make_catalog(
        spark,
        [
            calendar_row(offset, **calendar_overrides.get(offset, {}))
            for offset in range(11)
        ],
        sales=[
            *(make_sale(0, 3), make_sale(0, 2, **SOUTH), make_sale(0, 1, **KITE)),
            *(
                make_sale(2, 9),
                make_sale(2, 4, loaded_at=loaded(5)),
                make_sale(2, 0, **KITE),
            ),
            *(make_sale(9, 10), make_sale(9, 5, **SOUTH)),
        ],
        prices=[
            make_price(0, "2"),
            make_price(1, "1"),
            make_price(0, "3", store="south"),
            make_price(0, "10", "kite"),
        ],
        forecasts=[forecast(9, 12.0), forecast(10, 4.0), forecast(2, 0.5, "kite")],
    )
    model_names = ("fact_daily_sales", "dim_item", "dim_store", "dim_calendar")
    checkpointed_dfs = {
        name: checkpointed(catalog.read(name).coalesce(1)) for name in model_names
    }
    return lambda name: (
        checkpointed_dfs[name] if name in checkpointed_dfs else catalog.read(name)
    )


@pytest.fixture(scope="module")
def star(read):
    return StarSchema(read)


def test_staged_calendar(read):
    first_day_df = read("stage_calendar").where("d = 'd_0'")
    assert_rows(
        first_day_df,
        (day(0), 100, "Saturday", 1, 1, 2024, "d_0", "Fair", *[None] * 3, 1, 0, 0),
    )


def test_dimensions_use_latest_loaded_attributes_and_break_ties_by_max_value(spark):
    late_load = {"loaded_at": loaded(8)}
    sales = [
        make_sale(5, 1, dept_id="z", cat_id="z", state_id="WI"),
        make_sale(0, 1, dept_id="b", cat_id="a", state_id="CA", **late_load),
        make_sale(1, 1, dept_id="a", cat_id="b", state_id="TX", **late_load),
    ]
    catalog = make_catalog(spark, 7, sales)
    assert_rows(catalog.read("dim_item").drop("item_key"), ("apple", "b", "a"))
    assert_rows(catalog.read("dim_store").drop("store_key"), ("north", "TX"))


def test_fact_rows_are_enriched_with_dimension_attributes(star):
    assert_rows(
        star_slice(star, Filters(states=["TX"])).drop("item_id", "dept_id"),
        ("south", day(0), "FOODS", "TX", "Weekend", True, "SNAP Day", True, 2, 3, 6),
        (
            "south",
            day(9),
            "FOODS",
            "TX",
            "Weekday",
            False,
            "Non-SNAP Day",
            False,
            5,
            None,
            None,
        ),
    )
    assert_rows(
        spot_check_rows(star, 4).select("sample_no", "day_name", "item_id", "state_id"),
        (1, "Sat", "apple", "CA"),
        (2, "Sat", "kite", "CA"),
        (3, "Sat", "apple", "TX"),
        (4, "Mon", "apple", "CA"),
    )


def test_daily_category_aggregate_counts_only_items_and_stores_with_sales(read):
    assert_rows(
        read("agg_sales_daily_item_cat").drop("date_key"),
        *[("FOODS", 5, 12, 1, 2), ("FOODS", 4, 8, 1, 1), ("FOODS", 15, 10, 1, 2)],
        *[("HOBBIES", 1, 10, 1, 1), ("HOBBIES", 0, 0, 0, 0)],
    )


def test_executive_kpis_count_items_on_last_date_of_each_slice(star):
    assert_rows(
        dashboard.executive_kpis(star),
        (None, None, 40, 25, 2, day(9), 1),
        (None, "FOODS", 30, 24, 2, day(9), 1),
        (None, "HOBBIES", 10, 1, 1, day(2), 1),
        ("CA", None, 34, 18, 1, day(9), 1),
        ("CA", "FOODS", 24, 17, 1, day(9), 1),
        ("CA", "HOBBIES", 10, 1, 1, day(2), 1),
        ("TX", None, 6, 7, 1, day(9), 1),
        ("TX", "FOODS", 6, 7, 1, day(9), 1),
    )


def test_revenue_by_day_type(star):
    assert_rows(
        dashboard.snap_split(star),
        ("SNAP Day", 2, 2 / 3, 30, 0.75),
        ("Non-SNAP Day", 1, 1 / 3, 10, 0.25),
    )
    assert_rows(
        dashboard.weekend_split(star),
        ("Weekend", 1, 22, 22, 0.55),
        ("Weekday", 2, 18, 9, 0.45),
    )
    assert_rows(dashboard.holiday_revenue(star), (1, "Fair", 1, 22))
    monthly_revenue = (40, *[None] * 11, 40)
    assert_rows(
        dashboard.monthly_heatmap(star),
        (2024, *monthly_revenue),
        (None, *monthly_revenue),
    )
    assert_rows(
        dashboard.calendar_effects(star).where("effect = 'snap'").drop("effect"),
        ("CA", "true", 1, 4, 16),
        ("CA", "false", 2, 7, 9),
        ("TX", "false", 2, 3.5, 6),
    )


def test_price_measures(star):
    assert_rows(
        pricing.price_revenue(star).where("cat_id = 'FOODS'"),
        ("category", "FOODS", None, 2, 30),
        ("department", "FOODS", "FOODS_1", 2, 30),
    )
    assert_rows(
        pricing.price_momentum(star).drop("dept_id"),
        ("FOODS", day(0), 9, 20, 2.3333, None),
        ("FOODS", day(7), 15, 10, 1, -1.3333),
        ("HOBBIES", day(0), 1, 10, 10, None),
    )
    assert_rows(
        pricing.price_signals(star).drop("cat_id"),
        ("apple", day(0), 2.3333, 3, 2, None, None),
        ("apple", day(7), 1, 10, 1, -1.3333 / 2.3333, 7 / 3),
        ("kite", day(0), 10, 0.5, 1, None, None),
    )
    assert_rows(
        pricing.price_demand_correlation(star),
        ("apple", "FOODS", 2, 1, 2.3333, -1),
        ("kite", "HOBBIES", 1, 10, 10, None),
    )
    assert_rows(
        pricing.price_cut_response(star), ("apple", "FOODS", 1, 0.5, 10 / 3.5 - 1)
    )


def test_higher_priced_store_closure_is_not_a_price_cut(spark):
    sales = [make_sale(0, 5), make_sale(0, 1, **SOUTH), make_sale(7, 5)]
    prices = [make_price(0, "2"), make_price(1, "2"), make_price(0, "3", store="south")]
    assert pricing.price_cut_response(
        make_catalog(spark, 8, sales, prices).star()
    ).isEmpty()


def test_rankings(star):
    top_df = rankings.top_performers(star).where("side = 'top'")
    assert_rows(
        top_df.select("item_id", "week_start", "revenue_usd", "revenue_change_usd"),
        *[
            ("apple", day(0), 20, None),
            ("apple", day(7), 10, -10),
            ("kite", day(0), 10, None),
        ],
    )
    assert_rows(
        rankings.demand_concentration(star),
        ("apple", "FOODS", 30, 1, 30, 0.75, 0.5),
        ("kite", "HOBBIES", 10, 2, 40, 1, 1),
    )
    assert_rows(
        rankings.store_ranking(star),
        ("north", "CA", 18, 34, 1, 0.72, 0.72),
        ("south", "TX", 7, 6, 2, 0.28, 1),
    )


def test_baseline_accuracy_and_dense_demand(read):
    # Apple sells 5, 4 and 15 against baselines of 5 and 4.5; kite sells 1 and then 0.
    summary_df = read("evaluation_summary").select(
        "item_id", "evaluated_observations", "mae", "bias"
    )
    assert_rows(
        summary_df,
        (None, 3, 12.5 / 3, 8.5 / 19),
        ("apple", 2, 5.75, 0.5),
        ("kite", 1, 1, None),
    )
    dense_df = demand.dense_item_demand(read("forecast_input"), read("stage_calendar"))
    expected = [("kite", day(n), int(n == 0), n not in (0, 2)) for n in range(10)]
    assert_rows(dense_df.where("item_id = 'kite'"), *expected)


def test_backtest_by_volume_and_with_future_days(spark):
    panel_df = make_demand_panel(
        spark, {"fast": dict.fromkeys(range(57), 20), "slow": {0: 14}}
    )
    calendar_df = make_catalog(spark, 57).read("dim_calendar")
    volume_bias_df = evaluation.backtest_bias_by_volume(
        evaluation.forecast_backtest(panel_df, calendar_df)
    )
    assert_rows(
        volume_bias_df, (10, 28, 1, 0, 0, 0, 0), (0, 28, 1, 0.5, 0.5, None, None)
    )
    extended_backtest_df = evaluation.forecast_backtest(
        panel_df, calendar_df, include_future=True
    )
    errors_df = (
        extended_backtest_df.where("item_id = 'fast'")
        .groupBy("forecast_origin_date")
        .avg("signed_error")
    )
    assert_rows(errors_df, (day(28), 0), (day(56), -20), (day(84), -20 / 28))


def test_forecast_scores(read):
    forecasts_df = forecast_marts.clean_daily_forecasts(read("forecast_raw_output"))
    scored_df = forecast_marts.score_forecast(
        forecasts_df, read("forecast_input"), read("dim_item")
    )
    assert_rows(
        scored_df.drop("cat_id"),
        ("apple", day(9), 12, 11, 13, 15, 3, 3, 0.2, 0),
        ("apple", day(10), 4, 3, 5, None, None, None, None, 0),
        ("kite", day(2), 0.5, 0, 1.5, 0, -0.5, 0.5, None, 1),
    )
    accuracy_df = forecast_marts.accuracy_by_segment(scored_df, read("stage_calendar"))
    assert_rows(
        accuracy_df.where("cat_id IS NULL AND week_start IS NULL"),
        (None, None, 2, 1.75, 4.625**0.5, 1.25, 3.5 / 15, 2.5 / 15, 0.2, 50),
    )


def test_missing_and_unexpected_stores_fail_dimension_size_check(read):
    expected = reconciliation.ExpectedSizes(2, 2, 2, {"CA": 2, "WI": 1})
    sizes_df = reconciliation.compare_dimension_sizes(
        read("dim_item"), read("dim_store"), expected
    )
    assert_rows(
        sizes_df.where("status = 'FAIL'").drop("status"),
        ("stores", None, 3, 2, -1),
        ("stores_in_state", "CA", 2, 1, -1),
        ("stores_in_state", "TX", 0, 1, 1),
        ("stores_in_state", "WI", 1, 0, -1),
    )
