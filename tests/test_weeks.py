"""Date-filtered weekly comparisons find the correct previous week while scanning few partitions."""

import pytest
from pyspark.sql.functions import col

from shelfcast.operators import dashboard, pricing, rankings
from shelfcast.operators.star import Filters, StarSchema
from shelfcast.plans.catalog import Catalog, Warehouse
from shelfcast.plans.models import FACT_TABLE
from shelfcast.queries.context import create_scratch_warehouse
from tests.builders import day, make_price, make_sale, make_source, corrupt_partitions
from tests.comparison import assert_same_rows, collect_rows

WEEKLY_MEASURES = [
    pricing.price_momentum,
    pricing.price_signals,
    rankings.top_performers,
]
LAST_WEEK = Filters(day(7 * 29), day(7 * 29 + 6))


def with_stored_star(warehouse: Warehouse) -> Warehouse:
    for name in ("dim_calendar", "dim_item", "dim_store", FACT_TABLE):
        warehouse.table(name).overwrite(warehouse.compute(name))
    warehouse.summary(FACT_TABLE).update()
    return warehouse


def assert_matches_full_history(
    measure, star: StarSchema, full_star: StarSchema, filters: Filters, first_week
):
    expected = measure(full_star, Filters(end=filters.end, states=filters.states))
    expected = collect_rows(
        expected.where(col("week_start") >= first_week).drop("price_bucket")
    )
    assert expected
    assert_same_rows(
        collect_rows(measure(star, filters).drop("price_bucket")), expected
    )


@pytest.fixture(scope="module")
def sparse(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse with a steady item, one with a long gap, a new one and a discontinued category."""
    weeks_by_item = {"steady": range(30), "back": [2, 3, 29], "new": [29], "gone": [0]}
    categories = {"gone": "TOYS"}
    sales = [
        make_sale(
            7 * week + 1,
            1 + week,
            item,
            dept_id=item,
            cat_id=categories.get(item, "FOODS"),
        )
        for item in weeks_by_item
        for week in weeks_by_item[item]
    ]
    prices = [
        make_price(week, str(40 - week), item)
        for item in weeks_by_item
        for week in weeks_by_item[item]
    ]
    source = make_source(spark, 210, sales, prices)
    root = str(tmp_path_factory.mktemp("sparse"))
    warehouse = with_stored_star(Warehouse(source, root, partition_days=1))
    corrupt_partitions(
        warehouse.table(FACT_TABLE), but=[day(7 * week + 1) for week in (2, 3, 28, 29)]
    )
    return warehouse


@pytest.mark.parametrize("measure", WEEKLY_MEASURES)
def test_single_week_scans_at_most_four_of_thirty_partitions(sparse, measure):
    full_star = Catalog(sparse.source).star()
    assert_matches_full_history(
        measure, sparse.star(), full_star, LAST_WEEK, LAST_WEEK.start
    )


def test_detects_price_cut_across_sales_gap(sparse):
    price_cuts_df = pricing.price_cut_response(sparse.star(), LAST_WEEK).select(
        "item_id", "avg_price_cut"
    )
    assert_same_rows(
        collect_rows(price_cuts_df), [("steady", 1 / 12), ("back", 26 / 37)]
    )


def test_trend_includes_discontinued_categories_without_scanning_their_partitions(
    sparse,
):
    trend_df = dashboard.revenue_trend(sparse.star(), LAST_WEEK, days=7)
    full_trend_df = dashboard.revenue_trend(Catalog(sparse.source).star(), days=7)
    assert_same_rows(
        collect_rows(trend_df),
        collect_rows(LAST_WEEK.on_dates(full_trend_df, "calendar_date")),
    )
    assert {row.cat_id for row in trend_df.collect()} == {None, "FOODS", "TOYS"}


def test_lookback_without_summary_stops_once_every_series_is_found(sparse):
    catalog, start_weeks = Catalog(sparse.source), []

    def read_fact_between(start, end):
        start_weeks.append((start - day(0)).days // 7)
        return catalog.read_between(FACT_TABLE, start, end).where(f"item_id IN {items}")

    for items, expected_start_weeks in (
        ("('steady')", [28]),
        ("('steady', 'back')", [28, 24, 8, 0]),
    ):
        start_weeks.clear()
        signals_df = pricing.price_signals(
            StarSchema(sparse.read, read_fact_between), LAST_WEEK
        )
        assert None not in {row.price_change_pct for row in signals_df.collect()}, items
        assert start_weeks == expected_start_weeks


@pytest.mark.parametrize("measure", WEEKLY_MEASURES)
def test_matches_full_history_with_edge_case_calendar_and_state_filter(
    spark, awkward_folder, measure
):
    star = with_stored_star(create_scratch_warehouse(spark, awkward_folder)).star()
    assert_matches_full_history(
        measure, star, star, Filters(day(73), day(95), ["TX"]), day(73)
    )
    assert measure(star, Filters(day(900))).isEmpty()
