"""Tests for physical plan properties that affect scalability on a large cluster."""

import re
from shelfcast.queries import analytics
from shelfcast.queries.context import load_catalog
from tests.builders import day
from tests.comparison import get_physical_plan


def test_fact_plan_prunes_columns_and_has_no_python_udfs(spark, small_folder):
    plan = get_physical_plan(load_catalog(spark, small_folder).read("fact_daily_sales"))
    assert (
        "<item_id:string,store_id:string,d:string,sales:int,loaded_at:timestamp_ntz>"
        in plan
    )
    assert "Python" not in plan and "SortAggregate" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_folder):
    plan = get_physical_plan(load_catalog(spark, small_folder).read("stage_sales"))
    assert "partial_max" in plan and "Window" not in plan
    assert re.search(r"hashpartitioning\(sale_date#\d+, store_id#\d+, item_id#", plan)


def test_materialized_sales_deduplicate_without_max_by_and_match_on_demand_rows(
    spark, awkward_folder
):
    catalog = load_catalog(spark, awkward_folder)
    to_store_df = catalog.compute("stage_sales", to_store=True)
    on_demand_df = catalog.read("stage_sales")
    assert "partial_max" in get_physical_plan(
        to_store_df
    ) and "max_by" not in get_physical_plan(to_store_df)
    assert to_store_df.schema == on_demand_df.schema
    assert sorted(to_store_df.collect(), key=str) == sorted(
        on_demand_df.collect(), key=str
    )


def test_unique_price_join_is_eliminated_when_price_columns_are_unused(
    spark, awkward_folder
):
    priced_df = load_catalog(spark, awkward_folder).read("sales_with_prices")
    assert "sell_price" not in get_physical_plan(
        priced_df.drop("sell_price", "revenue_amount_usd")
    )
    assert "sell_price" in get_physical_plan(priced_df.select("revenue_amount_usd"))


def test_date_filter_is_pushed_down_to_calendar_before_shuffle(spark, small_folder):
    plan = get_physical_plan(
        load_catalog(spark, small_folder).read_between("stage_sales", day(0), day(6))
    )
    assert re.search(r"Condition : .*cast\(date#\d+ as date\) >= 2024-01-06", plan)
    assert "LeftOuter" not in plan


def test_reports_do_not_compute_unused_surrogate_keys(spark, small_folder):
    assert "md5" not in get_physical_plan(analytics.weekend_split(spark, small_folder))


def test_weekly_rank_limit_is_applied_before_shuffle(spark, small_folder):
    assert "row_number(), 10, Partial" in get_physical_plan(
        analytics.top_performers(spark, small_folder)
    )
