"""Tests that each data quality check detects its target defect and profiling counts are correct."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, initcap, lit

from shelfcast.errors import ChecksFailedError
from shelfcast.operators.frames import create_local_df
from shelfcast.quality import checks, reconciliation, violations
from shelfcast.quality.suite import MODEL_CHECKS
from shelfcast.queries import quality, warehouse
from tests.builders import (
    make_calendar,
    make_catalog,
    day,
    forecast,
    make_price,
    make_sale,
    write_tables,
)
from tests.comparison import connect, collect_rows


@pytest.fixture(scope="module")
def flawed(spark):
    rows = [("a", 0), ("a", 5), ("b", -1), (None, 11), ("z", None)]
    return {
        "child": create_local_df(spark, rows, "key string, units int"),
        "parent": create_local_df(spark, [("a",), ("b",), ("b",)], "key string"),
    }


def test_checks_report_violation_counts(flawed):
    cases = [
        (checks.not_null("key")[0], 1),
        (checks.not_null("units", where="key <> 'z'")[0], 0),
        (checks.unique("key"), 2),
        (checks.unique("key", "units"), 0),
        (checks.unique("key", large=True), 2),
        (checks.unique("key", "units", large=True), 0),
        (checks.in_range("units", 0, 10), 2),
        (checks.bounded_by_dimension_size("units", "parent"), 3),
        (checks.accepted_values("key", ["a", "b"]), 1),
        (checks.accepted_values("key", ["a", "b"], allow_null=False), 2),
        (checks.found_in("key", "parent"), 1),
        (checks.row_rule("sold_without_key", "units > 0 AND key IS NULL"), 1),
    ]
    results = checks.check_table(
        "child", [check for check, _ in cases], flawed.get
    ).collect()
    assert [(row.actual, row.status) for row in results] == [
        (count, "FAIL" if count else "PASS") for _, count in cases
    ]


@pytest.mark.parametrize("list_limit, broadcast_limit", [(0, 0), (0, 100), (100, 100)])
def test_hash_based_duplicate_detection_matches_group_by(
    spark, monkeypatch, list_limit, broadcast_limit
):
    monkeypatch.setattr(violations, "LISTED_SUSPECTS", list_limit)
    monkeypatch.setattr(violations, "BROADCAST_SUSPECTS", broadcast_limit)
    dates = [None, *(date(1970, 1, 1) + timedelta(n) for n in range(-70, 70))]
    unique_rows = [
        (item, sale_date) for item in ("a", "b", None) for sale_date in dates
    ]
    duplicate_rows = [
        ("a", None),
        ("b", dates[1]),
        ("b", dates[70]),
        (None, dates[71]),
        ("a", dates[-1]),
    ]

    def find_duplicates(rows):
        df = create_local_df(spark, rows, "item string, day date")
        return set(
            map(tuple, violations.duplicate_keys_by_hash(df, df.columns).collect())
        )

    assert find_duplicates(unique_rows) == set()
    assert find_duplicates(unique_rows + duplicate_rows) == {
        (*key, 2) for key in duplicate_rows
    }


def test_strict_suite_reports_all_failures_and_allows_warnings(flawed):
    warning_check = checks.rate_in_range(
        "known", "key IS NOT NULL", 90, 100, checks.WARN
    )
    assert (
        checks.run_checks({"child": [warning_check]}, flawed.get, strict=True)
        .first()
        .status
        == "WARN"
    )
    suite = {"child": checks.not_null("key"), "parent": [checks.unique("key")]}
    with pytest.raises(
        ChecksFailedError, match=r"not_null\(key\) is 1; parent: unique\(key\) is 2"
    ):
        checks.run_checks(suite, flawed.get, strict=True)


@pytest.mark.parametrize("short, status", [(0, "PASS"), (1, "FAIL")])
def test_thresholds_are_inclusive(spark, short, status):
    tables = {
        "upstream": spark.range(10_000),
        "fact": spark.range(9_500 - short).withColumn("sale_date", lit(day(9 - short))),
        "calendar": spark.range(1).select(lit(day(10)).alias("calendar_date")),
    }
    suite = {
        "upstream": [checks.rate_in_range("low_ids", f"id < {2_500 - short}", 25, 75)],
        "fact": [
            checks.row_coverage("upstream", 95),
            checks.date_lag("sale_date", "calendar", 1),
        ],
    }
    assert [row.status for row in checks.run_checks(suite, tables.get).collect()] == [
        status
    ] * 3


def test_exclusive_range_bounds_and_filtered_null_checks(flawed):
    df = flawed["child"]
    out_of_range_df = df.where(
        violations.is_out_of_range("units", 0, 11, inclusive=False)
    )
    assert sorted(row.units for row in out_of_range_df.collect()) == [-1, 0, 11]
    nulls_df = violations.find_null_values(
        df, ["key", "units"], where=col("key").isNotNull()
    )
    assert collect_rows(nulls_df) == [("units", "z", None)]


def test_reconciliation_detects_stale_and_missing_mart_dates(spark):
    stale_catalog = make_catalog(
        spark, 7, [make_sale(0, 1), make_sale(1, 1), make_sale(3, 1)]
    )
    current_catalog = make_catalog(
        spark, 7, [make_sale(0, 1), make_sale(1, 2), make_sale(2, 1)]
    )
    report_df = reconciliation.reconcile_totals(
        stale_catalog.read("agg_sales_daily"),
        current_catalog.read("fact_daily_sales"),
        current_catalog.read("dim_calendar"),
    )
    statuses = [row.status for row in report_df.orderBy("sale_date").collect()]
    assert statuses == ["PASS", "FAIL", "MISSING", "FAIL"]


def test_forecast_checks_detect_corrupted_fact_and_mart(spark):
    catalog = make_catalog(
        spark, 7, [make_sale(0, 1)], [make_price(0, "1")], [forecast(1, 1.0)]
    )
    corrupted_columns = {
        "fact_forecast_daily": {"forecast_units": lit(-1.0)},
        "forecast_vs_actual": {"series_type": initcap("series_type")},
    }
    results_df = reconciliation.verify_forecast(
        lambda name: catalog.read(name).withColumns(corrupted_columns.get(name, {}))
    )
    assert {row.check_name for row in results_df.collect() if row.status == "FAIL"} == {
        "horizon_complete",
        "fact_floor",
        "series_type_clean",
        "actual_revenue_parity",
    }


def test_row_parity_with_date_range_and_expected_counts(spark, tmp_path):
    sales = [make_sale(0, 1), make_sale(8, 1), make_sale(8, 1), make_sale(9, 1)]
    folder = write_tables(
        tmp_path,
        calendar=make_calendar(14),
        sales_train=sales,
        sell_prices=[make_price(0, "1"), make_price(1, "1")],
        forecast_raw_output=[forecast(8, 1.0), forecast(20, 1.0)],
    )
    parity_df = quality.layer_row_parity(
        spark, folder, (day(7), day(8)), {"calendar": 3}
    )
    assert {
        row.step: (row.upstream_rows, row.downstream_rows)
        for row in parity_df.collect()
    } == {
        "calendar_staging": (2, 2),
        "prices_staging": (1, 1),
        "sales_staging": (2, 1),
        "sales_pricing": (1, 1),
        "sales_fact": (1, 1),
        "forecast_fact": (1, 1),
        "calendar_expected": (3, 2),
    }


def test_declared_suite_passes_on_clean_tables(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        calendar=make_calendar(70),
        sales_train=[
            make_sale(offset, units, item)
            for offset in range(70)
            for units, item in enumerate(["pear", "apple"])
        ],
        sell_prices=[make_price(week, "2") for week in range(10)],
        forecast_raw_output=[forecast(offset, 2.0) for offset in range(70, 98)],
    )
    results = warehouse.declared_test_suite(spark, folder).collect()
    assert len(results) == sum(map(len, MODEL_CHECKS.values()))
    assert [row for row in results if row.status != "PASS"] == []


def test_declared_suite_detects_violations_in_edge_case_tables(spark, awkward_folder):
    results_df = warehouse.declared_test_suite(spark, awkward_folder)
    failed_checks = {
        (row.table_name, row.check_name)
        for row in results_df.collect()
        if row.status == "FAIL"
    }
    assert failed_checks >= {
        ("stage_sales", "not_null(sale_date)"),
        ("fact_daily_sales", "within(units_sold)"),
        ("fact_forecast_daily", "found_in(item_key, dim_item)"),
        ("fact_forecast_daily", "not_null(forecast_units)"),
        ("sales_by_store", "accepted_values(state_id)"),
    }
    assert not [table for table, _ in failed_checks if table.startswith("dim_")]
