"""Test warehouse builds, including data quality checks, write failures and source freshness."""

import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from shelfcast.errors import (
    StaleSourceError,
    TableStateError,
)
from shelfcast.plans.build import build, build_if_fresh
from shelfcast.plans.catalog import Catalog, Warehouse
from shelfcast.plans.models import FACT_TABLE, GATED_MODELS, MODELS
from shelfcast.schemas import RAW_SCHEMAS
from shelfcast.sources.tables import ParquetTable
from tests.builders import (
    day,
    forecast,
    make_dataframe,
    loaded,
    make_price,
    make_sale,
    make_source,
)
from tests.comparison import assert_same_rows, collect_rows

MODELS_WITHOUT_CHECKS = [replace(model, checks=()) for model in MODELS]


def make_steady_source(spark, *extra_sales):
    sales = [
        make_sale(day_offset, 1 + day_offset % 3)
        for day_offset in range(60)
        if day_offset != 58
    ]
    return make_source(
        spark, 60, [*sales, *extra_sales], [make_price(week, "2") for week in range(9)]
    )


def test_models_are_topologically_sorted():
    available = set(RAW_SCHEMAS)
    for model in MODELS:
        check_dependencies = [table for check in model.checks for table in check.needs]
        assert available.issuperset(
            [*model.inputs, *model.gated_by, *check_dependencies]
        ), model.name
        available.add(model.name)


def test_failed_check_skips_downstream_models_and_preserves_their_data(spark, tmp_path):
    def run_strict_build(source):
        warehouse = Warehouse(source, str(tmp_path), GATED_MODELS)
        outcomes = build(warehouse, strict=True)
        return warehouse, {outcome.model: outcome.status for outcome in outcomes}

    warehouse, statuses = run_strict_build(make_steady_source(spark))
    assert set(statuses.values()) == {"PASS"}
    previous_rows = collect_rows(warehouse.read("agg_sales_daily"))

    warehouse, statuses = run_strict_build(
        make_steady_source(spark, make_sale(3, -5, "pear"))
    )
    assert {name: status for name, status in statuses.items() if status != "PASS"} == {
        FACT_TABLE: "FAIL",
        "agg_sales_daily": "SKIPPED",
        "agg_sales_daily_item_cat": "SKIPPED",
    }
    assert_same_rows(collect_rows(warehouse.read("agg_sales_daily")), previous_rows)
    assert warehouse.read("dim_item").count() == 2


def test_subset_build_registers_selected_tables_for_sql(spark, tmp_path):
    warehouse = Warehouse(make_steady_source(spark), str(tmp_path), name_prefix="")
    build(warehouse, ["dim_store"])
    assert [name for name in warehouse.models if warehouse.is_stored(name)] == [
        "dim_store"
    ]
    assert spark.sql("SELECT state_id FROM warehouse.dim_store").first()[0] == "CA"
    with pytest.raises(ValueError, match="dim_weather"):
        build(warehouse, ["dim_weather"])


def test_subset_build_runs_all_its_checks_and_keeps_other_results(spark, tmp_path):
    warehouse = Warehouse(make_steady_source(spark), str(tmp_path))
    for name in (FACT_TABLE, "dim_store", "dim_store"):
        build(warehouse, [name])
    results_df = (
        warehouse.audit_table("check_results").read().where("actual IS NOT NULL")
    )
    assert dict(results_df.groupBy("table_name").count().collect()) == {
        FACT_TABLE: 17,
        "dim_store": 5,
    }
    assert warehouse.audit_table("build_outcomes").read().count() == 2


@pytest.mark.parametrize("name", [FACT_TABLE, "sales_by_store", "fact_forecast_daily"])
def test_failed_write_preserves_previous_table(spark, tmp_path, name):
    [model] = [model for model in MODELS_WITHOUT_CHECKS if model.name == name]

    def build_with_error(*inputs):
        return model.build(*inputs).withColumn(
            "date_key", raise_error("lost").cast("string")
        )

    def run_build(units: int, **overrides) -> list[tuple]:
        source = make_source(
            spark,
            2,
            [make_sale(0, units)],
            [make_price(0, "1")],
            [forecast(1, units / 2)],
        )
        models = [
            replace(m, **overrides) if m is model else m for m in MODELS_WITHOUT_CHECKS
        ]
        build(Warehouse(source, str(tmp_path), models), [name])
        return collect_rows(Catalog(source).read(name))

    table = ParquetTable(spark, f"{tmp_path}/{model.layer}/{name}")
    initial_rows = run_build(1)
    with pytest.raises(Exception, match="lost"):
        run_build(2, build=build_with_error, derived=dict)
    assert collect_rows(table.read()) == initial_rows
    assert run_build(2) == collect_rows(table.read()) != initial_rows


def test_reading_corrupt_table_raises_instead_of_falling_back(spark, tmp_path):
    warehouse = Warehouse(make_steady_source(spark), str(tmp_path))
    forecast_table = ParquetTable(spark, f"{warehouse.forecast_folder}/forecast")
    forecast_table.overwrite(
        make_dataframe(spark, "forecast_raw_output", [forecast(60, 1.0)])
    )
    warehouse.table(FACT_TABLE).overwrite(warehouse.compute(FACT_TABLE))
    for name, table in {
        "forecast_raw_output": forecast_table,
        FACT_TABLE: warehouse.table(FACT_TABLE),
    }.items():
        next(Path(table.path).rglob("part-*")).unlink()
        with pytest.raises(TableStateError, match="damaged"):
            warehouse.read(name)


def test_stale_sources_fail_build_and_ageing_sources_warn(spark, tmp_path, caplog):
    source = make_source(spark, 2, [make_sale(0, 1)], [make_price(0, "1")])
    warehouse = Warehouse(source, str(tmp_path), MODELS_WITHOUT_CHECKS)
    with pytest.raises(
        StaleSourceError, match=r"sources: sales_train .*, sell_prices "
    ):
        build_if_fresh(warehouse, loaded(0) + timedelta(hours=73), ["dim_store"])
    assert not warehouse.is_stored("dim_store")
    build_if_fresh(warehouse, loaded(0) + timedelta(hours=72), ["dim_store"])
    assert warehouse.is_stored("dim_store") and "sales_train is ageing" in caplog.text
