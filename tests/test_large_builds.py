"""Large builds write tables without extra shuffles and produce the same rows as small builds."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from shelfcast.operators import gathering
from shelfcast.plans import incremental
from shelfcast.plans.build import build
from shelfcast.plans.catalog import Catalog, Warehouse
from shelfcast.plans.models import FACT_TABLE, GATED_MODELS, MODELS
from shelfcast.queries.statements import load_sql_statements
from shelfcast.session import clone_session
from shelfcast.sources import names, partitioning
from shelfcast.sources.base import FolderSource
from tests.builders import day, loaded, make_price, make_sale, make_source
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    shuffled_columns,
)

STATEMENTS = load_sql_statements()
MODELS_WITHOUT_CHECKS = [
    replace(model, checks=(), set_aside=None, summary=None) for model in MODELS
]
SALES = [
    make_sale(offset, offset, item) for offset in range(0, 70, 3) for item in "abcd"
]
SALES += [
    make_sale(3, 9, "a", loaded_at=loaded(9)),
    make_sale(6, 6, "b"),
    make_sale(99, 1),
    make_sale(0, 1, None),
]
PRICES = [make_price(week, f"{week}.5", item) for week in range(9) for item in "abc"]


@pytest.fixture
def shuffles(monkeypatch, as_if_large):
    """Shrink file and task sizes, and record the shuffles in each table's last bucketed write."""
    original_write = names.write_buckets
    shuffles_by_table = {}

    def write_spy(df, folder, *args):
        shuffles_by_table[Path(folder).parents[1].name] = shuffled_columns(df)
        original_write(df, folder, *args)

    monkeypatch.setattr(names, "write_buckets", write_spy)
    monkeypatch.setattr(partitioning, "FILE_ROWS", 60)
    monkeypatch.setattr(gathering, "TASK_ROWS", 20)
    return shuffles_by_table


@pytest.fixture
def source(spark):
    return make_source(spark, 70, SALES, PRICES)


def assert_rows_and_file_layout(warehouse: Warehouse, table_name: str) -> None:
    """Assert that rows match the small-input path, with one file per date partition and bucket."""
    df = warehouse.table(table_name).read()
    partition_buckets = [
        re.search(r"period=(.{10}).*_(\d+)\.c", file).groups()
        for file in df.inputFiles()
    ]
    assert len(partition_buckets) == len(set(partition_buckets))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(gathering, "SMALL_BYTES", 1 << 30)
        assert_same_rows(
            collect_rows(df), collect_rows(Catalog(warehouse.source).read(table_name))
        )


def test_fact_build_shuffles_raw_sales_and_prices_once_each(source, tmp_path, shuffles):
    warehouse = Warehouse(source, str(tmp_path), MODELS_WITHOUT_CHECKS)
    build(warehouse, [FACT_TABLE])
    assert (
        len(shuffles[FACT_TABLE]) == 2
        and warehouse.table(FACT_TABLE).layout().buckets == 2
    )
    assert_rows_and_file_layout(warehouse, FACT_TABLE)


def test_price_join_covers_every_date_block_of_irregular_week(
    spark, awkward_folder, tmp_path, shuffles
):
    warehouse = Warehouse(
        FolderSource(spark, awkward_folder), str(tmp_path), partition_days=3
    )
    table = warehouse.table(FACT_TABLE)
    table.grouping = lambda: gathering.Grouping(
        ["store_id", "item_id"], days=3, shares=2
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(gathering, "TASK_ROWS", 150)
        fact_df = warehouse.compute_for(table, FACT_TABLE).drop(gathering.TASK_COLUMN)
    assert_matches_sql(fact_df, STATEMENTS[FACT_TABLE], awkward_folder)


def test_fact_build_parallelizes_long_staged_history_without_shuffle(
    source, tmp_path, shuffles
):
    session = clone_session(
        source.spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    )
    warehouse = Warehouse(
        make_source(session, 70, SALES, PRICES), str(tmp_path), MODELS_WITHOUT_CHECKS
    )
    build(warehouse, ["stage_sales", "stage_prices", FACT_TABLE])
    task_ids = {
        re.search(r"/part-(\d+)", file)[1]
        for file in warehouse.read(FACT_TABLE).inputFiles()
    }
    assert (
        not shuffles[FACT_TABLE]
        and len(task_ids) > warehouse.table(FACT_TABLE).layout().buckets
    )
    assert_rows_and_file_layout(warehouse, FACT_TABLE)


LATER_SALES = [
    make_sale(3, 5, "b", loaded_at=loaded(200)),
    make_sale(40, 2, "e", loaded_at=loaded(200)),
]
LATER_PRICES = [make_price(2, "9", "c", loaded_at=loaded(200))]


def test_merge_by_load_time_shuffles_only_by_task_column(
    source, tmp_path, shuffles, monkeypatch
):
    incremental.merge_by_load_time(
        Warehouse(source, str(tmp_path)).table(FACT_TABLE), source
    )
    assert len(shuffles[FACT_TABLE]) == 2
    original_stored = incremental.stored
    stored_dfs = []
    monkeypatch.setattr(
        incremental,
        "stored",
        lambda *args: stored_dfs.append(args[0]) or original_stored(*args),
    )
    updated_source = make_source(
        source.spark, 70, SALES + LATER_SALES, PRICES + LATER_PRICES
    )
    warehouse = Warehouse(updated_source, str(tmp_path))
    incremental.merge_by_load_time(warehouse.table(FACT_TABLE), updated_source)
    assert [
        gathering.TASK_COLUMN in columns for columns in shuffled_columns(stored_dfs[0])
    ] == [True] * 4
    assert_rows_and_file_layout(warehouse, FACT_TABLE)


def test_sales_are_staged_and_written_with_one_shuffle(source, tmp_path, shuffles):
    warehouse = Warehouse(source, str(tmp_path), MODELS_WITHOUT_CHECKS)
    build(warehouse, ["stage_sales"])
    assert len(shuffles["stage_sales"]) == 1
    assert_rows_and_file_layout(warehouse, "stage_sales")


def test_build_aggregates_demand_once_and_leaves_view_unmaterialized(source, tmp_path):
    [view], build_calls = [
        model for model in MODELS if model.name == "forecast_input"
    ], []
    spy_view = replace(
        view, build=lambda sales: build_calls.append(sales) or view.build(sales)
    )
    models = [
        spy_view if model.name == view.name else model
        for model in MODELS_WITHOUT_CHECKS
    ]
    warehouse = Warehouse(source, str(tmp_path), models)
    build(warehouse, [view.name, "forecast_evaluation"])
    assert len(build_calls) == 1
    expected = collect_rows(Catalog(source).read("forecast_evaluation"))
    assert_same_rows(collect_rows(warehouse.read("forecast_evaluation")), expected)
    assert not warehouse.read(view.name).inputFiles()


def test_fact_build_from_materialized_priced_sales_avoids_shuffle(
    source, tmp_path, shuffles
):
    models = [replace(model, checks=(), summary=None) for model in GATED_MODELS]
    warehouse = Warehouse(source, str(tmp_path), models)
    build(warehouse, ["sales_with_prices", FACT_TABLE])
    assert not shuffles[FACT_TABLE]
    assert_rows_and_file_layout(warehouse, FACT_TABLE)
