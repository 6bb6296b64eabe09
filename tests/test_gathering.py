"""Tests that large inputs shuffle once, without hash key columns, and match small-input results."""

import re

import pytest

from shelfcast import session
from shelfcast.operators import gathering
from shelfcast.plans.catalog import Catalog
from shelfcast.plans.models import FACT_TABLE
from shelfcast.queries.context import (
    load_catalog,
    create_scratch_warehouse,
    build_staged_catalog,
)
from shelfcast.queries.statements import load_sql_statements
from shelfcast.sources import names
from tests.builders import calendar_row, loaded, make_price, make_sale, make_source
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    shuffled_columns,
)

STATEMENTS = load_sql_statements()
HASH_KEY_COLUMNS = {"sale_key", "item_key", "store_key", "date_key"}


@pytest.fixture
def writes(monkeypatch):
    """Capture the DataFrame passed to each bucketed write."""
    original_write = names.write_buckets
    captured_dfs = []
    monkeypatch.setattr(
        names,
        "write_buckets",
        lambda *args: (captured_dfs.append(args[0]), original_write(*args)),
    )
    return captured_dfs


@pytest.mark.parametrize(
    "model, shuffles", [("stage_sales", 1), ("sales_with_prices", 2)]
)
def test_sales_and_prices_are_each_shuffled_once(
    spark, awkward_folder, empty_folder, as_if_large, model, shuffles
):
    for folder in (awkward_folder, empty_folder):
        df = load_catalog(spark, folder).read(model)
        assert [
            gathering.TASK_COLUMN in columns for columns in shuffled_columns(df)
        ] == [True] * shuffles
        assert_matches_sql(df, STATEMENTS[model], folder)


def test_large_input_path_preserves_rows_with_null_keys_and_duplicate_dates(
    spark, monkeypatch
):
    calendar = [*map(calendar_row, (0, 1, 1)), calendar_row(2, wm_yr_wk=None)]
    sales = [
        make_sale(offset, offset, item)
        for offset in (0, 1, 2, 9)
        for item in ("apple", None)
    ]
    sales += [make_sale(0, 7, loaded_at=None), make_sale(1, None, loaded_at=loaded(5))]
    prices = [
        make_price(0, "2"),
        make_price(0, "3", None),
        make_price(0, "4", wm_yr_wk=None),
    ]
    catalog = Catalog(make_source(spark, calendar, sales * 2, prices * 2))
    expected = collect_rows(catalog.read("sales_with_prices"))
    monkeypatch.setattr(gathering, "SMALL_BYTES", 0)
    assert_same_rows(collect_rows(catalog.read("sales_with_prices")), expected)


def test_task_count_scales_with_row_count(spark):
    num_tasks = gathering.tasks_for_count(spark, 1000 * gathering.TASK_ROWS)
    assert 1000 <= num_tasks < 1000 + spark.sparkContext.defaultParallelism
    assert gathering.estimate_num_tasks(spark.range(10)) is None


def test_fact_write_uses_zstd_and_does_not_shuffle_hash_keys(
    spark, awkward_folder, writes
):
    warehouse = create_scratch_warehouse(spark, awkward_folder)
    fact = warehouse.table(FACT_TABLE).overwrite(warehouse.compute(FACT_TABLE))
    assert not HASH_KEY_COLUMNS & set.union(*shuffled_columns(writes[0]))
    assert all(".zstd." in file for file in fact.inputFiles())


def test_bucket_too_large_to_sort_is_written_by_multiple_tasks(
    spark, awkward_folder, writes, monkeypatch
):
    sorted_write_session = session.clone_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    )
    staged = build_staged_catalog(sorted_write_session, awkward_folder)
    rows_per_task = staged.read("sales_train").count() // (
        2 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(gathering, "TASK_ROWS", rows_per_task)
    fact = staged.table(FACT_TABLE).overwrite(staged.compute(FACT_TABLE))
    task_ids = {re.search(r"/part-(\d+)", file)[1] for file in fact.inputFiles()}
    assert len(task_ids) > staged.table(FACT_TABLE).layout().buckets
    assert not HASH_KEY_COLUMNS & set.union(*shuffled_columns(writes[-1]))
    assert_matches_sql(fact, STATEMENTS[FACT_TABLE], awkward_folder)
