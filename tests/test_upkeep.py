"""Incrementally maintained dimensions and marts match a full rebuild."""

import pytest

from shelfcast.plans import upkeep
from shelfcast.plans.catalog import Catalog, Warehouse
from shelfcast.plans.incremental import merge_by_load_time
from tests.builders import day, make_price, make_sale, make_source
from tests.comparison import assert_same_rows, collect_rows

PRICES = [make_price(week, "2") for week in range(9)]


def assert_matches_full_rebuild(warehouse: Warehouse, *model_names: str) -> None:
    rebuilt = Catalog(warehouse.source)
    for name in model_names:
        assert_same_rows(
            collect_rows(warehouse.read(name)), collect_rows(rebuilt.read(name))
        )


def test_deleting_source_row_restores_previous_dimension_attributes(spark, tmp_path):
    def update_store_dimension(*day_one_sales: dict) -> Warehouse:
        warehouse = Warehouse(
            make_source(spark, 2, [make_sale(0, 1), *day_one_sales]), str(tmp_path)
        )
        new_sales_df = warehouse.source.read_slices("sales_train", ["d_1"])
        upkeep.update_dimension(warehouse, "dim_store", new_sales_df, ["d_1"])
        return warehouse

    update_store_dimension(
        make_sale(1, 1, state_id="TX"), make_sale(1, 1, store="stray")
    )
    assert collect_rows(
        update_store_dimension().read("dim_store").drop("store_key")
    ) == [("north", "CA")]
