"""Scans that shuffle every row use small input splits; all other scans use the default size."""

import pytest

from shelfcast.operators import gathering
from shelfcast.plans.catalog import Catalog
from shelfcast.queries.statements import load_sql_statements
from shelfcast.sources.base import FolderSource
from tests.comparison import assert_matches_sql


@pytest.fixture
def catalog(spark, awkward_folder, as_if_large, monkeypatch):
    monkeypatch.setattr(gathering, "SPLIT_BYTES", 1000)
    return Catalog(FolderSource(spark, awkward_folder))


def count_scan_tasks(df) -> list[int]:
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [scans.apply(index) for index in range(scans.size())]
    item_scans = [scan for scan in scans if "item_id" in scan.schema().fieldNames()]
    return [scan.inputRDD().getNumPartitions() for scan in item_scans]


def test_sales_and_prices_use_small_splits_before_shuffle(
    catalog, spark, awkward_folder
):
    priced_df = catalog.read("sales_with_prices")
    assert [num_tasks > 1 for num_tasks in count_scan_tasks(priced_df)] == [True, True]
    assert priced_df.sparkSession is spark
    assert_matches_sql(
        priced_df, load_sql_statements()["sales_with_prices"], awkward_folder
    )


def test_scans_with_partial_aggregation_keep_default_split_size(catalog):
    assert count_scan_tasks(catalog.read("stage_sales")) > [1]
    assert count_scan_tasks(catalog.read("dim_item")) == [1]
