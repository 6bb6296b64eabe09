"""Tests that data files and checks use little disk while two versions of a large fact coexist."""

import time
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from shelfcast.plans.catalog import Warehouse
from shelfcast.plans.models import FACT_TABLE
from shelfcast.quality import checks
from shelfcast.sources.tables import ROW_COUNT
from tests.builders import make_sale, make_source
from tests.comparison import collect_rows


def test_fact_built_from_raw_rows_stores_each_series_contiguously(
    spark, tmp_path, as_if_large
):
    sales = [make_sale(offset, 1, item) for offset in range(10) for item in "abcd"]
    fact_df = Warehouse(make_source(spark, 10, sales), str(tmp_path)).store(FACT_TABLE)
    assert fact_df.count() == 40
    for file in fact_df.inputFiles():
        item_ids = (
            pq.ParquetFile(file.removeprefix("file://")).read()["item_id"].to_pylist()
        )
        assert len(list(groupby(item_ids))) == len(set(item_ids))


def test_uniqueness_check_shuffle_is_released_before_other_checks(spark, monkeypatch):
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    base_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()

    def count_unreleased_shuffles(context):
        deadline = time.monotonic() + 10
        while (
            map_output_tracker.containsShuffle(base_shuffle_id + 1)
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        return lit(int(map_output_tracker.containsShuffle(base_shuffle_id + 1)))

    monkeypatch.setattr(checks, "PASS_ROWS", 100)
    suite = [
        checks.unique("id", large=True),
        checks.Check("held_shuffles", count_unreleased_shuffles),
    ]
    table_stats = checks.TableStats(spark, {ROW_COUNT: 101})
    df = spark.range(100).union(spark.range(1))
    results_df = checks.check_table("numbers", suite, lambda name: df, table_stats)
    assert sorted(collect_rows(results_df.select("check_name", "actual"))) == [
        ("held_shuffles", 0),
        ("unique(id)", 2),
    ]
