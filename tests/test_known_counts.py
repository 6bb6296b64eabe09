"""Tests that checks computed from write metrics and stored summaries match a full table scan."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.plans.build import build
from shelfcast.plans.models import FACT_TABLE
from shelfcast.quality.checks import check_table
from shelfcast.quality.suite import FACT_SUMMARY, MODEL_CHECKS
from shelfcast.quality.summaries import StoredSummary, Summary
from shelfcast.quality.violations import find_orphans
from shelfcast.queries.context import create_scratch_warehouse
from shelfcast.sources.partitioning import Partitioning
from shelfcast.sources.tables import ParquetTable
from tests.builders import day, corrupt_partitions
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.test_tables import KEY, make_units_df

RETRIED_WRITE_SCRIPT = """
import sys
from pathlib import Path
from pyspark import TaskContext
from shelfcast.session import build_session
from shelfcast.sources.tables import ParquetTable

folder = Path(sys.argv[1])

def failing_once(batches):
    yield from batches
    if not TaskContext.get().attemptNumber():
        (folder / "failed").touch()
        raise OSError("lost after all its rows were observed")

spark = build_session("local[1,2]", {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
table = ParquetTable(spark, str(folder / "table"), tallied=["count_if(id < 30)"])
rows = table.overwrite(spark.range(0, 100, 1, 2).mapInArrow(failing_once, "id long"))
assert (folder / "failed").exists() and rows.count() == 100
assert table.tallies() == {"count(*)": 100, "count_if(id < 30)": 30}, table.tallies()
"""


@pytest.fixture(scope="module")
def warehouse(spark, awkward_folder):
    catalog = create_scratch_warehouse(spark, awkward_folder)
    catalog.table("dim_item").overwrite(
        catalog.compute("dim_item").where("item_id != 'café'")
    )
    catalog.table("dim_store").overwrite(
        catalog.compute("dim_store").where("store_id != 'North'")
    )
    build(catalog, [FACT_TABLE])
    return catalog


def without_fact(read_table):
    def read(name: str):
        assert name != FACT_TABLE, "The fact is scanned."
        return read_table(name)

    return read


def test_build_check_results_match_full_scan(warehouse):
    reported = warehouse.audit_table("check_results").read().drop("scope")
    scanned = check_table(FACT_TABLE, MODEL_CHECKS[FACT_TABLE], warehouse.read)
    assert_same_rows(collect_rows(reported), collect_rows(scanned))
    assert reported.where("status = 'FAIL'").count() >= 3


def test_checks_except_uniqueness_skip_fact_scan_and_count_orphans_exactly(warehouse):
    checks = [
        check
        for check in MODEL_CHECKS[FACT_TABLE]
        if not check.name.startswith("unique")
    ]
    results = check_table(
        FACT_TABLE, checks, without_fact(warehouse.read), warehouse.known(FACT_TABLE)
    )
    actual = {row.check_name: row.actual for row in results.collect()}
    assert len(actual) == 15
    for key, parent in (("item_key", "dim_item"), ("store_key", "dim_store")):
        [orphan] = find_orphans(
            warehouse.read(FACT_TABLE), key, warehouse.read(parent)
        ).collect()
        assert actual[f"found_in({key}, {parent})"] == orphan.row_count > 0


def test_summary_covers_three_foreign_keys_in_one_scan(warehouse):
    plan_tree = get_physical_plan(
        FACT_SUMMARY.of(warehouse.read(FACT_TABLE))
    ).partition("\n\n")[0]
    assert len(FACT_SUMMARY.keys) == 3 and plan_tree.count("Scan parquet") == 1


def test_write_metrics_count_retried_task_once(tmp_path):
    """Use a separate session in a subprocess, because the shared session does not retry tasks."""
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    command = [sys.executable, "-c", RETRIED_WRITE_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command, env=env, cwd=tmp_path, capture_output=True, timeout=300
    )
    assert result.returncode == 0, result.stderr.decode()[-2000:]


def test_stored_summary_reflects_writes_that_bypass_it(spark, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/table", Partitioning("day", span=7))
    table.overwrite(make_units_df(spark, {0: 1, 1: 2, 30: 3, 60: 4}))
    summary = StoredSummary(
        table, Summary(["units"], {"odd": "units % 2 = 1"}), f"{tmp_path}/sums"
    )
    summary.update()
    table.upsert(make_units_df(spark, {30: 2, 90: 7}), KEY)
    table.replace_slices(make_units_df(spark, {}), [day(60)])
    assert table.tallies() == {}
    corrupt_partitions(table, but=[day(30), day(90)])
    for _ in ("as it is read", "once it is stored"):
        counts = summary.read().groupBy("value").agg(F.sum("row_count"))
        assert dict(counts.collect()) == {"1": 1, "2": 2, "7": 1}
        assert summary.tallies() == {"count(*)": 4, "count_if(units % 2 = 1)": 2}
        summary.update()
        corrupt_partitions(table)
