"""Large tables are overwritten in multiple date-range passes and still published atomically."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from shelfcast.plans.catalog import Catalog, Warehouse
from shelfcast.plans.models import FACT_TABLE
from shelfcast.sources import tables
from shelfcast.sources.partitioning import UNDATED_PERIOD, Partitioning
from shelfcast.sources.tables import ParquetTable
from tests.builders import calendar_row, day, loaded, make_price, make_sale, make_source
from tests.comparison import assert_same_rows, collect_rows
from tests.test_tables import make_units_df, collect_units_by_day

SALES = [
    make_sale(offset, offset, item) for offset in range(30, 90, 2) for item in "ab"
]
PRICES = [make_price(week, f"{week}.5", "a") for week in range(17)]


@pytest.fixture(autouse=True)
def short_passes(monkeypatch, as_if_large):
    monkeypatch.setattr(tables, "PASS_ROWS", 10)


@pytest.fixture
def earlier(spark):
    return make_source(spark, 90, SALES, PRICES)


@pytest.fixture
def later(spark):
    """Return a source with earlier and later sales, a correction, duplicates and unknown or null keys."""
    calendar = [*map(calendar_row, range(120)), calendar_row(120, wm_yr_wk=None)]
    new_sales = [
        make_sale(0, 1, "a"),
        make_sale(118, -1, "a"),
        make_sale(120, 2),
        make_sale(999, 3),
        make_sale(50, 4, None),
    ]
    new_sales += [make_sale(40, 9, "a", loaded_at=loaded(119)), make_sale(1, 5, d=None)]
    return make_source(spark, calendar, SALES + new_sales * 2, PRICES)


def get_write_dirs(table: ParquetTable) -> set[Path]:
    return {Path(folder).parent for folder in table.folders()}


def test_multi_pass_fact_overwrite_matches_initial_build(earlier, later, tmp_path):
    Warehouse(earlier, f"{tmp_path}/replaced").store(FACT_TABLE)
    replaced = Warehouse(later, f"{tmp_path}/replaced", name_prefix="replaced_")
    initial = Warehouse(later, f"{tmp_path}/first")
    assert_same_rows(
        collect_rows(replaced.store(FACT_TABLE)),
        expected := collect_rows(initial.store(FACT_TABLE)),
    )
    assert_same_rows(
        collect_rows(later.spark.table(replaced.name_of(FACT_TABLE))), expected
    )
    assert (
        len(get_write_dirs(replaced.table(FACT_TABLE)))
        > len(get_write_dirs(initial.table(FACT_TABLE)))
        == 1
    )
    assert replaced.table(FACT_TABLE).tallies() == initial.table(FACT_TABLE).tallies()


def test_failure_in_last_pass_rolls_back_earlier_passes(earlier, later, tmp_path):
    warehouse = Warehouse(earlier, str(tmp_path))
    expected = collect_rows(warehouse.store(FACT_TABLE))
    failing_key = when(col("sale_date") == lit(day(0)), raise_error("lost")).otherwise(
        "key"
    )
    failing_model = replace(
        warehouse.models[FACT_TABLE], derived=lambda: {"sale_key": failing_key}
    )
    table = Warehouse(later, str(tmp_path), [failing_model]).table(FACT_TABLE)
    assert len(table.pass_ranges()) > 1
    with pytest.raises(Exception, match="lost"):
        Catalog(later).store_in(table, FACT_TABLE)
    assert_same_rows(collect_rows(table.read()), expected)
    assert set(Path(table.path).glob("_data/*")) == get_write_dirs(table)


def test_rejects_passes_that_write_the_same_partition(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), Partitioning("day", span=7))
    table.overwrite(make_units_df(spark, {0: 1}))
    with pytest.raises(ValueError, match="Several passes"):
        table.overwrite_in_passes(
            [make_units_df(spark, {9: 2}), make_units_df(spark, {9: 3})]
        )
    assert collect_units_by_day(table.read()) == {0: 1}


@pytest.mark.parametrize("span, fitted_spans", [(None, (28, 7, 1)), (5, (5,))])
def test_ranges_cover_all_dates_and_align_with_partition_boundaries(span, fitted_spans):
    ranges = Partitioning("day", span).ranges(
        [UNDATED_PERIOD, *(str(day(n)) for n in range(200))], 4
    )
    starts, ends = zip(*ranges, strict=True)
    assert (len(ranges), starts[0], ends[-1]) == (4, date.min, date.max)
    for end, start in zip(ends[:-1], starts[1:], strict=True):
        assert (start - end).days == 1
        assert {Partitioning("day", n).period_of(start) for n in fitted_spans} == {
            str(start)
        }
