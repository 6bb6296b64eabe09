"""Tests for incremental fact table merges by lookback window and by load time."""

import pytest

from shelfcast.plans.catalog import Catalog
from shelfcast.plans.incremental import merge_by_load_time, merge_recent
from shelfcast.plans.models import FACT_TABLE
from shelfcast.quality.reconciliation import find_fact_drift
from shelfcast.sources.partitioning import Partitioning
from shelfcast.sources.tables import ParquetTable
from tests.builders import (
    make_calendar,
    calendar_row,
    make_catalog,
    day,
    loaded,
    make_price,
    make_sale,
    make_source,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path), Partitioning("sale_date", span=7))


def test_lookback_merge_upserts_last_seven_days_without_deleting(spark, target):
    merge_recent(
        target,
        make_catalog(spark, 30, [make_sale(n, 1) for n in (13, 14, 19, 20)]).read(
            FACT_TABLE
        ),
    )
    corrected = make_catalog(
        spark, 30, [make_sale(n, 2) for n in (5, 13, 14, 20, 21)]
    ).read(FACT_TABLE)
    for _ in range(2):
        merge_recent(target, corrected)
        assert_same_rows(
            collect_rows(target.read().select("sale_date", "units_sold")),
            [(day(13), 1), (day(14), 2), (day(19), 1), (day(20), 2), (day(21), 2)],
        )
    drift = find_fact_drift(target.read(), corrected).select("sale_date", "drift")
    assert_same_rows(collect_rows(drift), [(day(5), "missing"), (day(13), "units")])

    merge_recent(target, corrected, full_refresh=True)
    assert_same_rows(collect_rows(target.read()), collect_rows(corrected))


def test_merge_into_empty_target_inserts_all_rows(spark, target):
    merge_recent(target, make_catalog(spark, 30).read(FACT_TABLE))
    merge_recent(
        target,
        make_catalog(spark, 30, [make_sale(0, 1), make_sale(29, 1)]).read(FACT_TABLE),
    )
    assert target.read().count() == 2


def test_load_time_merge_applies_late_arriving_changes(spark, target):
    calendar = [row for row in make_calendar(100) if row["d"] != "d_50"]
    sales = [
        make_sale(0, 1),
        make_sale(7, 1),
        make_sale(8, 1),
        make_sale(30, 1),
        make_sale(50, 1),
        make_sale(90, 1),
    ]
    prices = [make_price(0, "1"), make_price(12, "1")]
    assert (
        merge_by_load_time(target, make_source(spark, calendar, sales, prices)).count()
        == 5
    )

    late = {"loaded_at": loaded(99)}
    calendar.append(calendar_row(50, **late))
    sales += [
        make_sale(0, 0, **late),
        make_sale(30, 1, **late),
        make_sale(40, 4, **late),
        make_sale(90, 2),
    ]
    prices.append(make_price(1, "3", **late))
    source = make_source(spark, calendar, sales, prices)
    changes = merge_by_load_time(target, source)
    assert dict(changes.select("sale_date", "change_type").collect()) == {
        **{day(offset): "updated" for offset in (0, 7, 8, 90)},
        **{day(offset): "inserted" for offset in (40, 50)},
    }
    assert_same_rows(
        collect_rows(target.read()), collect_rows(Catalog(source).read(FACT_TABLE))
    )
    assert merge_by_load_time(target, source).isEmpty()
