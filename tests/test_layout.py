"""Tests for staging table layout: duplicate prefiltering, bucketed joins and partition sizing."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shelfcast.operators import repeated_keys
from shelfcast.operators.availability import shelf_availability
from shelfcast.operators.frames import create_local_df
from shelfcast.operators.repeated_keys import split_duplicate_candidates
from shelfcast.plans import catalog
from shelfcast.plans.build import build
from shelfcast.plans.catalog import Catalog, Warehouse
from shelfcast.plans.incremental import merge_by_load_time
from shelfcast.plans.models import FACT_TABLE
from shelfcast.queries.context import load_catalog, build_staged_catalog
from shelfcast.session import clone_session
from shelfcast.sources import names, partitioning
from shelfcast.sources.base import DateWindow
from shelfcast.sources.partitioning import Partitioning, Volume
from shelfcast.sources.tables import ParquetTable
from tests.builders import day, make_price, make_sale, make_source
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

SHUFFLE = re.compile(r"\bExchange\b")


def split(spark, key_counts: dict[tuple, int]) -> list[Counter]:
    rows = [key for key, count in key_counts.items() for _ in range(count)]
    random.Random(0).shuffle(rows)
    split_dfs = split_duplicate_candidates(
        create_local_df(spark, rows, "item string, day date"), ["item"], "day"
    )
    return [Counter(collect_rows(df)) for df in split_dfs]


def test_split_separates_duplicate_keys_from_unique_keys(spark):
    dates = [None, *map(day, range(-20_030, -19_700, 3))]
    rng = random.Random(1)
    key_counts = {
        (item, sale_date): rng.choice([1, 1, 1, 2, 3, 7])
        for item in ("a", "b", None)
        for sale_date in dates
    }
    unique, candidates = split(spark, key_counts)
    assert unique == {key: count for key, count in key_counts.items() if count == 1}
    assert unique + candidates == key_counts


@pytest.mark.parametrize("slots", [1, 70, 1000])
def test_split_finds_all_duplicates_despite_counter_overflow_or_hash_collisions(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(repeated_keys, "FILTER_SLOTS", slots)
    key_counts = {
        (f"{count} on {offset}", day(offset)): count
        for count in (8, 9, 65, 513)
        for offset in range(20)
    }
    key_counts |= {("calm", day(offset)): 1 for offset in range(100)}
    unique, candidates = split(spark, key_counts)
    assert all(key_counts[key] == 1 for key in unique)
    assert unique + candidates == key_counts
    assert len(unique) == 100 or slots < 1000


def test_deduplication_sorts_only_duplicates_and_preaggregates_before_shuffle(
    spark, small_folder
):
    df = load_catalog(spark, small_folder).compute("stage_sales", to_store=True)
    union_plan = get_physical_plan(df).partition("\n\n")[0].partition("Union")[2]
    unique_plan, duplicates_plan = re.split(r"\n   \+- ", union_plan)
    assert (
        "Scan" in unique_plan
        and "Sort" not in unique_plan
        and not SHUFFLE.search(unique_plan)
    )
    assert re.findall(r"\b(?:SortAggregate|Exchange)\b", duplicates_plan) == [
        "SortAggregate",
        "Exchange",
        "SortAggregate",
    ]


@pytest.fixture(scope="module")
def staged(spark, awkward_folder):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(partitioning, "FILE_ROWS", 100)
        return build_staged_catalog(spark, awkward_folder)


@pytest.mark.parametrize(
    "hashed_rows, join", [(10**6, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_price_join_avoids_shuffle_with_or_without_date_window(
    staged, monkeypatch, hashed_rows, join
):
    monkeypatch.setattr(catalog, "HASHED_BUCKET_ROWS", hashed_rows)
    assert staged.table("stage_sales").layout().buckets > 1
    for window in (None, DateWindow.resolve(staged.source, day(60), day(100))):
        fact_df = staged.compute(FACT_TABLE, window)
        assert join in get_physical_plan(fact_df) and not SHUFFLE.search(
            get_physical_plan(fact_df)
        )
        assert_same_rows(
            collect_rows(fact_df),
            collect_rows(Catalog(staged.source).compute(FACT_TABLE, window)),
        )


def test_fact_is_written_from_staging_without_shuffle(staged, monkeypatch):
    original_write, plans = names.write_buckets, []
    monkeypatch.setattr(partitioning, "FILE_ROWS", 100)
    monkeypatch.setattr(
        names,
        "write_buckets",
        lambda *args: (plans.append(get_physical_plan(args[0])), original_write(*args)),
    )
    written_df = staged.table(FACT_TABLE).overwrite(staged.compute(FACT_TABLE))
    assert "md5" in plans[0] and not SHUFFLE.search(plans[0])
    assert_same_rows(
        collect_rows(written_df), collect_rows(Catalog(staged.source).read(FACT_TABLE))
    )
    assert not SHUFFLE.search(
        get_physical_plan(
            shelf_availability(staged.table(FACT_TABLE).by_bucket().read())
        )
    )


def test_join_after_upsert_shuffles_only_when_bucket_counts_differ(spark, tmp_path):
    def make_df(days: range, units: int):
        rows = [
            (day(offset), f"item {item}", units) for offset in days for item in range(9)
        ]
        return create_local_df(spark, rows, "day date, item string, units int")

    def make_bucketed_table(name: str, num_buckets: int) -> ParquetTable:
        layout = Partitioning("day", 7, bucketed_by=["item"], buckets=num_buckets)
        table = ParquetTable(spark, f"{tmp_path}/it's {name}", layout)
        table.overwrite(make_df(range(10), 1))
        return table.by_bucket()

    upserted_table = make_bucketed_table("changed", 4)
    upserted_table.upsert(make_df(range(9, 12), 5), ["day", "item"])
    for num_buckets in (4, 3):
        other_df = (
            make_bucketed_table(f"other {num_buckets}", num_buckets)
            .read_slices([day(0)])
            .select("item")
        )
        joined_df = upserted_table.read().join(other_df.hint("merge"), "item")
        assert Counter(row.units for row in joined_df.collect()) == {1: 81, 5: 27}
        assert bool(SHUFFLE.search(get_physical_plan(joined_df))) == (num_buckets != 4)


def test_long_history_write_uses_more_tasks_than_buckets_without_extra_files(
    spark, tmp_path
):
    spark_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = clone_session(spark, spark_conf)
    rows = [
        (day(offset), "north", f"item {item}")
        for offset in range(10)
        for item in range(40)
    ]
    layout = Partitioning("day", 1, bucketed_by=["store", "item"], buckets=3)
    written_df = ParquetTable(session, str(tmp_path), layout).overwrite(
        create_local_df(session, rows, "day date, store string, item string")
    )
    task_ids = [re.search(r"/part-(\d+)", file)[1] for file in written_df.inputFiles()]
    assert len(task_ids) == 10 * 3 and len(set(task_ids)) > 10
    assert_same_rows(collect_rows(written_df), rows)


def test_duplicate_staged_price_fails_priced_sales_view(spark, tmp_path):
    source = make_source(
        spark,
        14,
        [make_sale(0, 1), make_sale(1, 1), make_sale(8, 1)],
        [make_price(0, "2")],
    )
    warehouse = Warehouse(source, str(tmp_path))
    prices_df = warehouse.compute("stage_prices")
    warehouse.table("stage_prices").overwrite(prices_df.union(prices_df))
    _, view_result, fact_result = build(
        warehouse, ["stage_sales", "sales_with_prices", FACT_TABLE], strict=True
    )
    assert (view_result.summary(), fact_result.status) == (
        ("sales_with_prices", "FAIL", 5, 4),
        "SKIPPED",
    )


@pytest.mark.parametrize(
    "volume, span, buckets",
    [
        (Volume(0, 0), 28, 1),
        (Volume(33_000_000, 45_000), 28, 8),
        (Volume(200_000_000, 250_000), 7, 8),
        (Volume(10**12, 10**9), 1, 2048),
    ],
)
def test_partition_span_and_bucket_count_adapt_to_volume(volume, span, buckets):
    daily_layout = Partitioning("day", bucketed_by=["item"]).fitted(
        lambda: volume, cores=8
    )
    assert (daily_layout.span, daily_layout.buckets) == (span, buckets)
    assert Partitioning("day", 5).fitted(None, cores=8) == Partitioning("day", 5)
    weekly_layout = Partitioning("week", bucketed_by=["item"], row_days=7).fitted(
        lambda: volume, cores=8
    )
    assert (weekly_layout.span, weekly_layout.buckets) == (7 * span, buckets)


def test_weekly_prices_match_sales_bucket_count_with_fewer_partitions(staged):
    sales_layout = staged.table("stage_sales").layout()
    prices_layout = staged.table("stage_prices").layout()
    assert (prices_layout.span, prices_layout.buckets) == (
        7 * sales_layout.span,
        sales_layout.buckets,
    )


def test_volume_estimate_is_robust_to_skewed_and_sparse_days(spark):
    days = [*range(10)] * 20 + [0] * 100 + list(range(100, 150))
    assert Volume.of(create_local_df(spark, zip(days), "d int"), "d") == Volume(350, 20)


def test_upsert_repartitions_table_with_oversized_partitions(
    spark, tmp_path, monkeypatch
):
    def make_df(day_offset: int, num_items: int):
        return spark.range(num_items).withColumn("day", lit(day(day_offset)))

    monkeypatch.setattr(partitioning, "PERIOD_ROWS", 100)
    table = ParquetTable(spark, str(tmp_path), Partitioning("day"))
    table.overwrite(make_df(0, 3), {"reached": 1})
    assert table.layout().span == 28
    table.upsert(make_df(1, 500), ["day", "id"])
    assert (table.layout().span, table.read().count(), table.notes()) == (
        1,
        503,
        {"reached": 1},
    )
    assert table.changed_since(1) == {day(1)}
