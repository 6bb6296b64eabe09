"""Joins and aggregations on large inputs reuse existing partitioning and return exact results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from shelfcast.forecasting import series
from shelfcast.operators import gathering
from shelfcast.operators.frames import aggregate_daily_groups, create_local_df
from shelfcast.plans import incremental, replay
from shelfcast.plans.catalog import Catalog
from shelfcast.plans.models import FACT_TABLE
from shelfcast.quality.reconciliation import find_fact_drift, verify_forecast
from shelfcast.queries import forecasts
from shelfcast.queries.context import load_catalog
from shelfcast.queries.statements import load_sql_statements
from shelfcast.session import clone_session
from tests.builders import calendar_row, day, loaded, make_price, make_sale, make_source
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    shuffled_columns,
)

STATEMENTS = load_sql_statements()


@pytest.fixture
def session(spark, as_if_large):
    """Return a session with auto-broadcast disabled, simulating a large retailer's price table."""
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def chain(session, monkeypatch):
    """Return a catalog of 40 items sold once a month for 16 months, about one month per task."""
    monkeypatch.setattr(gathering, "tasks_for_count", lambda spark, count: 16)
    day_offsets = range(0, 16 * 28, 28)
    sales = [
        make_sale(offset, 1, f"item {item}")
        for offset in day_offsets
        for item in range(40)
    ]
    return Catalog(make_source(session, list(map(calendar_row, day_offsets)), sales))


def test_staging_clusters_dates_into_balanced_partitions(chain):
    date_partitions = (
        chain.read("stage_sales").select("sale_date", spark_partition_id()).collect()
    )
    partition_ids = [partition_id for _, partition_id in date_partitions]
    assert len(date_partitions) == 16 * 40 and len(set(date_partitions)) <= 2 * 16
    assert max(map(partition_ids.count, partition_ids)) <= 50


def test_bitmask_distinct_counts_match_count_distinct(spark):
    dates = [
        None,
        *map(day, (-19_730, -19_729, -19_728, *range(45, 50), 110, 111, 112)),
    ]
    ids = [None, "", "a", "a", "A", "b"]
    rows = [
        (sale_date, group, item_id, ids[n % 3], n or None)
        for n, sale_date in enumerate(dates)
        for group in (None, "x")
        for item_id in ids[: 1 + n % 6]
    ]
    df = create_local_df(
        spark, rows, "day date, kind string, item string, store string, units int"
    )
    measures = [F.sum("units").alias("units"), F.count("*").alias("rows")]
    actual_df = aggregate_daily_groups(
        df, "day", ["kind"], measures, items=df.item, stores=df.store
    )
    expected_df = df.groupBy("day", "kind").agg(
        *measures, *map(count_distinct, ["item", "store"])
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def assert_counted_by_masks(session, folder: str, mart_name: str) -> None:
    mart_df = load_catalog(session, folder).read(mart_name)
    assert any(
        {"_first", "_member"} <= columns for columns in shuffled_columns(mart_df)
    )
    assert "count(distinct" not in get_physical_plan(
        mart_df
    ) and "Expand" not in get_physical_plan(mart_df)
    assert_matches_sql(mart_df, STATEMENTS[mart_name], folder)


def test_drift_detection_reuses_current_fact_partitioning(session):
    sales = [make_sale(0, 1), make_sale(1, 2), make_sale(30, 3), make_sale(40, 4)]
    prices = [make_price(4, "2")]
    stale_df = (
        Catalog(make_source(session, 45, sales, prices))
        .read(FACT_TABLE)
        .localCheckpoint()
    )
    sales += [make_sale(0, 5, loaded_at=loaded(9)), make_sale(2, 6)]
    source = make_source(
        session, 45, sales, [*prices, make_price(4, "3", loaded_at=loaded(44))]
    )
    drift_df = incremental.find_drift_from_source(stale_df, source)
    assert [
        gathering.TASK_COLUMN in columns for columns in shuffled_columns(drift_df)
    ] == [True] * 3
    assert_same_rows(
        actual := collect_rows(drift_df),
        collect_rows(find_fact_drift(stale_df, Catalog(source).read(FACT_TABLE))),
    )
    assert sorted(row[3] for row in actual) == ["missing", "price", "units"]


def test_daily_totals_join_and_aggregate_without_sort(session, awkward_folder):
    totals_df = load_catalog(session, awkward_folder).read("agg_sales_daily")
    assert "ShuffledHashJoin" in get_physical_plan(
        totals_df
    ) and "Sort" not in get_physical_plan(totals_df)
    assert_matches_sql(totals_df, STATEMENTS["agg_sales_daily"], awkward_folder)


def test_forecast_refresh_joins_prices_without_shuffling_staged_sales(
    session, awkward_folder, monkeypatch
):
    monkeypatch.setattr(forecasts, "refresh_forecast", lambda warehouse, mode: None)
    forecast_df = forecasts.forecast_refresh(session, awkward_folder)
    assert not any("store_id" in columns for columns in shuffled_columns(forecast_df))


def test_demand_is_not_reshuffled_per_forecast_origin(session, tmp_path, monkeypatch):
    original_checkpointed = series.checkpointed
    checkpointed_dfs = []
    for module in (replay, series):
        monkeypatch.setattr(
            module,
            "checkpointed",
            lambda df: checkpointed_dfs.append(df.select("*"))
            or original_checkpointed(df),
        )
    catalog = Catalog(
        make_source(session, 70, [make_sale(offset, 2) for offset in range(70)])
    )
    scored_df = replay.ForecastHistory(catalog, str(tmp_path), 2).publish(
        [day(60), day(65)]
    )
    assert collect_rows(scored_df.select("actual_units")) == [(2,)] * 4
    [_], [shuffle_columns] = map(shuffled_columns, checkpointed_dfs)
    assert shuffle_columns == {"series_id", "sale_date", "known"}


def test_price_join_shuffles_sales_without_week_column(session, awkward_folder):
    priced_df = load_catalog(session, awkward_folder).read("sales_with_prices")
    sales_columns, price_columns = shuffled_columns(priced_df)
    assert "wm_yr_wk" not in sales_columns and "sale_date" not in price_columns
    assert "SortMergeJoin" not in get_physical_plan(priced_df)


def test_actuals_aggregate_across_stores_without_extra_shuffle(session, awkward_folder):
    mart_df = load_catalog(session, awkward_folder).read("forecast_vs_actual")
    assert len(shuffled_columns(mart_df.where("series_type = 'actual'"))) == 2
    assert_matches_sql(mart_df, STATEMENTS["forecast_vs_actual"], awkward_folder)


def test_category_mart_shuffles_bitmasks_instead_of_item_day_rows(
    session, awkward_folder
):
    assert_counted_by_masks(session, awkward_folder, "sales_by_category")


def test_forecast_checks_aggregate_demand_once(spark):
    catalog = Catalog(make_source(spark, 7, [make_sale(0, -1), make_sale(1, 2)]))
    rows_read = spark.sparkContext.accumulator(0)
    demand_df = catalog.read("forecast_input")
    instrumented_df = demand_df.rdd.map(lambda row: rows_read.add(1) or row).toDF(
        demand_df.schema
    )
    results_df = verify_forecast(
        lambda name: instrumented_df if name == "forecast_input" else catalog.read(name)
    )
    assert ("input_clean", 1, "FAIL") in collect_rows(
        results_df
    ) and rows_read.value == 2


def test_fact_clusters_store_days_for_partial_aggregation(chain):
    partitions_df = chain.read(FACT_TABLE).select(
        "sale_date", "store_id", spark_partition_id()
    )
    assert len(set(collect_rows(partitions_df))) <= 2 * 16
    assert (
        collect_rows(chain.read("sales_by_store").select("active_item_count"))
        == [(40,)] * 16
    )
