"""Test sketches, percentiles and store segments against exact computations on the same rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from shelfcast.operators import quantiles, segments, sketches
from shelfcast.queries import analytics
from shelfcast.queries.statements import load_sql_statements
from tests.builders import make_catalog, day, make_sale
from tests.comparison import connect

FOLDERS = ["medium_folder", "awkward_folder", "empty_folder"]


def star_rows(folder: str, columns: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({load_sql_statements()['star_rows']})"
        ).fetchall()


@pytest.mark.parametrize("tables", FOLDERS)
def test_approx_active_counts_are_within_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pairs_by_group = defaultdict(list)
    rows = star_rows(folder, "state_id, month_start, units_sold, item_id, store_id")
    for state, month, units, *pair in rows:
        for group_key in product([state, None], [month, None]) if units > 0 else []:
            pairs_by_group[group_key].append(tuple(pair))

    estimates = analytics.approx_active_counts(spark, folder).collect()
    assert len(estimates) == len(pairs_by_group)
    for row in estimates:
        pairs = pairs_by_group[row.state_id, row.month_start]
        assert row.selling_rows == len(pairs)
        assert row.approx_items == pytest.approx(len(dict(pairs)), rel=0.05, abs=2)
        assert row.approx_series == pytest.approx(len(set(pairs)), rel=0.05, abs=2)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS item_id",
        "'north' AS store_id",
        f"date_add(DATE '{day(0)}', int(id % 3)) AS sale_date",
        "1 AS units_sold",
    )
    sketches_df = sketches.daily_activity_sketches(
        sales_df, make_catalog(spark, 1, [make_sale(0, 1)]).read("dim_store")
    )
    assert max(len(row["items"]) for row in sketches_df.collect()) < 17_000
    assert sketches.active_counts(sketches_df).first().approx_items == pytest.approx(
        200_000, rel=0.03
    )


@pytest.mark.parametrize("tables", FOLDERS)
def test_approx_quantiles_have_expected_rank(spark, request, tables):
    folder = request.getfixturevalue(tables)
    values = defaultdict(list)
    columns = ", ".join(["cat_id", *quantiles.MEASURES.values()])
    for category, *measures in star_rows(folder, columns):
        for measure, value in zip(quantiles.MEASURES, measures, strict=True):
            if value is not None:
                values[category, measure].append(float(value))

    estimates = analytics.approx_value_quantiles(spark, folder).collect()
    assert len(estimates) == len(values) * len(quantiles.PERCENTILES)
    for row in estimates:
        sorted_values = sorted(values[row.cat_id, row.measure])
        lower_rank = bisect_left(sorted_values, row.approx_value)
        upper_rank = bisect_right(sorted_values, row.approx_value)
        assert row.value_count == len(sorted_values) and lower_rank < upper_rank
        assert (
            100 * lower_rank < row.percentile * len(sorted_values) <= 100 * upper_rank
        )


@pytest.mark.parametrize("tables", ["medium_folder", "awkward_folder"])
def test_store_segments_converge_and_are_ordered_by_volume(spark, request, tables):
    folder = request.getfixturevalue(tables)
    daily_units = defaultdict(Counter)
    for store, date, units in star_rows(folder, "store_id, sale_date, units_sold"):
        daily_units[store][date] += units

    stores = analytics.store_segments(spark, folder).collect()
    assert len(stores) == len(daily_units)
    for store in stores:
        totals = np.array(list(daily_units[store.store_id].values()))
        volatility = totals.std() / totals.mean() if totals.mean() > 0 else 0
        assert store[2:5] == pytest.approx((len(totals), totals.mean(), volatility))

    points = np.array([(store.mean_daily_units, store.volatility) for store in stores])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([store.segment for store in stores])
    assert set(labels) == set(range(1, min(4, len(stores)) + 1))
    centroids = [
        tuple(points[labels == label].mean(axis=0)) for label in sorted(set(labels))
    ]
    assert centroids == sorted(centroids)
    for point, label in zip(points, labels, strict=True):
        distances = [math.dist(point, centroid) for centroid in centroids]
        assert distances[label - 1] <= min(distances) + 1e-9


@pytest.mark.parametrize(
    "units, wanted", [([], []), ([3, 3], [1, 1]), ([9, 1, 5, 1], [3, 1, 2, 1])]
)
def test_stores_with_identical_sales_share_a_segment(spark, units, wanted):
    catalog = make_catalog(
        spark,
        1,
        [make_sale(0, units_sold, store=str(n)) for n, units_sold in enumerate(units)],
    )
    segments_df = segments.store_segments(
        catalog.read("stage_sales"), catalog.read("dim_store")
    )
    assert [
        store.segment for store in segments_df.orderBy("store_id").collect()
    ] == wanted
