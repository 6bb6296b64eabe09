"""Tests for surrogate keys, exact rounding, list filters and generic DataFrame helpers."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, when

from shelfcast.functions.filters import is_in
from shelfcast.functions.keys import surrogate_key
from shelfcast.functions.numbers import floor_at_zero, rounded_ratio
from shelfcast.operators.frames import (
    aggregate_with_total,
    join_dimension,
    create_local_df,
    with_running_total,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows


def test_surrogate_keys_are_stable(spark):
    row = ("FOODS_1_001", "CA_1", date(2011, 1, 29), None)
    keys = create_local_df(
        spark, [row], "item string, store string, day date, missing string"
    ).select(
        surrogate_key("item"),
        surrogate_key("item", "store", "day"),
        surrogate_key("missing"),
    )
    assert tuple(keys.first()) == (
        "06ef1c5f6d53f4acee04234d5c1d0e45",
        "67f52be5c3c195187bc1b2787555a23f",
        "f14cc5cdce0420f4a5a6b6d9d7b85f39",
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(-(10**14), 10**14, places=4), st.integers(-(10**13), 10**13)
        ),
        min_size=50,
    )
)
def test_rounded_ratio_equals_exact_arithmetic(spark, pairs):
    just_below_half = (Decimal("49999999999.9999"), 10**13)
    pairs = [
        *pairs,
        just_below_half,
        (Decimal("1.005"), 1),
        (Decimal("-2.01"), 2),
        (Decimal(1), 0),
    ]
    with localcontext(prec=60):
        expected = [
            (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if b else None
            for a, b in pairs
        ]
    df = create_local_df(spark, pairs, "a decimal(31,4), b bigint")
    assert [
        row[0] for row in df.select(rounded_ratio("a", "b", 2)).collect()
    ] == expected


def test_floor_at_zero_preserves_null(spark):
    df = create_local_df(spark, [(-0.5,), (2.0,), (None,)], "x double")
    assert collect_rows(df.select(floor_at_zero("x"))) == [(0.0,), (2.0,), (None,)]


@pytest.mark.parametrize(
    "value", ["d_1", "d_1 ", "", "it's", "back\\slash", "${x}", "é🍎", "a\n"]
)
def test_is_in_matches_strings_exactly(spark, value):
    df = create_local_df(
        spark, [(value,), (value + "x",), ("D_1",), (None,)], "code string"
    )
    assert collect_rows(df.where(is_in("code", [value]))) == [(value,)]
    assert df.where(is_in("code", [])).isEmpty()


def test_join_dimension_broadcasts_small_dimension_and_salts_large_one(spark):
    hot_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    fact_df = spark.range(3000).select("id", hot_key.alias("key"))
    dim_df = spark.range(40).select(
        col("id").alias("key"), (col("id") * 2).alias("label")
    )
    broadcast_df = join_dimension(fact_df, dim_df, "key", "id")
    salted_df = join_dimension(fact_df, dim_df, "key", "id", broadcast_bytes=100)

    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "_salt" not in get_physical_plan(broadcast_df)
    assert "_salt" in get_physical_plan(salted_df)
    for joined_df in (broadcast_df, salted_df):
        assert_same_rows(
            collect_rows(joined_df), collect_rows(fact_df.join(dim_df, "key"))
        )


def test_running_total_accumulates_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [(key, key * 7 % 13 - 3) for key in range(500)]
    df = create_local_df(session, values, "key int, value int")
    expected, total = [], 0
    for rank, (key, value) in enumerate(
        sorted(values, key=lambda row: (-row[1], row[0])), 1
    ):
        total += value
        expected.append((key, value, rank, total))
    ranked = with_running_total(df, [desc("value"), "key"], "value", "rank", "total")
    assert_same_rows(collect_rows(ranked), expected)


def test_total_row_is_distinct_from_null_group(spark):
    df = create_local_df(spark, [("a", 1), (None, 2)], "key string, value int")
    totals = aggregate_with_total(df, "key", count("value"))
    assert_same_rows(
        collect_rows(totals), [("a", False, 1), (None, False, 1), (None, True, 2)]
    )
    assert collect_rows(aggregate_with_total(df.limit(0), "key", count("value"))) == [
        (None, True, 0)
    ]
