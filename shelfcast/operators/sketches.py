"""Approximate distinct counts from mergeable HyperLogLog sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from shelfcast.functions.dates import month_start
from shelfcast.operators.frames import join_dimension
from shelfcast.operators.star import FACT_KEY

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14


def daily_activity_sketches(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Count rows with sales per state and date, and sketch their items and item-store pairs."""
    positive_sales = sales.where((col("units_sold") > 0) & col("sale_date").isNotNull())
    positive_sales = positive_sales.select(FACT_KEY)
    return (
        join_dimension(
            positive_sales,
            stores.select("store_id", "state_id"),
            "store_id",
            "sale_date",
        )
        .groupBy("sale_date", "state_id")
        .agg(
            count("*").alias("selling_rows"),
            hll_sketch_agg(xxhash64("item_id"), SKETCH_BITS).alias("items"),
            hll_sketch_agg(xxhash64("item_id", "store_id"), SKETCH_BITS).alias(
                "series"
            ),
        )
    )


def active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active items and item-store pairs per state and month from daily sketches.

    Daily distinct counts are not additive, but their sketches can be merged. A null grouping
    column marks the total across all its values.
    """
    return (
        sketches.select("*", month_start("sale_date"))
        .cube("state_id", "month_start")
        .agg(
            F.sum("selling_rows").alias("selling_rows"),
            hll_sketch_estimate(hll_union_agg("items")).alias("approx_items"),
            hll_sketch_estimate(hll_union_agg("series")).alias("approx_series"),
        )
    )
