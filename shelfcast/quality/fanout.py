"""Detect join fan-out caused by duplicate keys in a price table.

Prices are aggregated by key before the join to sales, so the fan-out is never materialized,
regardless of the number of duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from shelfcast.functions.numbers import MONEY, or_zero
from shelfcast.operators.staging import PRICE_KEY
from shelfcast.quality.checks import FAIL, PASS


def price_fanout(priced_sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Return sales that match multiple price rows, with the units and revenue the join would add.

    `priced_sales` has one row per sale, with its fiscal week and correct revenue. All `prices` rows
    are counted, including exact duplicates. An empty result means the prices are safe to join.
    """
    duplicate_prices = (
        prices.groupBy(PRICE_KEY)
        .agg(
            count("*").alias("joined_rows"),
            count_distinct("sell_price").alias("distinct_prices"),
            F.sum("sell_price").alias("summed_prices"),
        )
        .where(col("joined_rows") > 1)
    )
    units = col("units_sold")
    extra_revenue = units * col("summed_prices") - or_zero("revenue_amount_usd")
    return priced_sales.join(duplicate_prices, PRICE_KEY).select(
        "item_id",
        "store_id",
        "sale_date",
        "joined_rows",
        "distinct_prices",
        (units * (col("joined_rows") - 1)).alias("extra_units"),
        extra_revenue.cast(MONEY).alias("extra_revenue_usd"),
    )


def fanout_parity(sales: DataFrame, fanout: DataFrame) -> DataFrame:
    """Return one row comparing the staged sales count (priced or not) with the post-join count."""
    extra_rows = fanout.agg(or_zero(F.sum(col("joined_rows") - 1))).scalar()
    staged_rows = col("staged_rows")
    priced_rows = col("priced_rows")
    return (
        sales.agg(count("*").alias("staged_rows"))
        .withColumn("priced_rows", staged_rows + extra_rows)
        .withColumn("status", when(priced_rows == staged_rows, PASS).otherwise(FAIL))
    )
