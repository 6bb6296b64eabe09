"""Infer shelf availability for each item and store from the presence of a sell price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when

SERIES_KEY = ("item_id", "store_id")


def shelf_availability(fact: DataFrame) -> DataFrame:
    """Return one row per interval of consecutive priced or unpriced rows for an item and store.

    A priced interval is `on_shelf`. An unpriced one is `never_stocked` if it is the only interval,
    `not_launched` if it is the first, `discontinued` if it is the last, and otherwise a `gap`.
    Price changes and missing dates do not end an interval.

    All steps reuse one partitioning by item and store, and rows per key are bounded by the calendar
    length. A bucketed scan of the fact table already has this partitioning and needs no shuffle.
    """
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("sale_date")
    is_priced = col("is_priced")
    intervals = (
        fact.withColumn("is_priced", col("sell_price").isNotNull())
        .withColumn("turns", is_priced != lag(is_priced).over(date_window))
        .withColumn("spell", count_if("turns").over(date_window))
        .groupBy(*SERIES_KEY, "spell", "is_priced")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            count("*").alias("fact_rows"),
            count_if(col("units_sold") > 0).alias("selling_days"),
            F.sum("units_sold").alias("total_units_sold"),
        )
    )
    is_first = col("spell") == 0
    is_last = col("spell") == F.max("spell").over(Window.partitionBy(*SERIES_KEY))
    status = (
        when(is_priced, "on_shelf")
        .when(is_first & is_last, "never_stocked")
        .when(is_first, "not_launched")
        .when(is_last, "discontinued")
        .otherwise("gap")
    )
    metric_cols = ("fact_rows", "selling_days", "total_units_sold")
    return intervals.select(
        *SERIES_KEY, "start_date", "end_date", status.alias("status"), *metric_cols
    )
