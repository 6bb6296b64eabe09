"""Percentiles of fact table measures, for outlier detection.

Units and prices have such low cardinality that value counts reduce the data as much as a quantile
sketch would. The counts also stay distributed across all tasks, whereas a category's sketches
would be merged in a single task. The resulting percentiles are exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit

from shelfcast.operators.frames import join_dimension, with_running_total
from shelfcast.operators.star import NO_FILTERS, Filters, StarSchema

PERCENTILES = (25, 50, 75, 95, 99)
MEASURES = {
    "units": "units_sold",
    "price": "sell_price",
    "revenue": "revenue_amount_usd",
}


def value_quantiles(
    star: StarSchema,
    filters: Filters = NO_FILTERS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per category and measure."""
    measures = [col(column).alias(measure) for measure, column in MEASURES.items()]
    value_counts = (
        star.sales(filters, "cat_id")
        .unpivot("cat_id", measures, "measure", "value")
        .where(col("value").isNotNull())
        .groupBy("cat_id", "measure", "value")
        .count()
        .withColumn("group", concat_ws(":", "measure", "cat_id"))
    )
    running_totals = with_running_total(
        value_counts, ["group", "value"], "count", "place", "through"
    )
    group_stats = running_totals.groupBy("group").agg(
        F.sum("count").alias("value_count"),
        F.min(col("through") - col("count")).alias("in_earlier_groups"),
    )
    cumulative_count = col("through") - col("in_earlier_groups")
    threshold = col("percentile") * col("value_count")
    return (
        join_dimension(running_totals, group_stats, "group", "place")
        .withColumn("percentile", explode(lit(list(percentiles))))
        .where(
            (100 * (cumulative_count - col("count")) < threshold)
            & (threshold <= 100 * cumulative_count)
        )
        .select(
            "cat_id",
            "measure",
            "percentile",
            "value_count",
            col("value").cast("double").alias("approx_value"),
        )
    )
