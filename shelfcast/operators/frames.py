"""Shared DataFrame utilities designed to handle data skew."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count_if,
    date_add,
    date_sub,
    explode,
    getbit,
    grouping,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.filters import is_in
from shelfcast.functions.numbers import or_zero
from shelfcast.session import checkpointed

BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_CHANGES = 300_000
MASK_DAYS = 64
ROW_OVERHEAD_BYTES = 48
NUM_SALTS = 64


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, such as a run report, that can be read without Spark tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_local_df(spark, [], schema.toNullable().toDDL())


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df)
    return result


def prepend_labels(rows: DataFrame, **labels: str | None) -> DataFrame:
    """Prepend a literal string column for each label."""
    label_cols = [
        lit(value).cast("string").alias(name) for name, value in labels.items()
    ]
    return rows.select(*label_cols, "*")


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    *spread_by: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join a large DataFrame to a dimension, avoiding skew from hot keys.

    The dimension is checkpointed and its size estimated. A small dimension is broadcast, so `rows`
    is not shuffled. Otherwise the join is salted with a hash of the `spread_by` columns, which must
    vary within a key, and adaptive query execution splits any remaining skewed partitions.
    """
    dimension = checkpointed(dimension)
    row_bytes = octet_length(concat_ws(",", *dimension.columns)) + ROW_OVERHEAD_BYTES
    if dimension.agg(or_zero(F.sum(row_bytes))).first()[0] <= broadcast_bytes:
        return rows.join(broadcast(dimension), key)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(NUM_SALTS)))
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted_rows.join(salted_dimension, [key, "_salt"]).drop("_salt")


def join_changes(
    rows: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    how: str,
    day: str,
    change_counts: Mapping,
) -> DataFrame:
    """Left or left anti join a long history to its changes, shuffling only high-volume days.

    `change_counts` holds the number of changes for each value of `day`, a column of the join key.
    Changes for the lowest-volume days are broadcast, up to `BROADCAST_CHANGES` rows in total, so
    the history for those days is not shuffled.
    """
    days = sorted(change_counts.keys() - {None}, key=change_counts.get)
    running_totals = accumulate(map(change_counts.get, days))
    shuffle_days = [
        value
        for value, total in zip(days, running_totals, strict=True)
        if total > BROADCAST_CHANGES
    ]
    needs_shuffle = is_in(day, shuffle_days)
    broadcast_changes = broadcast(changes.where(col(day).isNotNull() & ~needs_shuffle))
    broadcast_joined = rows.where(~needs_shuffle.eqNullSafe(True)).join(
        broadcast_changes, list(key), how
    )
    if not shuffle_days:
        return broadcast_joined
    return broadcast_joined.unionByName(
        rows.where(needs_shuffle).join(changes.where(needs_shuffle), list(key), how)
    )


def rank_top_n(
    rows: DataFrame, order: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the top `count` rows by `order`, with a 1-based rank prepended as `rank_col`.

    Each task keeps only its local top rows, so the ranking window sees at most `count` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(count).select(row_number.alias(rank_col), "*")


def with_running_total(
    rows: DataFrame,
    order: Sequence[Column | str],
    value_col: str,
    rank_col: str,
    total_col: str,
) -> DataFrame:
    """Add a global row number and a running total of `value_col`, computed in parallel.

    `order` must define a total ordering. Rows are range-partitioned, and each partition adds the
    offsets from earlier partitions (one small row per partition) to its local count and sum. The
    checkpoint fixes the sampled range bounds, so both passes and any retried task see the same
    partitions.
    """
    partitioned = checkpointed(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            "_range",
            or_zero(F.sum("_rows").over(offset_window)).alias("_rows"),
            or_zero(F.sum("_sum").over(offset_window)).alias("_sum"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *rows.columns,
        (col("_rows") + F.count("*").over(running_window)).alias(rank_col),
        (col("_sum") + or_zero(F.sum(value_col).over(running_window))).alias(total_col),
    )


def aggregate_daily_groups(
    rows: DataFrame,
    day: str,
    group_cols: Sequence[str],
    measures: Sequence[Column],
    **distinct_cols: Column,
) -> DataFrame:
    """Compute `measures` and exact distinct counts of string columns per `day` and `group_cols`.

    A standard distinct count shuffles one row, with all the measures, per value and day. Encoding
    each value's days as a bitmask reduces this to one row per value for every 64 days.
    """
    agg_id = col("_kind")
    is_measure_row = col("_kind") == 0
    distinct_value = coalesce(
        *[when(agg_id == i, value) for i, value in enumerate(distinct_cols.values(), 1)]
    )
    bit_index = when(is_measure_row, 0).otherwise(
        or_zero(pmod(unix_date(day), lit(MASK_DAYS)))
    )
    expanded = rows.withColumn(
        "_kind", explode(sequence(lit(0), lit(len(distinct_cols))))
    )
    day_bits = expanded.select(
        date_sub(day, bit_index).alias("_first"),
        *group_cols,
        agg_id,
        distinct_value.alias("_member"),
        call_function("shiftleft", lit(1).cast("long"), bit_index).alias("_days"),
        *[
            when(is_measure_row, col(name)).alias(name)
            for name in rows.drop(day, *group_cols).columns
        ],
    )
    bitmasks = (
        day_bits.where(is_measure_row | col("_member").isNotNull())
        .groupBy("_first", *group_cols, "_kind", "_member")
        .agg(bit_or("_days").alias("_days"), *measures)
    )
    measure_cols = bitmasks.columns[bitmasks.columns.index("_days") + 1 :]
    return (
        bitmasks.withColumn("_place", explode(sequence(lit(0), lit(MASK_DAYS - 1))))
        .where(getbit("_days", "_place") == 1)
        .groupBy(date_add("_first", "_place").alias(day), *group_cols)
        .agg(
            *[
                F.max(when(is_measure_row, col(name))).alias(name)
                for name in measure_cols
            ],
            *[
                count_if(agg_id == i).alias(name)
                for i, name in enumerate(distinct_cols, 1)
            ],
        )
    )


def aggregate_with_total(rows: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Aggregate per `key` and overall in one pass; `is_total` marks the grand total row.

    A rollup of empty input has no grand total, so a padding row of nulls is added to guarantee
    one. The measures must therefore ignore nulls: count a column, not `*`.
    """
    padding = rows.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    return (
        rows.withColumn("_real", lit(True))
        .unionByName(padding, allowMissingColumns=True)
        .rollup(key)
        .agg(
            (grouping(key) == 1).alias("is_total"),
            F.max("_real").alias("_real"),
            *measures,
        )
        .where(col("is_total") | col("_real"))
        .drop("_real")
    )
