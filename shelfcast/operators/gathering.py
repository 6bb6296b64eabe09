"""Co-partition data in one shuffle, sized by row count, for reuse by later aggregations and joins.

Partial aggregation does not help when keys are nearly unique: it spills a task's entire input and
then shuffles just as much data. Sales also compress so well that partitions sized by bytes hold
more rows than fit in memory. Large inputs are therefore counted and repartitioned first.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    pmod,
    try_element_at,
    unix_date,
)

from shelfcast.operators.frames import create_empty_df, stack
from shelfcast.session import clone_session

TASK_COLUMN = "_task"
# This many sales rows use about 300 MB in a task's hash tables or sort buffer.
TASK_ROWS = 1_000_000
SMALL_BYTES = 1 << 20
# A Parquet split of this size holds up to two million sales rows, about 300 MB at shuffle write.
SPLIT_BYTES = 8 << 20
BLOCK_DAYS = 28
# Each batch of periods adds a branch to the query plan, which must stay small enough to optimize.
MAX_BATCHES = 128
_UNDATED_BLOCK = -(1 << 32)

Copartitioner = Callable[[DataFrame], DataFrame]


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated input size is below `SMALL_BYTES`, without running a job."""
    return _estimate_input_bytes(rows) < SMALL_BYTES


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run `read` with input splits small enough for their rows to fit in task memory.

    A task that writes more than 200 shuffle partitions sorts its rows first. A default-sized split
    does not fit in memory, so nearly all rows would spill and be written twice. A scan takes its
    split size from the session that created it, so the read uses a cloned session. The union binds
    the result back to `spark` without affecting its other scans.
    """
    rows = read(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if min(max_partition_bytes, _estimate_input_bytes(rows)) <= SPLIT_BYTES:
        return rows
    read_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
    )
    return create_empty_df(spark, rows.schema).union(read(read_session))


def tasks_for_count(spark: SparkSession, count: int) -> int:
    """Return the task count that fits `count` rows in memory, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(count / TASK_ROWS / cores), 1)


def estimate_num_tasks(rows: DataFrame, weight: int = 1) -> int | None:
    """Estimate the number of tasks needed for `rows`, or return None if the input is small.

    `rows` should be cheap to count. `weight` is the row width relative to a sales row.
    """
    return (
        None
        if is_small(rows)
        else tasks_for_count(rows.sparkSession, weight * rows.count())
    )


def get_task_columns(*dfs: DataFrame) -> list[str]:
    """Return `[TASK_COLUMN]` if every DataFrame has it from co-partitioning, otherwise `[]`."""
    return [TASK_COLUMN] if all(TASK_COLUMN in df.columns for df in dfs) else []


def join_copartitioned(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join two DataFrames, avoiding a shuffle if the same `Copartitioner` was applied to both.

    Such partitions are sized to fit in memory, so a hash join is used and neither side is sorted.
    """
    task_cols = get_task_columns(left, right)
    return left.join(
        right.hint("shuffle_hash") if task_cols else right, [*key, *task_cols], how
    )


def batch_periods(
    periods: Sequence[str], period_rows: int, num_tasks: int
) -> list[Sequence[str]]:
    """Split periods into batches that each fit in memory across `num_tasks` tasks.

    Returns an empty list if more than `MAX_BATCHES` would be needed.
    """
    batch_size = max(num_tasks * TASK_ROWS // max(period_rows, 1), 1)
    batches = [
        periods[start : start + batch_size]
        for start in range(0, len(periods), batch_size)
    ]
    return batches if len(batches) <= MAX_BATCHES else []


def union_batches(batches: Iterable[DataFrame], buckets: int) -> DataFrame:
    """Union batches with one partition per batch and bucket, marking the result as co-partitioned.

    Coalescing hides the bucketing from the union, which would otherwise merge buckets with the
    same ID into one partition.
    """
    return stack(batch.coalesce(buckets) for batch in batches).withColumn(
        TASK_COLUMN, lit(0)
    )


@dataclass(frozen=True)
class Grouping:
    """Partitioning scheme that co-locates rows by date block and hash bucket.

    Each block spans `days` days, and `key` is hashed into `shares` buckets. Blocks are assigned in
    date order to evenly sized partitions. Each date therefore spans few partitions regardless of
    history length, so its rows compress well and can be aggregated locally.
    """

    key: Sequence[str]
    days: int = BLOCK_DAYS
    shares: int = 1 << 16

    @classmethod
    def of_files(
        cls, key: Sequence[str], span: int, buckets: int, daily_rows: int
    ) -> "Grouping":
        """Create a grouping that co-locates each bucket of a `span`-day period, several per task."""
        max_periods = TASK_ROWS // 3 // max(span * daily_rows // buckets, 1)
        return cls(key, span * max(min(max_periods, BLOCK_DAYS // span), 1), buckets)

    def block(self, day: str) -> Column:
        """Return the block ID for the date column `day`. Null dates get a dedicated block."""
        return coalesce(floor(unix_date(day) / self.days), lit(_UNDATED_BLOCK))

    def fitted(
        self, *dfs: DataFrame, day: str = "sale_date", weight: int = 1
    ) -> Copartitioner:
        """Count rows per block and return a `Copartitioner` fitted to that distribution.

        The returned function adds `TASK_COLUMN` and repartitions by it, or is a no-op if all inputs
        are small. Aggregations that also group by `get_task_columns` need no further shuffle, nor
        do joins on that column between outputs of the same `Copartitioner`. `weight` is the row
        width relative to a sales row.
        """
        if all(map(is_small, dfs)):
            return lambda rows: rows
        block = self.block(day)
        block_sizes = {_UNDATED_BLOCK: 1}
        tagged_blocks = stack(
            df.select(block.alias("block"), lit(side).alias("side"))
            for side, df in enumerate(dfs)
        )
        for block_id, _, count in sorted(
            tagged_blocks.groupBy("block", "side").count().collect()
        ):
            block_sizes[block_id] = max(block_sizes.get(block_id, 0), count)
        *offsets, total = accumulate(block_sizes.values(), initial=0)
        num_tasks = tasks_for_count(tagged_blocks.sparkSession, weight * total)

        def lookup_by_block(values: Iterable[int]) -> Column:
            pairs = ", ".join(
                f"{n}L, {value}L" for n, value in zip(block_sizes, values, strict=True)
            )
            return try_element_at(expr(f"map({pairs})"), block)

        hash_fraction = pmod(F.hash(*self.key), lit(self.shares)) / self.shares
        # Blocks not seen during fitting are hash-distributed across all partitions.
        position = coalesce(
            (
                lookup_by_block(offsets)
                + lookup_by_block(block_sizes.values()) * hash_fraction
            )
            / total,
            hash_fraction,
        )
        task_id = (position * num_tasks).cast("int")
        return lambda rows: rows.withColumn(TASK_COLUMN, task_id).repartitionById(
            num_tasks, col(TASK_COLUMN)
        )
