"""Separate the few rows with duplicate keys from the many with unique keys.

A single scan of the key columns counts the rows per key. Each block of 20 consecutive days in a
series shares one hash, with a 3-bit counter per day, so counts are combined before the shuffle.
Blocks that contain duplicates form a broadcast filter, which splits the rows without shuffling or
sorting them.

The filter has no false negatives. False positives can occur if hashes collide, if a counter in the
block overflows, or if there are so many duplicates that blocks must share filter slots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    try_sum,
    unix_date,
    when,
    xxhash64,
)

from shelfcast.session import stored

BLOCK_DAYS = 20
COUNTER_BITS = 3
# Maximum number of entries to broadcast. Each entry holds two longs.
FILTER_SLOTS = 2_000_000

_LOWEST_BITS = sum(1 << COUNTER_BITS * day for day in range(BLOCK_DAYS))
_DUPLICATE_MASK = (1 << COUNTER_BITS) - 2


def split_duplicate_candidates(
    df: DataFrame, series: Sequence[Column | str], day: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows known to be unique on `series` and date `day`, and possible duplicates.

    Nulls compare equal. `df` is scanned once eagerly and once per result, so it must not change.
    """
    epoch_day = unix_date(day)
    day_offset = pmod(epoch_day, lit(BLOCK_DAYS))
    block_key = xxhash64(*series, epoch_day - day_offset)
    shift = COUNTER_BITS * coalesce(day_offset, lit(0))
    increment = call_function("shiftleft", lit(1).cast("long"), shift)
    blocks = df.groupBy(block_key.alias("_slot")).agg(
        _repeats(try_sum(increment)).alias("_repeats")
    )
    blocks = stored(blocks.where(col("_repeats") != 0), "repeats")
    block_count = blocks.count()
    if block_count > BLOCK_DAYS * FILTER_SLOTS:
        return df.limit(0), df
    if block_count > FILTER_SLOTS:
        block_key = pmod(block_key, lit(FILTER_SLOTS))
        slot = pmod("_slot", lit(FILTER_SLOTS))
        blocks = blocks.groupBy(slot.alias("_slot")).agg(
            bit_or("_repeats").alias("_repeats")
        )

    flagged = df.withColumn("_slot", block_key).join(broadcast(blocks), "_slot", "left")
    counter = call_function("shiftright", coalesce("_repeats", lit(0)), shift)
    is_unique = counter.bitwiseAND(_DUPLICATE_MASK) == 0
    return flagged.where(is_unique).select(df.columns), flagged.where(
        ~is_unique
    ).select(df.columns)


def _repeats(counters: Column) -> Column:
    """Aggregate to a duplicate mask: clear each counter's low bit, or set all bits on overflow."""
    bit_planes = (
        shiftright(counters, bit).bitwiseAND(_LOWEST_BITS)
        for bit in range(COUNTER_BITS)
    )
    counter_sum = sum(
        bit_count(plane) * (1 << bit) for bit, plane in enumerate(bit_planes)
    )
    return when(
        counter_sum == count("*"), counters.bitwiseAND(~_LOWEST_BITS)
    ).otherwise(-1)
