"""Generic data quality checks that return violations. An empty result means the check passed."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    pmod,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

from shelfcast.functions.filters import is_in
from shelfcast.operators.frames import stack
from shelfcast.session import stored

# A 64-bit mask has a bit for each of 2 ** 6 consecutive days.
DAY_MASK_BITS = 6
LISTED_SUSPECTS = 10_000
BROADCAST_SUSPECTS = 1_000_000


class Relationship(NamedTuple):
    child: str
    child_column: str
    parent: str
    parent_column: str


def is_out_of_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
) -> Column:
    """Return a predicate for values outside one- or two-sided bounds. Nulls are not flagged."""
    value, out_of_range = col(column), lit(False)
    if low is not None:
        out_of_range |= value < low if inclusive else value <= low
    if high is not None:
        out_of_range |= value > high if inclusive else value >= high
    return out_of_range


def is_unexpected(
    column: str, allowed_values: Sequence, allow_null: bool = True
) -> Column:
    """Return a predicate for values not in `allowed_values`."""
    return coalesce(~col(column).isin(list(allowed_values)), lit(not allow_null))


def find_rule_violations(
    rows: DataFrame, rules: Mapping[str, Column], label_column: str = "rule_name"
) -> DataFrame:
    """Return one row per input row and violated rule. Each rule is true for invalid rows."""
    violated_rules = array(
        *[when(violation, name) for name, violation in rules.items()]
    )
    has_violation = coalesce(*[when(violation, True) for violation in rules.values()])
    return rows.where(has_violation).select(
        explode(array_compact(violated_rules)).alias(label_column), "*"
    )


def find_null_values(
    rows: DataFrame, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Return one row per null value in `columns`, after applying the optional `where` filter."""
    filtered_df = rows if where is None else rows.where(where)
    return find_rule_violations(
        filtered_df, {name: col(name).isNull() for name in columns}, "column_name"
    )


def duplicate_keys(
    rows: DataFrame, key: Sequence[str], value: str | None = None
) -> DataFrame:
    """Return duplicate keys with their row counts and, optionally, a distinct count of `value`."""
    aggregations = [count("*").alias("row_count")]
    if value is not None:
        aggregations.append(count_distinct(value).alias("distinct_values"))
    return rows.groupBy(*key).agg(*aggregations).where(col("row_count") > 1)


def duplicate_keys_by_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run `duplicate_keys` with a hash prefilter, for large tables expected to have unique keys.

    The prefilter shuffles 64-bit hashes instead of full keys. If the key includes a date, 64 days
    share a hash and each sets one bit in a bitmask, so each series is partially aggregated before
    the shuffle. Full keys are compared only for hashes with more rows than set bits, which keeps
    the result exact.
    """
    date_column = next(
        (name for name, dtype in rows.select(*key).dtypes if dtype == "date"), None
    )
    epoch_day = coalesce(unix_date(date_column), lit(0)) if date_column else lit(0)
    other_key_columns = [name for name in key if name != date_column]
    bucket_hash = xxhash64(*other_key_columns, shiftright(epoch_day, DAY_MASK_BITS))
    hashed_df = rows.select(*key, bucket_hash.alias("_hash"))
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(epoch_day, 1 << DAY_MASK_BITS)
    )
    distinct_days = bit_count(bit_or(day_bit)) if date_column else lit(1)
    buckets_df = hashed_df.groupBy("_hash").agg(
        (count("*") > distinct_days).alias("is_suspect")
    )
    suspects_df = stored(buckets_df.where("is_suspect").select("_hash"), "suspects")
    if (suspect_count := suspects_df.count()) <= LISTED_SUSPECTS:
        # Unlike a join, an IN predicate can be pushed down through any joins upstream of `rows`.
        hash_filter = is_in(
            "_hash", [row[0] for row in suspects_df.collect()] if suspect_count else []
        )
        return duplicate_keys(hashed_df.where(hash_filter), key)
    if suspect_count <= BROADCAST_SUSPECTS:
        suspects_df = broadcast(suspects_df)
    return duplicate_keys(hashed_df.join(suspects_df, "_hash", "left_semi"), key)


def find_orphans(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """Return non-null foreign key values missing from the parent, with their row counts.

    Both sides are reduced to distinct values first to avoid join skew.
    """
    value_counts_df = child.groupBy(col(child_column).alias("value")).agg(
        count("*").alias("row_count")
    )
    return find_orphans_from_counts(
        value_counts_df, parent, parent_column or child_column
    )


def find_orphans_from_counts(
    values: DataFrame, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the `find_orphans` result from pre-aggregated child `value` and `row_count` rows."""
    parent_keys_df = parent.select(col(parent_column).alias("value")).distinct()
    orphans_df = values.where(col("value").isNotNull()).join(
        parent_keys_df, "value", "left_anti"
    )
    return orphans_df.select(
        col("value").cast("string").alias("orphan_value"), "row_count"
    )


def find_all_orphans(
    tables: Callable[[str], DataFrame], relationships: Mapping[str, Relationship]
) -> DataFrame:
    """Return orphaned foreign keys for each relationship, using one scan per table and no joins.

    Child and parent columns must have the same type because they are compared as strings.
    """
    column_refs = [ref for rel in relationships.values() for ref in (rel[:2], rel[2:])]

    def unpivot_keys(table: str) -> DataFrame:
        columns_by_index = {
            str(index): column
            for index, (name, column) in enumerate(column_refs)
            if name == table
        }
        string_columns = [
            col(column).cast("string").alias(index)
            for index, column in columns_by_index.items()
        ]
        return (
            tables(table)
            .select(string_columns)
            .unpivot([], list(columns_by_index), "end", "value")
        )

    ref_index = col("end").cast("int")
    relationship_name = get(lit(list(relationships)), "place").alias("relationship")
    return (
        stack(map(unpivot_keys, dict(column_refs)))
        .where(col("value").isNotNull())
        .groupBy(shiftright(ref_index, 1).alias("place"), "value")
        .agg(
            count("*").alias("row_count"),
            F.max(ref_index % 2 == 1).alias("is_in_parent"),
        )
        .where(~col("is_in_parent"))
        .select(relationship_name, col("value").alias("orphan_value"), "row_count")
    )


def find_unexpected_values(
    rows: DataFrame, allowed_values: Mapping[str, Sequence], allow_null: bool = True
) -> DataFrame:
    """Return the values outside each column's allowed set, with their row counts."""
    rules = {
        name: is_unexpected(name, values, allow_null)
        for name, values in allowed_values.items()
    }
    bad_value = coalesce(
        *[
            when(col("column_name") == name, col(name).cast("string"))
            for name in allowed_values
        ]
    )
    return (
        find_rule_violations(rows, rules, "column_name")
        .groupBy("column_name", bad_value.alias("bad_value"))
        .agg(count("*").alias("row_count"))
    )
