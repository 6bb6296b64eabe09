"""Declarative data quality checks. Each compares one table metric against inclusive bounds.

Row-level checks are SQL aggregates. Stored tables collect them at write time and need no scan;
other tables compute them in a single scan. All foreign key checks share one value count pass.
Checks that need a shuffle or another table are scalar subqueries, which Spark runs concurrently.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    unix_date,
    when,
)

from shelfcast.errors import ChecksFailedError
from shelfcast.functions.filters import sql_list
from shelfcast.functions.numbers import or_zero, percent
from shelfcast.operators.frames import stack
from shelfcast.quality.summaries import Summary
from shelfcast.quality.violations import (
    duplicate_keys,
    duplicate_keys_by_hash,
    find_orphans_from_counts,
)
from shelfcast.session import checkpointed, releasing_shuffles, map_concurrently
from shelfcast.sources.tables import PASS_ROWS, ROW_COUNT

TableReader = Callable[[str], DataFrame]

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
SKIPPED = "SKIPPED"
RESULT_SCHEMA = (
    "table_name string, row_count bigint, check_name string, expected_min int, "
    "expected_max int, actual decimal(21,2), status string"
)


@dataclass(frozen=True)
class TableStats:
    """Precomputed SQL aggregates and column value counts, available without a table scan."""

    spark: SparkSession
    tallies: Mapping[str, int | None] = field(default_factory=dict)
    values: Mapping[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class CheckContext:
    """Inputs for computing a check's metric. `values` holds the `row_count` of each `value`."""

    name: str
    tables: TableReader
    row_count: Column
    tally: Column | None
    values: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return self.tables(self.name)


@dataclass(frozen=True)
class Check:
    """A data quality check. `measure` computes one metric and may read the tables in `needs`.

    Its context provides the integer SQL aggregate `tally` and the value counts of the column
    `values_of`. By default the metric is a violation count, and any violation fails the check.
    A null metric means there was no data to measure, and passes. A `whole_table` check covers all
    rows, even in an incremental build. An `own_job` check runs its own Spark job in a thread.
    """

    name: str
    measure: Callable[[CheckContext], Column]
    low: int | None = None
    high: int | None = 0
    severity: str = FAIL
    needs: tuple[str, ...] = ()
    whole_table: bool = False
    own_job: bool = False
    tally: str | None = None
    values_of: str | None = None


def row_rule(name: str, violation: str) -> Check:
    """Check that no row matches the SQL predicate `violation`."""
    return Check(name, lambda context: context.tally, tally=f"count_if({violation})")


def not_null(*columns: str, where: str = "true") -> list[Check]:
    """Return a not-null check per column, applied to rows matching the SQL predicate `where`."""
    return [
        row_rule(f"not_null({name})", f"`{name}` IS NULL AND ({where})")
        for name in columns
    ]


def in_range(column: str, low: float | None = None, high: float | None = None) -> Check:
    """Check that values are within inclusive bounds."""
    bounds = (
        (op, bound) for op, bound in (("<", low), (">", high)) if bound is not None
    )
    violation = " OR ".join(f"`{column}` {op} {bound}" for op, bound in bounds)
    return row_rule(f"within({column})", violation or "false")


def not_negative(*columns: str) -> list[Check]:
    """Return a non-negativity check per column."""
    return [in_range(name, low=0) for name in columns]


def bounded_by_dimension_size(column: str, dimension: str) -> Check:
    """Check that a member count is between 0 and the dimension's row count."""

    def measure(context: CheckContext) -> Column:
        dimension_size = context.tables(dimension).agg(count("*")).scalar()
        return context.rows.agg(
            count_if(~col(column).between(0, dimension_size))
        ).scalar()

    return Check(f"within({column})", measure, needs=(dimension,))


def accepted_values(column: str, allowed: Sequence, allow_null: bool = True) -> Check:
    """Check that values belong to the allowed set."""
    violation = f"coalesce(`{column}` NOT IN ({sql_list(allowed)}), {not allow_null})"
    return row_rule(f"accepted_values({column})", violation)


def _sum_row_counts(counts: DataFrame) -> Column:
    return counts.agg(or_zero(F.sum("row_count"))).scalar()


def unique(*key: str, large: bool = False) -> Check:
    """Check uniqueness by counting rows with a duplicate key. If `large`, compare hashes first."""
    find_duplicates = duplicate_keys_by_hash if large else duplicate_keys
    name = f"unique({', '.join(key)})"
    return Check(
        name,
        lambda context: _sum_row_counts(find_duplicates(context.rows, key)),
        own_job=large,
    )


def grain(*key: str) -> Check:
    """Check that the table has one row per key. The metric is the number of duplicated keys."""

    def measure(context: CheckContext) -> Column:
        return duplicate_keys(context.rows, key).agg(count("*")).scalar()

    return Check("grain", measure)


def found_in(column: str, parent: str) -> Check:
    """Check referential integrity: every non-null value exists in the same column of `parent`."""

    def measure(context: CheckContext) -> Column:
        parent_keys = context.tables(parent).select(col(column).cast("string"))
        return _sum_row_counts(
            find_orphans_from_counts(context.values, parent_keys, column)
        )

    name = f"found_in({column}, {parent})"
    return Check(name, measure, needs=(parent,), whole_table=True, values_of=column)


def rate_in_range(
    name: str, condition: str, low: int, high: int, severity: str = FAIL
) -> Check:
    """Check that the percentage of rows matching a SQL predicate is within bounds."""

    def measure(context: CheckContext) -> Column:
        return percent(context.tally, context.row_count)

    aggregate_sql = f"count_if({condition})"
    return Check(
        name, measure, low, high, severity, whole_table=True, tally=aggregate_sql
    )


def date_lag(column: str, calendar: str, max_days: int) -> Check:
    """Check freshness: the table's latest date lags the calendar's by at most `max_days`."""

    def measure(context: CheckContext) -> Column:
        max_calendar_date = (
            context.tables(calendar).agg(F.max("calendar_date")).scalar()
        )
        return unix_date(max_calendar_date) - context.tally

    aggregate_sql = f"unix_date(max(`{column}`))"
    return Check(
        "date_lag_days", measure, high=max_days, needs=(calendar,), tally=aggregate_sql
    )


def row_coverage(upstream: str, min_percent: int) -> Check:
    """Check that the row count is at least `min_percent` of the upstream table's."""

    def measure(context: CheckContext) -> Column:
        return percent(
            context.row_count, context.tables(upstream).agg(count("*")).scalar()
        )

    return Check(
        "row_coverage_pct", measure, low=min_percent, high=None, needs=(upstream,)
    )


def get_required_aggregates(checks: Iterable[Check]) -> list[str]:
    """Return the distinct SQL aggregates required by the checks."""
    return list(dict.fromkeys(check.tally for check in checks if check.tally))


def _compute_metrics(
    name: str, checks: Sequence[Check], tables: TableReader, known: TableStats
) -> DataFrame:
    """Return one row with the table's `row_count` and an `actual` array of per-check metrics."""
    aliases = {
        sql: f"tally_{index}"
        for index, sql in enumerate([ROW_COUNT, *get_required_aggregates(checks)])
    }
    if aliases.keys() <= known.tallies.keys():
        literals = [lit(known.tallies[sql]).cast("long") for sql in aliases]
        aggregates = known.spark.range(1, numPartitions=1).select(literals)
    else:
        aggregates = tables(name).agg(*map(expr, aliases))

    value_counts = dict(known.values)
    if missing_keys := sorted(
        {check.values_of for check in checks} - {None, *value_counts}
    ):
        counts = Summary(missing_keys).of(tables(name))
        counts = checkpointed(counts) if len(missing_keys) > 1 else counts
        value_counts |= {
            key: counts.where(col("column_name") == key) for key in missing_keys
        }

    row_count = col(aliases[ROW_COUNT])

    def measure(check: Check) -> Column:
        aggregate = col(aliases[check.tally]) if check.tally else None
        context = CheckContext(
            name, tables, row_count, aggregate, value_counts.get(check.values_of)
        )
        return check.measure(context).cast("decimal(21,2)")

    eager_checks = [check for check in checks if check.own_job]
    is_large = bool(eager_checks) and known.tallies.get(ROW_COUNT, 0) >= PASS_ROWS
    # These checks shuffle a hash of every row. Release that data before the other checks shuffle.
    with releasing_shuffles(known.spark, is_large):
        eager_metrics = dict(
            zip(
                eager_checks,
                map_concurrently(known.spark, measure, eager_checks),
                strict=True,
            )
        )
    actual = array(
        *[eager_metrics[check] if check.own_job else measure(check) for check in checks]
    )
    return (
        aggregates.toDF(*aliases.values())
        .select(row_count, actual)
        .toDF("row_count", "actual")
    )


def check_table(
    name: str,
    checks: Sequence[Check],
    tables: TableReader,
    known: TableStats | None = None,
) -> DataFrame:
    """Run checks on the named table and return one `RESULT_SCHEMA` row per check.

    The table is scanned only for metrics that the precomputed stats in `known` do not cover.
    """
    tables = cache(tables)
    metrics = _compute_metrics(
        name, checks, tables, known or TableStats(tables(name).sparkSession)
    )
    fields = ("name", "low", "high", "severity")
    definitions = from_json(
        lit(
            json.dumps(
                [{key: getattr(check, key) for key in fields} for check in checks]
            )
        ),
        "array<struct<name: string, low: int, high: int, severity: string>>",
    ).alias("declared")
    results = metrics.select("row_count", inline(arrays_zip("actual", definitions)))

    actual = col("actual")
    low = col("declared.low")
    high = col("declared.high")
    status = when((actual < low) | (actual > high), col("declared.severity")).otherwise(
        PASS
    )
    return results.select(
        lit(name).alias("table_name"),
        "row_count",
        col("declared.name").alias("check_name"),
        low.alias("expected_min"),
        high.alias("expected_max"),
        actual,
        status.alias("status"),
    )


def run_checks(
    suite: Mapping[str, Sequence[Check]],
    tables: TableReader,
    strict: bool = False,
    known: Callable[[str], TableStats | None] = lambda name: None,
) -> DataFrame:
    """Run a suite of checks keyed by table name. If `strict`, raise at the end if any failed."""
    results = stack(
        check_table(name, suite[name], tables, known(name)) for name in suite
    )
    if strict:
        results = checkpointed(results)
        raise_on_failures(results.collect())
    return results


def describe_failures(results: Iterable[Row]) -> list[str]:
    """Return a one-line message for each failed check."""
    return [
        f"{result.table_name}: {result.check_name} is {result.actual.normalize():f}"
        for result in results
        if result.status == FAIL
    ]


def raise_on_failures(results: Iterable[Row]) -> None:
    """Raise a single `ChecksFailedError` listing all failed checks, if any."""
    failures = describe_failures(results)
    if failures:
        raise ChecksFailedError("; ".join(failures))
