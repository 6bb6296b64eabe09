"""Value counts of a large table's keys, stored per period so only changed periods are scanned.

Counts are additive across periods, so the summary gives exact whole-table foreign key frequencies
and counts of rows matching a predicate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, expr

from shelfcast.functions.filters import is_in
from shelfcast.functions.numbers import or_zero
from shelfcast.sources.partitioning import PERIOD_COLUMN, Partitioning
from shelfcast.sources.tables import ROW_COUNT, ParquetTable

PERIODS_PER_PARTITION = 13


@dataclass(frozen=True)
class Summary:
    """Counts rows per value of each column in `keys`, in total and for each SQL condition."""

    keys: Sequence[str]
    conditions: Mapping[str, str] = field(default_factory=dict)

    def of(self, df: DataFrame, *group_columns: Column | str) -> DataFrame:
        """Compute `row_count` and condition counts by `column_name` and string `value` in one pass."""
        group_names = df.select(*group_columns).columns
        flags = [
            expr(condition).alias(name) for name, condition in self.conditions.items()
        ]
        counts = [count_if(name).alias(name) for name in self.conditions]
        return (
            df.select(
                *group_columns, *flags, *[col(key).cast("string") for key in self.keys]
            )
            .unpivot(
                [*group_names, *self.conditions],
                list(self.keys),
                "column_name",
                "value",
            )
            .groupBy(*group_names, "column_name", "value")
            .agg(count("*").alias("row_count"), *counts)
        )


class StoredSummary:
    """A per-period `summary` of a partitioned `table`, stored at `path`.

    Each period's source directory is committed together with the counts, so a rewritten period is
    always recounted, even if another writer changed the table or a run was interrupted.
    """

    def __init__(self, table: ParquetTable, summary: Summary, path: str):
        self.table = table
        self.summary = summary
        self._span = table.layout().span
        partitioning = Partitioning("first_date", PERIODS_PER_PARTITION * self._span)
        self._stored = ParquetTable(table.spark, path, partitioning)

    def update(self) -> None:
        """Recompute and store the counts for changed periods."""
        metadata = {
            "summary": repr(self.summary),
            "folders": self.table.period_folders(),
        }
        stale_periods = self._stale_periods()
        if stale_periods is None:
            self._stored.overwrite(self._count(metadata["folders"]), metadata)
        elif stale_periods:
            self._stored.replace_slices(
                self._count(stale_periods), _parse_period_dates(stale_periods), metadata
            )

    def read(self) -> DataFrame:
        """Return current counts with each period's `first_date` and `last_date`. Read-only."""
        stale_periods = self._stale_periods()
        if stale_periods is None:
            counts = self._count(self.table.period_folders())
        else:
            unchanged = self._stored.read().where(
                ~is_in("first_date", _parse_period_dates(stale_periods))
            )
            counts = (
                unchanged.unionByName(self._count(stale_periods))
                if stale_periods
                else unchanged
            )
        return counts.withColumn("last_date", date_add("first_date", self._span - 1))

    def is_stored(self) -> bool:
        """Return whether stored counts can be reused to avoid a full table scan."""
        return self._stale_periods() is not None

    def tallies(self) -> dict[str, int]:
        """Return the table's total and per-condition row counts, keyed by SQL aggregate."""
        columns = {ROW_COUNT: "row_count"}
        columns |= {
            f"count_if({sql})": name for name, sql in self.summary.conditions.items()
        }
        first_key_counts = self.read().where(col("column_name") == self.summary.keys[0])
        totals = first_key_counts.agg(
            *[or_zero(F.sum(name)) for name in columns.values()]
        ).first()
        return dict(zip(columns, totals, strict=True))

    def _stale_periods(self) -> list[str] | None:
        """Return periods written or emptied since the last update, or None if all are stale."""
        metadata = self._stored.notes()
        current_folders = self.table.period_folders().items()
        if (
            metadata.get("summary") != repr(self.summary)
            or not metadata["folders"].items() & current_folders
        ):
            return None
        return sorted(
            {period for period, _ in metadata["folders"].items() ^ current_folders}
        )

    def _count(self, periods: Sequence[str]) -> DataFrame:
        df = self.table.layout().with_period(self.table.read_periods(periods))
        return self.summary.of(df, col(PERIOD_COLUMN).alias("first_date"))


def _parse_period_dates(periods: Sequence[str]) -> list[date]:
    return list(map(date.fromisoformat, periods))
