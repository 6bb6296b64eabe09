"""Time-based partitioning and key-based bucketing for stored tables."""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    lit,
    percentile,
    pmod,
    unix_date,
)
from pyspark.sql.types import StructType

from shelfcast.operators.frames import create_local_df

PERIOD_COLUMN = "period"
EPOCH = date(1970, 1, 1)
# Default period for rows with no date, or with a code that is missing from the calendar.
UNDATED_PERIOD = "1900-01-01"
# Placeholder for the single period of an unpartitioned table.
UNPARTITIONED = ""

PERIOD_LENGTHS_DAYS = (28, 7, 1)
# Row limit for multi-day periods, since a late-arriving row rewrites its whole partition.
PERIOD_ROWS = 2_000_000
# Each bucket maps to one file per period, and to one task when the table is joined.
FILE_ROWS = 500_000
MIN_BUCKET_ROWS = 200_000
MAX_BUCKETS = 1 << 16


class Volume(NamedTuple):
    """A table's total and typical daily row counts."""

    rows: int
    daily_rows: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Volume":
        """Count rows using only the time column. A row-weighted median discounts outlier days."""
        weighted_median = percentile("count", 0.5, col("count"))
        stats = df.groupBy(column).count().agg(F.sum("count"), weighted_median).first()
        return cls(*(int(count or 0) for count in stats))


@dataclass(frozen=True)
class Partitioning:
    """Groups `span` consecutive dates into one partition (a period), keyed by its start date.

    `column` holds either dates or opaque day or week codes that `code_dates` maps to dates.
    Tables with the same `bucketed_by` columns and number of `buckets` join without a shuffle.
    If each row covers `row_days` days, an auto-sized span is multiplied by that factor, so periods
    and files hold as many rows as those of the daily table used to size them.
    """

    column: str
    span: int | None = None
    code_dates: Mapping[str | int, date] | None = None
    bucketed_by: Sequence[str] = ()
    buckets: int | None = None
    row_days: int = 1

    def fitted(self, get_volume: Callable[[], Volume], cores: int) -> "Partitioning":
        """Return this partitioning with any unset span or bucket count sized to the data volume."""
        if self.span and (self.buckets or not self.bucketed_by):
            return self
        volume = get_volume()
        span = self.span or next(
            (n for n in PERIOD_LENGTHS_DAYS if n * volume.daily_rows <= PERIOD_ROWS), 1
        )
        parallelism = min(cores, volume.rows // MIN_BUCKET_ROWS)
        min_buckets = max(
            math.ceil(span * volume.daily_rows / FILE_ROWS), parallelism, 1
        )
        # Round up to a power of two so that separately built tables still match as volume drifts.
        buckets = self.buckets or min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)
        span = self.span or span * self.row_days
        return replace(self, span=span, buckets=buckets if self.bucketed_by else None)

    def is_outgrown(self, period_rows: float) -> bool:
        """Return whether `period_rows` far exceeds the row limit and a shorter span is possible."""
        return self.span > self.row_days and period_rows > 2 * PERIOD_ROWS

    def period_of(self, value: date | str | int | None) -> str:
        """Return the period that contains the given date or code."""
        day = value if self.code_dates is None else self.code_dates.get(value)
        if day is None:
            return UNDATED_PERIOD
        day = date.fromisoformat(str(day))
        return str(day - timedelta((day - EPOCH).days % self.span))

    def with_period(self, df: DataFrame) -> DataFrame:
        """Add the period column. Codes use a broadcast lookup table no larger than the calendar."""
        if self.code_dates is None:
            return df.withColumn(
                PERIOD_COLUMN, self._first_of_span(col(self.column).try_cast("date"))
            )
        code_ddl = StructType([df.schema[self.column]]).toDDL()
        lookup_df = create_local_df(
            df.sparkSession,
            self.code_dates.items(),
            f"{code_ddl}, {PERIOD_COLUMN} date",
        )
        joined_df = df.join(broadcast(lookup_df), self.column, "left")
        return joined_df.select(
            *df.columns, self._first_of_span(col(PERIOD_COLUMN)).alias(PERIOD_COLUMN)
        )

    def overlaps(self, period: str, start: date | None, end: date | None) -> bool:
        """Return whether a period overlaps an inclusive date range."""
        first_day = date.fromisoformat(period)
        return ((start or first_day) - first_day).days < self.span and first_day <= (
            end or first_day
        )

    def ranges(self, periods: Collection[str], count: int) -> list[tuple[date, date]]:
        """Split all dates into at most `count` inclusive ranges, distributing `periods` evenly.

        The ranges align with this partitioning's period boundaries for any span `fitted` may pick.
        """
        coarsest = Partitioning(
            self.column, self.span or math.lcm(*PERIOD_LENGTHS_DAYS) * self.row_days
        )
        starts = sorted(map(coarsest.period_of, set(periods) - {UNDATED_PERIOD}))
        step = max(math.ceil(len(starts) / count), 1)
        boundaries = sorted(
            map(date.fromisoformat, set(starts[step::step]) - set(starts[:1]))
        )
        ends = [boundary - timedelta(1) for boundary in boundaries]
        return list(zip([date.min, *boundaries], [*ends, date.max], strict=True))

    def knowing(self, codes: Collection, code_dates: Mapping) -> "Partitioning":
        """Return a copy with dates added for `codes`. Existing mappings are never overwritten."""
        new_code_dates = {
            code: code_dates[code] for code in codes if code in code_dates
        }
        return replace(self, code_dates=new_code_dates | dict(self.code_dates))

    def to_json(self) -> dict:
        codes = self.code_dates
        pairs = (
            None if codes is None else [(code, str(day)) for code, day in codes.items()]
        )
        return vars(self) | {"code_dates": pairs}

    @classmethod
    def from_json(cls, content: dict) -> "Partitioning":
        pairs = content["code_dates"]
        codes = (
            None
            if pairs is None
            else {code: date.fromisoformat(day) for code, day in pairs}
        )
        return cls(**content | {"code_dates": codes})

    def _first_of_span(self, day: Column) -> Column:
        first_day = date_sub(day, pmod(unix_date(day), lit(self.span)))
        return coalesce(first_day, lit(UNDATED_PERIOD).cast("date"))
