"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, trunc


def local_time(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, discarding any time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that task retries write the same value."""
    return local_time(datetime.now(UTC))


def in_range(date_col: Column, start: date | None, end: date | None) -> Column:
    """Check whether the date is between `start` and `end`, inclusive. `None` means unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= date_col >= lit(start.isoformat()).cast("date")
    if end is not None:
        condition &= date_col <= lit(end.isoformat()).cast("date")
    return condition


def month_start(column: str) -> Column:
    """Truncate the date to the first day of its month, aliased as `month_start`."""
    return trunc(column, "month").alias("month_start")


def weekday_name(column: str) -> Column:
    """Return the full English name of the day of the week."""
    return date_format(column, "EEEE")
