"""Surrogate keys and aggregates for deduplicating to the latest version of a row."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    max_by,
    md5,
    struct,
    when,
)

from shelfcast.functions.dates import local_time

# Must match the separator and null placeholder used to hash existing warehouse keys.
KEY_SEPARATOR = "-"
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of a natural key, so fact tables need no foreign key lookup."""
    parts = [coalesce(col(name).cast("string"), lit(NULL_TOKEN)) for name in columns]
    return md5(concat_ws(KEY_SEPARATOR, *parts))


def last_loaded_row(*columns: str) -> Column:
    """Aggregate to a struct of `columns` from the row with the latest `loaded_at`.

    Ties go to the greatest values, in column order. Unlike a ranking window, this allows map-side
    partial aggregation, so each task shuffles one row per key regardless of the number of
    duplicates.
    """
    return F.max(struct("loaded_at", *columns))


def last_loaded(column: str, before: datetime | None = None) -> Column:
    """Aggregate to the last-loaded value of a 32-bit integer or price; ties go to the greatest.

    Load time and value are packed into one exact decimal. Unlike a struct, it is fixed-width, so
    Spark uses hash aggregation instead of sorting. Nulls sort first, as in a struct.
    If `before` is given, only earlier loads are considered.
    """
    loaded_at = col("loaded_at")
    epoch_seconds = (loaded_at - local_time(datetime(1970, 1, 1))).cast("decimal(18,6)")
    tiebreaker = coalesce(column, lit(Decimal(-(2**32)))) * Decimal("1e-16")
    sort_key = coalesce(epoch_seconds, lit(Decimal(-(10**11)))) + tiebreaker
    return max_by(
        column, when(loaded_at < local_time(before), sort_key) if before else sort_key
    )
