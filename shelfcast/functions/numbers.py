"""Division and rounding that stay exact for monetary values and return null on division by zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    nullif,
    try_divide,
    when,
)

MONEY = "decimal(31,4)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if an operand is null or the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int, digits: int = 21
) -> Column:
    """Divide exact numerics and return decimal(digits, scale), rounded half away from zero.

    Decimal division already rounds, and double rounding can change the last digit. To avoid this,
    integer division first truncates the quotient at one extra decimal place.
    """
    scaled = _to_column(numerator).cast("decimal(32,4)") * 10 ** (scale + 1)
    truncated = call_function("div", scaled, nullif(_to_column(denominator), lit(0)))
    quotient = truncated * lit(Decimal(1).scaleb(-scale - 1))
    return F.round(quotient, scale).cast(f"decimal({digits},{scale})")


def percent(part: Column | str, total: Column | str, digits: int = 21) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return rounded_ratio(_to_column(part) * 100, total, 2, digits)


def exact_mean(values: Column | str) -> Column:
    """Aggregate to the mean of non-null values, using an exact sum and a single division."""
    return ratio(F.sum(values), count(values))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(_to_column(value), lit(0))


def floor_at_zero(value: Column | str) -> Column:
    """Clip negative values to 0. Nulls are preserved so that missing values remain detectable."""
    value = _to_column(value)
    return when(value <= 0, 0.0).otherwise(value)
