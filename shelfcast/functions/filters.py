"""IN filters for long value lists that support predicate pushdown."""

import re
from collections.abc import Iterable
from datetime import date
from numbers import Number

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def _literal(value: date | int | str) -> str:
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Number):
        return str(value)
    if re.fullmatch(r"[\w -]*", value, re.ASCII):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def sql_list(values: Iterable[date | int | str]) -> str:
    """Format the values as comma-separated SQL literals."""
    return ", ".join(sorted(map(_literal, values)))


def is_in(column: str, values: Iterable[date | int | str]) -> Column:
    """Build an IN predicate like `isin`, but with one JVM call instead of one per value."""
    literals = sql_list(values)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)
