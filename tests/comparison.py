"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same tables."""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import map_concurrently

DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view over each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(
        zip(*[column.to_pylist() for column in frame.toArrow().columns], strict=True)
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_rows(found: Iterable[Sequence], wanted: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    found = _sort_rows(found)
    wanted = _sort_rows(wanted)
    assert len(found) == len(wanted), f"{len(found)} rows, expected {len(wanted)}"
    for row, expected in zip(found, wanted, strict=True):
        assert len(row) == len(expected) and all(map(_values_match, row, expected)), (
            row,
            expected,
        )


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB result."""
    with connect(folder) as connection:
        duckdb_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        expected_rows = connection.sql(sql).fetchall()
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in result_df.dtypes
    ]
    expected_schema = [(name, dtype.lower()) for name, dtype, *_ in duckdb_schema]
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(collect_rows(result_df), expected_rows)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the full physical plan, as printed by `explain("formatted")`."""
    sql_utils = frame.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(frame._jdf.queryExecution(), "formatted")


def shuffled_columns(frame: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(frame)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def assert_query_matches_sql(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    folders: Sequence[str],
) -> None:
    """Assert that `query` plans no cross join and matches `sql` on each dataset in `folders`."""

    def check_dataset(folder: str) -> None:
        try:
            result_df = query(spark, folder)
            assert not re.search(
                "CartesianProduct|BroadcastNestedLoopJoin", get_physical_plan(result_df)
            )
            assert_matches_sql(result_df, sql, folder)
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    map_concurrently(spark, check_dataset, folders)
