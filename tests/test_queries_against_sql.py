"""Tests that every query with a SQL equivalent returns the same rows as its reference SQL."""

import inspect

import pytest

from shelfcast.queries import analytics, forecasts, loading, quality, warehouse
from shelfcast.queries.statements import load_sql_statements
from tests.comparison import assert_query_matches_sql

STATEMENTS = load_sql_statements()
QUERIES = {
    name: query
    for module in (
        loading,
        warehouse,
        analytics,
        forecasts,
        quality,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in STATEMENTS
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(
    spark, name, small_folder, awkward_folder, empty_folder
):
    folders = [small_folder, awkward_folder, empty_folder]
    assert_query_matches_sql(spark, QUERIES[name], STATEMENTS[name], folders)
