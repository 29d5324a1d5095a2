"""Test that every query with a reference SQL statement returns exactly the same rows as that statement."""

from __future__ import annotations

import inspect

import pytest

from playtrail.cli import get_named_queries
from tests.sql_comparison import assert_matches_sql

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, folder, name):
    row_count = assert_matches_sql(
        QUERIES[name](spark, folder), SQL_STATEMENTS[name], folder
    )
    assert row_count > 0
