"""Compare each deterministic built-in query with its DuckDB SQL on tables with edge-case rows and hot keys."""

import pytest

from oresift.cli import available_queries
from oresift.plans import (
    ingest_sql,
    mining_sql,
    neighbors_sql,
    profiles_sql,
    ratings_sql,
    salaries_sql,
)
from tests.comparison import assert_matches_sql

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        salaries_sql,
        profiles_sql,
        ingest_sql,
        ratings_sql,
        neighbors_sql,
        mining_sql,
    )
    for name in available_queries()
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, odd_dir, name):
    assert_matches_sql(
        available_queries()[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir
    )
