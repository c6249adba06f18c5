"""Check that every query with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from staygrade.queries import cleaning, encoding, exploration, feed, preparation, runs
from tests.support import assert_rows_equal, run_sql

SQL_QUERY_CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (cleaning, encoding, exploration, feed, preparation, runs)
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), SQL_QUERY_CASES)
def test_matches_duckdb_on_sample_data(spark, sample_dir, query, sql):
    assert_rows_equal(query(spark, sample_dir), run_sql(sample_dir, sql))


@pytest.mark.parametrize(("query", "sql"), SQL_QUERY_CASES)
def test_matches_duckdb_on_edge_cases(spark, odd_dir, many_partitions, query, sql):
    assert_rows_equal(query(spark, odd_dir), run_sql(odd_dir, sql))
