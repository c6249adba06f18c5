"""Helpers for comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dicts, replacing NaN with None."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        {name: None if value != value else value for name, value in row.items()}
        for row in rows
    ]


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_rows_equal(df, expected, tolerance=1e-8):
    """Assert that ``df`` matches ``expected`` in any row order, comparing doubles with a tolerance."""
    exact_columns = [name for name, dtype in df.dtypes if dtype != "double"]

    def sort_rows(rows):
        return sorted(rows, key=lambda row: repr([row[name] for name in exact_columns]))

    actual = sort_rows(collect_dicts(df))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        for name, value in actual_row.items():
            if name in exact_columns or value is None or expected_row[name] is None:
                assert value == expected_row[name], (name, actual_row, expected_row)
            else:
                is_close = math.isclose(
                    value, expected_row[name], rel_tol=1e-10, abs_tol=tolerance
                )
                assert is_close, (name, actual_row, expected_row)
