"""Compare Spark results with DuckDB results or hard-coded expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tests.building import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(df, expected.fetchall())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    got = sorted(df.collect(), key=_row_sort_key)
    wanted = sorted(expected, key=_row_sort_key)
    for got_row, wanted_row in zip(got, wanted):
        assert len(got_row) == len(wanted_row) and all(
            map(_approx_equal, got_row, wanted_row)
        ), f"{tuple(got_row)} is not {tuple(wanted_row)}"
    assert len(got) == len(wanted)


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _approx_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
