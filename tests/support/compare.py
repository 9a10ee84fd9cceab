"""Helpers for comparing query results as multisets of rows."""

from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from spendmart.sources.files import INPUT_TABLES
from spendmart.sql_definitions import sql_definitions

SQL_DEFINITIONS = sql_definitions()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, selecting only `columns` if given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Floats use a small relative tolerance; other values must match exactly."""
    approx_expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_rows(expected)
    ]
    assert collect_sorted(df) == approx_expected


def run_sql(
    sql: str, data_dir: str, **overrides: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Run `sql` in DuckDB against the input tables in `data_dir`, replacing any supplied in `overrides`."""
    connection = duckdb.connect()
    for name, table in overrides.items():
        connection.register(name, table)
    for name in INPUT_TABLES.keys() - overrides.keys():
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)
