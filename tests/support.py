"""Test helpers for comparing DataFrames and running reference SQL in DuckDB."""

from collections import Counter
from collections.abc import Iterable, Sequence
from math import isclose, isnan

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from vitalpanel.plans.catalog import get_reference_sql
from vitalpanel.sources.tables import TABLE_SCHEMAS

DUCKDB_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_sql_to_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference query and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_reference_sql(name)).df()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            DUCKDB_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types, strict=True))
        assert_rows_equal(df, result.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order. Floats may differ by the tolerance; NaN equals NaN."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(tuple, rows))
    expected_counts = Counter(map(tuple, expected))
    assert actual_counts.total() == expected_counts.total()
    extra_rows, missing_rows = (
        sorted(map(_to_python_scalars, diff.elements()), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    for actual_row, expected_row in zip(extra_rows, missing_rows, strict=True):
        if not all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row


def _to_python_scalars(row: Sequence) -> tuple:
    return tuple(
        value.item() if isinstance(value, np.generic) else value for value in row
    )


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            isnan(a) and isnan(b) or isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        )
    return a == b
