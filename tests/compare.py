"""Helpers for order-independent table comparison and for running reference SQL on DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlens.queries.definitions import build_sql
from offerlens.sources.tables import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement on DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL and return the result."""
    return run_sql(build_sql(query_name), data_dir)


def to_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def _normalize_type(dtype: pa.DataType) -> str:
    return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)


def _sorted_columns(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            repr(value)
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        return exact_key, [
            (value is None, value or 0.0)
            for value, is_float in zip(row, float_mask, strict=True)
            if is_float
        ]

    rows = sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )
    return list(zip(*rows, strict=True))


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared using `tolerance` as both the absolute and relative tolerance.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for field, actual_values, expected_values in zip(
        actual.schema, _sorted_columns(actual), _sorted_columns(expected), strict=False
    ):
        if pa.types.is_floating(field.type):
            assert [value is None for value in actual_values] == [
                value is None for value in expected_values
            ], field.name
            actual_values, expected_values = np.array(actual_values, float), np.array(
                expected_values, float
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_values == expected_values, field.name
