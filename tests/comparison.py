"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tickerloom.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-8, atol: float = 1e-10
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within tolerance."""
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_cols)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_cols:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol,
                atol,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ],
                bool,
            )
        if not matches.all():
            row_idx = int(matches.argmin())
            context = actual.slice(row_idx, 1).to_pylist()
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows: {actual_col[row_idx]} != {expected_col[row_idx]} in {context}"
            )


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {'timestamp' if pa.types.is_timestamp(field.type) else field.type}"
        for field in table.schema
    ]
