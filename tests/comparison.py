"""Helpers for comparing query results with reference SQL or with expected rows."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gaugeloom.sources.tables import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*columns)), key=_sort_key
    )


def assert_same_rows(actual_df: DataFrame, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple):
    """Build a sort key with floats last, so that rounding differences cannot reorder rows with different keys."""
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
