"""Helpers for comparing Spark results to expected rows as multisets, with a tolerance for floating-point error."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the datasets in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, in the order Spark returns them."""
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in df.toArrow().columns))
    ]


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(data)
                if isinstance(data, DataFrame)
                else map(_normalize_value, data)
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    first_mismatch = next(
        (
            (left, right)
            for left, right in zip(actual_rows, expected_rows)
            if not _values_equal(left, right)
        ),
        None,
    )
    assert first_mismatch is None and len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; first: {first_mismatch}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ignoring: tuple[str, ...] = ()
) -> None:
    """Assert that `df`, without the columns in `ignoring`, has the same columns and rows as the DuckDB query."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.drop(*ignoring).columns == expected_columns
    assert_same_rows(df.drop(*ignoring), expected_rows)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return "(" + ",".join(map(_sort_key, value)) + ")"
    return f"{value + 0.0:.8g}" if isinstance(value, float) else repr(value)


def _values_equal(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return False
