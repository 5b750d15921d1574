"""Helpers for collecting and comparing query results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, archive_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over an archive's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(archive_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    columns: Sequence[str],
    rows: Iterable[Sequence],
    expected_columns: Sequence[str],
    expected_rows: Iterable[Sequence],
) -> None:
    """Assert that two results have the same columns and rows in any order, within floating-point tolerance."""
    assert sorted(columns) == sorted(expected_columns), set(columns) ^ set(
        expected_columns
    )
    column_indices = [list(expected_columns).index(name) for name in columns]
    actual = sorted(
        (tuple(map(_normalize_spark_value, row)) for row in rows), key=_sort_key
    )
    expected = sorted(
        (tuple(row[index] for index in column_indices) for row in expected_rows),
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row, strict=True)
            if not _values_match(a, b)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, archive_dir: str) -> None:
    assert_same_rows(df.columns, df.collect(), *run_sql(sql, archive_dir))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as scalars if exactly one column is given.

    Timestamps are returned as naive UTC datetimes.
    """
    sorted_rows = sorted(
        (
            tuple(map(_normalize_spark_value, row))
            for row in df.select(*columns or "*").collect()
        ),
        key=_sort_key,
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values, preserving row order."""
    return [_normalize_spark_value(row[0]) for row in df.select(column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output. After an action on ``df``, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_single_row(df: DataFrame) -> Mapping[str, Any]:
    (row,) = values(df)
    return dict(zip(df.columns, row, strict=True))


def _normalize_spark_value(value: Any) -> Any:
    """Convert timestamps to naive UTC, since Spark returns them in the system time zone."""
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected
