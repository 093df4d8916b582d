"""Helpers for comparing Spark query results with reference SQL run on DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lessonlake.expected import expected_sql
from lessonlake.sources.tables import TABLE_COLUMNS, table_path


def run_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` against the input tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def expected_rows(
    data_dir: str, query: Callable[[SparkSession, str], DataFrame]
) -> list[tuple]:
    """Return the rows produced by the query's reference SQL."""
    return run_duckdb(data_dir, expected_sql(query))[1]


def plain(value: Any) -> Any:
    """Recursively convert the lists and structs in a row or value to tuples."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(map(plain, df.collect()), key=_sort_key)


def assert_rows_equal(actual_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order can vary."""
    actual_sorted = collect_sorted_rows(actual_df)
    expected_sorted = sorted(map(plain, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_sorted, expected_sorted, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_sorted) == len(expected_sorted), (
        len(actual_sorted),
        len(expected_sorted),
    )


def assert_matches_sql(
    spark: SparkSession, data_dir: str, query: Callable[[SparkSession, str], DataFrame]
) -> None:
    """Assert that the query returns the same columns and rows as its reference SQL."""
    columns, rows = run_duckdb(data_dir, expected_sql(query))
    actual_df = query(spark, data_dir)
    assert actual_df.columns == columns, (actual_df.columns, columns)
    assert_rows_equal(actual_df, rows)


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _values_equal(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other
