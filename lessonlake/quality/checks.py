"""Declarative data quality checks on the columns and row counts of built models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from lessonlake.errors import SPARK_FAILURES, format_error
from lessonlake.session import create_literal_df, run_concurrently
from lessonlake.sources.warehouse import Schema

log = logging.getLogger(__name__)

NOT_NULL = "not_null"
UNIQUE = "unique"

_SUITE_COLUMNS = "check_no int, model_name string, column_name string, check_name string, status string, failures bigint"


def null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows that fail a not-null check on `column`."""
    return rows.filter(col(column).isNull())


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of `column` with its number of `occurrences`."""
    value_counts = (
        rows.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )
    return value_counts.filter(col("occurrences") > 1)


_FAILURE_FINDERS = {NOT_NULL: null_rows, UNIQUE: repeated_values}


@dataclass(frozen=True)
class Check:
    """A `NOT_NULL` or `UNIQUE` check on a model's column."""

    model: str
    column: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in _FAILURE_FINDERS:
            raise ValueError(
                f"A check is one of {sorted(_FAILURE_FINDERS)}, not {self.kind!r}"
            )

    def failures(self, schema: Schema) -> DataFrame:
        """Return this check's violations in the built model. Raises `LookupError` if the column is missing."""
        model_df = schema.read(self.model)
        if self.column.lower() not in map(str.lower, model_df.columns):
            raise LookupError(f"{self.model} has no column {self.column}")
        return _FAILURE_FINDERS[self.kind](model_df, self.column)


def run_checks(schema: Schema, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row each with its status ('pass', 'fail' or 'error') and failure count.

    Each check runs as a separate job, so a planning or read error in one does not stop the others.
    """
    spark = schema.spark

    def run_check(check_no: int, check: Check) -> tuple:
        try:
            failure_count = check.failures(schema).count()
        except (*SPARK_FAILURES, LookupError) as error:
            log.warning("Check %d could not run: %s", check_no, format_error(error))
            return check_no, check.model, check.column, check.kind, "error", None
        return (
            check_no,
            check.model,
            check.column,
            check.kind,
            "fail" if failure_count else "pass",
            failure_count,
        )

    results = run_concurrently(
        spark, [partial(run_check, *args) for args in enumerate(checks, start=1)]
    )
    return create_literal_df(spark, results, _SUITE_COLUMNS)


def row_count_subquery(rows: DataFrame) -> Column:
    """Return the row count as a lazily evaluated scalar subquery."""
    return rows.agg(count("*")).scalar()


def check_row_counts(
    schema: Schema, expected_counts: Mapping[str, int | Column]
) -> DataFrame:
    """Check that each named model has exactly the expected row count. A missing model fails with a null count."""

    def build_comparison(name: str, rows: int | Column) -> Column:
        try:
            actual = row_count_subquery(schema.read(name))
        except AnalysisException:
            actual = lit(None).cast("bigint")
        return struct(
            lit(name).alias("model_name"),
            lit(rows).cast("bigint").alias("expected_rows"),
            actual.alias("row_count"),
        )

    comparisons = array(
        *[build_comparison(name, rows) for name, rows in expected_counts.items()]
    )
    return (
        schema.spark.range(1, numPartitions=1)
        .select(comparisons.alias("compared"))
        .select(inline("compared"))
        .withColumn("passed", expr("coalesce(row_count = expected_rows, false)"))
    )
