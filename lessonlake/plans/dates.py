"""Report invalid dates that staging models would otherwise silently convert to null."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from lessonlake.functions.times import is_invalid_date
from lessonlake.sources.warehouse import Schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InvalidDateReport:
    """The number of rows with an invalid date in a column, and an example value."""

    column: str
    rows: int
    example: str | None

    def __str__(self) -> str:
        return f"{self.rows} rows have an unreadable {self.column}, such as {self.example!r}"


def count_invalid_dates(source: DataFrame, column: str) -> DataFrame:
    """Return each distinct invalid date in `column` as `date_text`, with its `row_count`."""
    grouped = source.filter(is_invalid_date(column)).groupBy(
        col(column).alias("date_text")
    )
    return grouped.agg(count("*").alias("row_count"))


def report_unreadable_dates(
    model: str, source: DataFrame, column: str, audit: Schema | None
) -> InvalidDateReport:
    """Count and log the rows of `source` with an invalid date.

    If an `audit` schema is given, write those rows to its MODEL_unreadable_dates table in the same pass.
    """
    invalid_df = source.filter(is_invalid_date(column))
    metrics = [
        count("*").alias("rows"),
        F.min(col(column).cast("string")).alias("example"),
    ]
    if audit is None:
        report = InvalidDateReport(column, *invalid_df.agg(*metrics).first())
    else:
        observation = Observation()
        audit.replace_table(
            f"{model}_unreadable_dates", invalid_df.observe(observation, *metrics)
        )
        report = InvalidDateReport(column, **observation.get)
    if report.rows:
        log.warning("%s: %s", model, report)
    return report


def write_and_report(
    model: str,
    source: DataFrame,
    column: str,
    audit: Schema | None,
    write: Callable[[DataFrame], object],
) -> InvalidDateReport:
    """Call `write` and count invalid dates in the same pass. `write` must scan all of `source`.

    `source` is rescanned only if it has invalid dates and there is an `audit` schema to write those rows to.
    """
    observation = Observation()
    write(source.observe(observation, count_if(is_invalid_date(column)).alias("rows")))
    invalid_count = observation.get["rows"]
    if audit and invalid_count:
        return report_unreadable_dates(model, source, column, audit)
    if audit:
        audit.replace_table(f"{model}_unreadable_dates", source.filter(lit(False)))
    elif invalid_count:
        log.warning("%s: %d rows have an unreadable %s", model, invalid_count, column)
    return InvalidDateReport(column, invalid_count, None)
