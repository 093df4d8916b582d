"""Strict parsing and time-zone-independent formatting of dates and timestamps.

Spark's casts are too lenient for exports (they accept '2024', padding and zone suffixes), so a regex
validates the format first and the cast only checks that the date exists. Timestamps are formatted by
casting, since `date_format` uses the session time zone and shifts values that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    rpad,
    substring,
    translate,
    when,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DATE_LENGTH = len("YYYY-MM-DD")
_SECOND_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_MICROSECOND_LENGTH = len("YYYY-MM-DD HH:MM:SS.ffffff")


def iso_date_sql(column: str) -> str:
    """Return the `iso_date` expression as a SQL string, for use in persisted view definitions."""
    text = f"string(`{column}`)"
    return f"if(length({text}) = {_DATE_LENGTH} AND {text} RLIKE '^{_DATE_PATTERN}', try_cast({text} AS DATE), NULL)"


def iso_date(column: str) -> Column:
    """Parse the column as a strict YYYY-MM-DD date, returning null if the format or the date is invalid."""
    return expr(iso_date_sql(column))


def is_invalid_date(column: str) -> Column:
    """Check whether the column holds a non-null value that `iso_date` cannot parse."""
    return col(column).isNotNull() & iso_date(column).isNull()


def iso_time(text: Column) -> Column:
    """Parse a YYYY-MM-DDTHH:MM:SS timestamp with an optional six-digit fraction, returning null if invalid."""
    return _parse_timestamp_if_matches(
        text, rf"^{_DATE_PATTERN}T{_TIME_PATTERN}(\.[0-9]{{6}})?\z"
    )


def lenient_time(text: Column) -> Column:
    """Parse like `iso_time`, but also accept a space instead of the T and one to six fractional digits."""
    return _parse_timestamp_if_matches(
        text, rf"^{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.[0-9]{{1,6}})?\z"
    )


def _parse_timestamp_if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def time_literal(time: datetime) -> Column:
    """Return a wall-clock datetime as a `timestamp_ntz` literal."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def time_text(time: Column) -> Column:
    """Format as 'YYYY-MM-DD HH:MM:SS', followed by any fractional seconds without trailing zeros."""
    return time.cast("string")


def second_text(time: Column) -> Column:
    """Format as 'YYYY-MM-DD HH:MM:SS', truncating fractional seconds."""
    return substring(time_text(time), 1, _SECOND_LENGTH)


def day_text(time: Column, unknown: str = "N/A") -> Column:
    """Format as 'YYYY-MM-DD', or return `unknown` for a null timestamp."""
    return coalesce(substring(time_text(time), 1, _DATE_LENGTH), lit(unknown))


def iso_time_text(time: Column) -> Column:
    """Format as the ISO string that `iso_time` parses, with six fractional digits unless they are all zero."""
    text = translate(time_text(time), " ", "T")
    return when(text.contains("."), rpad(text, _MICROSECOND_LENGTH, "0")).otherwise(
        text
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")
