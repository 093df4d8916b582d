"""Job exceptions and user-facing formatting of Spark errors."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_FAILURES = (PySparkException, Py4JJavaError)


class JobError(Exception):
    """Base class for job failures. The message is user-facing."""


class SeedError(JobError):
    """A CSV export was rejected."""


class BuildError(JobError):
    """Models could not be built, or the built schema did not pass validation."""


class WriteConflict(JobError):
    """A concurrent writer modified a relation after this writer read it."""


class QueryError(JobError):
    """An ad hoc SQL statement is invalid."""


def format_error(error: Exception) -> str:
    """Format an error as one line, including its root cause but omitting Spark's query plan and stack trace."""
    if not isinstance(error, Py4JJavaError):
        return _first_line(str(error)) or type(error).__name__
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    lines = [
        _first_line(exc.getMessage() or exc.toString())
        for exc in (error.java_exception, cause)
    ]
    return " Cause: ".join(dict.fromkeys(lines))


def _first_line(text: str) -> str:
    return text.strip().partition("\n")[0]
