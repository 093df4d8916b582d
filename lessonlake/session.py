"""Spark session setup and utilities shared by all jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build or replay generates more classes than the default cache size of 100, forcing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("lessonlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_OPTIONS, **(options or {})}).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options, restoring the previous values on exit."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all jobs, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. It is based on file sizes, and is huge if they are unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples and a DDL schema, without starting Python workers."""
    names = StructType.fromDDL(schema_ddl).names
    rows_json = json.dumps(
        [dict(zip(names, row, strict=True)) for row in rows],
        default=lambda dt: dt.isoformat(),
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema_ddl}>>"))
    )


def create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognises as empty."""
    return spark.sql(
        f"SELECT empty.* FROM (SELECT CAST(NULL AS struct<{schema_ddl}>) AS empty) WHERE false"
    )
