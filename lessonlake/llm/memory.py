"""Limit the executor memory overhead of Arrow batches and the Python workers that process them.

Spark reuses Python workers, so memory that one task leaves allocated is retained for all later jobs.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly below a power of two, because a batch includes the row that exceeds the limit and buffers grow by doubling.
BATCH_BYTES = 4_000_000

_SMALL_GROUP_BYTES = 64 << 10


def batch_limit(spark: SparkSession) -> str:
    """Return the session's configured Arrow batch size limit, defaulting to `BATCH_BYTES`."""
    return spark.conf.get(BATCH_OPTION, None) or str(BATCH_BYTES)


def limit_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `batch_limit`. The JVM and the worker each hold several copies of a batch.

    Spark reads the option at execution time, so it is left set. A row larger than the limit is not split.
    """
    spark.conf.set(BATCH_OPTION, batch_limit(spark))


def release_memory() -> None:
    """Release unused memory held by the Arrow memory pool and the C allocator (used by numpy) to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(
    transform: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a `mapInArrow` function to call `release_memory` at the end of each task."""

    def transform_and_release(batches: Batches) -> Batches:
        yield from transform(batches)
        release_memory()

    return transform_and_release


def with_group_memory_release(
    transform: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap an `applyInArrow` function to call `release_memory` after each group large enough to justify the cost."""

    def transform_and_release(group: pa.Table) -> pa.Table:
        result = transform(group)
        if group.get_total_buffer_size() > _SMALL_GROUP_BYTES:
            release_memory()
        return result

    return transform_and_release
