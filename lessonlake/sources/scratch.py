"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lessonlake.sources.files import PathAllocator

CHECKPOINT_OPTION = "spark.checkpoint.dir"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where tasks share the driver's filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_OPTION, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_OPTION} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lessonlake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared scratch storage that is deleted when the application exits."""
    return PathAllocator(spark).new_until_exit(_get_scratch_root(spark), label)


def stage(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet in shared scratch storage and read it back.

    This truncates the lineage, and the result survives executor loss. Unlike `checkpoint`, it preserves
    column pruning and size statistics for downstream plans.
    """
    return _materialise_to_parquet(df, create_scratch_dir(df.sparkSession, "stage"))


@contextmanager
def staged(
    df: DataFrame, partition_by: str | list[str] | None = None
) -> Iterator[DataFrame]:
    """Stage `df` and clean up on context exit, so that streaming jobs do not leak a table per micro-batch.

    Set `partition_by` to enable partition pruning for filters on those columns.
    """
    allocator = PathAllocator(df.sparkSession)
    staging_dir = allocator.new(_get_scratch_root(df.sparkSession), "stage")
    try:
        yield _materialise_to_parquet(df, staging_dir, partition_by)
    finally:
        allocator.release({staging_dir})


@contextmanager
def staging() -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that stages DataFrames with `staged`. All staged tables are cleaned up on context exit."""
    with ExitStack() as stack:
        yield lambda df, partition_by=None: stack.enter_context(
            staged(df, partition_by)
        )


class RollingCheckpoint:
    """Stages successive results, deleting each checkpoint once the next is fully written."""

    def __init__(self, spark: SparkSession) -> None:
        self._own = PathAllocator(spark)
        self._folders: set[str] = set()

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage `df`, replacing the previous checkpoint."""
        staging_dir = self._own.new_until_exit(
            _get_scratch_root(df.sparkSession), "result"
        )
        self._folders.add(staging_dir)
        staged_df = _materialise_to_parquet(df, staging_dir)
        self._own.release(self._folders - {staging_dir})
        self._folders = {staging_dir}
        return staged_df


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/lessonlake"


def _materialise_to_parquet(
    df: DataFrame, staging_dir: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    df.write.parquet(f"{staging_dir}/rows", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(f"{staging_dir}/rows")
