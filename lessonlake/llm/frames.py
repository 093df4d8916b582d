"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, get, lit, spark_partition_id

from lessonlake.session import session_options
from lessonlake.sources.scratch import stage, staged

MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame in shared storage for the lifetime of the context.

    Materialized results survive executor loss, so their shuffle files are freed immediately and a job only
    needs disk space for its largest step. Use `stage` for results that must outlive the context.
    """
    with session_options(spark, _SHUFFLE_CLEANUP_CONF), ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_or_max(column: str) -> Column:
    """Cast an id column to long, replacing nulls with `MAX_ID`."""
    return coalesce(col(column).cast("long"), lit(MAX_ID))


def text_or_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(column), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a temporary column name until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the sum of `value` over all preceding rows, sorted by `order_by`.

    Avoids a single-partition window by range-partitioning the rows and summing within each partition.
    Only one total per partition is collected to the driver.
    """
    part_col = unique_column_name(df, "part")
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn(part_col, spark_partition_id())
    )
    totals = dict(partitioned.groupBy(part_col).agg(F.sum(value)).collect())
    offsets = [0]
    for partition_id in range(max(totals, default=0)):
        offsets.append(offsets[-1] + totals.get(partition_id, 0))
    window = (
        Window.partitionBy(part_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partition_offset = get(from_json(lit(str(offsets)), "array<bigint>"), col(part_col))
    return partitioned.withColumn(
        name, partition_offset + F.sum(value).over(window) - value
    ).drop(part_col)
