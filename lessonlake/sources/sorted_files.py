"""Read and write globally sorted tables as directories of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64
from pyspark.sql.types import StructType

from lessonlake.session import create_literal_df

# Spark pads part file numbers to five digits, so file name order only matches sort order up to this limit.
_MAX_FILES = 100_000


def write_sorted(
    df: DataFrame,
    sort_columns: Sequence[str],
    path: str,
    tiebreaker: Column | None = None,
) -> None:
    """Write `df` to a new directory, sorted across files (in name order) by `sort_columns` ascending, nulls last.

    Range partitioning sends equal keys to the same partition, so a hot key would cause skew. `tiebreaker`
    spreads those rows across partitions. It must be deterministic per row and defaults to a hash of all columns.
    """
    sort_exprs = [asc_nulls_last(name) for name in sort_columns]
    salted_df = df.withColumn(
        "_tie", xxhash64(*df.columns) if tiebreaker is None else tiebreaker
    )
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_FILES:
        partitioned_df = salted_df.repartitionByRange(_MAX_FILES, *sort_exprs, "_tie")
    else:
        partitioned_df = salted_df.repartitionByRange(*sort_exprs, "_tie")
    partitioned_df.drop("_tie").sortWithinPartitions(*sort_exprs).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)


def source_position() -> Column:
    """Return a tiebreaker that distinguishes even exact duplicates. Requires rows read directly from Parquet."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_sorted` and add a 1-based global row number, `row_no`.

    Each number is the row's index within its file plus that file's starting offset, which avoids shuffling the rows.
    """
    df = spark.read.schema(schema).parquet(path)
    df = df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    row_counts = sorted(df.groupBy("_file").count().take(_MAX_FILES + 1))
    if len(row_counts) > _MAX_FILES:
        raise ValueError(
            f"{path} has more than {_MAX_FILES} files, so their names don't give their order"
        )
    offsets = zip(
        [name for name, _ in row_counts],
        accumulate([n for _, n in row_counts], initial=1),
        strict=False,
    )
    offsets_df = broadcast(
        create_literal_df(spark, offsets, "_file string, _start bigint")
    )
    return df.join(offsets_df, "_file").select(
        (col("_start") + col("_index")).alias("row_no"), *schema.names
    )
