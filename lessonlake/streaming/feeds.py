"""Helpers for reading logs as streams and writing streams to keyed tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lessonlake.errors import JobError
from lessonlake.session import estimate_size_bytes, session_options
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.scratch import is_local_session, create_scratch_dir
from lessonlake.sources.tables import TABLE_COLUMNS, read_table, table_path
from lessonlake.sources.warehouse import Schema

STATE_PARTITIONS_OPTION = "spark.lessonlake.statePartitions"
MIN_CLUSTER_STATE_PARTITIONS = 200
BACKFILL_BATCH_BYTES = 64 * 1024**3

_STREAM_ID_KEY = "stream"
_LAST_BATCH_KEY = "last_batch"
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Late rows are always accepted, so state never expires. Keep it on disk in RocksDB with changelog checkpointing.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the declared schema of input `table`."""
    reader = spark.readStream.schema(TABLE_COLUMNS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Replay an entire input table as a stream in arrival order, for a backfill.

    Produces roughly `batches` micro-batches, or more if they would exceed `BACKFILL_BATCH_BYTES`.
    The file source reads whole files, so a table with fewer files than batches is first split into more files.
    """
    df = read_table(spark, data_dir, table)
    source_dir = table_path(data_dir, table)
    batches = max(batches, math.ceil(estimate_size_bytes(df) / BACKFILL_BATCH_BYTES))
    if len(df.inputFiles()) < max(batches, 2):
        source_dir = f"{create_scratch_dir(spark, 'feed')}/{table}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            source_dir
        )
        df = spark.read.schema(df.schema).parquet(source_dir)
    return read_file_stream(
        spark, source_dir, table, math.ceil(len(df.inputFiles()) / batches)
    )


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count for a new stream, which is then fixed for the lifetime of its checkpoint.

    `STATE_PARTITIONS_OPTION` takes precedence. The cluster default is independent of the current executor count.
    """
    configured_count = spark.conf.get(STATE_PARTITIONS_OPTION, None)
    if configured_count or is_local_session(spark):
        return int(
            configured_count
            or spark.conf.get(_SHUFFLE_PARTITIONS, None)
            or spark.sparkContext.defaultParallelism
        )
    return max(MIN_CLUSTER_STATE_PARTITIONS, int(spark.conf.get(_SHUFFLE_PARTITIONS)))


def start_stream(
    stream: DataFrame,
    schema: Schema,
    name: str,
    apply_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `apply_batch`, which must be idempotent.

    If `every` is a trigger interval, such as '1 minute', the query runs until stopped; otherwise it stops after
    processing all available data. The checkpoint is stored in the schema's directory under `name`, so restarting
    with the same name resumes the query.
    """
    spark = stream.sparkSession
    default_options = {
        option: value
        for option, value in _STATE_OPTIONS.items()
        if spark.conf.get(option, None) is None
    }
    with session_options(
        spark,
        {**default_options, _SHUFFLE_PARTITIONS: str(get_state_partition_count(spark))},
    ):
        return (
            stream.writeStream.foreachBatch(apply_batch)
            .queryName(f"{schema.database}.{name}")
            .option("checkpointLocation", f"{schema.folder}/checkpoints/{name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )


def add_batch_idempotently(
    table: KeyedTable, batch_id: int, changes: DataFrame
) -> None:
    """Add a micro-batch exactly once, storing its batch ID with the rows to detect replays.

    A replayed batch is still fully consumed, because Spark only commits the stream's state once the batch is read.
    """
    stream_id = table.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
    if table.marks.get(_STREAM_ID_KEY, stream_id) != stream_id:
        raise JobError(
            f"{table.layout.name} was filled from another checkpoint, so its batches can't be told apart"
        )
    if batch_id > table.marks.get(_LAST_BATCH_KEY, -1):
        table.add(changes, {_STREAM_ID_KEY: stream_id, _LAST_BATCH_KEY: batch_id})
    else:
        changes.write.format("noop").mode("append").save()
