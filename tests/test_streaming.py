"""Tests that streaming results match the batch job, regardless of micro-batch boundaries or interruptions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from lessonlake.progress.queries import progress_catch_up
from lessonlake.sources.keyed_table import KeyedTable, TableLayout
from lessonlake.sources.tables import read_table, table_path
from lessonlake.store.calls import (
    LESSON_PROGRESS,
    MODEL_TEXT,
    SESSION,
    USER,
    RecordKind,
)
from lessonlake.store.layouts import (
    ACCOUNTS,
    EDITS,
    PROGRESS,
    PROGRESS_LIST_COLUMNS,
    SESSIONS,
)
from lessonlake.store.queries import END_OF_LOGS, merge_accounts
from lessonlake.streaming import queries, records, totals
from lessonlake.streaming.feeds import (
    read_file_stream,
    replay_table,
    get_state_partition_count,
)


@dataclass(frozen=True)
class StreamCase:
    log: str
    start: Callable
    layout: TableLayout
    query: Callable
    starts_with: tuple[RecordKind, ...] = ()
    read: Callable | None = None
    in_arrival_order: tuple[str, ...] = ()


STREAM_CASES = [
    StreamCase(
        "learner_activity",
        totals.keep_progress,
        totals.LIVE_PROGRESS,
        queries.stream_progress,
    ),
    StreamCase(
        "learner_activity",
        totals.keep_hourly_activity,
        totals.HOURLY_ACTIVITY,
        queries.stream_hourly_activity,
    ),
    StreamCase(
        "learner_activity",
        totals.keep_stored_progress,
        PROGRESS,
        progress_catch_up,
        (LESSON_PROGRESS,),
        in_arrival_order=PROGRESS_LIST_COLUMNS,
    ),
    StreamCase(
        "cafe_orders",
        totals.keep_fact_sales,
        totals.LIVE_SALES,
        queries.stream_fact_sales,
    ),
    StreamCase(
        "storage_calls", records.follow_calls, ACCOUNTS, merge_accounts, (USER,)
    ),
    StreamCase(
        "storage_calls",
        partial(records.follow_calls, kind=MODEL_TEXT),
        EDITS,
        queries.stream_model_edits,
        read=lambda schema: KeyedTable(schema, EDITS).read("seq"),
    ),
    StreamCase(
        "storage_calls",
        partial(records.follow_calls, kind=SESSION),
        SESSIONS,
        queries.stream_sessions,
        (SESSION,),
        partial(records.open_sessions, as_of=END_OF_LOGS),
    ),
    StreamCase(
        "signups",
        records.follow_signups,
        ACCOUNTS,
        queries.stream_registrations,
        (USER,),
        records.new_accounts,
    ),
]


def nulls_first_key(value):
    return value is not None, value or ""


def test_running_stream_updates_table_as_files_arrive(
    spark, schema, awkward_dir, tmp_path
):
    orders = pq.read_table(table_path(awkward_dir, "cafe_orders"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    completed_count = orders["status"].to_pylist().count("completed")
    query = totals.keep_fact_sales(
        schema,
        read_file_stream(spark, str(input_dir), "cafe_orders"),
        every="0 seconds",
    )
    try:
        for batch_number in (1, 2):
            pq.write_table(orders, input_dir / "_arriving")
            (input_dir / "_arriving").rename(input_dir / f"{batch_number}.parquet")
            while (
                sum(progress.numInputRows > 0 for progress in query.recentProgress)
                < batch_number
            ):
                query.processAllAvailable()
            assert (
                schema.read("live_fact_sales")
                .selectExpr("sum(total_orders)")
                .first()[0]
                == batch_number * completed_count
            )
    finally:
        query.stop()


def test_totals_reject_stream_with_lost_checkpoint(
    spark, schema, awkward_dir, tmp_path
):
    orders_df = replay_table(spark, awkward_dir, "cafe_orders", batches=1)
    totals.keep_fact_sales(schema, orders_df).awaitTermination()
    schema.folder = str(tmp_path / "elsewhere")
    with pytest.raises(Exception, match="another checkpoint"):
        totals.keep_fact_sales(schema, orders_df).awaitTermination()


def test_replay_table_emits_all_rows_across_micro_batches(spark, awkward_dir, tmp_path):
    batch_sizes = []
    writer = replay_table(spark, awkward_dir, "signups").writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == read_table(spark, awkward_dir, "signups").count()
    )


def test_progress_state_store_holds_only_sequence_numbers(spark, schema, awkward_dir):
    totals.keep_progress(
        schema, replay_table(spark, awkward_dir, "learner_activity", batches=1)
    ).awaitTermination()
    state_df = spark.read.format("statestore").load(
        f"{schema.folder}/checkpoints/{totals.LIVE_PROGRESS.name}"
    )
    assert [
        dtype
        for _, dtype in state_df.select("key.*", "value.*").dtypes
        if dtype != "void"
    ] == ["bigint"]


def test_state_partition_count_on_cluster_is_independent_of_active_executors():
    spark_context = SimpleNamespace(master="yarn", defaultParallelism=2)
    conf = {"spark.sql.shuffle.partitions": "8"}
    assert (
        get_state_partition_count(
            SimpleNamespace(conf=conf, sparkContext=spark_context)
        )
        == 200
    )
    conf["spark.lessonlake.statePartitions"] = "5000"
    assert (
        get_state_partition_count(
            SimpleNamespace(conf=conf, sparkContext=spark_context)
        )
        == 5000
    )
