"""Backfills: each function replays an input table as a stream and returns the resulting table.

Each takes a Spark session and the input data directory, and writes to a scratch warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lessonlake.progress.reports import dashboard
from lessonlake.session import run_concurrently
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.tables import read_table
from lessonlake.sources.warehouse import create_scratch_schema
from lessonlake.store.calls import LESSON_PROGRESS, MODEL_TEXT, SESSION, USER
from lessonlake.store.layouts import EDITS
from lessonlake.store.queries import END_OF_LOGS
from lessonlake.store.sessions import restore_workspaces
from lessonlake.store.writes import create_scratch_store
from lessonlake.streaming import records, totals
from lessonlake.streaming.feeds import replay_table


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every learner's lesson progress, counting late and duplicate actions exactly once."""
    schema = create_scratch_schema(spark, "live")
    totals.keep_progress(
        schema, replay_table(spark, data_dir, "learner_activity")
    ).awaitTermination()
    return KeyedTable(schema, totals.LIVE_PROGRESS).read()


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from the order stream."""
    schema = create_scratch_schema(spark, "live")
    totals.keep_fact_sales(
        schema, replay_table(spark, data_dir, "cafe_orders")
    ).awaitTermination()
    return KeyedTable(schema, totals.LIVE_SALES).read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, distinct learners and passed validations per lesson and hour."""
    schema = create_scratch_schema(spark, "live")
    totals.keep_hourly_activity(
        schema, replay_table(spark, data_dir, "learner_activity")
    ).awaitTermination()
    return KeyedTable(schema, totals.HOURLY_ACTIVITY).read()


def stream_model_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saved SQL per learner, lesson and model."""
    store = create_scratch_store(spark, data_dir)
    records.follow_calls(
        store.schema, replay_table(spark, data_dir, "storage_calls"), MODEL_TEXT
    ).awaitTermination()
    return (
        store.table(MODEL_TEXT)
        .read("seq")
        .select(*EDITS.keys, "seq", "model_sql", "last_updated")
    )


def stream_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_LOGS
) -> DataFrame:
    """Return the sessions that have not been signed out, flagging those still live at `as_of`."""
    store = create_scratch_store(spark, data_dir, SESSION)
    records.follow_calls(
        store.schema, replay_table(spark, data_dir, "storage_calls"), SESSION
    ).awaitTermination()
    return records.open_sessions(store.schema, as_of)


def stream_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new accounts, each created from the earliest valid sign-up for its username."""
    store = create_scratch_store(spark, data_dir, USER)
    records.follow_signups(
        store.schema, replay_table(spark, data_dir, "signups")
    ).awaitTermination()
    return records.new_accounts(store.schema)


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sign-ups and actions into the store, then return metrics for every account and lesson."""
    store = create_scratch_store(spark, data_dir, USER, LESSON_PROGRESS)
    signup_query = records.follow_signups(
        store.schema, replay_table(spark, data_dir, "signups")
    )
    progress_query = totals.keep_stored_progress(
        store.schema, replay_table(spark, data_dir, "learner_activity")
    )
    run_concurrently(
        spark, [signup_query.awaitTermination, progress_query.awaitTermination]
    )
    lessons = read_table(spark, data_dir, "lessons")
    metrics = dashboard(
        store.table(USER).read(), lessons, store.table(LESSON_PROGRESS).read()
    )
    return metrics.select(
        "username",
        "lesson_id",
        "lesson_progress",
        "steps_completed",
        "models_run",
        "queries_run",
    )


def live_workspace_restore(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_LOGS
) -> DataFrame:
    """Stream storage calls into the store, then return every session with its account, schema and saved model count."""
    kinds = (SESSION, USER, MODEL_TEXT)
    store = create_scratch_store(spark, data_dir, *kinds)
    records.follow_calls(
        store.schema, replay_table(spark, data_dir, "storage_calls")
    ).awaitTermination()
    return restore_workspaces(*[store.table(kind).read() for kind in kinds], as_of)
