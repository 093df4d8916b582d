"""Entry points for progress jobs and reports. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlake.operators.skew import compute_range_boundaries
from lessonlake.progress import completion, journeys, reports, scoring
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.tables import read_table, read_tables
from lessonlake.sources.warehouse import Warehouse, create_scratch_schema
from lessonlake.store.calls import LESSON_PROGRESS
from lessonlake.store.layouts import (
    LEARNER_LESSON_KEY,
    PROGRESS,
    PROGRESS_RECORD_COLUMNS,
    progress_from_json,
)
from lessonlake.store.reads import get_progress_or_defaults, get_requested_keys


def progress_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the progress table from the full activity log."""
    activity = read_table(spark, data_dir, "learner_activity")
    return scoring.rebuild_progress_table(
        activity, Warehouse.scratch(spark).schema("store"), "progress_rollup"
    )


def progress_catch_up(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Apply the activity log to the stored progress in incremental batches and return the result."""
    activity = read_table(spark, data_dir, "learner_activity")
    table = KeyedTable(create_scratch_schema(spark, "store"), PROGRESS).create(
        _read_stored_progress(spark, data_dir)
    )
    for max_seq in compute_range_boundaries(activity, "seq", batches):
        scoring.update_progress_incrementally(table.schema, activity, max_seq)
        activity = activity.filter(activity.seq > max_seq)
    return table.read().select(*PROGRESS_RECORD_COLUMNS)


def progress_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's running progress after every scoring action."""
    return journeys.compute_running_progress(
        read_table(spark, data_dir, "learner_activity")
    )


def lesson_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lesson's funnel counts (opened, ran, queried, validated) and median completion time."""
    return journeys.compute_lesson_funnel(
        *read_tables(spark, data_dir, "learner_activity", "lessons")
    )


def learner_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return progress metrics for every account and catalog lesson."""
    accounts, lessons = read_tables(spark, data_dir, "user_accounts", "lessons")
    return reports.dashboard(accounts, lessons, _read_stored_progress(spark, data_dir))


def lessons_by_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each active learner's lessons by progress."""
    return reports.rank_lessons(
        *read_tables(spark, data_dir, "user_accounts", "lessons", "learner_progress")
    )


def progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four summary metrics for each requested learner and lesson, defaulting to 0 if there is no record."""
    request_keys = get_requested_keys(
        read_table(spark, data_dir, "storage_calls"), LESSON_PROGRESS
    )
    records = reports.summarise_records(
        get_progress_or_defaults(request_keys, _read_stored_progress(spark, data_dir))
    )
    return records.select(
        *LEARNER_LESSON_KEY,
        "lesson_progress",
        "steps_completed",
        "models_run",
        "queries_run",
    )


def progress_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each learner's progress records as a map keyed by lesson, and return the maps as arrays."""
    maps_df = reports.group_progress_by_learner(_read_stored_progress(spark, data_dir))
    return reports.lesson_maps_to_arrays(
        create_scratch_schema(spark, "store").replace_table(
            "progress_by_learner", maps_df
        )
    )


def step_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every completed step with its display label."""
    return reports.label_steps(_read_stored_progress(spark, data_dir))


def quiz_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quiz metrics per learner and lesson."""
    return reports.compute_quiz_metrics(
        *read_tables(spark, data_dir, "storage_calls", "lessons")
    )


def lesson_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the completion probability of each open attempt and log the holdout AUC."""
    return completion.predict_completion(
        *read_tables(spark, data_dir, "learner_activity", "learner_progress")
    ).scores


def _read_stored_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress_from_json(read_table(spark, data_dir, "learner_progress"))
