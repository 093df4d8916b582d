"""Test progress scoring and lesson completion prediction."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from lessonlake.progress import completion, journeys, queries, scoring
from lessonlake.session import create_literal_df
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.tables import TABLE_COLUMNS, read_table, read_tables
from lessonlake.store.layouts import PROGRESS, progress_from_json
from tests.compare import (
    assert_rows_equal,
    expected_rows,
    collect_sorted_rows,
    run_duckdb,
)
from tests.faults import stopped_at

NOON = datetime(2025, 6, 1, 12)

ATTEMPTS_SQL = """
SELECT username, lesson_id, list_contains(actions, 'validate'), coalesce(mean_progress, 0)
FROM (
    SELECT username, lesson_id, list(coalesce(action, '') ORDER BY seq) AS actions
    FROM (SELECT DISTINCT * FROM learner_activity WHERE username <> '' AND lesson_id <> '')
    GROUP BY username, lesson_id
)
LEFT JOIN (SELECT username, avg(lesson_progress) AS mean_progress FROM learner_progress GROUP BY ALL) USING (username)
WHERE len(actions) >= 3 AND NOT list_contains(actions[:3], 'validate')
"""


def create_activity_df(spark, *actions):
    rows = [
        (seq, NOON - timedelta(minutes=seq), "ann", "intro", *action, None)
        for seq, action in enumerate(actions)
    ]
    return create_literal_df(
        spark, rows[::-1] + rows, TABLE_COLUMNS["learner_activity"]
    )


def area_under_curve(scores_and_labels):
    positives, negatives = (
        [score for score, label in scores_and_labels if label is outcome]
        for outcome in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def test_repeated_steps_are_listed_once_but_scored_each_time(spark):
    actions = [
        ("init", None),
        ("query", None),
        ("query", None),
        ("run", ["b"]),
        ("run", ["c", "a", "b"]),
        ("validate", None),
    ]
    activity_df = create_activity_df(spark, *actions)
    steps = [
        "sandbox_initialized",
        "query_executed",
        "models_executed",
        "lesson_completed",
    ]
    assert_rows_equal(
        scoring.aggregate_progress(activity_df),
        [("ann", "intro", 100, steps, ["b", "c", "a"], 2, NOON)],
    )
    history = journeys.compute_running_progress(activity_df).orderBy("seq").collect()
    assert [row.progress_after for row in history] == [20, 30, 40, 70, 100, 100]


def test_lowest_scoring_actions_reach_full_progress(spark):
    history_df = journeys.compute_running_progress(
        create_activity_df(spark, *[("save", None)] * 23)
    )
    expected = [
        (seq, min(100, 5 * seq + 5), 5 if seq < 20 else 0, seq == 19)
        for seq in range(23)
    ]
    assert_rows_equal(history_df.drop("username", "lesson_id"), expected)


def test_actions_are_scored_exactly_once_across_restarts(
    spark, schema, restart, awkward_dir
):
    activity_df, progress_df = read_tables(
        spark, awkward_dir, "learner_activity", "learner_progress"
    )
    KeyedTable(schema, PROGRESS).create(progress_from_json(progress_df))
    with stopped_at(PROGRESS.name, after=True):
        scoring.update_progress_incrementally(schema, activity_df, through=3 * 10**14)
    restarted_schema = restart().schema("main")
    scoring.update_progress_incrementally(
        restarted_schema, activity_df, through=3 * 10**14
    )
    with stopped_at(PROGRESS.name):
        scoring.update_progress_incrementally(
            restarted_schema, activity_df, through=6 * 10**14
        )
    assert_rows_equal(
        scoring.update_progress_incrementally(restart().schema("main"), activity_df),
        expected_rows(awkward_dir, queries.progress_catch_up),
    )


def test_late_arriving_action_is_scored_once(spark, schema):
    activity_df = create_activity_df(
        spark, ("init", None), ("run", ["a"]), ("query", None), ("validate", None)
    )
    scoring.update_progress_incrementally(schema, activity_df.filter("seq IN (0, 2)"))
    scoring.update_progress_incrementally(schema, activity_df.filter("seq IN (1, 3)"))
    steps = [
        "sandbox_initialized",
        "query_executed",
        "models_executed",
        "lesson_completed",
    ]
    assert_rows_equal(
        scoring.update_progress_incrementally(schema, activity_df),
        [("ann", "intro", 95, steps, ["a"], 1, NOON)],
    )


def test_model_learns_per_lesson_effects_for_many_lessons(spark, empty_dir):
    activity_df = spark.range(40 * 30 * 4).selectExpr(
        "id AS seq",
        "timestamp_ntz '2025-06-01' AS ts",
        "string(id div 4) AS username",
        "string(id div 4 % 40) AS lesson_id",
        "if(id % 4 = 3 AND id div 4 % 2 = 1, 'validate', 'query') AS action",
    )
    scores_df = completion.predict_completion(
        activity_df, read_table(spark, empty_dir, "learner_progress")
    ).scores
    predictions_df = scores_df.selectExpr("int(lesson_id)", "score > 0.5").distinct()
    assert_rows_equal(
        predictions_df, [(lesson_id, lesson_id % 2 == 1) for lesson_id in range(40)]
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_eligible_attempt_gets_a_probability(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores_df = queries.lesson_completion_model(spark, data_dir)
    _, attempts = run_duckdb(data_dir, ATTEMPTS_SQL)
    expected = [
        (*attempt[:3], hashlib.sha256(attempt[0].encode()).hexdigest()[0] in "0123")
        for attempt in attempts
    ]
    assert_rows_equal(scores_df.filter("score BETWEEN 0 AND 1").drop("score"), expected)


def test_holdout_auc_is_comparable_to_mean_progress_baseline(spark, sample_dir):
    prediction = completion.predict_completion(
        *read_tables(spark, sample_dir, "learner_activity", "learner_progress")
    )
    holdout_rows = prediction.scores.filter("held_out").collect()
    mean_progress = {
        (username, lesson_id): mean
        for username, lesson_id, _, mean in run_duckdb(sample_dir, ATTEMPTS_SQL)[1]
    }
    model_auc = area_under_curve([(row.score, row.completed) for row in holdout_rows])
    baseline_auc = area_under_curve(
        [
            (mean_progress[row.username, row.lesson_id], row.completed)
            for row in holdout_rows
        ]
    )
    assert model_auc >= baseline_auc - 0.03
    assert prediction.held_out_auc == pytest.approx(model_auc, abs=0.005)


def test_features_do_not_leak_future_actions(spark, empty_dir):
    initial_actions = [("init", None), ("run", ["a"]), ("query", None)]
    progress_df = read_table(spark, empty_dir, "learner_progress")
    initial_features_df = completion.build_attempt_features(
        create_activity_df(spark, *initial_actions), progress_df
    )
    final_features_df = completion.build_attempt_features(
        create_activity_df(
            spark, *initial_actions, ("reset", None), ("validate", None)
        ),
        progress_df,
    )
    assert (
        collect_sorted_rows(final_features_df)
        == collect_sorted_rows(initial_features_df.withColumn("completed", lit(True)))
        != []
    )
