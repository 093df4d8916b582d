"""Aggregate learner actions into one progress record per learner and lesson.

A learner's actions are never collected into a list. Points are additive, and list columns only need each
entry's first position, so every value supports partial aggregation before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from lessonlake.functions.json_values import array_or_empty
from lessonlake.functions.text import is_filled
from lessonlake.operators.keyed import DELETED
from lessonlake.sources.keyed_table import KeyedTable, TableLayout
from lessonlake.sources.scratch import staged
from lessonlake.sources.warehouse import Schema
from lessonlake.store.layouts import (
    LEARNER_LESSON_KEY,
    PROGRESS,
    PROGRESS_LIST_COLUMNS,
    PROGRESS_RECORD_COLUMNS,
)

MAX_PROGRESS = 100

# Maps each scoring action to (points, completed step). {model} is replaced with the saved model's name.
SCORING_ACTIONS = {
    "init": (20, "sandbox_initialized"),
    "save": (5, "model_saved_{model}.sql"),
    "run": (30, "models_executed"),
    "query": (10, "query_executed"),
    "validate": (35, "lesson_completed"),
}
MODEL_PLACEHOLDER = "{model}"

# Maps each list column to the column holding its entries and their first-seen positions, sorted by position.
FIRST_SEEN_COLUMNS = {
    "completed_steps": "steps_first_seen",
    "models_executed": "models_first_seen",
}
FIRST_SEEN_TYPE = "array<struct<seq: bigint, place: int, name: string>>"

# Tracks the actions processed by `update_progress_incrementally` and the attempt that processed each one.
SCORED_ACTIONS = TableLayout(
    "scored_actions", keys=("seq",), columns={"seq": "bigint", "attempt": "string"}
)

_ATTEMPT_COLUMN = "attempt"


def filter_attributed_actions(activity: DataFrame) -> DataFrame:
    """Return the actions that have both a username and a lesson ID."""
    return activity.filter(is_filled("username") & is_filled("lesson_id"))


def cap_progress(points: Column) -> Column:
    """Cap points at `MAX_PROGRESS` to give the lesson completion percentage."""
    return least(points, lit(MAX_PROGRESS)).cast("int")


def scored_actions(activity: DataFrame) -> DataFrame:
    """Select the scoring actions and the columns needed to score them. Duplicates are not removed."""
    actions = filter_attributed_actions(activity).filter(
        col("action").isin(*SCORING_ACTIONS)
    )
    return actions.select("seq", "ts", *LEARNER_LESSON_KEY, "action", "models")


def action_points() -> Column:
    """Return an expression that maps the `action` column to its points."""
    cases = " ".join(
        f"WHEN '{action}' THEN {points}"
        for action, (points, _) in SCORING_ACTIONS.items()
    )
    return expr(f"CASE action {cases} END")


def _action_list_entries() -> Column:
    """Explode a scoring action into list entries: its step at `place` 0, followed by any models it ran."""

    def step_to_sql(step: str) -> str:
        return (
            f"replace('{step}', '{MODEL_PLACEHOLDER}', get(models, 0))"
            if MODEL_PLACEHOLDER in step
            else f"'{step}'"
        )

    cases = " ".join(
        f"WHEN '{action}' THEN {step_to_sql(step)}"
        for action, (_, step) in SCORING_ACTIONS.items()
    )
    models_run = (
        "if(action = 'run' AND models IS NOT NULL, array_distinct(models), array())"
    )
    return expr(
        f"posexplode(concat(array(CASE action {cases} END), {models_run})) AS (place, name)"
    )


def fold_actions(actions: DataFrame) -> DataFrame:
    """Aggregate deduplicated scoring actions into progress records, including the `FIRST_SEEN_COLUMNS`."""
    per_entry = (
        actions.select("*", _action_list_entries())
        .groupBy(*LEARNER_LESSON_KEY, expr("place = 0 AS is_step"), "name")
        .agg(
            expr("min(seq) AS seq"),
            expr("min_by(place, seq) AS place"),
            F.sum(action_points()).alias("points"),
            expr("count_if(action = 'query') AS queries"),
            expr("max(ts) AS ts"),
        )
    )

    def collect_first_seen(predicate: str) -> Column:
        return expr(
            f"sort_array(collect_list(if({predicate} AND name IS NOT NULL, struct(seq, place, name), NULL)))"
        )

    return _with_progress_lists(
        per_entry.groupBy(*LEARNER_LESSON_KEY).agg(
            cap_progress(expr("sum(if(is_step, points, 0))")).alias("lesson_progress"),
            expr("int(sum(queries)) AS queries_run"),
            expr("max(ts) AS last_updated"),
            collect_first_seen("is_step").alias("steps_first_seen"),
            collect_first_seen("NOT is_step").alias("models_first_seen"),
        )
    )


def partial_merge_aggregates() -> dict[str, str]:
    """Return SQL expressions that merge partial aggregates of disjoint action sets, whose `seq` may interleave."""
    deduplicate_sql = "filter(seen, (entry, index) -> array_position(seen.name, entry.name) = index + 1)"
    first_seen_exprs = {
        name: f"transform(array(sort_array(flatten(collect_list({name})))), seen -> {deduplicate_sql})[0]"
        for name in FIRST_SEEN_COLUMNS.values()
    }
    return {
        "lesson_progress": f"int(least(sum(lesson_progress), {MAX_PROGRESS}))",
        "queries_run": "int(sum(queries_run))",
        "last_updated": "max(last_updated)",
        **{
            name: f"{first_seen_exprs[source]}.name"
            for name, source in FIRST_SEEN_COLUMNS.items()
        },
        **first_seen_exprs,
    }


def _with_progress_lists(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: col(f"{source}.name") for name, source in FIRST_SEEN_COLUMNS.items()}
    )


def aggregate_progress(activity: DataFrame) -> DataFrame:
    """Aggregate an activity log into one progress record per learner and lesson. Repeated steps score each time."""
    return fold_actions(scored_actions(activity).distinct()).select(
        *PROGRESS_RECORD_COLUMNS
    )


def rebuild_progress_table(
    activity: DataFrame, schema: Schema, table: str
) -> DataFrame:
    """Overwrite `table` with progress aggregated from the activity log, and return it."""
    return schema.create().replace_table(table, aggregate_progress(activity))


def merge_progress_records(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge `updates`, the `aggregate_progress` output for subsequent actions, into the stored records.

    Records without new actions are unchanged, including their nulls. Records with new actions treat null
    counts as 0 and take their timestamp from their latest scored action.
    """
    joined = stored.join(
        updates.select(*LEARNER_LESSON_KEY, struct("*").alias("later")),
        list(LEARNER_LESSON_KEY),
        "full",
    )

    def add_increment(name: str) -> Column:
        return coalesce(col(name), lit(0)).cast("bigint") + col(f"later.{name}")

    def append_new_entries(name: str) -> Column:
        existing = array_or_empty(col(name))
        return concat(existing, array_except(f"later.{name}", existing))

    last_action_at = greatest("last_action_at", "later.last_updated")
    merged_columns = {
        "lesson_progress": cap_progress(add_increment("lesson_progress")),
        **{name: append_new_entries(name) for name in PROGRESS_LIST_COLUMNS},
        "queries_run": add_increment("queries_run").cast("int"),
        "last_updated": last_action_at,
        "last_action_at": last_action_at,
    }
    has_actions = col("later").isNotNull()
    return joined.withColumns(
        {
            name: when(has_actions, value).otherwise(col(name))
            for name, value in merged_columns.items()
        }
    ).drop("later", DELETED)


def update_progress_incrementally(
    schema: Schema, activity: DataFrame, through: int | None = None
) -> DataFrame:
    """Score unprocessed actions, limited to `seq <= through` if given, and return the stored progress.

    Batches may overlap, repeat or contain late-arriving actions, whose entries are appended to the lists.
    New actions are written to `SCORED_ACTIONS` first, and both tables record the attempt ID. If a run stops
    between the two writes, the next run detects the mismatch and rolls back that attempt's `SCORED_ACTIONS` rows.
    """
    progress_table = KeyedTable(schema, PROGRESS).create()
    scored_table = KeyedTable(schema, SCORED_ACTIONS).create()
    started_id = scored_table.marks.get(_ATTEMPT_COLUMN)
    committed_id = progress_table.marks.get(_ATTEMPT_COLUMN)
    attempt_id = uuid.uuid4().hex
    if started_id != committed_id:
        scored_table.add(
            scored_table.read()
            .filter(col(_ATTEMPT_COLUMN) == started_id)
            .withColumn(DELETED, lit(True)),
            {_ATTEMPT_COLUMN: committed_id},
        )

    actions = scored_actions(
        activity if through is None else activity.filter(col("seq") <= through)
    )
    min_seq, max_seq = actions.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is not None:
        already_scored = scored_table.read().filter(
            col("seq").between(min_seq, max_seq)
        )
        with staged(
            actions.distinct().join(already_scored, "seq", "left_anti")
        ) as new_actions:
            scored_table.add(
                new_actions.select("seq", lit(attempt_id).alias(_ATTEMPT_COLUMN)),
                {_ATTEMPT_COLUMN: attempt_id},
            )
            progress_table.merge(
                new_actions,
                lambda stored, batch: merge_progress_records(
                    stored, aggregate_progress(batch)
                ),
                {_ATTEMPT_COLUMN: attempt_id},
            )
    return progress_table.read().select(*PROGRESS_RECORD_COLUMNS)
