"""The figures behind the progress pages, for all learners at once. Progress comes with its lists parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from lessonlake.functions.json_values import as_int, as_object, is_true, with_json
from lessonlake.functions.text import after_first_space, title_case, word
from lessonlake.functions.times import day_text, second_text
from lessonlake.operators.joins import cross_join_catalogue, skew_lookup_join
from lessonlake.operators.keyed import SEQ, get_latest_records
from lessonlake.progress.scoring import SCORING_ACTIONS, MODEL_PLACEHOLDER
from lessonlake.store.calls import (
    LESSON_PROGRESS,
    JSON_FIELDS_COLUMN,
    filter_well_formed_calls,
)
from lessonlake.store.layouts import LEARNER_LESSON_KEY, PROGRESS_RECORD_COLUMNS

_RECORD_VALUE_COLUMNS = [
    name for name in PROGRESS_RECORD_COLUMNS if name not in LEARNER_LESSON_KEY
]


def _has_any_progress() -> Column:
    return coalesce(bool_or(col("lesson_progress") > 0), lit(False))


def summarise_records(progress: DataFrame) -> DataFrame:
    """Add each record's numbers of steps and models, and show its missing figures as 0."""
    counted = {
        "steps_completed": array_size("completed_steps"),
        "models_run": array_size("models_executed"),
    }
    return progress.withColumns(counted).fillna(
        0, ["lesson_progress", "queries_run", *counted]
    )


def _build_account_lesson_grid(
    accounts: DataFrame, lessons: DataFrame, progress: DataFrame
) -> DataFrame:
    """Each account against each lesson, with its record if it has one, and the account's `has_progress`.

    Progress in a lesson that has left the catalogue gives no row, but counts for `has_progress`. A
    learner's catalogued records travel as one map, so rows are multiplied only after the last shuffle.
    """
    values = [name for name in progress.columns if name not in LEARNER_LESSON_KEY]
    entry = when(col("catalogued"), struct("lesson_id", struct(*values)))
    per_learner = (
        skew_lookup_join(
            progress,
            lessons.selectExpr("lesson_id", "true AS catalogued"),
            ["lesson_id"],
        )
        .groupBy("username")
        .agg(
            _has_any_progress().alias("has_progress"),
            map_from_entries(collect_list(entry)).alias("records"),
        )
    )
    learners = accounts.join(per_learner, "username", "left").fillna(
        {"has_progress": False}
    )
    own_record = [f"records[lesson_id].{name} AS {name}" for name in values]
    return cross_join_catalogue(learners, lessons).selectExpr(
        "* EXCEPT (records)", *own_record
    )


def dashboard(
    accounts: DataFrame, lessons: DataFrame, progress: DataFrame
) -> DataFrame:
    """Every account's standing in every catalogued lesson, with zeros where nothing is stored."""
    figures = ["lesson_progress", "steps_completed", "models_run", "queries_run"]
    members = accounts.select(
        "username", day_text(col("created_at")).alias("member_since")
    )
    records = summarise_records(progress).select(
        *LEARNER_LESSON_KEY,
        *figures,
        second_text(col("last_updated")).alias("last_updated_text"),
    )
    return (
        _build_account_lesson_grid(members, lessons.select("lesson_id"), records)
        .fillna(0, figures)
        .select(
            *LEARNER_LESSON_KEY,
            *figures,
            "last_updated_text",
            "member_since",
            "has_progress",
        )
    )


def rank_lessons(
    accounts: DataFrame, lessons: DataFrame, progress: DataFrame
) -> DataFrame:
    """For accounts with any progress, the catalogued lessons from most to least advanced, with their labels."""
    title = col("title")
    labels = {
        "lesson_name": after_first_space(title),
        "icon": word(title, 1),
        "short_name": word(title, 2),
    }
    labelled = lessons.withColumns(labels).select("lesson_id", *labels)
    by_progress = Window.partitionBy("username").orderBy(
        desc("lesson_progress"), "lesson_id"
    )
    return (
        _build_account_lesson_grid(
            accounts.select("username"),
            labelled,
            progress.select(*LEARNER_LESSON_KEY, "lesson_progress"),
        )
        .filter("has_progress")
        .fillna(0, ["lesson_progress"])
        .select(
            *LEARNER_LESSON_KEY,
            "lesson_progress",
            row_number().over(by_progress).alias("lesson_rank"),
            *labels,
        )
    )


def group_progress_by_learner(progress: DataFrame) -> DataFrame:
    """One row per username: `lessons`, a map from lesson to record, and whether there is `any_progress`."""
    entries = sort_array(
        collect_list(struct("lesson_id", struct(*_RECORD_VALUE_COLUMNS)))
    )
    return progress.groupBy("username").agg(
        _has_any_progress().alias("any_progress"),
        map_from_entries(entries).alias("lessons"),
    )


def lesson_maps_to_arrays(gathered: DataFrame) -> DataFrame:
    """The maps of `gather_by_learner` as lists in lesson order, which unlike maps can be compared."""
    entries = transform(
        sort_array(map_entries("lessons")),
        lambda entry: struct(
            entry["key"].alias("lesson_id"),
            *[entry["value"][name].alias(name) for name in _RECORD_VALUE_COLUMNS],
        ),
    )
    return gathered.select(
        "username",
        size("lessons").alias("lesson_count"),
        "any_progress",
        entries.alias("entries"),
    )


def label_steps(progress: DataFrame) -> DataFrame:
    """One row per completed step, with its display label and, for a save, the model that was saved."""
    prefix, suffix = SCORING_ACTIONS["save"][1].split(MODEL_PLACEHOLDER)
    step = col("step")
    between = step.substr(
        lit(len(prefix) + 1), length(step) - len(prefix) - len(suffix)
    )
    return progress.select(
        *LEARNER_LESSON_KEY, posexplode("completed_steps").alias("place", "step")
    ).select(
        *LEARNER_LESSON_KEY,
        (col("place") + 1).alias("step_no"),
        "step",
        title_case(translate(step, "_", " ")).alias("label"),
        when(step.startswith(prefix) & step.endswith(suffix), between).alias(
            "saved_model"
        ),
    )


def compute_quiz_metrics(calls: DataFrame, lessons: DataFrame) -> DataFrame:
    """Per learner and lesson: the points on offer, and the score and correct answers of the latest save.

    The progress table has no quiz columns, so these come from the logged payloads.
    """
    members = col(JSON_FIELDS_COLUMN)
    answers = map_values(as_object(members["quiz_answers"]))
    correct = F.filter(answers, lambda answer: is_true(as_object(answer)["correct"]))
    saves = (
        with_json(
            filter_well_formed_calls(calls, LESSON_PROGRESS, "set"),
            JSON_FIELDS_COLUMN,
            "payload",
        )
        .filter(members.isNotNull())
        .select(
            *LEARNER_LESSON_KEY,
            SEQ,
            as_int(members["quiz_score"]).alias("quiz_score"),
            array_size(correct).alias("questions_correct"),
        )
    )
    points = aggregate(
        array_compact("quiz.points"),
        lit(0).cast("bigint"),
        lambda total, each: total + each,
    )
    figures = ["points_available", "quiz_score", "questions_correct"]
    on_offer = lessons.select("lesson_id", points.alias("points_available"))
    joined = skew_lookup_join(
        get_latest_records(saves, LEARNER_LESSON_KEY), on_offer, ["lesson_id"]
    )
    return joined.fillna(0, figures).select(*LEARNER_LESSON_KEY, *figures)
