"""Static lineage analysis of each learner's version of a lesson, parsed from model SQL without executing it.

A project is a (learner, lesson) pair with at least one saved edit. Model SQL is reduced to its
input names before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from lessonlake.functions.graphs import topological_levels, downstream_levels
from lessonlake.functions.text import first_matching_label
from lessonlake.operators.joins import skew_lookup_join
from lessonlake.plans.model import INPUT_PATTERN
from lessonlake.sandbox.texts import LESSON_MODEL_KEY, group_edits_by_project
from lessonlake.store.layouts import EDITS, LEARNER_LESSON_KEY

READY = "ready"

# Errors other than cycles that prevent a model and its downstream models from being built.
ERROR_CONDITIONS = {
    "missing_input": "input_kind = 'missing'",
    "empty_text": "outline.is_blank",
}


def extract_model_inputs(sql_column: str) -> Column:
    """Extract the distinct input names referenced in a model's SQL, including those in comments."""
    return array_distinct(regexp_extract_all(sql_column, lit(INPUT_PATTERN), 2))


def _parse_outline(sql_column: str) -> Column:
    """Parse model SQL into a struct of `inputs` and `is_blank` (only whitespace and comments)."""
    is_blank = ~col(sql_column).rlike(r"(?m)^[ \t]*+(?!--)\S")
    return struct(
        extract_model_inputs(sql_column).alias("inputs"), is_blank.alias("is_blank")
    )


def _parse_default_outlines(lesson_models: DataFrame) -> DataFrame:
    return lesson_models.select(
        *LESSON_MODEL_KEY, _parse_outline("default_sql").alias("outline")
    )


def _resolve_project_outlines(edits: DataFrame, lesson_models: DataFrame) -> DataFrame:
    """Return one row per project and lesson model, with the `outline` of its edited or default SQL."""
    projects = group_edits_by_project(edits, lesson_models, _parse_outline("model_sql"))
    models = skew_lookup_join(
        projects, _parse_default_outlines(lesson_models), ["lesson_id"], "inner"
    )
    return models.selectExpr(
        *EDITS.keys, "coalesce(edited[model_name], outline) AS outline"
    )


def _with_input_kind(
    edges: DataFrame, lesson_models: DataFrame, lessons: DataFrame
) -> DataFrame:
    available_inputs = lesson_models.selectExpr(
        "lesson_id", "model_name AS input_name", "true AS is_model"
    ).union(lessons.selectExpr("lesson_id", "explode(csv_tables)", "false"))
    lessons_by_input = available_inputs.groupBy("input_name").agg(
        expr("collect_set(if(is_model, lesson_id, NULL)) AS model_in"),
        collect_set("lesson_id").alias("known_in"),
    )
    kind = first_matching_label(
        {
            "model": expr("array_contains(model_in, lesson_id)"),
            "csv": expr("array_contains(known_in, lesson_id)"),
            "other_lesson": isnotnull("known_in"),
            "missing": isnotnull("input_name"),
        }
    )
    return skew_lookup_join(edges, lessons_by_input, ["input_name"]).select(
        *edges.columns, kind.alias("input_kind")
    )


def build_dependency_edges(
    edits: DataFrame, lesson_models: DataFrame, lessons: DataFrame
) -> DataFrame:
    """Return one row per project, model and input, with `input_kind` 'model', 'csv', 'other_lesson' or 'missing'."""
    models = _resolve_project_outlines(edits, lesson_models)
    edges = models.select(*EDITS.keys, explode("outline.inputs").alias("input_name"))
    return _with_input_kind(edges, lesson_models, lessons)


def compute_build_levels(
    edits: DataFrame,
    lesson_models: DataFrame,
    lessons: DataFrame,
    error_types: Sequence[str] = ("missing_input",),
) -> DataFrame:
    """Compute the `status` of each project's models and the topological `build_level` of those that are ready.

    A blocked model's status is 'cycle', or else the first of `error_types` that applies to it or any ancestor.
    """
    models = _resolve_project_outlines(edits, lesson_models).withColumn(
        "input_name", explode_outer("outline.inputs")
    )
    edge_sql = "if(input_kind = 'model', struct(input_name AS parent, model_name AS child), NULL)"
    graphs = (
        _with_input_kind(models, lesson_models, lessons)
        .groupBy(*LEARNER_LESSON_KEY)
        .agg(
            collect_set("model_name").alias("nodes"),
            collect_list(expr(edge_sql)).alias("edges"),
            *[
                collect_set(
                    expr(f"if({ERROR_CONDITIONS[error]}, model_name, NULL)")
                ).alias(error)
                for error in error_types
            ],
        )
    )
    nodes, edges = col("nodes"), col("edges")
    traversed = graphs.select(
        *LEARNER_LESSON_KEY,
        "nodes",
        topological_levels(nodes, edges).alias("levels"),
        *[
            flatten(downstream_levels(nodes, edges, col(error))).alias(error)
            for error in error_types
        ],
    )
    level = expr(
        "int(array_position(transform(levels, wave -> array_contains(wave, model_name)), true)) - 1"
    )
    blocked_conditions = {
        error: array_contains(error, col("model_name")) for error in error_types
    }
    return (
        traversed.withColumn("model_name", explode("nodes"))
        .withColumn("level", level)
        .withColumn(
            "status",
            first_matching_label(
                {"cycle": col("level") < 0, **blocked_conditions}, READY
            ),
        )
        .select(
            *EDITS.keys,
            "status",
            when(col("status") == READY, col("level")).alias("build_level"),
        )
    )


def expand_runs(
    activity: DataFrame, edits: DataFrame, lesson_models: DataFrame
) -> DataFrame:
    """Expand each logged run into one row per rebuilt model, with its `distance` from the selected models."""
    edges = flatten(
        collect_list(
            expr(
                "transform(outline.inputs, input -> struct(input AS parent, model_name AS child))"
            )
        )
    )
    project_graphs = (
        _resolve_project_outlines(edits, lesson_models)
        .groupBy(*LEARNER_LESSON_KEY)
        .agg(edges.alias("own_edges"))
    )
    default_graphs = (
        _parse_default_outlines(lesson_models)
        .groupBy("lesson_id")
        .agg(collect_list("model_name").alias("nodes"), edges.alias("default_edges"))
    )
    runs = activity.filter(col("action") == "run").select(
        "seq", *LEARNER_LESSON_KEY, "models", "with_children"
    )
    runs = skew_lookup_join(
        runs.distinct(), project_graphs, LEARNER_LESSON_KEY, count_on=runs
    )
    runs = skew_lookup_join(runs, default_graphs, ["lesson_id"], "inner")

    traversal_edges = when(
        col("with_children"), coalesce("own_edges", "default_edges")
    ).otherwise(array())
    levels = downstream_levels(
        col("nodes"), traversal_edges, array_intersect("nodes", "models")
    )
    return runs.select("seq", posexplode(levels).alias("distance", "wave")).select(
        "seq", explode("wave").alias("model_name"), "distance"
    )
