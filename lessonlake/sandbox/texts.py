"""Model SQL resolution. A learner's saved edit, even an empty one, overrides the lesson's default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from lessonlake.functions.text import (
    first_matching_label,
    is_filled,
    sha256,
    remove_whitespace,
)
from lessonlake.operators.joins import skew_lookup_join
from lessonlake.store.layouts import EDITS, LEARNER_LESSON_KEY

LESSON_MODEL_KEY = ("lesson_id", "model_name")
EDIT_CLASSES = ("identical", "spacing_only", "emptied", "changed")


def _select_default_sql(lesson_models: DataFrame) -> DataFrame:
    return lesson_models.select(*LESSON_MODEL_KEY, "default_sql")


def resolve_model_sql(
    requested: DataFrame, edits: DataFrame, lesson_models: DataFrame
) -> DataFrame:
    """Add `model_sql` and its `origin` ('edit', 'default' or 'none') to each requested learner, lesson and model.

    Defaults are joined last to avoid shuffling a copy of the default SQL for every learner.
    """
    with_edits = requested.join(
        edits.select(*EDITS.keys, "model_sql"), list(EDITS.keys), "left"
    )
    origin = first_matching_label(
        {"edit": isnotnull("model_sql"), "default": isnotnull("default_sql")}, "none"
    )
    return skew_lookup_join(
        with_edits, _select_default_sql(lesson_models), LESSON_MODEL_KEY
    ).select(
        *requested.columns,
        coalesce("model_sql", "default_sql", lit("")).alias("model_sql"),
        origin.alias("origin"),
    )


def group_edits_by_project(
    edits: DataFrame, lesson_models: DataFrame, value: Column
) -> DataFrame:
    """Group `edits` by learner and lesson into `edited`, a map from model name to the edit's `value`.

    Edits to models outside the lesson are excluded, so the map size is bounded by the lesson's model count.
    """
    known_models = lesson_models.selectExpr(*LESSON_MODEL_KEY, "true AS catalogued")
    map_entry = when(col("catalogued"), struct("model_name", "value"))
    return (
        skew_lookup_join(
            edits.select(*EDITS.keys, value.alias("value")),
            known_models,
            LESSON_MODEL_KEY,
        )
        .groupBy(*LEARNER_LESSON_KEY)
        .agg(map_from_entries(collect_list(map_entry)).alias("edited"))
    )


def restore_sandboxes(
    activity: DataFrame, edits: DataFrame, lesson_models: DataFrame
) -> DataFrame:
    """Return the model SQL for each opened sandbox, flagging and counting the models restored from edits."""
    sandbox_keys = (
        activity.filter((col("action") == "init") & is_filled("username"))
        .select(*LEARNER_LESSON_KEY)
        .distinct()
    )
    sandboxes = sandbox_keys.join(
        group_edits_by_project(edits, lesson_models, col("model_sql")),
        list(LEARNER_LESSON_KEY),
        "left",
    )
    return skew_lookup_join(
        sandboxes, _select_default_sql(lesson_models), ["lesson_id"], "inner"
    ).selectExpr(
        *EDITS.keys,
        "coalesce(edited[model_name], default_sql) AS model_sql",
        "edited[model_name] IS NOT NULL AS restored",
        "bigint(if(edited IS NULL, 0, size(edited))) AS restored_count",
    )


def summarise_edit_divergence(edits: DataFrame, lesson_models: DataFrame) -> DataFrame:
    """Count each model's edits by how they differ from the default, and the distinct `variants` of 'changed' edits.

    The SQL is compared map-side; only a hash of each changed edit is shuffled.
    """
    defaults = _select_default_sql(lesson_models).withColumn(
        "bare_default", remove_whitespace(col("default_sql"))
    )
    normalised_sql = col("bare")
    edit_class = first_matching_label(
        {
            "identical": col("model_sql") == col("default_sql"),
            "spacing_only": normalised_sql == col("bare_default"),
            "emptied": normalised_sql == "",
        },
        "changed",
    )
    counts = (
        skew_lookup_join(
            edits.select(*EDITS.keys, "model_sql"), defaults, LESSON_MODEL_KEY, "inner"
        )
        .withColumn("bare", remove_whitespace(col("model_sql")))
        .withColumn("verdict", edit_class)
        .groupBy(*LESSON_MODEL_KEY)
        .agg(
            count("*").alias("edits"),
            *[count_if(col("verdict") == name).alias(name) for name in EDIT_CLASSES],
            count_distinct(
                when(col("verdict") == "changed", sha256(normalised_sql))
            ).alias("variants"),
        )
    )
    return (
        lesson_models.select(*LESSON_MODEL_KEY)
        .join(counts, list(LESSON_MODEL_KEY), "left")
        .fillna(0)
    )
