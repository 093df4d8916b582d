"""Rebuild learners' lessons from their saved model SQL.

Spark plans each SQL statement separately, so executing every learner's models in one job would mean
looping over all learners. The rebuild therefore has two phases. `compile_all_models` handles everything
that needs no query planning in one distributed job: selecting the SQL, resolving inputs, ordering models
and detecting blocked ones. `run_compiled` then materialises a single learner's schema on demand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit, regexp_replace, when

from lessonlake.errors import BuildError
from lessonlake.operators.joins import skew_lookup_join
from lessonlake.plans.build import ERROR, BuildResult, Outcome, Step, build
from lessonlake.plans.model import (
    VIEW_CONFIG_PATTERN,
    TRAILING_SEMICOLON_PATTERN,
    INPUT_PLACEHOLDER,
    SETTINGS_PLACEHOLDER,
    FrameModel,
)
from lessonlake.sandbox.lineage import (
    ERROR_CONDITIONS,
    READY,
    compute_build_levels,
    extract_model_inputs,
)
from lessonlake.sandbox.texts import resolve_model_sql
from lessonlake.sources.warehouse import TABLE, VIEW, Schema, Warehouse
from lessonlake.store.layouts import EDITS
from lessonlake.store.writes import STORE_SCHEMA

COMPILED_MODELS = "compiled_models"


@dataclass(frozen=True)
class CompiledModel:
    """A build step that executes a model's compiled SQL."""

    name: str
    inputs: tuple[str, ...]
    kind: str
    sql: str
    date_column: ClassVar[None] = None

    def store(self, schema: Schema, metadata: Mapping[str, Any] | None = None) -> None:
        """Run the statement and store its result."""
        schema.replace_from_sql(
            self.name, schema.localise(self.sql), self.kind, metadata
        )


def compile_all_models(
    warehouse: Warehouse,
    accounts: DataFrame,
    edits: DataFrame,
    lesson_models: DataFrame,
    lessons: DataFrame,
) -> DataFrame:
    """Compile all edited lessons, then store and return one row per account, lesson and model.

    `status` is 'ready', or the error affecting the model or an ancestor: 'cycle', 'missing_input' or
    'empty_text'. Ready models have a `build_level` and `compiled_sql` targeting the account's schema.
    `shares_schema` flags accounts that share a schema with another account.
    """
    build_levels = compute_build_levels(
        edits, lesson_models, lessons, [*ERROR_CONDITIONS]
    )
    shared_schemas = (
        accounts.groupBy("schema_name")
        .agg(expr("count(*) > 1 AS shares_schema"))
        .filter("shares_schema")
    )
    account_schemas = skew_lookup_join(
        accounts.select("username", "schema_name"), shared_schemas, ["schema_name"]
    ).fillna(False)
    account_models = build_levels.join(account_schemas, "username")
    query = regexp_replace(
        regexp_replace("model_sql", SETTINGS_PLACEHOLDER, ""),
        TRAILING_SEMICOLON_PATTERN,
        "$1",
    )
    qualified_ref = concat(
        lit("`"), regexp_replace("schema_name", r"\W", "_"), lit("`.`$2`")
    )
    compiled_sql = regexp_replace(query, lit(INPUT_PLACEHOLDER), qualified_ref)
    compiled_models = resolve_model_sql(account_models, edits, lesson_models).select(
        *EDITS.keys,
        "schema_name",
        "shares_schema",
        "origin",
        when(col("model_sql").rlike(VIEW_CONFIG_PATTERN), VIEW)
        .otherwise(TABLE)
        .alias("kind"),
        "status",
        "build_level",
        extract_model_inputs("model_sql").alias("inputs"),
        when(col("status") == READY, compiled_sql).alias("compiled_sql"),
    )
    store = warehouse.schema(STORE_SCHEMA).create()
    return store.replace_table(
        COMPILED_MODELS, compiled_models.sortWithinPartitions("username")
    )


def build_seed_steps(
    lessons: DataFrame, csv_rows: DataFrame, lesson_id: str
) -> list[Step]:
    """Create a build step for each of a lesson's seed tables from the catalogue's CSV rows."""
    lesson_tables = lessons.filter(col("lesson_id") == lesson_id).select(
        explode("csv_tables").alias("csv_table")
    )

    def create_seed_model(name: str, key_column: str) -> FrameModel:
        columns = col("key_value").alias(key_column), "label", "noted_on", "units"
        return FrameModel(
            name, (), lambda: csv_rows.filter(col("csv_table") == name).select(*columns)
        )

    tables = (
        csv_rows.join(lesson_tables, "csv_table", "left_semi")
        .groupBy("csv_table")
        .agg(F.min("key_column"))
    )
    return [create_seed_model(*table) for table in tables.collect()]


def run_compiled(
    warehouse: Warehouse, username: str, lesson_id: str, seeds: Sequence[Step]
) -> BuildResult:
    """Load the lesson's `seeds` into a learner's schema and run their compiled models in dependency order.

    Models that `compile_all_models` marked as blocked are reported as errors; the rest are still built.
    Raises `BuildError` for a shared schema, because the build would overwrite another account's tables.
    """
    compiled_models = warehouse.schema(STORE_SCHEMA).read(COMPILED_MODELS)
    models = compiled_models.filter(
        (col("username") == username) & (col("lesson_id") == lesson_id)
    ).collect()
    if not models:
        raise BuildError(
            f"Nothing is compiled for {username!r} in lesson {lesson_id!r}"
        )
    if models[0].shares_schema:
        raise BuildError(
            f"{username!r} shares the schema {models[0].schema_name} with another account"
        )
    ready_models = [
        CompiledModel(row.model_name, tuple(row.inputs), row.kind, row.compiled_sql)
        for row in models
        if row.status == READY
    ]
    blocked_outcomes = [
        Outcome(row.model_name, row.kind, ERROR, message=row.status)
        for row in models
        if row.status != READY
    ]
    result = build(warehouse.schema(models[0].schema_name), [*seeds, *ready_models])
    return BuildResult(result.schema, [*result.outcomes, *blocked_outcomes])
