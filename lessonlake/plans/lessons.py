"""Lesson definitions and the jobs that build validated schemas from their CSV exports."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lessonlake.errors import BuildError
from lessonlake.plans import cafe, orders
from lessonlake.plans.build import (
    BuildOptions,
    BuildResult,
    build,
    discover_seeds,
    select_models,
)
from lessonlake.plans.model import Model, SqlModel
from lessonlake.quality.audit import count_relations
from lessonlake.quality.checks import NOT_NULL, UNIQUE, Check
from lessonlake.sources import files
from lessonlake.sources.warehouse import Schema, Warehouse

MODEL_SUFFIX = ".sql"


@dataclass(frozen=True)
class Lesson:
    """A set of models, their data quality checks, and the minimum relation count needed to pass validation."""

    name: str
    models: tuple[Model, ...]
    checks: tuple[Check, ...] = ()
    expected_min: int = 2

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Lesson:
        """Load a lesson named after `folder`, with one model per NAME.sql file."""
        models = [
            SqlModel(
                entry.name.removesuffix(MODEL_SUFFIX),
                files.read_text(spark, entry.path),
            )
            for entry in files.list_folder(spark, folder)
            if entry.name.endswith(MODEL_SUFFIX)
        ]
        if not models:
            raise BuildError(f"{folder} holds no {MODEL_SUFFIX} file")
        return cls(folder.rstrip("/").rpartition("/")[2], tuple(models))

    @property
    def sources(self) -> list[str]:
        """The tables that the lesson reads but does not build."""
        model_names = {model.name for model in self.models}
        return list(
            dict.fromkeys(
                name
                for model in self.models
                for name in model.inputs
                if name not in model_names
            )
        )

    def with_edits(self, edits: Mapping[str, str]) -> Lesson:
        """Return a copy of the lesson with models overridden by `edits`, a mapping of model name to SQL."""
        models = [
            SqlModel(model.name, edits[model.name]) if model.name in edits else model
            for model in self.models
        ]
        return replace(self, models=tuple(models))

    def is_complete(self, schema: Schema) -> bool:
        """Check that the schema has at least `expected_min` relations, including seeds and those of other lessons."""
        relation_count = count_relations(schema)
        return relation_count is not None and relation_count >= self.expected_min


# refined_orders has no status column, so the third check shows learners how a misconfigured check is reported.
ORDERS = Lesson(
    "orders",
    orders.MODELS,
    checks=(
        Check("staging_orders", "order_id", NOT_NULL),
        Check("staging_orders", "order_id", UNIQUE),
        Check("refined_orders", "status", NOT_NULL),
        Check("sales_summary", "total_spent", NOT_NULL),
    ),
)
CAFE = Lesson("cafe", cafe.MODELS)
LESSONS = (ORDERS, CAFE)


def refresh(
    schema: Schema,
    lesson: Lesson,
    model_names: Collection[str] | None = None,
    with_children: bool = False,
    csv_folder: str | None = None,
    options: BuildOptions | None = None,
) -> BuildResult:
    """Rebuild the selected models (all if None) from their stored inputs. Other tables are not refreshed.

    If `csv_folder` is given, its seeds are loaded first.
    """
    seeds = discover_seeds(schema.spark, csv_folder) if csv_folder else []
    return build(
        schema,
        [*seeds, *select_models(lesson.models, model_names, with_children)],
        options,
    )


def build_lesson(
    schema: Schema, lesson: Lesson, csv_folder: str, options: BuildOptions | None = None
) -> BuildResult:
    """Load a lesson's CSVs, build all its models and validate the schema. Raises `BuildError` on failure."""
    result = refresh(
        schema, lesson, csv_folder=csv_folder, options=options
    ).raise_on_failure()
    if not lesson.is_complete(schema):
        raise BuildError(
            f"Schema {schema.name} holds fewer than {lesson.expected_min} relations"
        )
    return result


def build_project(
    schema: Schema,
    csv_root: str,
    lessons: Sequence[Lesson] = LESSONS,
    options: BuildOptions | None = None,
) -> BuildResult:
    """Build lessons in one run, each from the CSVs in its sub-folder of `csv_root`.

    If a relation fails, raises `BuildError` after building all relations that don't depend on it.
    """
    seeds = [
        seed
        for lesson in lessons
        for seed in discover_seeds(schema.spark, f"{csv_root}/{lesson.name}")
    ]
    models = [model for lesson in lessons for model in lesson.models]
    return build(schema, [*seeds, *models], options).raise_on_failure()


def build_for_tenant(
    warehouse: Warehouse,
    tenant: str,
    lesson: Lesson,
    sources: Mapping[str, DataFrame],
    options: BuildOptions | None = None,
) -> BuildResult:
    """Write a tenant's source tables to its schema and build the lesson there. Raises `BuildError` on failure."""
    schema = warehouse.tenant(tenant).create()
    schema.replace_tables(sources)
    return refresh(schema, lesson, options=options).raise_on_failure()
