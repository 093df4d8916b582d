"""Queries for model SQL, lineage and ad hoc analysis. Each takes a Spark session and the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from lessonlake.plans.cafe import completed
from lessonlake.sandbox import lineage, rebuilds, texts
from lessonlake.sandbox.adhoc import build_chart_points, run_tenant_sql
from lessonlake.sandbox.statements import MONTHLY_REVENUE_BY_CHANNEL
from lessonlake.sources.tables import (
    EXPORT_COLUMNS,
    register_external_tables,
    read_table,
    read_tables,
)
from lessonlake.sources.warehouse import Warehouse
from lessonlake.store.calls import MODEL_TEXT
from lessonlake.store.reads import get_requested_keys


def adhoc_sql_any(
    spark: SparkSession,
    data_dir: str,
    sql: str = MONTHLY_REVENUE_BY_CHANNEL,
    tenant: str = "analyst",
) -> DataFrame:
    """Run arbitrary SQL in a tenant schema with the three exports registered as external tables."""
    warehouse = Warehouse.scratch(spark)
    register_external_tables(
        warehouse.tenant(tenant).create(), data_dir, *EXPORT_COLUMNS
    )
    return run_tenant_sql(warehouse, tenant, sql)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart points for revenue by store, one per store and day."""
    daily_revenue = (
        completed(read_table(spark, data_dir, "cafe_orders"))
        .groupBy(lower("store_location").alias("store_location"), "order_date")
        .agg(F.sum("amount").alias("revenue"))
    )
    return build_chart_points(daily_revenue, x="store_location", y="revenue")


def load_model_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested model's SQL: the learner's edit, falling back to the default, then an empty string."""
    calls, edits, models = read_tables(
        spark, data_dir, "storage_calls", "model_edits", "lesson_models"
    )
    return texts.resolve_model_sql(get_requested_keys(calls, MODEL_TEXT), edits, models)


def restore_sandbox_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial model SQL for each opened sandbox."""
    return texts.restore_sandboxes(
        *read_tables(
            spark, data_dir, "learner_activity", "model_edits", "lesson_models"
        )
    )


def model_edit_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's edits that substantively differ from the default, and their distinct variants."""
    return texts.summarise_edit_divergence(
        *read_tables(spark, data_dir, "model_edits", "lesson_models")
    )


def model_ref_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies of each model in every edited lesson, and whether they exist."""
    return lineage.build_dependency_edges(
        *read_tables(spark, data_dir, "model_edits", "lesson_models", "lessons")
    )


def model_build_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the build order of each edited lesson, flagging models blocked by a cycle or missing input."""
    return lineage.compute_build_levels(
        *read_tables(spark, data_dir, "model_edits", "lesson_models", "lessons")
    )


def compile_learner_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile and store every learner's edited lessons for their own schema, with a status per model.

    The compiled SQL is not executed here. `rebuilds.run_compiled` executes it per learner, on demand.
    """
    tables = read_tables(
        spark, data_dir, "user_accounts", "model_edits", "lesson_models", "lessons"
    )
    return rebuilds.compile_all_models(Warehouse.scratch(spark), *tables).drop("inputs")


def run_selection_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models rebuilt by each logged run, based on the learner's own lineage."""
    return lineage.expand_runs(
        *read_tables(
            spark, data_dir, "learner_activity", "model_edits", "lesson_models"
        )
    )
