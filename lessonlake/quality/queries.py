"""Checks and profiles of the exports and their models. Each function takes a SparkSession and a data directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lessonlake.plans.build import build, select_models
from lessonlake.plans.cafe import stg_cafe_orders
from lessonlake.plans.lessons import ORDERS, refresh
from lessonlake.plans.model import FrameModel
from lessonlake.plans.orders import staging_orders
from lessonlake.quality.checks import (
    check_row_counts,
    null_rows,
    repeated_values,
    row_count_subquery,
    run_checks,
)
from lessonlake.quality.profiles import profile_columns, profile_result
from lessonlake.sources.tables import (
    EXPORT_COLUMNS,
    register_external_tables,
    read_table,
)
from lessonlake.sources.warehouse import create_scratch_schema


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders with a null order ID."""
    failures = null_rows(
        staging_orders(read_table(spark, data_dir, "raw_orders")), "order_id"
    )
    return failures.drop("order_id").select(lit("order_id").alias("column_name"), "*")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate order IDs in the staged orders."""
    return repeated_values(
        staging_orders(read_table(spark, data_dir, "raw_orders")), "order_id"
    )


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders models and run the lesson's declared checks over them."""
    schema = register_external_tables(
        create_scratch_schema(spark, "analytics"), data_dir, *ORDERS.sources
    )
    refresh(schema, ORDERS).raise_on_failure()
    return run_checks(schema, ORDERS.checks)


def check_row_count(
    spark: SparkSession, data_dir: str, sample_rows: int = 4
) -> DataFrame:
    """Check that staging models match their source row counts and two other models have `sample_rows` rows.

    `sample_rows` is the row count expected from a lesson's sample data. `unbuilt_model` is never built, so it fails.
    """
    schema = register_external_tables(
        create_scratch_schema(spark, "analytics"), data_dir, "raw_orders", "cafe_orders"
    )
    cafe_model = FrameModel("stg_cafe_orders", ("cafe_orders",), stg_cafe_orders)
    build(
        schema,
        [
            *select_models(ORDERS.models, ["staging_orders", "refined_orders"]),
            cafe_model,
        ],
    ).raise_on_failure()
    expected_counts = {
        "staging_orders": row_count_subquery(schema.read("raw_orders")),
        "stg_cafe_orders": row_count_subquery(schema.read("cafe_orders")),
        "refined_orders": sample_rows,
        "unbuilt_model": sample_rows,
    }
    return check_row_counts(schema, expected_counts)


def result_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and logical size of each export."""
    return _profile_exports(spark, data_dir, profile_result, "result_name")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts for every exported column, to identify candidate checks."""
    return _profile_exports(spark, data_dir, profile_columns, "table_name")


def _profile_exports(
    spark: SparkSession,
    data_dir: str,
    profiler: Callable[[DataFrame], DataFrame],
    label_column: str,
) -> DataFrame:
    profiles = [
        profiler(read_table(spark, data_dir, name)).select(
            lit(name).alias(label_column), "*"
        )
        for name in EXPORT_COLUMNS
    ]
    return reduce(DataFrame.unionByName, profiles)
