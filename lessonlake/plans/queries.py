"""Entry points for the lesson builds. Each takes a SparkSession and the input data directory.

Output tables go to a scratch warehouse. To persist them, call the jobs in `lessons` with your own schema.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lessonlake.plans import cafe, orders
from lessonlake.plans.build import BuildOptions
from lessonlake.plans.dates import report_unreadable_dates, count_invalid_dates
from lessonlake.plans.lessons import (
    CAFE,
    LESSONS,
    ORDERS,
    Lesson,
    build_lesson,
    build_project,
    refresh,
)
from lessonlake.session import run_concurrently
from lessonlake.sources.scratch import create_scratch_dir
from lessonlake.sources.seeds import export_seeds
from lessonlake.sources.tables import register_external_tables, read_table, read_tables
from lessonlake.sources.warehouse import Schema, Warehouse, create_scratch_schema

_DATE_COLUMNS = {
    "raw_orders": "order_date",
    "cafe_orders": "order_date",
    "cafe_customers": "join_date",
}


def orders_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the orders lesson from a CSV export, and return the sales summary table."""
    return _build_from_csv(spark, data_dir, ORDERS).read("sales_summary")


def cafe_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the cafe lesson from two CSV exports, and return the customer dimension table."""
    return _build_from_csv(spark, data_dir, CAFE).read("dim_customers")


def project_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both lessons in one run and return each relation's kind, status and row count."""
    schema, options = _create_scratch_target(spark)
    result = build_project(
        schema, _export_sources(spark, data_dir, *LESSONS), options=options
    )
    return result.report().select("relation_name", "kind", "status", "row_count")


def strict_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cafe models in strict mode, where invalid dates are errors, and return each model's outcome."""
    schema = register_external_tables(
        create_scratch_schema(spark, "analytics"), data_dir, *CAFE.sources
    )
    report = refresh(schema, CAFE, options=BuildOptions(strict=True)).report()
    return report.select(
        col("relation_name").alias("model_name"), "status", "bad_rows", "row_count"
    )


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each invalid date string per source table. These become null in a build, or fail it in strict mode."""
    invalid_date_dfs = [
        count_invalid_dates(read_table(spark, data_dir, name), column).select(
            lit(name).alias("table_name"), "*"
        )
        for name, column in _DATE_COLUMNS.items()
    ]
    return reduce(DataFrame.union, invalid_date_dfs)


def stg_cafe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the staging table of cafe orders."""
    return _store_staging(
        read_table(spark, data_dir, "cafe_orders"), cafe.stg_cafe_orders, "order_date"
    )


def stg_cafe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the staging table of loyalty customers."""
    return _store_staging(
        read_table(spark, data_dir, "cafe_customers"),
        cafe.stg_cafe_customers,
        "join_date",
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the count, revenue and average value of completed orders per customer and store."""
    sales = cafe.fact_sales(
        cafe.stg_cafe_orders(read_table(spark, data_dir, "cafe_orders"))
    )
    return create_scratch_schema(spark, "analytics").replace_table("fact_sales", sales)


def refined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, completed shop orders without materializing any tables."""
    return orders.refined_orders(
        orders.staging_orders(read_table(spark, data_dir, "raw_orders"))
    )


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and spend per shop customer in a single plan, without materializing any tables."""
    return orders.sales_summary(refined_orders(spark, data_dir))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend per cafe customer in a single plan, without materializing any tables."""
    cafe_orders, customers = read_tables(
        spark, data_dir, "cafe_orders", "cafe_customers"
    )
    return cafe.dim_customers(
        cafe.stg_cafe_customers(customers),
        cafe.fact_sales(cafe.stg_cafe_orders(cafe_orders)),
    )


def _create_scratch_target(spark: SparkSession) -> tuple[Schema, BuildOptions]:
    warehouse = Warehouse.scratch(spark)
    return warehouse.schema("analytics"), BuildOptions(
        audit=warehouse.schema("audit").create()
    )


def _export_sources(spark: SparkSession, data_dir: str, *lessons: Lesson) -> str:
    """Export the lessons' sources as CSV, one directory per lesson, and return the root directory."""
    root = create_scratch_dir(spark, "exports")
    tables = {
        f"{lesson.name}/{name}": read_table(spark, data_dir, name)
        for lesson in lessons
        for name in lesson.sources
    }
    export_seeds(spark, tables, root)
    return root


def _build_from_csv(spark: SparkSession, data_dir: str, lesson: Lesson) -> Schema:
    schema, options = _create_scratch_target(spark)
    return build_lesson(
        schema,
        lesson,
        f"{_export_sources(spark, data_dir, lesson)}/{lesson.name}",
        options,
    ).schema


def _store_staging(
    source: DataFrame, model: Callable[[DataFrame], DataFrame], date_column: str
) -> DataFrame:
    schema, options = _create_scratch_target(source.sparkSession)
    write_table = partial(schema.create().replace_table, model.__name__, model(source))
    check_dates = partial(
        report_unreadable_dates, model.__name__, source, date_column, options.audit
    )
    staged_df, _ = run_concurrently(schema.spark, [write_table, check_dates])
    return staged_df
