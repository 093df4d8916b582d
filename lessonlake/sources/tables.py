"""Input table schemas and readers. Explicit schemas avoid an inference job per read and allow streaming reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlake.sources.files import qualify_path
from lessonlake.sources.warehouse import RelationDefinition, Schema

EXPORT_COLUMNS = {
    "raw_orders": (
        "order_id bigint, customer_name string, customer_id bigint, order_date string, amount int, status string"
    ),
    "cafe_orders": (
        "order_id bigint, customer_id bigint, order_date string, store_location string, amount double, status string"
    ),
    "cafe_customers": "customer_id bigint, customer_name string, region string, join_date string, loyalty_points int",
}

TABLE_COLUMNS = {
    **EXPORT_COLUMNS,
    "user_accounts": (
        "username string, password_hash string, email string, schema_name string, created_at timestamp_ntz"
    ),
    "user_sessions": "session_token string, session_data string, created_at timestamp_ntz",
    "learner_progress": (
        "username string, lesson_id string, lesson_progress int, completed_steps string, models_executed string, "
        "queries_run int, last_updated timestamp_ntz"
    ),
    "model_edits": "username string, lesson_id string, model_name string, model_sql string, last_updated timestamp_ntz",
    "learner_activity": (
        "seq bigint, ts timestamp_ntz, username string, lesson_id string, action string, models array<string>, "
        "with_children boolean"
    ),
    "signups": "seq bigint, ts timestamp_ntz, username string, email string, secret string, confirmation string",
    "storage_calls": "seq bigint, ts timestamp_ntz, op string, store_key string, payload string",
    "lessons": (
        "lesson_id string, title string, expected_min int, csv_tables array<string>, "
        "quiz array<struct<question_id: string, points: int>>"
    ),
    "lesson_models": "model_path string, lesson_id string, model_name string, default_sql string",
    "lesson_csv_rows": (
        "csv_table string, key_column string, key_value bigint, label string, noted_on string, units int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` using its declared schema."""
    return spark.read.schema(TABLE_COLUMNS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def register_external_tables(schema: Schema, data_dir: str, *names: str) -> Schema:
    """Register input tables in `schema` as read-only external tables, without copying their data."""
    for name in names:
        path = qualify_path(schema.spark, table_path(data_dir, name))
        schema.publish(
            name,
            RelationDefinition(
                columns=TABLE_COLUMNS[name], folders=[path], read_sql="TABLE {folder_0}"
            ),
        )
    return schema
