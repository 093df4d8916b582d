"""Tenant schema audits and lesson completion checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from lessonlake.errors import SPARK_FAILURES
from lessonlake.operators.joins import cross_join_catalogue
from lessonlake.session import create_literal_df, create_empty_df, run_concurrently
from lessonlake.sources.warehouse import Schema

_AUDIT_COLUMNS = "relation_name string, name_rank int, kind string, column_count int, row_count bigint"


def audit_schema(schema: Schema) -> DataFrame:
    """Return one row per stored relation, ranked by name, with its kind, column count and row count."""

    def audit_relation(rank: int, name: str, kind: str) -> DataFrame:
        relation = schema.read(name)
        return relation.agg(
            lit(name).alias("relation_name"),
            lit(rank).alias("name_rank"),
            lit(kind).alias("kind"),
            lit(len(relation.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    audits = [
        audit_relation(rank, *relation)
        for rank, relation in enumerate(schema.relations().items(), start=1)
    ]
    return reduce(
        DataFrame.unionByName, audits or [create_empty_df(schema.spark, _AUDIT_COLUMNS)]
    )


def count_relations(schema: Schema) -> int | None:
    """Return the number of tables and views in a schema, or None if they can't be listed."""
    try:
        return len(schema.relations())
    except SPARK_FAILURES:
        return None


def check_lesson_completion(
    tenants: Mapping[str, Schema], lessons: DataFrame
) -> DataFrame:
    """Check, per tenant and lesson, that the schema contains at least `expected_min` relations.

    A schema that can't be listed fails every lesson without affecting the other tenants.
    """
    spark = lessons.sparkSession
    counts = run_concurrently(
        spark, [partial(count_relations, schema) for schema in tenants.values()]
    )
    counts_df = create_literal_df(
        spark, zip(tenants, counts, strict=True), "tenant string, models_built bigint"
    )
    return cross_join_catalogue(
        counts_df, lessons.select("lesson_id", "expected_min")
    ).selectExpr(
        "tenant",
        "lesson_id",
        "models_built",
        "expected_min",
        "coalesce(models_built >= expected_min, false) AS passed",
    )
