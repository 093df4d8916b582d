"""Run learners' ad hoc SQL and prepare the results for charting."""

from __future__ import annotations

import re
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import CharType, StringType, VarcharType

from lessonlake.errors import SPARK_FAILURES, JobError, QueryError, format_error
from lessonlake.sources.warehouse import TABLE, Schema, Warehouse

_DDL_KEYWORD_PATTERN = r"(?i)\b(create|replace|alter|drop)\b"
_NON_RELATION_DDL_PATTERN = r"(?is)(\s|--[^\n]*|/\*.*?\*/)*+(create|alter|drop)\s+(or\s+replace\s+)?(schema|database|namespace|function)\b"


def run_sql(schema: Schema, sql: str) -> DataFrame:
    """Run one Spark SQL statement, resolving unqualified relation names against `schema`.

    The result is lazy and stays distributed. DDL on the schema's tables and views persists across restarts.
    DDL on schemas and functions would not persist, so it is rejected.
    An invalid statement raises `QueryError` with a one-line message.
    """
    if re.match(_NON_RELATION_DDL_PATTERN, sql):
        raise QueryError(
            "Only tables and views can be created, altered or dropped here"
        )
    try:
        with (
            schema.recording_changes()
            if re.search(_DDL_KEYWORD_PATTERN, sql)
            else nullcontext()
        ):
            result = schema.session().sql(sql)
        if result.isLocal():
            _refresh_tables(schema)
        return result
    except (JobError, *SPARK_FAILURES) as error:
        raise QueryError(format_error(error)) from error


def run_tenant_sql(warehouse: Warehouse, tenant: str, sql: str) -> DataFrame:
    """Call `run_sql` in a tenant's schema. This is not access control: qualified names can reach other schemas."""
    return run_sql(warehouse.tenant(tenant), sql)


def _refresh_tables(schema: Schema) -> None:
    """Refresh cached file listings in the caller's session after a command that may have modified a table."""
    for name, kind in schema.relations().items():
        if kind == TABLE:
            schema.spark.catalog.refreshTable(f"`{schema.database}`.`{name}`")


def build_chart_points(result: DataFrame, x: str, y: str) -> DataFrame:
    """Convert each result row to a chart point: `x`, the remaining columns as tooltip fields, `y` and the axis roles.

    String axes are 'nominal' and all others are 'quantitative'. Rows are never aggregated or dropped.
    """
    if len(result.columns) < 2:
        raise ValueError("A chart needs a result with at least two columns")
    for axis in (x, y):
        if result.columns.count(axis) != 1:
            raise ValueError(
                f"An axis must name exactly one of the columns {result.columns}, not {axis!r}"
            )

    def infer_axis_role(axis: str) -> str:
        is_text = isinstance(
            result.schema[axis].dataType, StringType | CharType | VarcharType
        )
        return "nominal" if is_text else "quantitative"

    column_names = result.columns
    renamed_df = result.toDF(*[f"column_{index}" for index in range(len(column_names))])
    tooltip_columns = [
        renamed_df[index].alias(
            f"tooltip_{name}"
            if name.lower() in ("x", "y", "x_role", "y_role")
            else name
        )
        for index, name in enumerate(column_names)
        if name not in (x, y)
    ]
    return renamed_df.select(
        renamed_df[column_names.index(x)].alias("x"),
        *tooltip_columns,
        renamed_df[column_names.index(y)].alias("y"),
        lit(infer_axis_role(x)).alias("x_role"),
        lit(infer_axis_role(y)).alias("y_role"),
    )
