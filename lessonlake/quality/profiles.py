"""Profiling for results too large to collect. Each profile scans the data once and shuffles one row per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is about six standard errors.
SKETCH_PRECISION = 14

_MERGE_GROUPS = 512

# Logical size in bytes of each fixed-width type.
_TYPE_WIDTH_BYTES = {
    "boolean": 1,
    "byte": 1,
    "short": 2,
    "integer": 4,
    "float": 4,
    "date": 4,
    "long": 8,
    "double": 8,
    "timestamp": 8,
    "timestamp_ntz": 8,
    "decimal": 16,
}


def logical_bytes(value: Column, kind: DataType) -> Column:
    """Return a value's size in bytes, ignoring storage encoding: its type width or UTF-8 length, or 0 for null."""
    if isinstance(kind, StructType):
        size = sum(
            (logical_bytes(value[field.name], field.dataType) for field in kind), lit(0)
        )
    elif isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        size = logical_bytes(map_keys(value), keys_type) + logical_bytes(
            map_values(value), values_type
        )
    elif isinstance(kind, ArrayType):
        size = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda acc, x: acc + logical_bytes(x, kind.elementType),
        )
    elif kind.typeName() in _TYPE_WIDTH_BYTES:
        size = when(value.isNotNull(), _TYPE_WIDTH_BYTES[kind.typeName()])
    else:
        size = octet_length(value.cast("string"))
    return coalesce(size, lit(0)).cast("bigint")


def _rename_columns_by_position(result: DataFrame) -> DataFrame:
    """Rename columns by position, since a query's column names may be duplicated or contain special characters."""
    return result.toDF(*[f"column_{index}" for index in range(len(result.columns))])


def profile_result(result: DataFrame) -> DataFrame:
    """Return a single row with `row_count`, `column_count`, `logical_bytes` and `size_kb`."""
    result = _rename_columns_by_position(result)
    row_bytes = sum(
        (logical_bytes(col(field.name), field.dataType) for field in result.schema),
        lit(0),
    )
    return result.agg(
        count("*").alias("row_count"),
        lit(len(result.columns)).alias("column_count"),
        coalesce(F.sum(row_bytes), lit(0)).alias("logical_bytes"),
    ).withColumn("size_kb", col("logical_bytes") / 1024)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with the exact `row_count` and `null_count` and the estimated `approx_distinct`.

    Each task builds an HLL sketch per column. Sketches are merged in two stages so no single task reads them all.
    """
    renamed_df = _rename_columns_by_position(rows)
    columns = renamed_df.columns
    partial_aggregates = renamed_df.groupBy(
        pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ).agg(
        expr("count(*) AS size"),
        *[expr(f"count_if({column} IS NULL) AS nulls_{column}") for column in columns],
        *[
            expr(
                f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_PRECISION}) AS sketch_{column}"
            )
            for column in columns
        ],
    )

    def build_column_stats(original_name: str, column: str) -> Column:
        return struct(
            lit(original_name).alias("column_name"),
            expr("coalesce(sum(size), 0)").alias("row_count"),
            expr(f"coalesce(sum(nulls_{column}), 0)").alias("null_count"),
            expr(f"hll_sketch_estimate(hll_union_agg(sketch_{column}))").alias(
                "approx_distinct"
            ),
        )

    profile_df = partial_aggregates.agg(
        array(*map(build_column_stats, rows.columns, columns)).alias("columns")
    )
    return profile_df.select(inline("columns"))
