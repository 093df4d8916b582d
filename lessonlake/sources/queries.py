"""Export and preview queries for the input tables. Each function takes a SparkSession and the data directory."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lessonlake.session import run_concurrently
from lessonlake.sources.csv_files import infer_types, read_csv, write_csv
from lessonlake.sources.scratch import create_scratch_dir
from lessonlake.sources.sorted_files import (
    read_with_row_numbers,
    source_position,
    write_sorted,
)
from lessonlake.sources.tables import EXPORT_COLUMNS, read_table

PREVIEW_ROWS = 5


def seed_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three export tables to CSV and return the type inferred for each column from its text."""
    export_dir = create_scratch_dir(spark, "exports")

    def infer_export_types(name: str) -> DataFrame:
        path = f"{export_dir}/{name}.csv"
        write_csv(read_table(spark, data_dir, name), path)
        return infer_types(read_csv(spark, path)).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(infer_export_types, name) for name in EXPORT_COLUMNS]
        ),
    )


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop orders sorted by customer name and order ID, and return each order's row number in the output."""
    orders_df = read_table(spark, data_dir, "raw_orders")
    export_dir = f"{create_scratch_dir(spark, 'sorted')}/raw_orders"
    write_sorted(
        orders_df, ["customer_name", "order_id"], export_dir, source_position()
    )
    return read_with_row_numbers(spark, export_dir, orders_df.schema).select(
        "row_no", "customer_name", "order_id"
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary cafe orders. Skipping the sort lets Spark stop scanning once it reaches the limit."""
    return read_table(spark, data_dir, "cafe_orders").limit(PREVIEW_ROWS)
