"""Seeds: the CSV exports that a lesson loads into tables before its models can run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from lessonlake.errors import SPARK_FAILURES, SeedError, format_error
from lessonlake.session import create_empty_df, run_concurrently
from lessonlake.sources import files
from lessonlake.sources.csv_files import infer_types, read_csv, write_csv
from lessonlake.sources.tables import EXPORT_COLUMNS
from lessonlake.sources.warehouse import Schema

CSV_SUFFIX = ".csv"
_REPORT_COLUMNS = "folder string, table_name string, row_count bigint, column_count int, null_cells bigint"


def export_seeds(
    spark: SparkSession, tables: Mapping[str, DataFrame], seed_dir: str
) -> None:
    """Write each table to `seed_dir` as `<name>.csv`. Names may include a subdirectory prefix."""
    run_concurrently(
        spark,
        [
            partial(write_csv, df, f"{seed_dir}/{name}{CSV_SUFFIX}")
            for name, df in tables.items()
        ],
    )


def find_seeds(spark: SparkSession, seed_dir: str) -> dict[str, str]:
    """Return the CSV paths in `seed_dir` keyed by table name, or an empty dict if the directory is missing."""
    entries = files.list_folder(spark, seed_dir)
    return {
        entry.name.removesuffix(CSV_SUFFIX): entry.path
        for entry in entries
        if entry.name.endswith(CSV_SUFFIX)
    }


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each string column of an untyped CSV to the type inferred from all its values."""
    column_types = sorted(infer_types(raw_df).collect())
    return raw_df.select(
        *[
            raw_df[index].cast(row.inferred_type).alias(row.column_name)
            for index, row in enumerate(column_types)
        ]
    )


def load_seed(
    schema: Schema,
    path: str,
    columns_ddl: str | None = None,
    marks: Mapping[str, Any] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Overwrite `table` with the contents of a CSV and return it. The table name defaults to the file stem.

    If `columns_ddl` is omitted, known exports use their declared columns and other files use type inference.
    A header mismatch or malformed record raises `SeedError` and leaves the existing table unchanged.
    """
    table = table or path.rstrip("/").rpartition("/")[2].removesuffix(CSV_SUFFIX)
    columns_ddl = columns_ddl or EXPORT_COLUMNS.get(table)
    try:
        df = read_csv(schema.spark, path, columns_ddl)
        return schema.replace_table(
            table, df if columns_ddl else with_inferred_types(df), marks
        )
    except (SeedError, *SPARK_FAILURES) as error:
        raise SeedError(f"Refused {path}: {format_error(error)}") from error


def load_folders(schema: Schema, root: str, subdirs: Sequence[str]) -> DataFrame:
    """Load every CSV in the given subdirectories of `root` and return row, column and null counts per table."""
    spark = schema.spark
    seeds = [
        (subdir, *seed)
        for subdir in subdirs
        for seed in find_seeds(spark, f"{root}/{subdir}").items()
    ]
    table_names = [name.lower() for _, name, _ in seeds]
    if len(set(table_names)) < len(table_names):
        raise SeedError(
            f"Two CSVs would load into the same table: {sorted(table_names)}"
        )

    def load_and_profile(subdir: str, name: str, path: str) -> DataFrame:
        seed_df = load_seed(schema, path)
        column_count = len(seed_df.columns)
        return seed_df.agg(
            lit(subdir).alias("folder"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(column_count).alias("column_count"),
            sum(
                count_if(seed_df[index].isNull()) for index in range(column_count)
            ).alias("null_cells"),
        )

    reports = run_concurrently(
        spark, [partial(load_and_profile, *seed) for seed in seeds]
    )
    return reduce(
        DataFrame.unionByName, reports or [create_empty_df(spark, _REPORT_COLUMNS)]
    )
