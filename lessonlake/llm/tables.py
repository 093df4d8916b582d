"""Readers for corpus tables and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lessonlake.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `conversations` from `data_dir`, using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read `path` through Spark or, if it is None, `default_name` from the local directory `TOKENIZER_DIR`."""
    if path is None:
        return Path(os.environ["TOKENIZER_DIR"], default_name).read_bytes()
    return bytes(spark.read.format("binaryFile").load(str(path)).first().content)
