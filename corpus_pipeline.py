"""Pipeline that turns raw documents into a tokenized training mix.

The stages filter toxic documents, drop near-duplicates, remove duplicate substrings, resample sources by
weight, and tokenize the result. Each stage is materialized to shared storage and read back, so losing an
executor recomputes at most part of one stage.

Texts are sent to Python workers in small batches. Calling a stage directly leaves the batch size limit set on the
session, because its result is evaluated lazily; `run` restores the original setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lessonlake.llm.jaccard_join import JaccardJoin
from lessonlake.llm.memory import BATCH_OPTION, batch_limit, limit_batches
from lessonlake.llm.mixing import round_robin_weights, mix_sources, repeat_rows
from lessonlake.llm.pieces import PieceCodec
from lessonlake.llm.queries import train_toxicity_model
from lessonlake.llm.repeats import deduplicated_text, remove_duplicate_substrings
from lessonlake.llm.tables import read_corpus_table
from lessonlake.session import session_options
from lessonlake.sources.scratch import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Null and empty texts are kept."""
    limit_batches(spark)
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs.select(DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near-duplicates. Texts without words never match."""
    limit_batches(spark)
    return JaccardJoin().drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings, recompute `n_chars` for the affected documents, and drop any that become empty.

    Documents without duplicate substrings, including null and empty ones, pass through unchanged.
    """
    limit_batches(spark)
    is_unchanged = size("removed_spans") == 0
    return (
        remove_duplicate_substrings(docs.select(DOCUMENT_COLUMNS))
        .withColumn(
            "text", when(is_unchanged, col("text")).otherwise(deduplicated_text())
        )
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .filter(is_unchanged | (col("text") != ""))
        .select(DOCUMENT_COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, keeping its id, to match round-robin source weights 1, 2, 3 (nulls last)."""
    return repeat_rows(mix_sources(docs, round_robin_weights(docs))).select(
        DOCUMENT_COLUMNS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece segmentations, verified by a round trip. A null text has no ids."""
    limit_batches(spark)
    return PieceCodec(spark).encode(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with session_options(spark, {BATCH_OPTION: batch_limit(spark)}):
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
    return docs
