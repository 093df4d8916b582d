"""Table-level queries for each corpus operator, all with the signature `(spark, data_dir)`."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from lessonlake.llm import lm_scoring, toxicity
from lessonlake.llm.frames import text_or_empty
from lessonlake.llm.jaccard_join import JaccardJoin
from lessonlake.llm.mixing import round_robin_weights, mix_sources
from lessonlake.llm.pieces import PieceCodec
from lessonlake.llm.repeats import remove_duplicate_substrings
from lessonlake.llm.tables import read_corpus_table
from lessonlake.llm.token_shards import TokenCorpus
from lessonlake.llm.top_k import quantize, top_inner_products
from lessonlake.sources.scratch import create_scratch_dir

TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
END_OF_DOCUMENT_ID = 2


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold out of `num_folds` that is excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return toxicity.fit(
        toxicity.label_sentences(
            read_corpus_table(spark, data_dir, "documents"), train_labels
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1) and predicted label."""
    score = train_toxicity_model(spark, data_dir).score("text")
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 256)
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the log-bilinear model and under a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = lm_scoring.fit(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with round-robin source weights 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_sources(docs, round_robin_weights(docs)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster by the Jaccard similarity of five-word shingles."""
    return JaccardJoin().components(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after deduplicating 100-byte substrings, keeping first occurrences."""
    num_bytes = octet_length(text_or_empty("text")).cast("long")
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best SentencePiece ids, a round-trip check, and the next best segmentations."""
    return PieceCodec(spark).encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet-matrix files, then read back a summary of each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    corpus = TokenCorpus.write(
        docs, create_scratch_dir(spark, "tokens"), END_OF_DOCUMENT_ID
    )
    return corpus.documents(summarise=zlib.crc32).withColumnRenamed("ids", "ids_crc32")
