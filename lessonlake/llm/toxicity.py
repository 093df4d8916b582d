"""Score text toxicity with a string-kernel support vector machine (SVM) trained on labelled sentences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    first,
    flatten,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    substring,
    transform,
    xxhash64,
)

from lessonlake.llm.frames import interim_tables, text_or_empty, unique_column_name
from lessonlake.llm.memory import release_memory
from lessonlake.llm.subsequence_kernel import BagsOfWords, KernelSvm, train
from lessonlake.llm.texts import SLICE_BYTES, Texts
from lessonlake.sources.scratch import stage

MAX_DOCUMENTS = 1_500
MAX_SENTENCES = 40_000
SENTENCE_CHARS = 400
LANDMARKS = 384

# Maps a decision value of 1, the SVM's margin boundary, to a score of 0.95.
_SIGMOID_SLOPE = 3.0
_STEM_CHARS = 4
_CUES_PER_DOCUMENT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. At a few kilobytes, it ships in the task closure, so scoring needs no shuffle."""

    machine: KernelSvm

    def score(self, text: Column | str) -> Column:
        """Score a text from 0 to 1 by its most toxic sentence. Scores of 0.5 or higher are classified as toxic.

        A null text, or one without letters or digits, scores 0.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            bag_batches = map(BagsOfWords.of, Texts.of(texts).parts(4 * SLICE_BYTES))
            margins = np.concatenate(
                [
                    [],
                    *(
                        bags.highest(self.machine.margins(bags.words))
                        for bags in bag_batches
                    ),
                ]
            )
            release_memory()
            return pa.array((1 + np.tanh(_SIGMOID_SLOPE * margins / 2)) / 2)

        return toxicity(make_valid_utf8(text))

    def drop_toxic(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the rows that score below 0.5, preserving the input schema."""
        score_col = unique_column_name(docs, "score")
        return (
            docs.withColumn(score_col, self.score(text))
            .filter(col(score_col) < 0.5)
            .drop(score_col)
        )


def fit(
    sentences: DataFrame,
    *,
    max_sentences: int = MAX_SENTENCES,
    landmarks: int = LANDMARKS,
    cost: float = 4.0,
) -> ToxicityModel:
    """Train on `(text, toxic)` rows, sampling up to `max_sentences` distinct sentences per label by hash.

    Rows with nulls and texts longer than `SENTENCE_CHARS` characters are excluded; `label_sentences` splits
    longer texts to fit. Without any toxic examples, the model classifies everything as non-toxic.
    """
    valid_df = sentences.select("text", col("toxic").cast("boolean")).filter(
        length("text") <= SENTENCE_CHARS
    )
    sample = _sample_per_label(
        valid_df.withColumn("text", make_valid_utf8("text")).distinct(),
        "text",
        max_sentences,
    )
    sample = sample.toArrow().sort_by([("toxic", "ascending"), ("text", "ascending")])
    return ToxicityModel(
        train(
            BagsOfWords.of(Texts.of(sample["text"])),
            sample["toxic"].to_numpy(),
            landmarks,
            cost,
        )
    )


def label_sentences(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = MAX_DOCUMENTS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Derive `(text, toxic)` sentences from `(key, toxic)` document labels, sampling up to `max_documents` per label.

    Every sentence in a non-toxic document is labelled non-toxic. Most sentences in a toxic document are harmless too,
    so only those containing one of its strongest cues are labelled. Cues are words and word prefixes, ranked by their
    ratio of toxic to non-toxic document frequency. Null labels are ignored, and conflicting labels resolve to toxic.
    """
    labels = labels.groupBy(col(key).alias("doc")).agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = broadcast(_sample_per_label(labels, "doc", max_documents))
    texts = docs.select(col(key).alias("doc"), text_or_empty(text).alias("text")).join(
        sampled_labels, "doc"
    )
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with interim_tables(docs.sparkSession) as materialize:
        texts = materialize(texts.withColumn("doc", xxhash64("text")))
        doc_cues = materialize(
            texts.select(
                "doc", "toxic", explode(_extract_cues()).alias("cue")
            ).distinct()
        )
        strength = count_if("toxic") / (count_if(~col("toxic")) + 1)
        cue_strengths = (
            doc_cues.groupBy("cue")
            .agg(strength.alias("strength"))
            .filter("strength > 0")
        )
        rank_window = Window.partitionBy("doc").orderBy(desc("strength"), "cue")
        top_cues = (
            doc_cues.filter("toxic")
            .join(cue_strengths, "cue")
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= _CUES_PER_DOCUMENT)
            .withColumn("best", first("strength").over(rank_window))
            .filter("2 * strength >= best")
            .groupBy("doc")
            .agg(collect_list("cue").alias("telling"))
        )
        sentences = texts.join(top_cues, "doc", "left").withColumn(
            "text", _explode_sentences()
        )
        return stage(
            sentences.filter(
                ~col("toxic") | arrays_overlap("telling", _extract_cues())
            ).select("text", "toxic")
        )


def _extract_cues() -> Column:
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    with_stems = transform(
        words,
        lambda word: array(word, concat(substring(word, 1, _STEM_CHARS), lit("-"))),
    )
    return flatten(with_stems)


def _explode_sentences() -> Column:
    """Explode `text` into one row per sentence. Overlong sentences are split at whitespace, or else at the length limit."""
    tail = f"[^\\n]{{0,{SENTENCE_CHARS - 1}}}"
    pattern = rf"\S(?:{tail}?(?:(?<=[.!?])(?=\s)|(?=\n|\z))|{tail}(?=\s)|{tail})"
    return explode(regexp_extract_all("text", lit(pattern), 0))


def _sample_per_label(df: DataFrame, hash_col: str, max_rows: int) -> DataFrame:
    toxic_df, non_toxic_df = (
        df.filter(df.toxic == label).orderBy(xxhash64(hash_col)).limit(max_rows)
        for label in (True, False)
    )
    return toxic_df.union(non_toxic_df)
