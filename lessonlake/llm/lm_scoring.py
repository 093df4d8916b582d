"""Score texts by their probability under a log-bilinear language model trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. A softmax over millions of words
is too expensive, so the model is class-factored: P(word | context) = P(class | context) * P(word | class).
The end-of-text token and the most frequent words each get their own class; other words are bucketed by their last
two bytes. The network provides the first factor and exact corpus counts the second, so the probabilities of all
known words, the end-of-text token and the single unknown-word token sum to 1 in every context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from lessonlake.llm.arrays import mix64, sizes_to_offsets, reduce_lists
from lessonlake.llm.frames import interim_tables
from lessonlake.llm.log_bilinear import LogBilinear
from lessonlake.llm.texts import SLICE_BYTES, Texts, slices
from lessonlake.sources.scratch import stage

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 1 << 22
SHARD_TOKENS = 1 << 20

_END_CLASS = 0
_BROADCAST_WORD_BYTES = 32
_WARM_UP_TOKENS = 1 << 20
_MAX_WARM_UP_EPOCHS = 6
_SCORED_SCHEMA = "n_tokens long, n_known long, log_counts double, gain double, rare array<struct<word binary, gain double>>"


@dataclass(frozen=True)
class WordClasses:
    """Word-to-class mapping: class 0 is end-of-text, then `endings` suffix buckets, then one class per `frequent` word."""

    frequent: pa.Array
    endings: int

    def __len__(self) -> int:
        return 1 + self.endings + len(self.frequent)

    def of_words(self, words: Texts) -> np.ndarray:
        """Return the class id of each word."""
        last_idx = words.offsets[1:] - 1
        suffix = (
            words.data[last_idx]
            | np.where(words.sizes > 1, words.data[last_idx - 1], 0).astype(np.uint16)
            << 8
        )
        frequent_idx = (
            pc.index_in(words.to_arrow(), self.frequent).fill_null(-1).to_numpy()
        )
        suffix_bucket = (mix64(suffix) % self.endings).view(np.int64)
        return (
            1 + np.where(frequent_idx < 0, suffix_bucket, self.endings + frequent_idx)
        ).astype(np.uint16)


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded texts: `codes[offsets[i]:offsets[i + 1]]` holds the indices into `words` for text `i`."""

    words: Texts
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Tokens:
        words, offsets = Texts.of(column).lower().words()
        return cls(*words.distinct(), offsets)

    def symbols(self, classes: WordClasses) -> tuple[np.ndarray, np.ndarray]:
        """Return the class id of every token, including end-of-text tokens, and the token count of each text."""
        return (
            np.insert(
                classes.of_words(self.words)[self.codes], self.offsets[1:], _END_CLASS
            ),
            np.diff(self.offsets) + 1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `counts` stays a `(word, count)` DataFrame because the vocabulary is unbounded."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    classes: WordClasses
    network: LogBilinear

    def score(
        self,
        docs: DataFrame,
        *,
        broadcast_words: int = MAX_BROADCAST_WORDS,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return one row per input row with the key, `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the log10 probability of the whole text, and `base_score` is the same under a smoothed unigram
        model. `n_known` counts the tokens seen in training. An unknown word has the same probability in every
        context. A null text is treated as empty, so it has only the end-of-text token. Null and duplicate keys are kept.

        Counts are broadcast for short words with a relative frequency above `1 / broadcast_words`, of which there
        are fewer than `broadcast_words`. The remaining words are looked up with a join, which then has no hot keys.
        """
        is_common = (col("count") > self.tokens / broadcast_words) & (
            length("word") <= _BROADCAST_WORD_BYTES
        )
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            self.counts.filter(is_common).toArrow().combine_chunks()
        )
        smoothed_total = self.tokens + SMOOTHING * (self.distinct_tokens + 1)
        texts = docs.select(col(key).alias("doc"), col(text).alias("text"))
        scorer = partial(
            _score, self.classes, self.network, broadcast_counts, self.texts
        )
        scored = texts.mapInArrow(
            scorer, f"doc {dict(texts.dtypes)['doc']}, {_SCORED_SCHEMA}"
        )

        with interim_tables(docs.sparkSession) as materialize:
            scored = materialize(
                scored.withColumn("row", monotonically_increasing_id())
            )
            rare_matches = scored.select("row", inline("rare")).join(
                self.counts.filter(~is_common), "word"
            )
            rare_totals = rare_matches.groupBy("row").agg(
                F.count("*").alias("more_known"),
                F.sum(log10(col("count") / SMOOTHING + 1)).alias("more_counts"),
                F.sum("gain").alias("more_gain"),
            )
            base_score = (
                col("log_counts")
                + zeroifnull("more_counts")
                - col("n_tokens") * math.log10(smoothed_total)
            )
            return stage(
                scored.join(rare_totals, "row", "left").select(
                    col("doc").alias(key),
                    "n_tokens",
                    (col("n_known") + zeroifnull("more_known")).alias("n_known"),
                    base_score.alias("base_score"),
                    (base_score + col("gain") + zeroifnull("more_gain")).alias("score"),
                )
            )


def fit(
    docs: DataFrame,
    *,
    frequent_words: int = 160,
    endings: int = 95,
    context: int = 4,
    dimensions: int = 16,
    shard_tokens: int = SHARD_TOKENS,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Compute corpus word counts and train the network on all tokens. A null text is treated as empty.

    The network is first warmed up on about a million tokens, or for more epochs on a smaller corpus. A replica
    is then trained on each shard of about `shard_tokens` tokens, and the replicas are averaged. Shards are assigned
    by hashing the key and text, so they do not depend on the input partitioning.
    """
    texts = docs.select(
        xxhash64(lit(seed), key, text).alias("draw"), col(text).alias("text")
    )
    classes = WordClasses(pa.array([], pa.large_binary()), endings)
    with interim_tables(docs.sparkSession):
        partial_counts = texts.select("text").mapInArrow(
            partial(_count_words, classes), "word binary, ending int, count long"
        )
        counts = stage(
            partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
        )
        suffix_totals = (
            counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
        )
        short_words = counts.filter(length("word") <= _BROADCAST_WORD_BYTES)
        top_words = short_words.orderBy(desc("count"), "word").take(frequent_words)
        num_texts = texts.count()
        classes = replace(
            classes,
            frequent=pa.array([word for word, _, _ in top_words], pa.large_binary()),
        )

        token_and_word_counts = np.zeros((len(classes), 2), np.int64)
        for class_id, *totals in [(_END_CLASS, num_texts, 1), *suffix_totals]:
            token_and_word_counts[class_id] = totals
        for class_id, (_, suffix_class, count) in enumerate(top_words, 1 + endings):
            token_and_word_counts[class_id] = count, 1
            token_and_word_counts[suffix_class] -= count, 1
        num_tokens, vocab_size = (
            token_and_word_counts.sum(axis=0).tolist() if num_texts else (0, 0)
        )
        prior = token_and_word_counts @ [1, SMOOTHING]

        network = LogBilinear.untrained(prior / prior.sum(), context, dimensions, seed)
        warm_up_sample = texts.filter(
            pmod(F.hash("draw"), num_tokens // _WARM_UP_TOKENS + 1) == 0
        )
        epochs = min(
            max(2, 2 * _WARM_UP_TOKENS // (num_tokens + 1)), _MAX_WARM_UP_EPOCHS
        )
        network = _train_and_average_shards(
            network, classes, warm_up_sample, 1, epochs, rate=0.03
        )
        network = _train_and_average_shards(
            network, classes, texts, num_tokens // shard_tokens + 1, epochs=1, rate=0.01
        )
    return LanguageModel(
        counts.select("word", "count"),
        num_texts,
        num_tokens,
        vocab_size,
        classes,
        network,
    )


def _train_and_average_shards(
    network: LogBilinear,
    classes: WordClasses,
    texts: DataFrame,
    num_shards: int,
    epochs: int,
    rate: float,
) -> LogBilinear:
    """Train one replica per shard and average them, weighted by token count. Shuffles class ids instead of text."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        encoded = Texts.of(shard["symbols"])
        symbols = encoded.data.view(np.uint16)
        weights = network.trained(
            symbols, encoded.sizes // 2, epochs, rate, abs(shard["draw"][0].as_py())
        ).weights
        indices = np.arange(len(weights))
        return pa.table(
            {
                "place": indices,
                "weight": weights,
                "tokens": np.full_like(indices, len(symbols)),
            }
        )

    encoded = texts.mapInArrow(partial(_encode, classes), "draw long, symbols binary")
    grouped = encoded.withColumn("shard", pmod("draw", num_shards)).groupBy("shard")
    shard_weights = grouped.applyInArrow(
        train_shard, "place long, weight float, tokens long"
    )
    weighted_mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum(
        "tokens"
    )
    weights = (
        shard_weights.groupBy("place")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        replace(network, weights=weights["weight"].to_numpy())
        if len(weights)
        else network
    )


def _count_words(
    classes: WordClasses, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 * SLICE_BYTES):
        tokens = _Tokens.of(batch["text"])
        words = tokens.words.to_arrow().cast(pa.binary())
        suffix_classes = np.int32(classes.of_words(tokens.words))
        yield pa.record_batch(
            {
                "word": words,
                "ending": suffix_classes,
                "count": np.bincount(tokens.codes),
            }
        )


def _encode(
    classes: WordClasses, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        symbols, sizes = _Tokens.of(batch["text"]).symbols(classes)
        packed = (
            Texts(symbols.view(np.uint8), 2 * sizes_to_offsets(sizes))
            .to_arrow()
            .cast(pa.binary())
        )
        yield pa.record_batch({"draw": batch["draw"], "symbols": packed})


def _score(
    classes: WordClasses,
    network: LogBilinear,
    broadcast_counts: Broadcast,
    num_texts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score texts treating only broadcast words as known, and emit the remaining words for the lookup join.

    A token's `gain` is the log10 ratio of its class's probability in context to its prior. In a predictable
    text the gains cancel nearly all of the base score, so they need double precision.
    """
    common_words = broadcast_counts.value["word"].cast(pa.large_binary())
    common_counts = np.append(broadcast_counts.value["count"].to_numpy(), 0)
    log_prior = np.log(np.maximum(network.prior, np.finfo(float).tiny))
    for batch in slices(batches, "text", 2 * SLICE_BYTES):
        tokens = _Tokens.of(batch["text"])
        symbols, sizes = tokens.symbols(classes)
        gains = (
            network.log_probabilities(symbols, sizes) - log_prior[symbols]
        ) / np.log(10)
        end_gains = gains[symbols == _END_CLASS]
        gains = gains[symbols != _END_CLASS]

        counts = common_counts[
            pc.index_in(tokens.words.to_arrow(), common_words).fill_null(-1).to_numpy()
        ]
        is_known = (counts > 0)[tokens.codes]
        sum_per_text = partial(reduce_lists, np.add, offsets=tokens.offsets, empty=0)
        rare_idx = np.flatnonzero(~is_known)
        rare_words = (
            tokens.words.to_arrow().cast(pa.binary()).take(tokens.codes[rare_idx])
        )
        rare_offsets = np.searchsorted(rare_idx, tokens.offsets)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_tokens": sizes,
                "n_known": sizes - np.diff(rare_offsets) - (num_texts == 0),
                "log_counts": sum_per_text(np.log10(counts + SMOOTHING)[tokens.codes])
                + math.log10(num_texts + SMOOTHING),
                "gain": sum_per_text(np.where(is_known, gains, np.float64(0)))
                + end_gains,
                "rare": pa.ListArray.from_arrays(
                    np.int32(rare_offsets),
                    pa.StructArray.from_arrays(
                        [rare_words, gains[rare_idx]], ["word", "gain"]
                    ),
                ),
            }
        )
