"""Tests for the log-bilinear language model: exact counts, normalised probabilities, and held-out likelihood gain."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lessonlake.llm import lm_scoring, queries
from lessonlake.llm.texts import Texts
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_corpus,
    table,
    with_conflicting_columns,
)

WORD_CYCLE = "north east south west".split()
TRAINING_CORPUS = [
    *generate_corpus(),
    *[(key, " ".join((WORD_CYCLE * 30)[key % 4 :])) for key in range(150)],
]
END = b" "


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


@pytest.fixture(scope="module")
def model(spark):
    return lm_scoring.fit(
        with_conflicting_columns(table(spark, TRAINING_CORPUS)),
        frequent_words=20,
        shard_tokens=15_000,
    )


def test_class_probabilities_sum_to_one_in_every_context(model):
    classes = np.arange(len(model.classes))
    rng = random.Random(0)
    for length in range(6):
        context = rng.choices(classes, k=length)
        class_ids = np.array([[*context, target] for target in classes]).ravel()
        log_probs = model.network.log_probabilities(
            class_ids, np.full(len(classes), length + 1)
        )
        assert np.exp(log_probs[length :: length + 1]).sum() == pytest.approx(
            1, abs=1e-5
        )


@pytest.mark.parametrize("broadcast_words", [10**9, 300], ids=["broadcast", "joined"])
def test_scores_equal_sum_of_token_log_probabilities(spark, model, broadcast_words):
    counts = Counter(token for _, text in TRAINING_CORPUS for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    vocabulary = list(counts.keys() - {END})
    class_by_token = {
        END: 0,
        **dict(
            zip(
                vocabulary,
                model.classes.of_words(Texts.of(pa.array(vocabulary))),
                strict=True,
            )
        ),
    }
    class_totals = Counter()
    for token, count in counts.items():
        class_totals[class_by_token[token]] += count + 0.1

    def compute_expected_scores(text):
        doc_tokens = tokens(text)
        class_ids = np.append(
            model.classes.of_words(Texts.of(pa.array(doc_tokens[:-1], pa.binary()))), 0
        )
        class_probs = np.exp(
            model.network.log_probabilities(class_ids, np.array([len(doc_tokens)]))
        )
        token_probs = [
            (
                (1 - 0.1 / smoothed_total)
                * class_prob
                * (counts[token] + 0.1)
                / class_totals[class_id]
                if token in counts
                else 0.1 / smoothed_total
            )
            for token, class_id, class_prob in zip(
                doc_tokens, class_ids, class_probs, strict=True
            )
        ]
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        return (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            unigram_score,
            sum(map(math.log10, token_probs)),
        )

    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *[text for _, text in generate_corpus(5)[:30]]])
    )
    scored = model.score(
        table(spark, [*rows, rows[3], (None, "North")]), broadcast_words=broadcast_words
    ).collect()
    assert model.tokens == counts.total() and len(scored) == len(rows) + 2
    for key, *metrics in scored:
        assert metrics == pytest.approx(
            compute_expected_scores("North" if key is None else rows[key][1]), rel=1e-6
        )


def test_model_learns_word_order(spark, model):
    texts_df = table(
        spark, [(1, " ".join(WORD_CYCLE * 5)), (2, " ".join(WORD_CYCLE[::-1] * 5))]
    )
    (*_, forward_baseline, forward_score), (*_, reversed_baseline, reversed_score) = (
        collect_sorted_rows(model.score(texts_df))
    )
    assert (
        forward_baseline == pytest.approx(reversed_baseline)
        and forward_score > max(forward_baseline, reversed_score) + 5
    )


def test_empty_training_set_makes_every_token_unknown(spark):
    untrained_model = lm_scoring.fit(table(spark, []))
    assert untrained_model.score(table(spark, [(1, "a b")])).first() == pytest.approx(
        (1, 3, 0, 0, 0), abs=1e-9
    )
    assert untrained_model.score(table(spark, [])).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, smallest_dir):
    held_out_df = queries.language_model_scores(spark, smallest_dir).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.05
    )
