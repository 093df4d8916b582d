"""Tests for the subsequence kernel and toxicity classifier. The sentences and insults are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from lessonlake.llm import queries, toxicity
from lessonlake.llm.subsequence_kernel import DECAY, MAX_SPAN, BagsOfWords, kernel
from lessonlake.llm.tables import read_corpus_table
from lessonlake.llm.texts import Texts
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns, words

INSULTS = ["dimwit", "blockhead", "numskull"]
WORDS = ["dimwit", "dimmwit", "banana", "a", "ñu語ñu"]


def subsequences(word):
    padded, weights = f" {word} ", Counter()
    for indices in combinations(range(len(padded)), 3):
        if indices[2] - indices[0] < MAX_SPAN:
            weights[tuple(padded[index] for index in indices)] += DECAY ** (
                indices[2] - indices[0] + 1
            )
    norm = math.hypot(*weights.values())
    return Counter(
        {subsequence: weight / norm for subsequence, weight in weights.items()}
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(240):
        sentences = [words(rng, 8) for _ in range(4)]
        if doc_id % 4 == 0:
            rng.choice(sentences).insert(3, rng.choice(INSULTS))
        docs.append(
            (doc_id, " ".join(" ".join(sentence) + "." for sentence in sentences))
        )
        labels.append((doc_id, int(doc_id % 4 == 0)))
    docs += [*docs[:2], (None, "dimwit"), *enumerate(EDGE_CASE_TEXTS, 300)]
    labels += [
        (0, 1),
        (1, None),
        (None, 1),
        *[(300 + index, 0) for index in range(len(EDGE_CASE_TEXTS))],
    ]
    docs = with_conflicting_columns(table(spark, docs))
    labels = table(spark, labels, "doc_id long, toxic int")
    return toxicity.fit(toxicity.label_sentences(docs, labels))


def test_kernel_matches_gap_weighted_subsequence_counts():
    texts = Texts.of(pa.array(WORDS))
    vectors = list(map(subsequences, WORDS))
    expected = [
        sum(left[feature] * right[feature] for feature in left)
        for left in vectors
        for right in vectors
    ]
    assert kernel(texts, texts).ravel() == pytest.approx(expected, abs=1e-6)


def test_margins_match_explicit_kernel_expansion(model):
    texts = Texts.of(pa.array(WORDS))
    classifier = model.machine
    expected = (
        kernel(texts, classifier.landmarks) @ classifier.coefficients + classifier.bias
    )
    assert classifier.margins(texts) == pytest.approx(expected, abs=1e-4)


def test_drops_obfuscated_insults_at_any_position_and_keeps_clean_text(spark, model):
    clean_text = " ".join(words(random.Random(1), 30_000))
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "you n u m s k u l l",
        "dimmwit",
        "blockxhead",
        "numsskulll",
        "block-heaad",
    ]
    rows = list(
        enumerate([clean_text, *EDGE_CASE_TEXTS, *obfuscated, f"{clean_text} dimwit"])
    )
    filtered_df = model.drop_toxic(
        with_conflicting_columns(table(spark, [*rows, rows[0], (None, "")]))
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "mine") for doc_id in (0, None, *range(len(EDGE_CASE_TEXTS) + 1))],
    )
    assert_rows_equal(
        table(spark, [(1, None), (2, ""), (3, "?!")]).select(model.score("text")),
        [(0.0,)] * 3,
    )


def test_leetspeak_digits_are_normalized_only_inside_words(spark, model):
    bags = BagsOfWords.of(
        Texts.of(pa.array(["D1mw1t, mp3 on 4th in 2017", None, "be 5e b2b"]))
    )
    assert (
        b" ".join(bags.take(bags.codes).to_arrow().to_pylist())
        == b"dimwit mp3 on 4th in 2017 be 5e b2b"
    )
    assert model.drop_toxic(
        table(spark, [(1, "you d1mw1t"), (2, "bl0ckh3ad")])
    ).isEmpty()


def test_model_fit_without_labels_drops_no_rows(spark):
    untrained_model = toxicity.fit(
        toxicity.label_sentences(
            table(spark, []), table(spark, [], "doc_id long, toxic int")
        )
    )
    assert untrained_model.drop_toxic(table(spark, [(1, "dimwit")])).count() == 1
    assert untrained_model.drop_toxic(table(spark, [])).isEmpty()


def test_held_out_accuracy_and_auc_meet_thresholds(spark, sample_dir):
    labelled_df = queries.toxicity_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = labelled_df.filter("held_out").collect()
    toxic_scores, clean_scores = (
        [row.score for row in held_out if row.toxic == label] for label in (1, 0)
    )
    assert sum(row.predicted == row.toxic for row in held_out) >= 0.9 * len(held_out)
    assert sum(
        toxic > clean for toxic in toxic_scores for clean in clean_scores
    ) >= 0.85 * len(toxic_scores) * len(clean_scores)
