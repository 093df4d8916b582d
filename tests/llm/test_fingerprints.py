"""Tests for one-permutation MinHash against exact Jaccard similarity."""

from __future__ import annotations

import random
from statistics import fmean

import pytest

from lessonlake.llm.fingerprints import MinHash, to_hex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    shingles,
    table,
    with_conflicting_columns,
    words,
)


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("length", [12, 900], ids=["mostly_empty_bins", "full_bins"])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, length):
    rng = random.Random(0)
    minhash = MinHash(bits=bits)
    originals = [words(rng, length) for _ in range(150)]
    pairs = [
        (" ".join(original), " ".join(edited(rng, original, length // 12)))
        for original in originals
    ]
    similarity = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    errors = [
        estimate
        - len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))
        for left, right, estimate in table(spark, pairs, "one string, other string")
        .select("*", similarity)
        .collect()
    ]
    assert abs(fmean(errors)) < 0.015 and fmean(map(abs, errors)) < 0.06


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = " ".join(words(random.Random(1), 20_000))
    texts = [*EDGE_CASE_TEXTS, long_text, long_text[: len(long_text) * 3 // 4]]
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts + texts[::-1]])
    )
    fingerprints = dict(
        docs_df.select("text", to_hex(MinHash().fingerprint("text"))).collect()
    )
    assert docs_df.select(
        "text", MinHash().fingerprint("text")
    ).distinct().count() == len(texts)
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \t\r\n"]
        and len(set(fingerprints.values())) == len(texts) - 2
    )
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {256}
    assert table(spark, []).select(MinHash().fingerprint("text")).collect() == []


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError, match="64-bit words"):
        MinHash(bins=100, bits=1)
