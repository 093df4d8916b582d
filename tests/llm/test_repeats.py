"""Tests for suffix arrays and substring deduplication against naive sorting and sliding-window references."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lessonlake.llm.repeats import deduplicated_text, remove_duplicate_substrings
from lessonlake.llm.suffix_array import suffix_array
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    generate_corpus,
    table,
    with_conflicting_columns,
    remove_duplicate_spans,
)


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\x01\xff", bytes(range(256))], ids=len
)
def test_suffix_array_sorts_all_suffixes(alphabet):
    rng = random.Random(0)
    for size in (0, 1, 2, 7, 60, 400, 1_500):
        data = bytes(rng.choices(alphabet, k=size))
        for text in (data, data[:9] * 50, data + data):
            expected = sorted(
                range(len(text)), key=lambda start, text=text: text[start:]
            )
            assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize(
    ("window", "lane_bytes"),
    [(100, 1 << 20), (21, 400)],
    ids=["whole_lanes", "salted_lanes"],
)
def test_deduplication_removes_only_later_occurrences(spark, window, lane_bytes):
    rows = generate_corpus()
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(table(spark, rows)), window, lane_bytes=lane_bytes
    )
    expected = [
        (
            doc_id,
            spans,
            b"".join(kept_chunks),
            "".join(chunk.decode(errors="ignore") for chunk in kept_chunks),
            "mine",
        )
        for doc_id, spans, kept_chunks in remove_duplicate_spans(rows, window)
    ]
    assert_rows_equal(
        deduplicated_df.select(
            "doc_id", "removed_spans", "kept_bytes", deduplicated_text(), "repeats"
        ),
        expected,
    )


def test_duplicate_requires_full_window_within_one_document(spark):
    passage = bytes(random.Random(1).choices(b"abcdefgh", k=100)).decode()
    rows = [
        (1, passage[:50]),
        (2, passage[50:]),
        (3, passage),
        (4, passage[:99] + "!"),
        (5, f"<{passage}>"),
    ]
    rows += [(6, passage[::-1] + "?"), (6, passage[::-1] + "!")]
    spans_df = remove_duplicate_substrings(table(spark, rows)).select(
        "doc_id", "removed_spans"
    )
    assert_rows_equal(
        spans_df,
        [(1, []), (2, []), (3, []), (4, []), (5, [(1, 101)]), (6, []), (6, [(0, 100)])],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(table(spark, [])).isEmpty()
