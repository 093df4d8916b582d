"""Tests for water-filling allocation and sampling against hand-computed targets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr

from lessonlake.llm.frames import with_exclusive_prefix_sum
from lessonlake.llm.mixing import round_robin_weights, mix_sources, repeat_rows
from lessonlake.session import session_options
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import table, with_conflicting_columns

DOCUMENT_COLUMNS = "doc_id long, text string, source string"
WEIGHT_COLUMNS = "source string, weight double"


def test_prefix_sum_accumulates_across_partitions(spark):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        prefix_sums_df = with_exclusive_prefix_sum(
            spark.range(100), ["id"], col("id"), "before"
        )
        assert_rows_equal(prefix_sums_df, [(i, sum(range(i))) for i in range(100)])


def test_assigns_weights_round_robin_in_code_point_order(spark):
    docs_df = table(
        spark,
        [(1, "", source) for source in (None, "😀", "Ａ", "a", "B", "a", "")],
        DOCUMENT_COLUMNS,
    )
    assert_rows_equal(
        round_robin_weights(docs_df),
        [("", 1.0), ("B", 2.0), ("a", 3.0), ("Ａ", 1.0), ("😀", 2.0), (None, 3.0)],
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    doc_counts = {"tiny": 5, "small": 80, "large": 600, None: 300, "unweighted": 15}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(key, "a\tb c\nd  e", source) for key, source in enumerate(sources)]
    docs_df = with_conflicting_columns(
        table(
            spark,
            [*rows, (None, None, "blank"), (None, " ", "blank")],
            DOCUMENT_COLUMNS,
        )
    )
    weights_df = table(
        spark,
        [("tiny", 1.0), ("small", 1.0), ("large", 1.0), (None, 2.0), ("blank", 5.0)],
        WEIGHT_COLUMNS,
    )

    # Of the 5,000-word budget, 'tiny' is capped at 75. Redistributing its excess pushes 'small' over its cap of 1,200,
    # leaving 3,725 to split 1:2 between 'large' and the null source.
    targets = {
        "tiny": 75,
        "small": 1_200,
        "large": 3_725 / 3,
        None: 2 * 3_725 / 3,
        "unweighted": 0,
        "blank": 0,
    }
    mixed_df = mix_sources(docs_df, weights_df)
    source_stats_df = mixed_df.groupBy("source", "target").agg(
        expr("sum(size * copies)"), expr("max(copies) - min(copies)")
    )
    for source, target, sampled_words, copies_range in source_stats_df.collect():
        assert (
            target == pytest.approx(targets.pop(source))
            and abs(sampled_words - target) <= 2.5
            and copies_range <= 1
        )
    assert (
        not targets
        and repeat_rows(mixed_df).filter("copy = 'mine' AND pool = 'mine'").count()
        == 1_000
    )

    copy_counts = collect_sorted_rows(mixed_df.select("doc_id", "copies"))
    assert (
        collect_sorted_rows(
            mix_sources(docs_df.repartition(5), weights_df).select("doc_id", "copies")
        )
        == copy_counts
    )
    assert (
        collect_sorted_rows(
            mix_sources(docs_df, weights_df, seed=1).select("doc_id", "copies")
        )
        != copy_counts
    )


def test_caps_oversized_budget_and_counts_duplicate_rows(spark):
    docs_df = table(spark, [(1, "word " * 50_000, "a")] * 2, DOCUMENT_COLUMNS)
    mixed_df = mix_sources(
        docs_df, table(spark, [("a", 1.0)], WEIGHT_COLUMNS), budget=10, max_epochs=2
    )
    assert_rows_equal(
        mixed_df.select("size", "source_size", "target", "copies"),
        [(50_000, 100_000, 200_000.0, 2)] * 2,
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, [], DOCUMENT_COLUMNS)
    assert repeat_rows(mix_sources(docs_df, round_robin_weights(docs_df))).isEmpty()
