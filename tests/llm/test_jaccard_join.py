"""Tests for PartEnum signatures, connected components and the Jaccard join against an all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from lessonlake.llm import queries
from lessonlake.llm.arrays import mix64
from lessonlake.llm.components import connected_components
from lessonlake.llm.frames import interim_tables, shuffle_partitions
from lessonlake.llm.jaccard_join import JaccardJoin
from lessonlake.llm.partenum import PartEnum
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    assert_matches_sql,
    components,
    generate_corpus,
    find_similar_pairs,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)], ids=str
)
def test_signature_overlap_at_threshold_exceeds_slack_of_both_sets(threshold):
    scheme = PartEnum(threshold)
    rng = random.Random(0)
    for union_size in [*range(1, 400), 5_000, 50_000]:
        elements = mix64(np.arange(union_size) + rng.getrandbits(60))
        hamming_distance = int(union_size * (1 - threshold))
        left_only_count = rng.choice([0, hamming_distance // 2, hamming_distance])
        sets = (
            elements[: union_size - hamming_distance + left_only_count],
            elements[left_only_count:],
        )
        sizes = np.array([len(element_set) for element_set in sets])
        signers = scheme.signers(sizes)
        signatures, counts = scheme.signatures(np.concatenate(sets), sizes, signers)
        signature_groups = np.split(signatures, np.cumsum(counts))
        left, right = np.flatnonzero(signers.band == signers.band[:2].max())
        assert (
            len(np.intersect1d(signature_groups[left], signature_groups[right]))
            > signers.spare[[left, right]].max()
            >= 0
        )


def test_long_chain_resolves_to_single_root(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges_df = table(
        spark,
        [*zip(chain, chain[1:], strict=False), (50, 50), (51, 52), (52, 51)],
        "node int, parent int",
    )
    with interim_tables(spark) as materialize:
        assert_rows_equal(
            connected_components(edges_df, materialize),
            [*[(node, 0) for node in range(1, 40)], (52, 51)],
        )


def test_components_match_brute_force_with_small_tiles(spark):
    rows = generate_corpus()
    assert_rows_equal(
        JaccardJoin(tile_texts=4).components(
            with_conflicting_columns(table(spark, rows))
        ),
        components(rows),
    )


def test_signatures_are_routed_only_to_size_band_shards(spark, monkeypatch):
    lengths = [
        length
        for length in (100, 150, 225, 340, 510, 765)
        for _ in range(1_600 // length)
    ]
    texts = [
        " ".join(f"{doc_index}-{word_index}" for word_index in range(length))
        for doc_index, length in enumerate(lengths)
    ]
    rows = [*enumerate([*texts, *[f"{text} more" for text in texts]], 10)]
    rows += [
        rows[0],
        (None, texts[1]),
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "other words"),
    ]
    original_shared_signatures = JaccardJoin._shared_signatures
    shard_counts = []

    def record_shard_counts(*args):
        shared_df = original_shared_signatures(*args)
        shard_counts.extend(
            row["count"]
            for row in shared_df.groupBy("signer", "holders", "hub").count().collect()
        )
        return shared_df

    monkeypatch.setattr(JaccardJoin, "_shared_signatures", record_shard_counts)
    assert_rows_equal(JaccardJoin().components(table(spark, rows)), components(rows))
    assert max(shard_counts) <= shuffle_partitions(spark) // 2


def test_texts_without_signatures_are_not_merged(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, " ")]
    assert_rows_equal(
        JaccardJoin().components(table(spark, rows)),
        [(1, 0, 1), (2, 0, 2), (2, 0, 2), (None, 0, None)],
    )


def test_returns_all_similar_pairs_of_distinct_texts(spark):
    rows = [row for row in generate_corpus(1) if row[0] is not None]
    min_key_by_text = {
        text: key
        for key, text in sorted(((key, text or "") for key, text in rows), reverse=True)
    }
    edges_df, members_df = JaccardJoin(threshold=0.7, tile_texts=16).pairs(
        table(spark, rows)
    )
    assert_rows_equal(
        edges_df,
        [
            (*sorted(map(min_key_by_text.get, pair)), similarity)
            for pair, similarity in find_similar_pairs(rows, 70).items()
        ],
    )
    assert_rows_equal(
        members_df, [(key, min_key_by_text[text or ""]) for key, text in rows]
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    boundary_rows = [
        (3, "a b c d e f g h i"),
        (2, "A b c d e f g\nh"),
        (2, "A b c d e f g\nh"),
        (4, "a b c d e f g"),
    ]
    rows = [
        *boundary_rows,
        (5, None),
        (6, None),
        (7, ""),
        (None, "alone"),
        (None, "ALONE"),
        (8, "other"),
        (8, "texts"),
    ]
    deduped_df = JaccardJoin().drop_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "row", "place"),
        [(key, "mine", "mine") for key in (2, 4, 5, 6, 7, 8, 8, None)],
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(table(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, smallest_dir):
    assert_matches_sql(
        spark, smallest_dir, queries.near_duplicate_components, "documents"
    )
