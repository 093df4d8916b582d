"""Test the generic operators against simple row-by-row reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lessonlake.operators import joins, keyed, sequences
from lessonlake.operators.median import exact_median
from lessonlake.operators.skew import find_hot_keys
from lessonlake.session import create_literal_df
from tests.compare import assert_rows_equal, collect_sorted_rows

SKEWED_KEYS = ["hot"] * 12 + list("abcdefghijklmnopqrstuvwx")


def generate_shuffled_log(seed, num_rows, *value_pools):
    """Generate unordered rows with a sparse `seq`, a skewed key and one random value from each pool."""
    rng = random.Random(seed)
    return [
        (seq, rng.choice(SKEWED_KEYS), *map(rng.choice, value_pools))
        for seq in rng.sample(range(-(10**9), 10**17), num_rows)
    ]


def test_hot_key_is_split_evenly_despite_sequence_gaps(spark):
    df = spark.range(90_000).selectExpr(
        "if(id < 30000, -1, id) AS key", "id * id * id AS seq"
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert df.filter(hot_keys.test).count() == 30_000
    for bucket in (hot_keys.salt("seq"), hot_keys.stretch(df, "seq")):
        max_bucket_size = (
            df.groupBy("key", bucket).count().agg(F.max("count")).first()[0]
        )
        assert max_bucket_size < 2 * 30_000 / hot_keys.pieces
    assert find_hot_keys(df.filter("key >= 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, as_if_large, how):
    log = [*generate_shuffled_log(1, 200), *[(seq, None) for seq in range(30)]]
    df = create_literal_df(spark, log, "seq bigint, key string")
    lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("absent", 5)],
        "key string, value int",
    )
    assert_rows_equal(
        joins.skew_lookup_join(df, lookup_df, ["key"], how),
        collect_sorted_rows(df.join(lookup_df, ["key"], how)),
    )


def test_skew_join_handles_hot_keys_on_either_or_both_sides(spark, as_if_large):
    left_df = create_literal_df(
        spark,
        [*generate_shuffled_log(1, 100), *[(seq, "left") for seq in range(20)]],
        "seq bigint, key string",
    )
    right_rows = [
        (key, value)
        for key, row_count in {"hot": 20, "a": 20, "left": 2, "b": 1}.items()
        for value in range(row_count)
    ]
    right_df = create_literal_df(spark, right_rows, "key string, value int")
    assert_rows_equal(
        joins.two_sided_skew_join(left_df, right_df, ["key"]),
        collect_sorted_rows(left_df.join(right_df, "key")),
    )


def test_broadcast_requires_known_small_size(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**10))


@pytest.mark.parametrize("max_inline_rows", [1, 10])
def test_cross_join_catalogue_returns_cartesian_product(spark, max_inline_rows):
    entries = [("a", 1), ('b"', None), ("c", 3)]
    joined_df = joins.cross_join_catalogue(
        spark.range(4),
        create_literal_df(spark, entries, "name string, size int"),
        max_inline_rows,
    )
    assert_rows_equal(
        joined_df, [(row_id, *entry) for row_id in range(4) for entry in entries]
    )


@pytest.mark.parametrize("kept", [(), ("origin",)])
def test_compact_changes_matches_sequential_replay(spark, any_size, kept):
    existing_rows = [
        ("hot", 0, "stored"),
        ("a", 1, "stored"),
        ("untouched", None, None),
    ]
    changes = generate_shuffled_log(
        2, 150, [1, 2, None], ["x", "y", None], [False, False, False, True]
    )
    expected = {key: (value, origin) for key, value, origin in existing_rows}
    for _, key, value, origin, deleted in sorted(changes):
        if deleted:
            expected.pop(key, None)
        else:
            expected[key] = (
                value,
                expected[key][1] if kept and key in expected else origin,
            )

    ddl = "seq bigint, key string, value int, origin string, deleted boolean"
    batch_df = create_literal_df(spark, changes * 2, ddl).repartition(5)
    state_df = create_literal_df(
        spark, [(None, *row, False) for row in existing_rows], ddl
    )
    for _ in range(2):
        state_df = keyed.compact_changes(state_df.union(batch_df), ["key"], kept)
        assert_rows_equal(
            state_df.filter("NOT deleted").drop("seq", "deleted"),
            [(key, *row) for key, row in expected.items()],
        )


def test_insert_can_violate_multiple_constraints(spark):
    # The malformed JSON is synthetic test data.
    inserts = [
        (1, "new", "{"),
        (2, "new", None),
        (3, "old", "null"),
        (4, None, "{}"),
        (5, None, "{}"),
        (6, "fine", "1"),
    ]
    violations_df = keyed.constraint_violations(
        create_literal_df(spark, inserts, "seq bigint, key string, data string"),
        create_literal_df(spark, [("old",)], "key string"),
        keys=["key"],
        required=["data"],
        json_columns=["data"],
    )
    assert_rows_equal(
        violations_df,
        [
            (1, "valid_json"),
            (2, "primary_key"),
            (2, "not_null"),
            (3, "primary_key"),
            (4, "not_null"),
            (5, "not_null"),
        ],
    )


def test_with_previous_forward_fills_across_nulls_and_range_buckets(spark, any_size):
    log = [
        *generate_shuffled_log(3, 400, [1, 2, 3, *[None] * 20]),
        *[(seq, None, 7 if seq == 2 else None) for seq in range(30)],
    ]
    last_values = {"hot": 9}
    expected = [(None, "hot", 9, None)]
    for seq, key, value in sorted(log):
        expected.append((seq, key, value, last_values.get(key)))
        last_values[key] = last_values.get(key) if value is None else value
    df = create_literal_df(
        spark, [*log, (None, "hot", 9)], "seq bigint, key string, value int"
    )
    assert_rows_equal(
        sequences.with_previous(df, ["key"], "seq", "value", "previous"), expected
    )


@pytest.mark.parametrize("seed", [4, 5])
def test_funnel_stages_match_sequential_replay(spark, any_size, seed):
    stages = ["open", "run", "pass"]
    log = generate_shuffled_log(
        seed, 400, ["open", "run", *["pass"] * 4, *["other"] * 2]
    )
    stage_by_key, expected = defaultdict(int), []
    for seq, key, action in sorted(log):
        if stages[stage_by_key[key] : stage_by_key[key] + 1] == [action]:
            stage_by_key[key] += 1
            expected.append((seq, key, action, stage_by_key[key]))
    events_df = create_literal_df(
        spark, log * 2, "seq bigint, key string, action string"
    )
    assert_rows_equal(
        sequences.funnel_stages(events_df, ["key"], "seq", "action", stages), expected
    )


def test_median_is_exact(spark):
    rng = random.Random(6)
    groups = {
        "one": [4.0],
        "far apart": [-1e9, 1e-6],
        "equal": [3.0] * 6,
        "one bin": [1000 + step * 1e-6 for step in range(50)],
        "one fine bin": [1000 + step * 1e-12 for step in range(50)],
        "around zero": [-5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e-299, 2.0],
        "ties beside the middle": [-2.0] * 5 + [-1.0] * 2 + [7.0] * 7,
        "signed": [rng.gauss(0, 100) for _ in range(501)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_literal_df(spark, [*rows, ("none", None)], "key string, value double"),
        ["key"],
        "value",
        "median",
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }
