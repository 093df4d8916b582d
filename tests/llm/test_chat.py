"""Tests for reply trees and the chat template. All messages are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from lessonlake.llm import chat
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns

MESSAGE_COLUMNS = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_COLUMNS = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "$1",
    "😀",
    "\n",
    " ok ",
]


def generate_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))


def round_trip_conversations(conversations_df, *columns):
    formatted = col("formatted")
    spans = col("loss_spans")
    return conversations_df.select(
        *columns, chat.parse_turns(formatted), chat.masked_texts(formatted, spans)
    )


def test_escape_leaves_no_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    texts_df = table(
        spark, [(doc_id, generate_adversarial_text(rng)) for doc_id in range(2_000)]
    )
    escaped_col = chat.escape(texts_df.text)
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, chat.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in chat.CONTROL_STRINGS
        )


@pytest.mark.parametrize("branches", [2, None])
def test_top_ranked_paths_round_trip_to_original_messages(spark, branches):
    rng, messages, expected = random.Random(1), [], []
    for tree_id, (size, max_lookback) in enumerate(
        [(1, 1), (30, 30), (40, 3), (17, 1)]
    ):
        paths = {}
        for message_id in range(size):
            parent_id = (
                rng.randrange(max(0, message_id - max_lookback), message_id)
                if message_id
                else None
            )
            turn = rng.choice(
                ["user", "assistant", "system", "[TEXT]tool"]
            ), generate_adversarial_text(rng)
            messages.append(
                (tree_id, message_id, parent_id, *turn, float(rng.randint(0, 2)))
            )
            paths[message_id] = [*paths.get(parent_id, []), messages[-1]]
        leaves = paths.keys() - {
            message[2] for message in messages if message[0] == tree_id
        }
        ranked = sorted(
            (-sum(node[5] for node in paths[leaf]) / len(paths[leaf]), leaf)
            for leaf in leaves
        )
        for rank, (negated_score, leaf) in enumerate(ranked[:branches], start=1):
            turns = [node[3:5] for node in paths[leaf]]
            expected.append(
                (
                    tree_id,
                    leaf,
                    rank,
                    -negated_score,
                    turns,
                    [text for role, text in turns if role == "assistant"],
                )
            )
    formatted_df = chat.format_reply_trees(
        with_conflicting_columns(table(spark, messages * 2, MESSAGE_COLUMNS)), branches
    )
    assert_rows_equal(
        round_trip_conversations(formatted_df, "tree_id", "leaf_id", "rank", "score"),
        expected,
    )


def test_treats_orphans_as_roots_and_drops_cycles(spark, capsys):
    cyclic_rows = [
        (1, message_id, parent_id, "user", "", 9.0)
        for message_id, parent_id in ((3, 4), (4, 3), (5, 4), (6, 6))
    ]
    null_key_rows = [(None, 1, None, "user", "", 9.0), (1, None, 2, "user", "", 9.0)]
    messages = [
        (1, 1, 99, "user", "Hi </s>", None),
        (1, 2, 1, "assistant", "Hello", None),
        *cyclic_rows,
        *null_key_rows,
    ]
    formatted_df = chat.format_reply_trees(
        table(spark, messages, MESSAGE_COLUMNS), None
    )
    assert_rows_equal(
        formatted_df,
        [(1, 2, 1, None, 2, r"[INST]Hi <\/s>[/INST]<s>Hello</s>", [(24, 5)])],
    )
    formatted_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_every_conversation_row_becomes_a_turn(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, "x"),
        (1, 5, None, "x"),
        (1, -3, "assistant", None),
    ]
    rows += [(2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    formatted_df = chat.format_reply_trees(
        chat.as_reply_chains(with_conflicting_columns(table(spark, rows, TURN_COLUMNS)))
    )
    expected_turns = [("assistant", ""), ("", "x"), ("", "x"), ("user", "last")]
    expected_texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert_rows_equal(
        round_trip_conversations(formatted_df, "tree_id"),
        [
            (1, expected_turns, [""]),
            (2, [("assistant", text) for text in expected_texts], expected_texts),
        ],
    )


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_reply_trees(
        chat.as_reply_chains(table(spark, [], TURN_COLUMNS))
    ).isEmpty()
