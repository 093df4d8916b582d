"""Convert reply trees into training conversations using only DataFrame functions.

A message is a row `(tree_id, message_id, parent_id, role, text, score)`; other columns are ignored. Every path
from a root to a leaf is a conversation, and the paths with the highest mean score are formatted.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    length,
    lit,
    nullif,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from lessonlake.llm.frames import interim_tables, text_or_empty
from lessonlake.sources.scratch import stage

# Opening and closing markers for each role. Any other role is formatted as `[ROLE]role[TEXT]text[/TEXT]`.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"
CONTROL_STRINGS = (
    *(marker for pair in MARKERS.values() for marker in pair),
    ROLE,
    TEXT,
    END_TEXT,
)
TRAINED_ROLE = "assistant"

_MESSAGE_KEY = ["tree_id", "message_id"]
_PATH_KEY = ["tree_id", "leaf_id"]


def format_reply_trees(messages: DataFrame, max_paths: int | None = 1) -> DataFrame:
    """Format the top `max_paths` paths of each tree as conversations, or all paths if it is None.

    Returns `tree_id, leaf_id, rank, score, n_turns, formatted, loss_spans`. A path's score is the mean of its
    non-null message scores. Unscored paths rank last, and ties are broken by the smaller leaf id.
    `loss_spans` holds the zero-based `(start, length)`, in code points, of each assistant text in `formatted`.

    Null roles and texts are treated as empty strings. A message with a null or missing parent is a root.
    Messages with a null tree id or message id, and those in or below a cycle, are dropped. Rows are deduplicated
    by tree id and message id, keeping the first when ordered by parent, role, text and score. Each task selects
    its top paths before the shuffle, so trees can be of any size. Only `max_paths=None` ranks all leaves of a
    tree in a single task.
    """
    df = messages.select(*_MESSAGE_KEY, "parent_id", *_role_and_text(), "score").dropna(
        subset=_MESSAGE_KEY
    )
    dedup_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "parent_id", "role", "text", "score"
    )
    with interim_tables(messages.sparkSession) as materialize:
        df = stage(
            df.withColumn("copy", row_number().over(dedup_window)).filter("copy = 1")
        )
        paths = _enumerate_paths(df.select(*_MESSAGE_KEY, "parent_id"), materialize)
        scores = (
            paths.join(df, _MESSAGE_KEY)
            .groupBy(*_PATH_KEY)
            .agg(avg("score").alias("score"))
        )
        # Round so that floating-point summation order does not affect ties.
        rank_window = Window.partitionBy("tree_id").orderBy(
            F.round("score", 9).desc_nulls_last(), "leaf_id"
        )
        ranked = scores.withColumn("rank", row_number().over(rank_window))
        if max_paths is not None:
            ranked = ranked.filter(col("rank") <= max_paths)
        top_paths = stage(paths.join(ranked, _PATH_KEY))
    return _format_paths(top_paths.join(df.drop("score"), _MESSAGE_KEY))


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert `(conv_id, turn, role, text)` rows into linear trees where each message replies to the previous one.

    Duplicate rows are kept as separate messages. Null turns sort last, and ties are broken by role, then text.
    """
    df = conversations.select("conv_id", "turn", *_role_and_text())
    position = row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    chains = df.select(
        col("conv_id").alias("tree_id"), position.alias("message_id"), "role", "text"
    )
    return chains.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def escape(text: Column) -> Column:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return regexp_replace(text, _control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text exactly."""
    return regexp_replace(text, _control_pattern(r"\\"), "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original `(role, text)` turns."""
    end_pattern = "|".join(
        map(re.escape, (*(suffix for _, suffix in MARKERS.values()), END_TEXT))
    )

    def parse_turn(turn: Column) -> Column:
        parsed = split(substr(turn, lit(len(ROLE) + 1)), re.escape(TEXT))
        for role, (prefix, _) in MARKERS.items():
            role_and_text = array(lit(role), substr(turn, lit(len(prefix) + 1)))
            parsed = when(turn.startswith(prefix), role_and_text).otherwise(parsed)
        return parsed

    turns = transform(array_remove(split(formatted, end_pattern), ""), parse_turn)
    return transform(
        turns,
        lambda turn: struct(
            unescape(turn[0]).alias("role"), unescape(turn[1]).alias("text")
        ),
    )


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a conversation's loss mask, in order."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span.start + 1, span.length)),
    )


def _role_and_text() -> list[Column]:
    return [text_or_empty(name).alias(name) for name in ("role", "text")]


def _control_pattern(escape_pattern: str) -> str:
    """Build a regex matching the first character of a control string followed by `escape_pattern`.

    A lookahead requires zero or more backslashes and then the rest of a control string.
    """
    first_chars = "".join(
        sorted({re.escape(control[0]) for control in CONTROL_STRINGS})
    )
    suffixes = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
    return rf"([{first_chars}]){escape_pattern}(?=\\*(?:{suffixes}))"


def _enumerate_paths(
    messages: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one `(tree_id, leaf_id, message_id, height)` row per message on each path, with the leaf at height 0.

    Uses pointer jumping: each self-join doubles both the resolved length of every path and the distance of
    every message's jump to an ancestor, so a depth of 1,000 takes ten joins. Jump rows have a null height. Joins
    use only ids and materialized tables, so adaptive query execution (AQE) can handle the skew from messages
    with many replies.
    """
    parents = messages.select("tree_id", col("message_id").alias("parent_id"))
    jumps = messages.join(parents, ["tree_id", "parent_id"], "left_semi")
    jumps = materialize(jumps.select(*_MESSAGE_KEY, col("parent_id").alias("ancestor")))
    non_leaves = jumps.select("tree_id", col("ancestor").alias("message_id")).distinct()
    leaves = messages.join(non_leaves, _MESSAGE_KEY, "left_anti").withColumn(
        "origin", col("message_id")
    )
    segments = [
        materialize(
            leaves.select("tree_id", "origin", "message_id", lit(0).alias("height"))
        )
    ]

    # Stop at the size of the largest tree: a jump that long implies a cycle.
    max_tree_size = (
        messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    )
    hops = 1
    while hops < max_tree_size and not jumps.isEmpty():
        jump_rows = jumps.select(
            "tree_id", "message_id", "ancestor", lit(None).cast("int")
        )
        joined = reduce(DataFrame.union, [*segments, jump_rows]).join(
            jumps, _MESSAGE_KEY
        )
        joined = materialize(
            joined.select(
                "tree_id", "origin", "ancestor", (col("height") + hops).alias("height")
            )
        )
        segments.append(joined.filter("height IS NOT NULL"))
        jumps = joined.filter("height IS NULL").select(
            "tree_id", col("origin").alias("message_id"), "ancestor"
        )
        hops *= 2

    paths = reduce(DataFrame.union, segments).withColumnRenamed("origin", "leaf_id")
    cyclic_paths = jumps.select("tree_id", col("message_id").alias("leaf_id"))
    return materialize(paths.join(cyclic_paths, _PATH_KEY, "left_anti"))


def _format_paths(turns: DataFrame) -> DataFrame:
    prefix = concat(lit(ROLE), escape(col("role")), lit(TEXT))
    suffix = lit(END_TEXT)
    for role, (open_marker, close_marker) in MARKERS.items():
        prefix = when(col("role") == role, open_marker).otherwise(prefix)
        suffix = when(col("role") == role, close_marker).otherwise(suffix)
    path_window = Window.partitionBy(*_PATH_KEY).orderBy(desc("height"))
    start = (col("end") - length("turn") + length(prefix)).cast("int")
    span = when(
        col("role") == TRAINED_ROLE,
        struct(start.alias("start"), length("text").alias("length")),
    )
    return (
        turns.withColumn("text", escape(col("text")))
        .withColumn("turn", concat(prefix, "text", suffix))
        .withColumn("end", F.sum(length("turn")).over(path_window))
        .groupBy(*_PATH_KEY, "rank", "score")
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list(struct("end", "turn"))).turn, "").alias(
                "formatted"
            ),
            sort_array(collect_list(span)).alias("loss_spans"),
        )
    )
