"""Tests for column expressions against their plain Python equivalents."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import count

from pyspark.sql.functions import col

from lessonlake.functions import graphs, json_values, money, text, times
from lessonlake.session import create_literal_df


def evaluate(spark, values, column_fn, kind="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {kind}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_iso_date_requires_exact_format_and_valid_date(spark):
    invalid_dates = [
        "2025-02-29",
        "2024-1-05",
        "2024",
        " 2024-01-05",
        "2024-01-5 ",
        "2024-01-05\n",
        "0000-01-01",
        "",
        None,
    ]
    actual = evaluate(
        spark, ["2024-02-29", *invalid_dates], lambda _: times.iso_date("value")
    )
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_iso_date_passes_through_date_column(spark):
    assert evaluate(
        spark, [date(2024, 5, 6)], lambda _: times.iso_date("value"), "date"
    ) == [date(2024, 5, 6)]


def test_timestamps_round_trip_in_daylight_saving_gap(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30, 59, 999900)]
    formatted = evaluate(spark, timestamps, times.iso_time_text, "timestamp_ntz")
    assert formatted == [timestamp.isoformat() for timestamp in timestamps]
    assert evaluate(spark, formatted, times.iso_time) == timestamps
    assert evaluate(spark, timestamps[1:], times.time_text, "timestamp_ntz") == [
        "2025-03-09 02:30:59.9999"
    ]
    assert evaluate(spark, timestamps[1:], times.second_text, "timestamp_ntz") == [
        "2025-03-09 02:30:59"
    ]
    assert evaluate(spark, [timestamps[0], None], times.day_text, "timestamp_ntz") == [
        "2025-03-09",
        "N/A",
    ]


def test_only_lenient_parser_accepts_space_separator_or_short_fraction(spark):
    texts = [
        "2025-06-01 10:00:00",
        "2025-06-01T10:00:00.5",
        "2025-06-01T10:00:60",
        "2025-06-01T10:00:00+01:00",
    ]
    assert evaluate(spark, texts, times.iso_time) == [None] * 4
    expected = [
        datetime(2025, 6, 1, 10),
        datetime(2025, 6, 1, 10, 0, 0, 500000),
        None,
        None,
    ]
    assert evaluate(spark, texts, times.lenient_time) == expected


def test_json_validation_follows_standard(spark):
    # The malformed JSON strings are synthetic.
    valid = ["{}", " [1, {}] ", "null", '"x"', "-0.5e3", '{"a": 1, "a": 2}']
    malformed = [
        "",
        " ",
        "{} x",
        "{}]",
        "1, 2",
        "1 2",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "01",
        '"a\tb"',
        '{"a": ',
        None,
    ]
    df = create_literal_df(
        spark, [(payload,) for payload in valid + malformed], "text string"
    )
    parsed_df = json_values.with_json(df, "parsed", "text", json_values.ANY).filter(
        "parsed IS NOT NULL"
    )
    assert [row.text for row in parsed_df.select("text").collect()] == valid


def test_accessors_respect_json_field_types(spark):
    payload = json.dumps(
        {
            "int": 5,
            "text": "5",
            "big": 2**31,
            "real": 5.5,
            "yes": True,
            "null": None,
            "list": [1, None, "é"],
        }
    )
    df = json_values.with_json(
        create_literal_df(spark, [(payload,)], "text string"), "members", "text"
    )
    names = [*json.loads(payload), "absent"]

    def read_fields(accessor):
        return list(
            df.select(*[accessor(col("members")[name]) for name in names]).first()
        )

    assert read_fields(json_values.as_int) == [5] + [None] * 7
    assert read_fields(json_values.is_true) == [name == "yes" for name in names]
    assert read_fields(json_values.is_given) == [
        name not in ("null", "absent") for name in names
    ]
    assert read_fields(json_values.as_list) == [
        ["1", None, "é"] if name == "list" else [] for name in names
    ]


def test_text_functions_match_python_string_methods(spark):
    texts = [
        "model saved x2b.sql",
        "éTÉ o'neil",
        "🌱  two\N{NO-BREAK SPACE}words",
        "solo",
        " lead",
        "中文abc",
        "",
    ]
    assert evaluate(spark, texts, text.title_case) == [label.title() for label in texts]
    assert evaluate(spark, texts, text.after_first_space) == [
        label.split(" ", 1)[-1] for label in texts
    ]
    assert evaluate(spark, texts, lambda value: text.word(value, 2)) == [
        [*label.split(), None, None][1] for label in texts
    ]


def test_tenant_schema_name_matches_in_spark_and_python(spark):
    names = ["alice", "alice ", "Zoë"]
    assert evaluate(spark, names, text.tenant_schema) == [
        text.tenant_schema_name(name) for name in names
    ]
    assert text.tenant_schema_name("alice") == "learner_2bd806c9"


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [0.125, -0.125, float("nan"), float("-inf"), None]
    assert evaluate(spark, amounts, money.to_cents, "double") == [
        Decimal("0.13"),
        Decimal("-0.13"),
        None,
        None,
        None,
    ]


def test_graph_traversals_match_python_reference(spark):
    rng, nodes = random.Random(5), list("abcdefg")
    cases = [
        (
            nodes,
            [
                {"parent": rng.choice(nodes), "child": rng.choice(nodes)}
                for _ in range(num_edges)
            ],
            rng.sample(nodes, num_edges % 3),
        )
        for num_edges in list(range(10)) * 10
    ]
    df = create_literal_df(
        spark,
        cases,
        "nodes array<string>, edges array<struct<parent:string,child:string>>, start array<string>",
    )
    traversals_df = df.select(
        graphs.downstream_levels(df.nodes, df.edges, df.start),
        graphs.topological_levels(df.nodes, df.edges),
    )

    def get_level_by_node(node_levels):
        return {
            node: index for index, level in enumerate(node_levels) for node in level
        }

    def get_depth(node, edges, path=()):
        if node in path:
            return float("inf")
        return max(
            (
                1 + get_depth(edge["parent"], edges, (*path, node))
                for edge in edges
                if edge["child"] == node
            ),
            default=0,
        )

    for (_, edges, start_nodes), (downstream, levels) in zip(
        cases, traversals_df.collect(), strict=True
    ):
        distances = dict.fromkeys(start_nodes, 0)
        for distance in count(1):
            frontier = {
                edge["child"] for edge in edges if edge["parent"] in distances
            } - distances.keys()
            if not frontier:
                break
            distances |= dict.fromkeys(frontier, distance)
        assert get_level_by_node(downstream) == distances
        assert get_level_by_node(levels) == {
            node: get_depth(node, edges)
            for node in nodes
            if get_depth(node, edges) < float("inf")
        }
