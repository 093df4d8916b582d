"""Small input tables generated from edge-case values for each column.

All data is synthetic, including the names, secrets and deliberately malformed JSON.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lessonlake.sources.tables import TABLE_COLUMNS

MISSING = object()
COMPOSED = "Zoë"
DECOMPOSED = "Zoe\N{COMBINING DIAERESIS}"

NAMES = [
    "Ann",
    "ann",
    "Ann ",
    " ",
    "",
    None,
    "null",
    'a "b", c',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    COMPOSED,
    DECOMPOSED,
    "😀",
]
IDS = [None, 0, 1, 2, 3, -4, 2**62]
GOOD_DATES = [
    "2024-01-31",
    "2024-02-01",
    "2024-02-07",
    "2024-02-29",
    "2024-07-01",
    "2024-12-31",
    "2025-01-01",
    "0999-03-04",
]
BAD_DATES = [
    "2025-02-29",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T00:00:00",
    "2024",
    "0000-01-01",
    "n/a",
    "",
]
STATUSES = ["completed"] * 6 + [
    "COMPLETED",
    " completed ",
    "completed\t",
    "pending",
    "Pending",
    "",
    None,
]
STORES = ["York", "YORK", "York ", "Élvar", "ÉLVAR", "", None]
PRICES = [2.5, 0.125, -0.125, 0.0, -0.0, 3.2, 19.99, 1e10, None]

USERS = ["ann", "Ann", "ann ", "a:b", "", COMPOSED, DECOMPOSED, 'q"\\', "user:ann"]
LESSONS = ["intro", "deep", "hollow", "retired", ""]
MODELS = ["base", "tidy", "report", "m0", "m5", "m11", "unknown"]
TOKENS = ["t1", "T1", "t:2", "", "t3", "t4", "t5"]

# The first timestamp falls in a DST gap in New York, the test session's time zone.
TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 5, 31),
    datetime(2025, 5, 31, 0, 0, 0, 1),
    datetime(2025, 6, 30, 0, 0, 0, 120000),
]
TIME_MEMBERS = [
    *[time.isoformat() for time in TIMES] * 3,
    "2025-06-01T00:00:00",
    "2025-06-30T00:00:00",
    None,
    MISSING,
]
BAD_TIME_MEMBERS = [
    "2025-02-30T00:00:00",
    "2025-06-01 10:00:00.5",
    "2025-06-01T24:00:00",
    "2025-06-01T10:00:00Z",
    "",
    5,
]

# Synthetic payloads that are deliberately not valid JSON objects.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "7",
    '{"cut": ',
    "{} trailing",
    "{}}",
    "{'single': 1}",
    "{}, {}",
]
STEPS = [
    "query_executed",
    "model_saved_x2b.sql",
    "model_saved_.sql",
    "éTÉ_o'neil",
    "",
    None,
]
LIST_TEXTS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '"[]"',
    "['a']",
    '["a"] x',
    ' [ "b" ,"\\u00e9", "b" ] ',
    json.dumps(STEPS),
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to `data_dir`; those missing from `tables` are empty. Requires an active SparkSession."""
    for name, ddl in TABLE_COLUMNS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table. Keys repeat often; event logs are out of order and contain duplicates."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_rows(count: int, *pools: Sequence) -> list[tuple]:
        rows = [tuple(map(pick, pools)) for _ in range(count)]
        return [*rows, *rows[:10], (None,) * len(pools)]

    def to_event_log(rows: Sequence[tuple]) -> list[tuple]:
        sequence_numbers = rng.sample(range(-(10**6), 10**15), len(rows))
        start = datetime(2025, 5, 31, 22)
        timestamps = [
            pick([TIMES[0], *[start + timedelta(minutes=30 * pick(range(60)))] * 9])
            for _ in rows
        ]
        events = [
            (seq, ts, *row)
            for seq, ts, row in zip(sequence_numbers, timestamps, rows, strict=True)
        ]
        events += rng.choices(events, k=len(events) // 8)
        rng.shuffle(events)
        return events

    def generate_payload(**field_pools: Sequence) -> str | None:
        if rng.random() < 0.12:
            return pick(INVALID_JSON_OBJECTS)
        fields = {name: pick(pool) for name, pool in field_pools.items()}
        return json.dumps(
            {name: value for name, value in fields.items() if value is not MISSING},
            ensure_ascii=pick([True, False]),
        )

    def generate_sql() -> str:
        templates = [
            "{{ ref('%s') }}",
            '{{ref("%s")}}',
            "-- ref('%s')",
            "ref('%s\")",
            "ref( '%s' )",
        ]
        return "\n".join(
            pick(templates) % pick([*MODELS, "drops", "rides", "BASE"])
            for _ in range(pick([0, 1, 1, 2, 3]))
        )

    json_timestamps = [*TIME_MEMBERS, *BAD_TIME_MEMBERS]
    session_fields = {
        "username": [*USERS, None, MISSING],
        "created_at": json_timestamps,
        "extra": [MISSING, [1, {"a": None}], 2.5],
    }

    def generate_storage_call() -> tuple:
        numbers = [0, 35, 100, -5, None, MISSING] * 3 + ["5", 5.0, True, 2**31]
        arrays = [[], ["a", "a", None], ["é"], None, MISSING, '["a"]', {"a": 1}]
        strings = ["x", "y", "", "z"] * 4 + [None, MISSING]
        answers = {
            "q1": {"correct": True},
            "q2": {"correct": "true"},
            "q3": True,
            "q4": {},
            "q5": {"correct": True},
        }
        user, lesson = pick(USERS), pick(LESSONS[:3])
        key, payload = pick(
            [
                (
                    f"user:{user}",
                    generate_payload(
                        username=[user] * 5 + ["ann", None],
                        password_hash=strings,
                        email=strings,
                        schema=strings,
                        created_at=json_timestamps,
                    ),
                ),
                (f"session:{pick(TOKENS)}", generate_payload(**session_fields)),
                (
                    f"progress:{user}:{lesson}",
                    generate_payload(
                        lesson_progress=numbers,
                        queries_run=numbers,
                        completed_steps=arrays,
                        models_executed=arrays,
                        last_updated=json_timestamps,
                        quiz_score=numbers,
                        quiz_answers=[answers, {}, [{"correct": True}], None, MISSING],
                    ),
                ),
                (
                    f"model:{user}:{lesson}:{pick(MODELS[:2])}",
                    generate_payload(model_sql=strings, last_updated=json_timestamps),
                ),
            ]
        )
        op = pick(["set"] * 5 + ["get"] * 3 + ["delete", "delete", "list", "SET", None])
        if op == "list":
            key = f"progress:{user}{pick(['', ':', ':::'])}"
        if rng.random() < 0.1:
            key = pick(
                [
                    None,
                    "",
                    "user",
                    "User:ann",
                    "progress:ann",
                    "progress::",
                    "model:::",
                    "model:ann:intro",
                    f"{key}:",
                ]
            )
        return op, key, payload if op == "set" else None

    nullable_timestamps = [*TIMES, None]
    dates = [*GOOD_DATES * 3, *BAD_DATES, None]
    # Fake passwords, for testing only.
    passwords = ["secret"] * 6 + ["Secret", "😀😀😀😀😀", "      ", "", None]
    actions = ["init", "save", "run", "query", "validate"] * 3 + [
        "RUN",
        "reset",
        "query_failed",
        None,
    ]
    selections = [
        None,
        [],
        [None],
        [None, "base"],
        ["tidy", "base", "tidy"],
        *[[model] for model in MODELS],
    ]
    chained_models = [
        (f"m{step}", f"from {{{{ ref('{f'm{step - 1}' if step else 'rides'}') }}}}")
        for step in range(12)
    ]
    intro_models = [
        ("base", "ref('drops')"),
        ("tidy", 'ref("base")'),
        ("report", "ref('tidy') ref('base') ref('tidy')"),
    ]
    return {
        "raw_orders": generate_rows(
            300, IDS, NAMES, IDS, dates, [0, 1, 40, -7, 2**31 - 1, None], STATUSES
        ),
        "cafe_orders": [
            *generate_rows(
                500, IDS, [*IDS, *range(10, 24)], dates, STORES, PRICES, STATUSES
            ),
            *[
                (1, 3, GOOD_DATES[0], "Nowhere", float(amount), "completed")
                for amount in ("nan", "inf", "-inf")
            ],
        ],
        "cafe_customers": generate_rows(
            80,
            [*IDS[:-1], *range(10, 22)],
            NAMES,
            ["North", "NORTH", "", None],
            dates,
            [0, 5, None],
        ),
        "user_accounts": [
            (user, "hash", "a@b.example", "learner_0", pick(nullable_timestamps))
            for user in rng.sample(USERS, 6)
        ],
        "user_sessions": [
            (
                token,
                generate_payload(**session_fields) or "{}",
                pick(nullable_timestamps),
            )
            for token in [*TOKENS[:4], *map(str, range(80))]
        ],
        "learner_progress": [
            (
                *key,
                pick([0, 0, 40, 100, 150, -5, None]),
                pick(LIST_TEXTS),
                pick(LIST_TEXTS),
                pick([0, 3, None]),
                pick(nullable_timestamps),
            )
            for key in rng.sample(list(product(USERS, LESSONS)), 28)
        ],
        "model_edits": [
            (
                *key,
                pick(
                    [
                        generate_sql(),
                        generate_sql(),
                        " ref( 'drops')\n",
                        "ref('drops')",
                        " \t",
                    ]
                ),
                pick(nullable_timestamps),
            )
            for key in rng.sample(list(product(USERS, LESSONS, MODELS)), 110)
        ],
        "learner_activity": to_event_log(
            generate_rows(
                900,
                [*USERS, *["ann"] * 5, None],
                [*LESSONS, None],
                actions,
                selections,
                [True, True, False, None],
            )
        ),
        "signups": to_event_log(
            generate_rows(
                200,
                [*USERS, "new", "newer", None],
                ["a@b.example", ".@", "a@b", "a.b", "", None],
                passwords,
                passwords,
            )
        ),
        "storage_calls": to_event_log([generate_storage_call() for _ in range(1200)]),
        "lessons": [
            (
                "intro",
                "🌱  First Steps",
                2,
                ["drops", "base", None],
                [("q1", 2), ("q2", None), None],
            ),
            ("deep", "Solo", 5, ["rides"], [("q1", 2**31 - 1), ("q2", 2**31 - 1)]),
            ("hollow", " lead\ttab ", 0, None, None),
        ],
        "lesson_models": [
            (f"{lesson}/{name}.sql", lesson, name, sql)
            for lesson, models in (("intro", intro_models), ("deep", chained_models))
            for name, sql in models
        ],
    }
