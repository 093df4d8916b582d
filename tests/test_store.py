"""Tests for the store jobs. All accounts, secrets and malformed payloads are synthetic."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timedelta

import pytest

from lessonlake.session import create_literal_df
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.tables import TABLE_COLUMNS, read_table
from lessonlake.store import accounts, queries, reads, sessions
from lessonlake.store.calls import (
    RECORD_KINDS,
    LESSON_PROGRESS,
    MODEL_TEXT,
    SESSION,
    USER,
)
from lessonlake.store.layouts import REJECTED_SIGNUPS
from lessonlake.store.writes import Store, read_initial_tables
from tests.compare import assert_rows_equal, expected_rows
from tests.faults import stopped_at

NOON = datetime(2025, 6, 1, 12)
MERGE_QUERIES = {
    USER.name: queries.merge_accounts,
    SESSION.name: queries.merge_sessions,
    LESSON_PROGRESS.name: queries.merge_progress,
    MODEL_TEXT.name: queries.merge_model_edits,
}


def create_log_df(spark, *calls, table="storage_calls", first_seq=1):
    return create_literal_df(
        spark,
        [(seq, NOON, *call) for seq, call in enumerate(calls, first_seq)],
        TABLE_COLUMNS[table],
    )


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def build_account_payload(version):
    fields = {name: f"{name}{version}" for name in ("password_hash", "email", "schema")}
    return json.dumps(
        {"username": "ann", **fields, "created_at": f"2025-01-0{version}T00:00:00"}
    )


def test_upsert_preserves_schema_and_created_at_until_account_is_deleted(spark, schema):
    store = Store(schema)
    updated_df = store.merge(
        create_log_df(
            spark,
            ("set", "user:ann", build_account_payload(1)),
            ("set", "user:ann", build_account_payload(2)),
        ),
        USER,
    )
    assert_rows_equal(
        updated_df,
        [("ann", "password_hash2", "email2", "schema1", datetime(2025, 1, 1))],
    )
    later_calls_df = create_log_df(
        spark,
        ("delete", "user:ann", None),
        ("set", "user:other", build_account_payload(3)),
        ("set", "user:ann", build_account_payload(4)),
        first_seq=3,
    )
    assert_rows_equal(
        store.merge(later_calls_df, USER),
        [("ann", "password_hash4", "email4", "schema3", datetime(2025, 1, 3))],
    )


def test_rejected_calls_are_quarantined_with_reasons(spark, schema):
    reasons = {
        ("set", "session:t", "[]"): "not_an_object",
        ("set", "session:t", '{"created_at": "yesterday"}'): "bad_time",
        ("set", "progress:ann:intro", '{"queries_run": "3"}'): "bad_number",
        ("set", "model:ann:intro:base", "{}"): "missing_member",
        ("delete", "progress:a:b:c", None): "malformed_key",
        ("set", None, "{}"): "unknown_kind",
    }
    calls_df = create_log_df(spark, *reasons)
    store = Store(schema)
    outcomes_df = store.replay(calls_df.union(calls_df))
    assert_rows_equal(
        outcomes_df.select("seq", "outcome"), [(seq, "refused") for seq in (1, 2, 3, 4)]
    )
    assert_rows_equal(
        store.refused_calls().read().drop("seq", "ts"),
        [(*call, reason) for call, reason in reasons.items()],
    )
    assert all(store.table(kind).read().isEmpty() for kind in RECORD_KINDS)


def test_incremental_replay_with_restart_matches_full_replay(
    spark, schema, restart, awkward_dir
):
    calls_df = read_table(spark, awkward_dir, "storage_calls")
    initial_tables = read_initial_tables(spark, awkward_dir, *RECORD_KINDS)
    is_first_batch = calls_df.seq < 4 * 10**14
    store = Store(schema).load(initial_tables)
    store.replay(calls_df.filter(is_first_batch))
    with stopped_at("learner_progress"):
        store.replay(calls_df.filter(~is_first_batch))

    store = Store(restart().schema("main")).load(initial_tables)
    assert_rows_equal(
        store.replay(calls_df.filter(~is_first_batch)),
        expected_rows(awkward_dir, queries.store_replay),
    )
    for kind in RECORD_KINDS:
        assert_rows_equal(
            store.table(kind).read().drop("last_action_at"),
            expected_rows(awkward_dir, MERGE_QUERIES[kind.name]),
        )


@pytest.mark.parametrize("kind", RECORD_KINDS, ids=lambda kind: kind.name)
def test_merge_is_idempotent(spark, schema, awkward_dir, kind):
    store = Store(schema).load(read_initial_tables(spark, awkward_dir, kind))
    calls_df = read_table(spark, awkward_dir, "storage_calls")
    store.merge(calls_df, kind)
    rejected_count = store.refused_calls(kind).read().count()
    assert_rows_equal(
        store.merge(calls_df, kind).drop("last_action_at"),
        expected_rows(awkward_dir, MERGE_QUERIES[kind.name]),
    )
    assert store.refused_calls(kind).read().count() == rejected_count > 0


def test_apply_handles_out_of_order_calls(spark, schema, awkward_dir):
    store = Store(schema).load(read_initial_tables(spark, awkward_dir, *RECORD_KINDS))
    calls_df = read_table(spark, awkward_dir, "storage_calls")
    for batch_id in range(3):
        store.apply(calls_df.filter(f"pmod(hash(seq), 3) = {batch_id}"))
    for kind in RECORD_KINDS:
        assert_rows_equal(
            schema.read(kind.layout.name).drop("last_action_at"),
            expected_rows(awkward_dir, MERGE_QUERIES[kind.name]),
        )


def test_late_arriving_delete_turns_next_set_into_insert(spark, schema):
    calls = [
        ("set", "user:ann", build_account_payload(1)),
        ("delete", "user:ann", None),
    ]
    calls = create_log_df(
        spark,
        *calls,
        *[("set", "user:ann", build_account_payload(version)) for version in (3, 4)],
    )
    store = Store(schema)
    store.apply(calls.filter("seq != 2"), USER)
    merged_df = store.merge(calls.filter("seq = 2"), USER)
    assert_rows_equal(
        merged_df,
        [("ann", "password_hash4", "email4", "schema3", datetime(2025, 1, 3))],
    )


def test_reads_reflect_earlier_writes(spark, schema):
    calls_df = create_log_df(
        spark,
        ("get", "progress:ann:b", None),
        (
            "set",
            "progress:ann:b",
            '{"lesson_progress": 40, "completed_steps": ["one"]}',
        ),
        ("set", "progress:ann:a", '{"lesson_progress": null}'),
        ("get", "progress:ann:a", None),
        ("list", "progress:ann::", None),
        ("delete", "progress:ann:a", None),
        ("list", "progress:ann", None),
        ("get", "progress:ann:b", None),
        ("list", "user:ann", None),
    )
    store = Store(schema)
    store.serve(calls_df.filter("seq <= 4"))
    expected = {
        1: (0, None),
        4: (1, None),
        5: (2, "a,b"),
        7: (1, "b"),
        8: (1, "40"),
        9: (0, None),
    }
    assert_rows_equal(
        store.serve(calls_df.filter("seq > 4")).drop("op"),
        [(seq, *response) for seq, response in expected.items()],
    )
    tables = {kind.layout.name: store.table(kind).read() for kind in RECORD_KINDS}
    assert_rows_equal(
        reads.resolve_get_requests(calls_df.filter("seq = 1"), tables),
        [(1, True, '["one"]', "2025-06-01 12:00:00")],
    )


def test_serve_scans_log_twice_and_looks_up_stored_rows_once(
    spark, schema, as_if_large, monkeypatch
):
    store = Store(schema)
    store.apply(
        create_log_df(
            spark,
            ("set", "user:ann", build_account_payload(1)),
            ("set", "progress:ann:a", "{}"),
        )
    )
    original_lookup = KeyedTable._stored
    lookup_counters = []

    def lookup_with_counter(table, layers, keys):
        df, counter = with_read_counter(original_lookup(table, layers, keys))
        lookup_counters.append((table.layout.name, counter))
        return df

    monkeypatch.setattr(KeyedTable, "_stored", lookup_with_counter)
    later_calls = [
        ("set", "user:ann", build_account_payload(2)),
        ("list", "progress:ann", None),
        ("get", "progress:ann:a", None),
    ]
    calls_df, log_counter = with_read_counter(
        create_log_df(spark, *later_calls, first_seq=3)
    )
    assert_rows_equal(store.serve(calls_df), [(4, "list", 1, "a"), (5, "get", 1, "0")])
    assert log_counter.value == 2 * len(later_calls)
    rows_read_by_table = {
        name: counter.value for name, counter in lookup_counters if counter.value
    }
    assert rows_read_by_table == {
        "learner_progress": 1,
        "user_accounts": 1,
        "account_calls": 1,
    }


def test_malformed_and_duplicate_requests_get_one_response_each(
    spark, schema, any_size
):
    keys = [
        None,
        "",
        "user",
        "other:ann",
        "user:",
        "progress:ann",
        "progress:ann:a:b",
        "model:ann:a",
    ]
    misses = [
        *[("get", key, None) for key in keys],
        ("list", None, None),
        ("list", "session:a:b", None),
    ]
    calls_df = create_log_df(
        spark,
        ("set", "session:a:b", "{}"),
        ("get", "session:a:b", None),
        *misses,
        (None, "user:", None),
    )
    expected = [
        (2, "get", 1, "{}"),
        *[(seq, op, 0, None) for seq, (op, _, _) in enumerate(misses, 3)],
    ]
    store = Store(schema)
    assert store.serve(create_log_df(spark)).isEmpty()
    assert_rows_equal(store.serve(calls_df.union(calls_df)), expected)
    assert_rows_equal(store.answer(calls_df.union(calls_df)), expected)


def test_session_patch_preserves_arbitrarily_large_numbers(spark):
    other_fields = (
        f'"big":{"9" * 42},"huge":1e400,"inner":{{"created_at":[1,"}}, \\""]}}'
    )
    rows = [
        ("t", f'{{ "created\\u005fat" : 1, {other_fields} }}', NOON),
        ("u", "{}", None),
    ]
    patched_df = sessions.patch_session_json(
        create_literal_df(spark, rows, TABLE_COLUMNS["user_sessions"])
    )
    expected = [
        (f'{{{other_fields},"created_at":"2025-06-01 12:00:00"}}',),
        ('{"created_at":null}',),
    ]
    assert_rows_equal(patched_df.select("patched_json"), expected)


def test_insert_stores_only_valid_batches(spark, schema):
    calls_df = create_log_df(
        spark,
        ("set", "session:t", "7"),
        ("set", "model:a:b:c", '{"model_sql": ""}'),
        ("set", "model:a:b:d", "{}"),
    )
    store = Store(schema)
    assert_rows_equal(
        store.insert(calls_df, [SESSION, MODEL_TEXT]), [(3, "model_edits", "not_null")]
    )
    assert_rows_equal(store.table(SESSION).read(), [("t", "7", NOON)])
    assert store.table(MODEL_TEXT).read().isEmpty()


def test_registration_is_idempotent_and_stores_no_plaintext_password(spark, schema):
    # The email addresses and passwords are synthetic test data.
    signups_df = create_log_df(
        spark,
        ("ann", "no at sign", "short", "short"),
        ("ann", "first@mail.example", "made-up", "made-up"),
        ("ann", "second@mail.example", "made-up-too", "made-up-too"),
        table="signups",
    )
    accounts.register_signups(schema, signups_df)
    accounts_df = accounts.register_signups(schema, signups_df).select(
        "username", "email", "password_hash"
    )
    assert_rows_equal(
        accounts_df,
        [("ann", "first@mail.example", hashlib.sha256(b"made-up").hexdigest())],
    )
    expected_rejections = [
        (1, NOON, "ann", "no at sign", "short_secret"),
        (3, NOON, "ann", "second@mail.example", "name_taken"),
    ]
    assert_rows_equal(KeyedTable(schema, REJECTED_SIGNUPS).read(), expected_rejections)


def test_session_expires_after_exactly_one_day(spark):
    ages = {
        "young": timedelta(days=1, microseconds=-1),
        "edge": timedelta(days=1),
        "future": timedelta(seconds=-1),
    }
    rows = [
        (token, '{"username": "\\u0061nn"}', NOON - age) for token, age in ages.items()
    ]
    sessions_df = create_literal_df(
        spark,
        [*rows, ("orphan", '{"username": "gone"}', NOON)],
        TABLE_COLUMNS["user_sessions"],
    )
    accounts_df = create_literal_df(
        spark, [("ann", "hash", "mail", "schema", None)], TABLE_COLUMNS["user_accounts"]
    )
    assert_rows_equal(
        sessions.resolve_sessions(sessions_df, accounts_df, NOON).select(
            "session_token"
        ),
        [("young",), ("future",)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_session_patch_updates_only_created_at(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for token, payload, created_at in read_table(
        spark, data_dir, "user_sessions"
    ).collect():
        try:
            fields = json.loads(payload)
        except ValueError:
            continue
        if isinstance(fields, dict):
            created_at_str = created_at and f"{created_at:%Y-%m-%d %H:%M:%S.%f}".rstrip(
                "0"
            ).rstrip(".")
            expected[token] = [
                fields.get("username"),
                created_at_str,
                fields.get("created_at"),
                {**fields, "created_at": created_at_str},
            ]
            expected[token][2] = expected[token][2] and str(expected[token][2])
    patched_rows = queries.session_payload_patch(spark, data_dir).collect()
    assert {
        token: [*values, json.loads(payload)]
        for token, *values, payload in patched_rows
    } == expected
