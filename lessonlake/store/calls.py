"""Parse the application's key-value call log into typed change records for the store's tables.

A key consists of a record kind followed by the table's key columns, all separated by colons:
`user:USERNAME`, `session:TOKEN`, `progress:USERNAME:LESSON_ID`, `model:USERNAME:LESSON_ID:MODEL_NAME`.
A 'set' call has a JSON object as its payload.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from lessonlake.functions.json_values import (
    as_int,
    as_list,
    as_text,
    is_given,
    with_json,
)
from lessonlake.functions.text import first_matching_label
from lessonlake.functions.times import iso_time
from lessonlake.operators.keyed import DELETED, SEQ
from lessonlake.sources.keyed_table import TableLayout
from lessonlake.store.layouts import (
    ACCOUNTS,
    EDITS,
    PROGRESS,
    PROGRESS_LIST_COLUMNS,
    SESSIONS,
)

JSON_FIELDS_COLUMN = "members"
REJECTION_REASON_COLUMN = "refusal"


@dataclass(frozen=True)
class ParsedPayload:
    """A payload's parsed column values, and its rejection conditions keyed by reason."""

    values: Mapping[str, Column]
    faults: Mapping[str, Column]


def _parse_timestamp_field(json_field: Column) -> tuple[Column, Column]:
    """Return the parsed timestamp, defaulting to the call's `ts` if the field is missing, and whether parsing failed."""
    parsed = iso_time(as_text(json_field))
    return (
        when(json_field.isNull(), col("ts")).otherwise(parsed),
        is_given(json_field) & parsed.isNull(),
    )


def _parse_account(members: Column) -> ParsedPayload:
    source_fields = {
        "username": "username",
        "password_hash": "password_hash",
        "email": "email",
        "schema_name": "schema",
    }
    created_at, has_invalid_timestamp = _parse_timestamp_field(members["created_at"])
    has_missing_field = reduce(
        or_,
        [~is_given(members[name]) for name in source_fields.values()],
        members["created_at"].isNull(),
    )
    return ParsedPayload(
        {
            **{
                column: as_text(members[name]) for column, name in source_fields.items()
            },
            "created_at": created_at,
        },
        {"missing_member": has_missing_field, "bad_time": has_invalid_timestamp},
    )


def _parse_session(members: Column) -> ParsedPayload:
    created_at, has_invalid_timestamp = _parse_timestamp_field(members["created_at"])
    return ParsedPayload(
        {"session_data": col("payload"), "created_at": created_at},
        {"bad_time": has_invalid_timestamp},
    )


def _parse_progress(members: Column) -> ParsedPayload:
    numeric_fields = {
        name: members[name] for name in ("lesson_progress", "queries_run")
    }
    last_updated, has_invalid_timestamp = _parse_timestamp_field(
        members["last_updated"]
    )
    has_invalid_number = reduce(
        or_,
        [is_given(value) & as_int(value).isNull() for value in numeric_fields.values()],
    )
    return ParsedPayload(
        {
            **{
                name: when(value.isNull(), 0).otherwise(as_int(value))
                for name, value in numeric_fields.items()
            },
            **{name: as_list(members[name]) for name in PROGRESS_LIST_COLUMNS},
            "last_updated": last_updated,
            "last_action_at": lit(None).cast("timestamp_ntz"),
        },
        {"bad_number": has_invalid_number, "bad_time": has_invalid_timestamp},
    )


def _parse_edit(members: Column) -> ParsedPayload:
    last_updated, has_invalid_timestamp = _parse_timestamp_field(
        members["last_updated"]
    )
    return ParsedPayload(
        {"model_sql": as_text(members["model_sql"]), "last_updated": last_updated},
        {
            "missing_member": ~is_given(members["model_sql"]),
            "bad_time": has_invalid_timestamp,
        },
    )


@dataclass(frozen=True)
class RecordKind:
    """A record kind: its target table, payload parser, columns preserved on update, and whether it supports deletes."""

    name: str
    layout: TableLayout
    read_payload: Callable[[Column], ParsedPayload]
    kept: tuple[str, ...] = ()
    deletable: bool = True

    def owns_key(self) -> Column:
        """Return whether `store_key` starts with this kind's name and a colon."""
        return expr(f"startswith(store_key, '{self.name}:')")

    def key_parts(self) -> Column:
        """Split a `store_key` of this kind into an array of key values, or null if the number of parts is wrong.

        A single-column key takes everything after the prefix, including colons.
        """
        suffix_expr = f"substring(store_key, {len(self.name) + 2})"
        num_keys = len(self.layout.keys)
        if num_keys == 1:
            return expr(f"array({suffix_expr})")
        return expr(
            f"if(size(split({suffix_expr}, ':', -1)) = {num_keys}, split({suffix_expr}, ':', -1), NULL)"
        )


USER = RecordKind("user", ACCOUNTS, _parse_account, kept=("schema_name", "created_at"))
SESSION = RecordKind("session", SESSIONS, _parse_session)
LESSON_PROGRESS = RecordKind("progress", PROGRESS, _parse_progress)
MODEL_TEXT = RecordKind("model", EDITS, _parse_edit, deletable=False)
RECORD_KINDS = (USER, SESSION, LESSON_PROGRESS, MODEL_TEXT)


def filter_calls(calls: DataFrame, kind: RecordKind, *ops: str) -> DataFrame:
    """Filter calls by record kind and operation, and add the key columns, which are null for a malformed key."""
    matching_calls = calls.filter(col("op").isin(*ops) & kind.owns_key()).withColumn(
        "_parts", kind.key_parts()
    )
    key_exprs = [
        f"_parts[{index}] AS {name}" for index, name in enumerate(kind.layout.keys)
    ]
    return matching_calls.selectExpr(*calls.columns, *key_exprs)


def filter_well_formed_calls(
    calls: DataFrame, kind: RecordKind, *ops: str
) -> DataFrame:
    """Apply `filter_calls` and drop calls with malformed keys."""
    return filter_calls(calls, kind, *ops).filter(col(kind.layout.keys[0]).isNotNull())


def with_key_parts(
    calls: DataFrame, kinds: Sequence[RecordKind] = RECORD_KINDS
) -> DataFrame:
    """Add the columns `kind` (null if unknown) and `key_parts` (null if unknown or malformed)."""
    kind = first_matching_label({kind.name: kind.owns_key() for kind in kinds})
    key_parts = coalesce(*[when(kind.owns_key(), kind.key_parts()) for kind in kinds])
    return calls.withColumns({"kind": kind, "key_parts": key_parts})


def split_keys(calls: DataFrame) -> DataFrame:
    """Return each distinct get, set and delete call with its record kind, an `accepted` flag and its key columns."""
    keyed_calls = (
        calls.filter(col("op").isin("get", "set", "delete"))
        .select(SEQ, "store_key")
        .distinct()
    )

    def build_key_expr(name: str) -> str:
        index_by_kind = {
            kind.name: kind.layout.keys.index(name)
            for kind in RECORD_KINDS
            if name in kind.layout.keys
        }
        cases = " ".join(
            f"WHEN '{kind}' THEN key_parts[{index}]"
            for kind, index in index_by_kind.items()
        )
        return f"CASE kind {cases} END AS {name}"

    key_columns = dict.fromkeys(
        name for kind in RECORD_KINDS for name in kind.layout.keys
    )
    return with_key_parts(keyed_calls).selectExpr(
        SEQ,
        "kind",
        "key_parts IS NOT NULL AS accepted",
        *map(build_key_expr, key_columns),
    )


def parse_changes(calls: DataFrame, kind: RecordKind | None = None) -> DataFrame:
    """Convert the set and delete calls of one or all kinds to change records in one pass, parsing each payload once.

    Each has its `kind`, its table's columns, `deleted`, and a `refusal` reason or null. Only rejected records keep their payload.
    """
    kinds = [kind] if kind else RECORD_KINDS
    is_delete = col("op") == "delete"
    key_parts = col("key_parts")
    writes = calls.filter(
        col("op").isin("set", "delete") & (kind.owns_key() if kind else lit(True))
    )
    cases = defaultdict(
        list, {REJECTION_REASON_COLUMN: [when(col("kind").isNull(), "unknown_kind")]}
    )
    for record_kind in kinds:
        parsed = record_kind.read_payload(col(JSON_FIELDS_COLUMN))
        payload_error = first_matching_label(
            {"not_an_object": col(JSON_FIELDS_COLUMN).isNull(), **parsed.faults}
        )
        values = {
            **parsed.values,
            REJECTION_REASON_COLUMN: when(key_parts.isNull(), "malformed_key").when(
                ~is_delete, payload_error
            ),
        }
        for index, name in enumerate(record_kind.layout.keys):
            # For a set, a key field in the payload (such as an account's username) takes precedence over `store_key`.
            values[name] = (
                when(is_delete, key_parts[index]).otherwise(values[name])
                if name in values
                else key_parts[index]
            )
        for name, value in values.items():
            cases[name].append(when(col("kind") == record_kind.name, value))

    columns = {name: coalesce(*values) for name, values in cases.items()}
    changes = with_json(
        with_key_parts(writes, kinds), JSON_FIELDS_COLUMN, "payload"
    ).withColumns({**columns, DELETED: is_delete})
    return changes.withColumn(
        "payload", when(isnotnull(REJECTION_REASON_COLUMN), col("payload"))
    ).drop(JSON_FIELDS_COLUMN, "key_parts")


def filter_applicable_changes(changes: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the accepted changes for a kind's table, excluding deletes if the kind does not support them."""
    accepted_changes = changes.filter(
        (col("kind") == kind.name) & col(REJECTION_REASON_COLUMN).isNull()
    )
    return (
        accepted_changes if kind.deletable else accepted_changes.filter(~col(DELETED))
    )


def refused(changes: DataFrame) -> DataFrame:
    """Return the rejected calls as they were logged, with the rejection reason."""
    return changes.filter(col(REJECTION_REASON_COLUMN).isNotNull()).select(
        SEQ, "ts", "op", "store_key", "payload", REJECTION_REASON_COLUMN
    )
