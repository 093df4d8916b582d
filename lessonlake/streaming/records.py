"""Streaming updates to the store's tables from the storage call and sign-up logs.

Each stored row records its source `seq`, and conflicts resolve to the highest or lowest one. This handles
late rows, duplicates and replayed batches without any additional state.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lessonlake.functions.times import time_literal
from lessonlake.session import run_concurrently
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.warehouse import Schema
from lessonlake.store.accounts import admit, invalid_forms
from lessonlake.store.calls import SESSION, USER, RecordKind
from lessonlake.store.layouts import REJECTED_SIGNUPS
from lessonlake.store.sessions import is_live, with_username
from lessonlake.store.writes import Store
from lessonlake.streaming.feeds import start_stream

INVALID_SIGNUPS = replace(REJECTED_SIGNUPS, name="invalid_forms")


def follow_calls(
    schema: Schema,
    calls: DataFrame,
    kind: RecordKind | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream set and delete calls for one or all kinds into the store's tables, and quarantine rejected calls."""
    store = Store(schema)
    query_name = f"{kind.name if kind else 'storage'}_calls"
    return start_stream(
        calls, schema, query_name, lambda batch, _: store.apply(batch, kind), every
    )


def follow_signups(
    schema: Schema, signups: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Register each available username from its earliest valid sign-up, and quarantine invalid sign-ups."""
    accounts = Store(schema).table(USER)
    quarantine_table = KeyedTable(schema, INVALID_SIGNUPS)

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            schema.spark,
            [
                partial(admit, accounts, batch),
                partial(quarantine_table.add, invalid_forms(batch)),
            ],
        )

    return start_stream(signups, schema, "signups", apply_batch, every)


def open_sessions(schema: Schema, as_of: datetime) -> DataFrame:
    """Return the stored sessions with an `is_live` flag evaluated at `as_of`."""
    live = is_live(col("created_at"), time_literal(as_of))
    sessions = with_username(Store(schema).table(SESSION).read())
    return sessions.select(
        "session_token", "username", "created_at", live.alias("is_live")
    )


def new_accounts(schema: Schema) -> DataFrame:
    """Return the accounts created by a sign-up and not modified since, with that sign-up's `seq`."""
    accounts = Store(schema).table(USER).read("form_seq").filter("form_seq IS NOT NULL")
    return accounts.selectExpr(
        "username", "form_seq AS seq", "email", "schema_name", "created_at"
    )
