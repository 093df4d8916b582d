"""Session lookup, expiry checks and JSON payload handling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, expr, isnotnull, struct, when

from lessonlake.functions.json_values import as_text, with_json, with_member
from lessonlake.functions.text import sha256
from lessonlake.functions.times import (
    day_text,
    iso_time_text,
    lenient_time,
    second_text,
    time_literal,
    time_text,
)
from lessonlake.operators.joins import skew_lookup_join
from lessonlake.operators.keyed import DELETED, SEQ
from lessonlake.operators.sequences import with_previous
from lessonlake.sources.scratch import stage
from lessonlake.store.calls import (
    JSON_FIELDS_COLUMN,
    SESSION,
    filter_calls,
    filter_applicable_changes,
    parse_changes,
)

# Session lifetime, measured from creation. Activity does not extend it.
SESSION_TTL = "INTERVAL 86400 SECONDS"


def is_live(created_at: Column, as_of: Column) -> Column:
    """Return whether a session is live at `as_of`. A future `created_at` counts as live; a null one does not."""
    return created_at.isNotNull() & (created_at > as_of - expr(SESSION_TTL))


def _with_json_fields(sessions: DataFrame) -> DataFrame:
    return with_json(sessions, JSON_FIELDS_COLUMN, "session_data")


def _get_json_field(name: str) -> Column:
    return as_text(col(JSON_FIELDS_COLUMN)[name])


def with_username(sessions: DataFrame) -> DataFrame:
    """Add a `username` column, which is null unless `session_data` is a JSON object with that field."""
    return (
        _with_json_fields(sessions)
        .withColumn("username", _get_json_field("username"))
        .drop(JSON_FIELDS_COLUMN)
    )


def resolve_sessions(
    sessions: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Join the sessions that are live at `as_of` to their accounts, excluding sessions of deleted users."""
    live_sessions = with_username(
        sessions.filter(is_live(col("created_at"), time_literal(as_of)))
    ).drop("session_data")
    return skew_lookup_join(
        live_sessions,
        accounts.select("username", "email", "schema_name"),
        ["username"],
        "inner",
    ).selectExpr(
        "session_token",
        "username",
        "email",
        "schema_name",
        "created_at",
        f"created_at + {SESSION_TTL} AS expires_at",
    )


def restore_workspaces(
    sessions: DataFrame, accounts: DataFrame, edits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every session with its account details, schema and `saved_models` count (null if it has no account).

    `verdict` is 'expired' if the session is not live at `as_of`, otherwise 'restored' or 'no_account'.
    """
    model_counts = edits.groupBy("username").agg(count("*").alias("saved_models"))
    workspaces = (
        accounts.select("username", "email", "schema_name")
        .join(model_counts, "username", "left")
        .fillna(0)
    )
    account_status = when(isnotnull("saved_models"), "restored").otherwise("no_account")
    status = when(
        is_live(col("created_at"), time_literal(as_of)), account_status
    ).otherwise("expired")
    return skew_lookup_join(
        with_username(sessions).drop("session_data"), workspaces, ["username"]
    ).select(
        "session_token",
        "username",
        status.alias("verdict"),
        "email",
        "schema_name",
        "saved_models",
    )


def check_sessions_at_call_time(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Classify the session requested by each get call as 'absent', 'live' or 'expired' at that point in the log."""
    initial_states = sessions.selectExpr(
        "session_token", f"struct(false AS {DELETED}, created_at) AS state"
    )
    changes = filter_applicable_changes(parse_changes(calls, SESSION), SESSION).select(
        "session_token", SEQ, struct(DELETED, "created_at").alias("state")
    )
    get_requests = filter_calls(calls, SESSION, "get").select(
        "session_token", SEQ, "ts"
    )
    log_events = get_requests.unionByName(changes, allowMissingColumns=True)
    events = stage(log_events.unionByName(initial_states, allowMissingColumns=True))

    session_exists = ~col(f"seen.{DELETED}")
    status = when(
        session_exists,
        when(is_live(col("seen.created_at"), col("ts")), "live").otherwise("expired"),
    )
    return (
        with_previous(events, ["session_token"], SEQ, "state", "seen")
        .filter(col("state").isNull())
        .select(
            SEQ,
            "session_token",
            when(session_exists, col("seen.created_at")).alias("created_at"),
            status.otherwise("absent").alias("verdict"),
        )
    )


def patch_session_json(sessions: DataFrame) -> DataFrame:
    """Set `created_at` in each session's JSON object from the column, which is the source of truth."""
    created_at = time_text(col("created_at"))
    return (
        _with_json_fields(sessions)
        .filter(col(JSON_FIELDS_COLUMN).isNotNull())
        .select(
            "session_token",
            _get_json_field("username").alias("username"),
            created_at.alias("created_at_text"),
            _get_json_field("created_at").alias("replaced_text"),
            with_member(col("session_data"), "created_at", created_at).alias(
                "patched_json"
            ),
        )
    )


def format_session_times(sessions: DataFrame) -> DataFrame:
    """Format `created_at` from each session's JSON at second and day precision, or as 'N/A' if unparseable."""
    parsed = _with_json_fields(sessions).select(
        "session_token", lenient_time(_get_json_field("created_at")).alias("time")
    )
    return parsed.select(
        "session_token",
        second_text(col("time")).alias("second_text"),
        day_text(col("time")).alias("day_text"),
    )


def compute_fingerprints(sessions: DataFrame) -> DataFrame:
    """Hash each session's username and ISO timestamp to identify the sign-in without exposing either value."""
    fingerprint = sha256(concat("username", iso_time_text(col("created_at"))))
    return with_username(sessions).select(
        "session_token", "username", fingerprint.alias("fingerprint")
    )
