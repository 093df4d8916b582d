"""Table definitions for the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json

from lessonlake.functions.json_values import LIST, json_list, array_or_empty
from lessonlake.sources.keyed_table import NOW, TableLayout

LEARNER_LESSON_KEY = ("username", "lesson_id")
PROGRESS_LIST_COLUMNS = ("completed_steps", "models_executed")
PROGRESS_RECORD_COLUMNS = (
    *LEARNER_LESSON_KEY,
    "lesson_progress",
    *PROGRESS_LIST_COLUMNS,
    "queries_run",
    "last_updated",
)

# Each row stores the `seq` of the call that last wrote or deleted it, so older, late-arriving calls are ignored.
_SEQ_COLUMN_TYPES = {"seq": "bigint"}

# `origin_seq` identifies the call that inserted or deleted an account. `form_seq` identifies the sign-up that requested it.
ACCOUNTS = TableLayout(
    "user_accounts",
    keys=("username",),
    columns={
        "username": "string",
        "password_hash": "string",
        "email": "string",
        "schema_name": "string",
        "created_at": "timestamp_ntz",
    },
    required=("password_hash", "email", "schema_name"),
    defaults={"created_at": NOW},
    hidden={"origin_seq": "bigint", "form_seq": "bigint"},
)

# All account set calls are retained, because a late-arriving delete turns whichever set follows it into an insert.
ACCOUNT_CALLS = TableLayout(
    "account_calls",
    keys=("username", "seq"),
    columns={**ACCOUNTS.columns, **_SEQ_COLUMN_TYPES},
)

SESSIONS = TableLayout(
    "user_sessions",
    keys=("session_token",),
    columns={
        "session_token": "string",
        "session_data": "string",
        "created_at": "timestamp_ntz",
    },
    required=("session_data",),
    json_columns=("session_data",),
    defaults={"created_at": NOW},
    hidden=_SEQ_COLUMN_TYPES,
)

# `last_action_at` is the timestamp of the record's latest scored action; it is null after a full-record write.
PROGRESS = TableLayout(
    "learner_progress",
    keys=LEARNER_LESSON_KEY,
    columns={
        "username": "string",
        "lesson_id": "string",
        "lesson_progress": "int",
        "completed_steps": LIST,
        "models_executed": LIST,
        "queries_run": "int",
        "last_updated": "timestamp_ntz",
        "last_action_at": "timestamp_ntz",
    },
    defaults={"lesson_progress": "0", "queries_run": "0", "last_updated": NOW},
    hidden=_SEQ_COLUMN_TYPES,
)

# The progress format exchanged with the web application, which stores the lists as JSON strings.
PROGRESS_AS_JSON = TableLayout(
    "learner_progress_json",
    keys=LEARNER_LESSON_KEY,
    columns={
        name: "string" if name in PROGRESS_LIST_COLUMNS else PROGRESS.columns[name]
        for name in PROGRESS_RECORD_COLUMNS
    },
    json_columns=PROGRESS_LIST_COLUMNS,
    defaults={**PROGRESS.defaults, **dict.fromkeys(PROGRESS_LIST_COLUMNS, "'[]'")},
)

EDITS = TableLayout(
    "model_edits",
    keys=(*LEARNER_LESSON_KEY, "model_name"),
    columns={
        "username": "string",
        "lesson_id": "string",
        "model_name": "string",
        "model_sql": "string",
        "last_updated": "timestamp_ntz",
    },
    required=("model_sql",),
    defaults={"last_updated": NOW},
    hidden=_SEQ_COLUMN_TYPES,
)

REJECTED_CALLS = TableLayout(
    "refused_calls",
    keys=("seq",),
    columns={
        "seq": "bigint",
        "ts": "timestamp_ntz",
        "op": "string",
        "store_key": "string",
        "payload": "string",
        "refusal": "string",
    },
)

CALL_OUTCOMES = TableLayout(
    "call_outcomes",
    keys=("seq",),
    columns={"seq": "bigint", "table_name": "string", "outcome": "string"},
)

CALL_RESPONSES = TableLayout(
    "call_answers",
    keys=("seq",),
    columns={
        "seq": "bigint",
        "op": "string",
        "rows_found": "bigint",
        "value_text": "string",
    },
)

REJECTED_SIGNUPS = TableLayout(
    "refused_signups",
    keys=("seq",),
    columns={
        "seq": "bigint",
        "ts": "timestamp_ntz",
        "username": "string",
        "email": "string",
        "verdict": "string",
    },
)


def progress_from_json(progress: DataFrame) -> DataFrame:
    """Parse the progress list columns from JSON strings. Anything other than a JSON array becomes an empty array."""
    return progress.withColumns(
        {column: array_or_empty(json_list(column)) for column in PROGRESS_LIST_COLUMNS}
    )


def normalise_progress_json(progress: DataFrame) -> DataFrame:
    """Normalise the progress list columns to JSON arrays. `defaulted_lists` counts the values replaced with `[]`."""
    parsed = progress.withColumns(
        {column: json_list(column) for column in PROGRESS_LIST_COLUMNS}
    )
    defaulted_count = sum(
        col(column).isNull().cast("int") for column in PROGRESS_LIST_COLUMNS
    )
    json_columns = {
        column: to_json(array_or_empty(col(column))) for column in PROGRESS_LIST_COLUMNS
    }
    return parsed.withColumns({"defaulted_lists": defaulted_count, **json_columns})
