"""Store jobs that run on the input tables. Each function takes a Spark session and the input data directory.

The jobs write to a scratch warehouse. To persist their output, use `Store` with your own schema.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lessonlake.functions.text import is_filled
from lessonlake.operators.skew import compute_range_boundaries
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.tables import read_table, read_tables
from lessonlake.sources.warehouse import create_scratch_schema
from lessonlake.store import accounts, reads, sessions
from lessonlake.store.calls import (
    RECORD_KINDS,
    LESSON_PROGRESS,
    MODEL_TEXT,
    SESSION,
    USER,
    RecordKind,
    parse_changes,
    refused,
    split_keys,
)
from lessonlake.store.layouts import (
    LEARNER_LESSON_KEY,
    PROGRESS_AS_JSON,
    PROGRESS_LIST_COLUMNS,
    PROGRESS_RECORD_COLUMNS,
    REJECTED_SIGNUPS,
    normalise_progress_json,
    progress_from_json,
)
from lessonlake.store.writes import create_scratch_store

# The input tables hold a snapshot of the store as of SNAPSHOT_TIME, and the logs from then until END_OF_LOGS.
SNAPSHOT_TIME = datetime(2025, 6, 1)
END_OF_LOGS = datetime(2025, 7, 1)


def register_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all sign-ups and return the accounts, with newly created ones flagged by `is_new`."""
    store = create_scratch_store(spark, data_dir, USER)
    existing_accounts = (
        store.table(USER).read().selectExpr("username", "false AS is_new")
    )
    all_accounts = accounts.register_signups(
        store.schema, read_table(spark, data_dir, "signups")
    )
    return (
        all_accounts.drop("password_hash")
        .join(existing_accounts, "username", "left")
        .fillna({"is_new": True})
    )


def refused_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected sign-ups, each with the validation rule it failed or 'name_taken'."""
    store = create_scratch_store(spark, data_dir, USER)
    accounts.register_signups(store.schema, read_table(spark, data_dir, "signups"))
    return KeyedTable(store.schema, REJECTED_SIGNUPS).read()


def merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the call log into the accounts table. Updates change only the password hash and email."""
    return _merge_storage_calls(spark, data_dir, USER)


def merge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged sign-ins, renewals and sign-outs into the sessions table."""
    return _merge_storage_calls(spark, data_dir, SESSION)


def merge_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged full-record upserts and deletes into the progress table."""
    return _merge_storage_calls(spark, data_dir, LESSON_PROGRESS).select(
        *PROGRESS_RECORD_COLUMNS
    )


def merge_model_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the call log into the model edits table with last-write-wins semantics."""
    return _merge_storage_calls(spark, data_dir, MODEL_TEXT)


def store_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the call log against all four tables, and return the outcome of each change."""
    return create_scratch_store(spark, data_dir, *RECORD_KINDS).replay(
        read_table(spark, data_dir, "storage_calls")
    )


def store_read_back(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Process the call log in consecutive batches. Each get and list call sees all preceding writes."""
    store = create_scratch_store(spark, data_dir, *RECORD_KINDS)
    calls = read_table(spark, data_dir, "storage_calls")
    for upper_bound in compute_range_boundaries(calls, "seq", num_batches)[:-1]:
        store.serve(calls.filter(col("seq") <= upper_bound))
        calls = calls.filter(col("seq") > upper_bound)
    return store.serve(calls)


def refused_storage_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected set and delete calls with their reasons. These are writes that the application lost."""
    return (
        refused(parse_changes(read_table(spark, data_dir, "storage_calls")))
        .drop("payload")
        .distinct()
    )


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged deletes, and return the remaining account, session and progress keys."""
    kinds = (USER, SESSION, LESSON_PROGRESS)
    store = create_scratch_store(spark, data_dir, *kinds)
    store.delete(read_table(spark, data_dir, "storage_calls"))

    def get_remaining_keys(kind: RecordKind) -> DataFrame:
        first_key, second_key = (*kind.layout.keys, "string(NULL)")[:2]
        columns = [
            f"'{kind.layout.name}' AS table_name",
            f"{first_key} AS first_key",
            f"{second_key} AS second_key",
        ]
        return store.table(kind).read().selectExpr(*columns)

    return reduce(DataFrame.union, map(get_remaining_keys, kinds))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the session and model set calls as plain inserts, and return the constraint violations."""
    kinds = (SESSION, MODEL_TEXT)
    return create_scratch_store(spark, data_dir, *kinds).insert(
        read_table(spark, data_dir, "storage_calls"), kinds
    )


def append_with_defaults(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_LOGS
) -> DataFrame:
    """Return the stored progress, plus a default record for every initialised sandbox that has none."""
    progress, activity = read_tables(
        spark, data_dir, "learner_progress", "learner_activity"
    )
    init_events = activity.filter(
        (col("action") == "init") & is_filled("username") & is_filled("lesson_id")
    )
    schema = create_scratch_schema(spark, "store")
    KeyedTable(schema, PROGRESS_AS_JSON).create().append(progress, now)
    table = KeyedTable(schema, PROGRESS_AS_JSON).create()
    table.append_unseen(init_events.select(*LEARNER_LESSON_KEY).distinct(), now)
    return table.read()


def json_list_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the progress lists as normalised JSON strings, then read them back as arrays."""
    progress_lists = read_table(spark, data_dir, "learner_progress").select(
        *LEARNER_LESSON_KEY, *PROGRESS_LIST_COLUMNS
    )
    stored_lists = create_scratch_schema(spark, "store").replace_table(
        "progress_lists", normalise_progress_json(progress_lists)
    )
    return progress_from_json(stored_lists)


def split_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every logged key into its parts, and flag malformed keys."""
    return split_keys(read_table(spark, data_dir, "storage_calls"))


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged get call against the stored tables."""
    tables = {
        kind.layout.name: read_table(spark, data_dir, kind.layout.name)
        for kind in RECORD_KINDS
    }
    return reads.resolve_get_requests(
        read_table(spark, data_dir, "storage_calls"), tables
    )


def progress_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress record for every requested learner and lesson, using defaults where none is stored."""
    calls, progress = read_tables(spark, data_dir, "storage_calls", "learner_progress")
    return reads.get_progress_or_defaults(
        reads.get_requested_keys(calls, LESSON_PROGRESS), progress_from_json(progress)
    )


def list_progress_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress keys that match each logged list call."""
    return reads.list_progress_keys(
        *read_tables(spark, data_dir, "storage_calls", "learner_progress")
    )


def store_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned records that deleted accounts left in the other tables."""
    table_names = ("user_accounts", "learner_progress", "user_sessions", "model_edits")
    return reads.find_orphans(*read_tables(spark, data_dir, *table_names))


def signup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sign-up with the first validation rule it fails, or 'ok'."""
    return (
        accounts.validate_signups(read_table(spark, data_dir, "signups"))
        .select("seq", "username", "verdict")
        .distinct()
    )


def tenant_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames that map to the same tenant schema."""
    return accounts.find_schema_collisions(
        *read_tables(spark, data_dir, "user_accounts", "signups")
    )


def restore_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return every active session with its account and tenant schema."""
    return sessions.resolve_sessions(
        *read_tables(spark, data_dir, "user_sessions", "user_accounts"), as_of
    )


def session_checks_at_call_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every logged session check against the session state as of that call."""
    return sessions.check_sessions_at_call_time(
        *read_tables(spark, data_dir, "storage_calls", "user_sessions")
    )


def session_payload_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch every session's JSON payload with the value of the table's timestamp column."""
    return sessions.patch_session_json(read_table(spark, data_dir, "user_sessions"))


def timestamp_reformat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the timestamp in every session's JSON payload as the web application displays it."""
    return sessions.format_session_times(read_table(spark, data_dir, "user_sessions"))


def session_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for every sign-in."""
    return sessions.compute_fingerprints(read_table(spark, data_dir, "user_sessions"))


def _merge_storage_calls(
    spark: SparkSession, data_dir: str, kind: RecordKind
) -> DataFrame:
    return create_scratch_store(spark, data_dir, kind).merge(
        read_table(spark, data_dir, "storage_calls"), kind
    )
