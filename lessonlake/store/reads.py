"""Bulk lookups against the stored tables, implemented as joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    sort_array,
    to_json,
    when,
)

from lessonlake.functions.json_values import array_or_empty
from lessonlake.functions.times import time_text
from lessonlake.operators.joins import skew_lookup_join, two_sided_skew_join
from lessonlake.operators.keyed import DELETED, SEQ
from lessonlake.operators.sequences import with_previous
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.store.calls import (
    RECORD_KINDS,
    LESSON_PROGRESS,
    RecordKind,
    filter_applicable_changes,
    filter_well_formed_calls,
    with_key_parts,
)
from lessonlake.store.layouts import (
    LEARNER_LESSON_KEY,
    PROGRESS_LIST_COLUMNS,
    PROGRESS_RECORD_COLUMNS,
)
from lessonlake.store.sessions import with_username

# The (value, timestamp) columns that a lookup returns for each table.
_GET_RESPONSE_COLUMNS = {
    "user_accounts": ("email", "created_at"),
    "user_sessions": ("session_data", "created_at"),
    "learner_progress": ("completed_steps", "last_updated"),
    "model_edits": ("model_sql", "last_updated"),
}

# The value column that a point-in-time get returns for each table.
_RESPONSE_VALUE_COLUMNS = {
    **{table: value for table, (value, _) in _GET_RESPONSE_COLUMNS.items()},
    "learner_progress": "lesson_progress",
}


def get_requested_keys(calls: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the distinct keys of the given kind requested by get calls."""
    return (
        filter_well_formed_calls(calls, kind, "get")
        .select(*kind.layout.keys)
        .distinct()
    )


def resolve_get_requests(
    calls: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up each get in the four `tables`, returning a `found` flag and the row's value and timestamp as strings."""

    def build_lookup(kind: RecordKind) -> DataFrame:
        value_column, time_column = _GET_RESPONSE_COLUMNS[kind.layout.name]
        table = tables[kind.layout.name]
        return table.select(
            lit(kind.name).alias("kind"),
            array(*kind.layout.keys).alias("key_parts"),
            lit(True).alias("found"),
            (
                col(value_column)
                if dict(table.dtypes)[value_column] == "string"
                else to_json(value_column)
            ).alias("value_text"),
            time_text(col(time_column)).alias("time_text"),
        )

    join_keys = ["kind", "key_parts"]
    get_requests = with_key_parts(calls.filter(col("op") == "get")).select(
        SEQ, *join_keys
    )
    responses = skew_lookup_join(
        get_requests.distinct(),
        reduce(DataFrame.union, map(build_lookup, RECORD_KINDS)),
        join_keys,
        count_on=get_requests,
    )
    return responses.selectExpr(
        SEQ, "found IS NOT NULL AS found", "value_text", "time_text"
    )


def _filter_list_requests(calls: DataFrame) -> DataFrame:
    username_expr = f"trim(TRAILING ':' FROM substring(store_key, {len(LESSON_PROGRESS.name) + 2})) AS username"
    return calls.filter((col("op") == "list") & LESSON_PROGRESS.owns_key()).selectExpr(
        SEQ, username_expr
    )


def list_progress_keys(calls: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the progress keys for each `progress:USERNAME:` list request, matching the username exactly."""
    list_requests = _filter_list_requests(calls)
    matched_keys = two_sided_skew_join(
        list_requests.distinct(),
        progress.select(*LEARNER_LESSON_KEY),
        ["username"],
        count_on=list_requests,
    )
    return matched_keys.select(
        SEQ,
        concat_ws(":", lit(LESSON_PROGRESS.name), *LEARNER_LESSON_KEY).alias(
            "listed_key"
        ),
    )


def filter_read_requests(calls: DataFrame) -> DataFrame:
    """Return the get and list requests with each key's `kind` (null if unknown)."""
    return with_key_parts(calls.filter(col("op").isin("get", "list"))).select(
        SEQ, "store_key", "op", "kind"
    )


def build_key_histories(
    requests: DataFrame,
    changes: DataFrame | None,
    get_table: Callable[[RecordKind], KeyedTable],
    stage: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build the event history of each requested key: its stored row, its `changes` and its reads (null `state`).

    A list request expands to one read per progress key that the user has in the table or in the changes.
    Those rows are used several times, so `stage` can be passed to materialize them.
    """
    get_requests = with_key_parts(requests.filter(col("op") == "get")).filter(
        col("key_parts").isNotNull()
    )
    events = []
    for kind in RECORD_KINDS:
        keys = kind.layout.keys
        kind_requests = requests.filter(col("kind") == kind.name)
        key_exprs = [f"'{kind.name}' AS kind", f"array({', '.join(keys)}) AS key_parts"]
        value_column = _RESPONSE_VALUE_COLUMNS[kind.layout.name]
        requested_keys = filter_well_formed_calls(kind_requests, kind, "get").select(
            *keys
        )
        if kind is LESSON_PROGRESS:
            list_requests = _filter_list_requests(kind_requests)
            requested_keys = requested_keys.select("username").union(
                list_requests.select("username")
            )
        stored = get_table(kind).get(requested_keys).select(*keys, value_column)
        states = stored.withColumns(
            {SEQ: lit(None).cast("bigint"), DELETED: lit(False)}
        )
        if changes is not None:
            states = states.unionByName(
                filter_applicable_changes(changes, kind).select(*states.columns)
            )
        if kind is LESSON_PROGRESS:
            states = stage(states)
            known_keys = states.select(*LEARNER_LESSON_KEY).distinct()
            matched_keys = two_sided_skew_join(
                list_requests.distinct(),
                known_keys,
                ["username"],
                count_on=list_requests,
            )
            events.append(matched_keys.selectExpr(*key_exprs, SEQ, "NULL"))
        state_expr = f"struct(NOT {DELETED} AS present, string({value_column}) AS value) AS state"
        events.append(states.selectExpr(*key_exprs, SEQ, state_expr))
    return reduce(
        DataFrame.union,
        [*events, get_requests.selectExpr("kind", "key_parts", SEQ, "NULL")],
    )


def resolve_point_in_time_reads(calls: DataFrame, histories: DataFrame) -> DataFrame:
    """Return one row per read request with `rows_found` and `value_text` as of its `seq` (0 and null on a miss).

    A get returns the email, session data, progress or model text. A list request returns comma-separated lesson IDs.
    """
    hits = with_previous(histories, ["kind", "key_parts"], SEQ, "state", "seen").filter(
        "state IS NULL AND seen.present"
    )
    results = hits.groupBy(SEQ).agg(
        count("*").alias("rows_found"),
        F.max("seen.value").alias("value"),
        array_join(sort_array(collect_list(get("key_parts", 1))), ",").alias("lessons"),
    )
    requests = calls.filter(col("op").isin("get", "list")).select(SEQ, "op").distinct()
    return requests.join(results, SEQ, "left").selectExpr(
        SEQ,
        "op",
        "coalesce(rows_found, 0) AS rows_found",
        "if(op = 'get', value, lessons) AS value_text",
    )


def get_progress_or_defaults(
    requested_keys: DataFrame, progress: DataFrame
) -> DataFrame:
    """Return the progress record for each requested learner and lesson, or defaults with `found` set to false.

    Requested keys must be unique. Null progress and query counts in a stored record are preserved.
    """
    joined = requested_keys.join(
        progress.withColumn("found", lit(True)), list(LEARNER_LESSON_KEY), "left"
    )
    found = col("found").isNotNull()
    return joined.withColumns(
        {
            **{
                name: when(found, col(name)).otherwise(0)
                for name in ("lesson_progress", "queries_run")
            },
            **{name: array_or_empty(col(name)) for name in PROGRESS_LIST_COLUMNS},
            "found": found,
        }
    ).select(*PROGRESS_RECORD_COLUMNS, "found")


def find_orphans(
    accounts: DataFrame, progress: DataFrame, sessions: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return per-table row counts and the last-seen timestamp for each username that has no account."""
    sources_by_counter = {
        "progress_rows": progress.select("username", col("last_updated").alias("seen")),
        "session_rows": with_username(sessions).select(
            "username", col("created_at").alias("seen")
        ),
        "edit_rows": edits.select("username", col("last_updated").alias("seen")),
    }
    return (
        reduce(
            DataFrame.union,
            [
                df.withColumn("counter", lit(name))
                for name, df in sources_by_counter.items()
            ],
        )
        .filter(col("username").isNotNull())
        .groupBy("username")
        .agg(
            *[
                count_if(col("counter") == name).alias(name)
                for name in sources_by_counter
            ],
            F.max("seen").alias("last_seen"),
        )
        .join(accounts, "username", "left_anti")
    )
