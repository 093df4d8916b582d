"""Apply logged storage calls to the stored tables.

Each job produces the same table as applying all calls so far sequentially in `seq` order, even if logs arrive
out of order. Jobs are idempotent: rerunning the same log, interrupted or not, does not change the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lessonlake.operators.keyed import DELETED, SEQ, compact_changes
from lessonlake.operators.sequences import with_previous
from lessonlake.session import run_concurrently
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.scratch import staged, staging
from lessonlake.sources.tables import read_table
from lessonlake.sources.warehouse import Schema, Warehouse
from lessonlake.store import reads
from lessonlake.store.calls import (
    RECORD_KINDS,
    REJECTION_REASON_COLUMN,
    RecordKind,
    filter_applicable_changes,
    parse_changes,
    refused,
    filter_well_formed_calls,
)
from lessonlake.store.layouts import (
    ACCOUNT_CALLS,
    CALL_RESPONSES,
    CALL_OUTCOMES,
    PROGRESS,
    REJECTED_CALLS,
    progress_from_json,
)

STORE_SCHEMA = "store"


def read_initial_tables(
    spark: SparkSession, data_dir: str, *kinds: RecordKind
) -> dict[str, DataFrame]:
    """Read the input tables for the given kinds in the format expected by `Store.load`."""
    tables = {
        kind.layout.name: read_table(spark, data_dir, kind.layout.name)
        for kind in kinds
    }
    return {
        name: progress_from_json(df) if name == PROGRESS.name else df
        for name, df in tables.items()
    }


class Store:
    """The keyed tables in one schema."""

    def __init__(self, schema: Schema) -> None:
        self.schema = schema.create()
        self.spark = schema.spark

    def table(self, kind: RecordKind) -> KeyedTable:
        """Return the table for `kind`, creating an empty one if it does not exist."""
        return KeyedTable(self.schema, kind.layout).create()

    def load(self, tables: Mapping[str, DataFrame]) -> Store:
        """Create the named tables with their initial rows. Existing tables are left unchanged."""
        layouts = {kind.layout.name: kind.layout for kind in RECORD_KINDS}
        create_jobs = [
            partial(KeyedTable(self.schema, layouts[name]).create, df)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, create_jobs)
        return self

    def refused_calls(self, kind: RecordKind | None = None) -> KeyedTable:
        """Return the quarantine table for replays or, if `kind` is given, for that kind's merges and streams."""
        layout = (
            replace(REJECTED_CALLS, name=f"refused_{kind.name}_calls")
            if kind
            else REJECTED_CALLS
        )
        return KeyedTable(self.schema, layout)

    def apply(self, calls: DataFrame, kind: RecordKind | None = None) -> None:
        """Apply set and delete calls for one or all kinds, and quarantine rejected calls. The log is read once."""
        with staged(parse_changes(calls, kind), None if kind else "kind") as changes:
            self._apply(changes, kind)

    def merge(self, calls: DataFrame, kind: RecordKind) -> DataFrame:
        """Apply the calls for `kind` and return the updated table."""
        self.apply(calls, kind)
        return self.table(kind).read()

    def replay(self, calls: DataFrame) -> DataFrame:
        """Apply a log to all four tables, and return the stored outcome of every change so far.

        Outcomes depend on the table state before the log is applied, so they are written before
        any table is modified, and a restart preserves existing outcomes.
        """
        outcomes = KeyedTable(self.schema, CALL_OUTCOMES)
        with staged(parse_changes(calls), "kind") as changes:
            changes_by_kind = [
                (changes.filter(col("kind") == kind.name), kind)
                for kind in RECORD_KINDS
            ]
            outcomes.append_unseen(
                classify_changes(
                    [
                        (df, kind, self.table(kind).get(df))
                        for df, kind in changes_by_kind
                    ]
                )
            )
            self._apply(changes)
        return outcomes.read()

    def serve(self, calls: DataFrame) -> DataFrame:
        """Apply a log, resolve each get and list request as of its `seq`, and return all responses so far.

        Like outcomes, responses are written before any table is modified. Logs must be served oldest first.
        The log is read once for changes and once for requests; each table then reads only its own partitions.
        """
        responses = KeyedTable(self.schema, CALL_RESPONSES)
        with staged(parse_changes(calls), "kind") as changes:
            with staging() as stage:
                requests = stage(reads.filter_read_requests(calls), ["op", "kind"])
                histories = stage(
                    reads.build_key_histories(requests, changes, self.table, stage)
                )
                responses.append_unseen(
                    reads.resolve_point_in_time_reads(requests, histories)
                )
            self._apply(changes)
        return responses.read()

    def answer(self, calls: DataFrame) -> DataFrame:
        """Resolve get and list requests against the current tables without applying any changes."""
        requests = reads.filter_read_requests(calls)
        return reads.resolve_point_in_time_reads(
            requests, reads.build_key_histories(requests, None, self.table)
        )

    def delete(self, calls: DataFrame) -> None:
        """Apply only the delete calls. Deletes do not cascade to an account's sessions or progress."""
        kinds = [kind for kind in RECORD_KINDS if kind.deletable]
        delete_jobs = [
            partial(
                self.table(kind).delete, filter_well_formed_calls(calls, kind, "delete")
            )
            for kind in kinds
        ]
        run_concurrently(self.spark, delete_jobs)

    def insert(
        self, calls: DataFrame, kinds: Sequence[RecordKind], now: datetime | None = None
    ) -> DataFrame:
        """Insert each kind's set calls as a single batch, which is written only if it violates no constraints.

        Returns the violations: `seq`, `table_name` and `broken_rule`.
        """

        def insert_batch(kind: RecordKind) -> DataFrame:
            set_calls = (
                filter_well_formed_calls(calls, kind, "set")
                .select(*calls.columns)
                .distinct()
            )
            violations = self.table(kind).insert(parse_changes(set_calls, kind), now)
            return violations.select(
                SEQ, lit(kind.layout.name).alias("table_name"), "broken_rule"
            )

        return reduce(
            DataFrame.union,
            run_concurrently(
                self.spark, [partial(insert_batch, kind) for kind in kinds]
            ),
        )

    def _apply(self, changes: DataFrame, target_kind: RecordKind | None = None) -> None:
        jobs = [
            partial(self._store, filter_applicable_changes(changes, kind), kind)
            for kind in ([target_kind] if target_kind else RECORD_KINDS)
        ]
        run_concurrently(
            self.spark,
            [*jobs, partial(self.refused_calls(target_kind).add, refused(changes))],
        )

    def _store(self, changes: DataFrame, kind: RecordKind) -> None:
        """Append changes for last-write-wins kinds, or recompute affected accounts from their full call history."""
        if not kind.kept:
            self.table(kind).add(changes)
            return
        call_log = KeyedTable(self.schema, ACCOUNT_CALLS)
        keys = kind.layout.keys
        previous_calls = call_log.stored(changes.select(*keys))

        def recompute_accounts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            base_rows = ACCOUNT_CALLS.conform(
                stored.withColumnRenamed("origin_seq", SEQ)
            )
            # Stage the history: `compact_changes` reads it up to three times, and each read would repeat the lookup.
            history = stage(
                base_rows.union(previous_calls).union(ACCOUNT_CALLS.conform(incoming))
            )
            return compact_changes(history, keys, kind.kept).withColumnRenamed(
                SEQ, "origin_seq"
            )

        with staging() as stage:
            run_concurrently(
                self.spark,
                [
                    partial(self.table(kind).merge, changes, recompute_accounts),
                    partial(call_log.add, changes),
                ],
            )


def create_scratch_store(
    spark: SparkSession, data_dir: str, *kinds: RecordKind
) -> Store:
    """Create a store in a scratch warehouse and load the input tables for the given kinds."""
    return Store(Warehouse.scratch(spark).schema(STORE_SCHEMA)).load(
        read_initial_tables(spark, data_dir, *kinds)
    )


def classify_changes(
    tables: Sequence[tuple[DataFrame, RecordKind, DataFrame]],
) -> DataFrame:
    """Classify each change as 'refused', 'inserted', 'updated', 'deleted' or 'no_effect'.

    Takes a (changes, kind, initial rows) tuple per table. Whether a key exists before a change depends
    only on the previous accepted change, with an initial row counting as the first such change.
    """

    def build_history(
        changes: DataFrame, kind: RecordKind, stored: DataFrame
    ) -> DataFrame:
        key_exprs = [
            f"'{kind.layout.name}' AS table_name",
            f"array({', '.join(kind.layout.keys)}) AS row_key",
        ]
        present_after_delete = "false" if kind.deletable else "NULL"
        present_after_expr = f"CASE WHEN {DELETED} THEN {present_after_delete} WHEN {REJECTION_REASON_COLUMN} IS NULL THEN true END AS present_after"
        valid_key_changes = changes.filter(
            ~col(REJECTION_REASON_COLUMN).eqNullSafe("malformed_key")
        )
        return valid_key_changes.selectExpr(
            *key_exprs, present_after_expr, SEQ, DELETED
        ).unionByName(
            stored.selectExpr(*key_exprs, "true AS present_after"),
            allowMissingColumns=True,
        )

    events = reduce(DataFrame.union, [build_history(*table) for table in tables])
    outcome_expr = f"""
        CASE WHEN {DELETED} THEN if(present_before AND NOT present_after, 'deleted', 'no_effect')
             WHEN present_after THEN if(present_before, 'updated', 'inserted')
             ELSE 'refused' END AS outcome"""
    return (
        with_previous(
            events, ["table_name", "row_key"], SEQ, "present_after", "present_before"
        )
        .filter(col(SEQ).isNotNull())
        .selectExpr(SEQ, "table_name", outcome_expr)
    )
