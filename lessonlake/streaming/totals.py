"""Incremental aggregations for progress, sales and hourly activity.

No watermarks are used, because rows can arrive weeks late and must still be counted. Each micro-batch is
reduced to partial aggregates, which are added to the target table exactly once without reading it.
The deduplication state holds only keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lessonlake.plans import cafe
from lessonlake.progress import scoring
from lessonlake.sources.keyed_table import KeyedTable, TableLayout, sum_aggregates
from lessonlake.sources.warehouse import Schema
from lessonlake.store.layouts import (
    LEARNER_LESSON_KEY,
    PROGRESS,
    PROGRESS_RECORD_COLUMNS,
)
from lessonlake.streaming.feeds import add_batch_idempotently, start_stream

LIVE_PROGRESS = TableLayout(
    "live_progress",
    keys=LEARNER_LESSON_KEY,
    columns={name: PROGRESS.columns[name] for name in PROGRESS_RECORD_COLUMNS},
    hidden=dict.fromkeys(scoring.FIRST_SEEN_COLUMNS.values(), scoring.FIRST_SEEN_TYPE),
    fold=scoring.partial_merge_aggregates(),
)

LIVE_SALES = TableLayout(
    "live_fact_sales",
    keys=cafe.FACT_KEY,
    columns={
        "customer_id": "bigint",
        "store_location": "string",
        "total_orders": "bigint",
        "total_revenue": "double",
        "avg_order_value": "double",
    },
    hidden={"priced_orders": "bigint"},
    fold={
        **sum_aggregates("total_orders", "total_revenue", "priced_orders"),
        "avg_order_value": "try_divide(sum(total_revenue), sum(priced_orders))",
    },
)

HOURLY_ACTIVITY = TableLayout(
    "hourly_activity",
    keys=("lesson_id", "hour_start"),
    columns={
        "lesson_id": "string",
        "hour_start": "timestamp_ntz",
        "actions": "bigint",
        "learners": "bigint",
        "validations": "bigint",
    },
    fold=sum_aggregates("actions", "learners", "validations"),
)


def keep_progress(
    schema: Schema, activity: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate all actions into `LIVE_PROGRESS`. A late action can reorder the list columns."""
    actions = scoring.scored_actions(activity).dropDuplicates(["seq"])
    return _start_incremental_aggregation(
        actions, KeyedTable(schema, LIVE_PROGRESS), every, scoring.fold_actions
    )


def keep_stored_progress(
    schema: Schema, activity: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Score each micro-batch and merge it into the store's progress records, which the app's pages read.

    Deduplication state is shared with `update_progress_incrementally`, so an action seen by both is counted once.
    """
    return start_stream(
        activity,
        schema,
        PROGRESS.name,
        lambda batch, _: scoring.update_progress_incrementally(schema, batch),
        every,
    )


def keep_fact_sales(
    schema: Schema, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate completed orders into `LIVE_SALES`. `priced_orders` allows the average to be updated incrementally."""
    sales = cafe.completed(cafe.stg_cafe_orders(orders)).selectExpr(
        *LIVE_SALES.keys,
        "1L AS total_orders",
        "amount AS total_revenue",
        "bigint(amount IS NOT NULL) AS priced_orders",
    )
    return _start_incremental_aggregation(sales, KeyedTable(schema, LIVE_SALES), every)


def keep_hourly_activity(
    schema: Schema, activity: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain action, distinct learner and validation counts per lesson and hour in `HOURLY_ACTIVITY`.

    Each row expands into two facts: the action and the learner's visit to the lesson in that hour.
    A single deduplication pass keeps each fact once, which makes all metrics additive.
    """
    hour_start_expr = (
        "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0) AS hour_start"
    )
    facts = (
        scoring.filter_attributed_actions(activity)
        .selectExpr("*", hour_start_expr)
        .selectExpr(
            *HOURLY_ACTIVITY.keys,
            """stack(2,
            seq,  NULL,                                    1L, 0L, bigint(action <=> 'validate'),
            NULL, struct(lesson_id, hour_start, username), 0L, 1L, 0L
        ) AS (seq, visit, actions, learners, validations)""",
        )
    )
    return _start_incremental_aggregation(
        facts.dropDuplicates(["seq", "visit"]),
        KeyedTable(schema, HOURLY_ACTIVITY),
        every,
    )


def _start_incremental_aggregation(
    stream: DataFrame,
    table: KeyedTable,
    every: str | None,
    aggregate_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch_idempotently(table, batch_id, aggregate_batch(batch))

    return start_stream(stream, table.schema, table.layout.name, apply_batch, every)
