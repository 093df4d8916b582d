"""Upserts, deletes and constraint checks for tables with a primary key.

Each change in a batch carries `seq`, its sequence number in the change log. The result is equivalent to
applying the changes one at a time in that order, but is computed by aggregation. Map-side partial
aggregation means that a key with millions of changes costs no more to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from lessonlake.functions.json_values import ANY, with_json
from lessonlake.operators.joins import skew_lookup_join

SEQ = "seq"
DELETED = "deleted"


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest `seq` for each key. A null `seq` sorts lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(*_pick_row_columns("max_by", value_cols, SEQ))
        .select(*df.columns)
    )


def get_earliest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the lowest `seq` for each key. A null `seq` sorts lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(*_pick_row_columns("min_by", value_cols, SEQ))
        .select(*df.columns)
    )


def _pick_row_columns(
    agg_func: str, columns: Sequence[str], order_by: str
) -> list[Column]:
    # min_by and max_by skip null ordering values, so wrap the ordering in a struct to keep those rows.
    row_expr = f"{agg_func}(struct({', '.join(f'`{name}`' for name in columns)}), struct({order_by}))"
    return [expr(f"{row_expr}.`{name}` AS `{name}`") for name in columns]


def compact_changes(
    changes: DataFrame, keys: Sequence[str], preserved_cols: Sequence[str] = ()
) -> DataFrame:
    """Compact upserts and deletes into one final row per key, with `deleted` set if the key ends up deleted.

    `changes` has the table's columns plus `seq` and the `deleted` flag. Upserting an existing key overwrites every
    column, even with null, except `seq` and `preserved_cols`, which keep their inserted values. A null `seq` sorts
    first, and an upsert is applied after a delete with the same `seq`.
    """
    insert_only_cols = [SEQ, *preserved_cols]
    update_cols = [
        name for name in changes.columns if name not in (*keys, *insert_only_cols)
    ]
    last_deletes = (
        changes.filter(DELETED).groupBy(*keys).agg(F.max(SEQ).alias("_last_delete"))
    )
    return (
        skew_lookup_join(changes, last_deletes, keys)
        .filter(col("_last_delete").isNull() | (col(SEQ) >= col("_last_delete")))
        .groupBy(*keys)
        .agg(
            *_pick_row_columns("min_by", insert_only_cols, f"{DELETED}, {SEQ}"),
            *_pick_row_columns("max_by", update_cols, f"{SEQ}, NOT {DELETED}"),
        )
        .select(*changes.columns)
    )


def constraint_violations(
    inserts: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    required: Sequence[str] = (),
    json_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one `(seq, broken_rule)` row for each constraint that an insert violates. `seq` must be unique.

    'primary_key': the key already exists in `target_df` or in an earlier insert of the batch.
    'not_null': a key or `required` column is null.
    'valid_json': one of the `json_columns` contains text that is not strict JSON.
    """
    has_key = reduce(and_, [col(name).isNotNull() for name in keys])
    first_inserts = inserts.groupBy(*keys).agg(F.min(SEQ).alias(SEQ))
    new_key_inserts = first_inserts.join(target_df, list(keys), "left_anti").select(
        SEQ, lit(True).alias("_owns_key")
    )

    has_invalid_json = lit(False)
    for name in json_columns:
        inserts = with_json(inserts, f"_parsed_{name}", name, ANY)
        has_invalid_json |= col(name).isNotNull() & col(f"_parsed_{name}").isNull()
    flags_df = inserts.select(
        SEQ,
        has_key.alias("_has_key"),
        reduce(or_, [col(name).isNull() for name in (*keys, *required)]).alias(
            "_has_null"
        ),
        has_invalid_json.alias("_bad_json"),
    )
    violation_checks: dict[str, Column] = {
        "primary_key": col("_has_key") & col("_owns_key").isNull(),
        "not_null": col("_has_null"),
        "valid_json": col("_bad_json"),
    }
    violations = array_compact(
        array(*[when(condition, rule) for rule, condition in violation_checks.items()])
    )
    return flags_df.join(new_key_inserts, SEQ, "left").select(
        SEQ, explode(violations).alias("broken_rule")
    )
