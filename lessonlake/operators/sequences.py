"""Skew-aware window operations over each key's ordered rows in a log.

A plain window would put all of a key's rows into one task. Here, hot keys are split into range buckets
that are processed independently, and only a few rows per bucket are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from lessonlake.operators.skew import find_hot_keys

_RANGE_BUCKET = "_stretch"


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark pushes the row number limit into each task before the shuffle, so a hot key shuffles few rows.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Deduplicate rows and add `output_col`: the last non-null `value_col` in the key's preceding rows, or null.

    `order_col` is an integer column, and rows with the same key and order value must be exact duplicates.
    A null order value sorts first, so it can represent an initial state.
    """

    def get_previous_value(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(value_col, ignorenulls=True).over(window)

    def apply_unbucketed_window(unskewed_df: DataFrame) -> DataFrame:
        return (
            unskewed_df.repartition(*keys)
            .distinct()
            .withColumn(output_col, get_previous_value(keys, order_col))
        )

    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return apply_unbucketed_window(df)

    bucket_keys = [*keys, _RANGE_BUCKET]
    bucketed_df = df.filter(hot_keys.test).withColumn(
        _RANGE_BUCKET, hot_keys.stretch(df, order_col)
    )
    last_value = max_by(value_col, when(col(value_col).isNotNull(), struct(order_col)))
    carry_forward_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(last_value.alias(value_col))
        .select(
            struct(*bucket_keys).alias("_piece"),
            get_previous_value(keys, _RANGE_BUCKET).alias("_handed_over"),
        )
    )
    return (
        bucketed_df.distinct()
        .withColumn("_piece", struct(*bucket_keys))
        .join(carry_forward_df, "_piece", "left")
        .select(
            *df.columns,
            coalesce(
                get_previous_value(["_piece"], order_col), col("_handed_over")
            ).alias(output_col),
        )
        .union(apply_unbucketed_window(df.filter(~hot_keys.test)))
    )


def funnel_stages(
    events: DataFrame,
    keys: Sequence[str],
    order_col: str,
    kind: str,
    stages: Sequence[str],
) -> DataFrame:
    """Return the events at which each key reaches the funnel's `stages`, numbered from 1 in column `stage`.

    A stage is reached at the first event after the previous stage whose `kind` column matches it. Other events
    may occur in between. Duplicate events count once.
    """
    events = events.filter(col(kind).isin(*stages))
    columns = events.columns

    def add_stage_positions(
        df: DataFrame, partition_cols: Sequence[str], first_stage: int
    ) -> tuple[DataFrame, list[str]]:
        """Add one column per stage from `first_stage` on, with the `order_col` value at which each group reaches it."""
        stage_cols: list[str] = []
        for stage in stages[first_stage:]:
            is_next = (col(kind) == stage) & (
                col(order_col) > col(stage_cols[-1]) if stage_cols else lit(True)
            )
            stage_cols.append(f"_reached_{first_stage}_{len(stage_cols)}")
            df = df.withColumn(
                stage_cols[-1],
                F.min(when(is_next, col(order_col))).over(
                    Window.partitionBy(*partition_cols)
                ),
            )
        return df, stage_cols

    hot_keys = find_hot_keys(events, keys)
    if hot_keys is not None:
        # A key's stage at the start of a range bucket is unknown, so keep candidate events for every starting stage.
        bucketed_df = (
            events.filter(hot_keys.test)
            .distinct()
            .withColumn(_RANGE_BUCKET, hot_keys.stretch(events, order_col))
        )
        candidate_cols: list[str] = []
        for first_stage in range(len(stages)):
            bucketed_df, stage_cols = add_stage_positions(
                bucketed_df, [*keys, _RANGE_BUCKET], first_stage
            )
            candidate_cols += stage_cols
        candidates = bucketed_df.filter(
            array_contains(array(*candidate_cols), col(order_col))
        ).select(*columns)
        events = events.filter(~hot_keys.test).unionByName(candidates)

    funnel_df, stage_cols = add_stage_positions(events, keys, 0)
    stage_number = array_position(array(*stage_cols), col(order_col)).cast("int")
    return (
        funnel_df.select(*columns, stage_number.alias("stage"))
        .filter("stage > 0")
        .distinct()
    )
