"""Skew-aware joins that broadcast a table if it passes a size check, and salt hot keys otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from lessonlake.operators.skew import HotKeys, find_hot_keys
from lessonlake.session import estimate_size_bytes

MAX_INLINE_ROWS = 1_000
CATALOGUE_SHARDS = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def skew_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may be arbitrarily skewed, to a lookup table with few rows per join key.

    A small lookup table is broadcast. Otherwise hot keys, including null, are salted, and only their lookup
    rows are replicated across salt buckets. `how` is inner, left, left_semi or left_anti.
    Hot key detection scans `df`; if it is expensive to compute, pass its source as `count_on` to scan that instead.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    hot_keys = find_hot_keys(df if count_on is None else count_on, keys)
    return (
        df.join(lookup_df, keys, how)
        if hot_keys is None
        else _salted_join(df, lookup_df, keys, how, hot_keys)
    )


def two_sided_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Run an inner `skew_lookup_join` where `lookup_df` may also be skewed, swapping the join sides for its hot keys."""
    hot_keys = None if fits_broadcast(lookup_df) else find_hot_keys(lookup_df, keys)
    if hot_keys is None:
        return skew_lookup_join(df, lookup_df, keys, "inner", count_on)
    hot_joined_df = _salted_join(
        lookup_df.filter(hot_keys.test),
        df.filter(hot_keys.test),
        keys,
        "inner",
        hot_keys,
    )
    return skew_lookup_join(
        df, lookup_df.filter(~hot_keys.test), keys, "inner", count_on
    ).unionByName(hot_joined_df)


def _salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    hashable_cols = [
        name
        for name, dtype in skewed_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_df = skewed_df.withColumn("_salt", hot_keys.salt(*hashable_cols))
    return salted_df.join(
        lookup_df.withColumn("_salt", hot_keys.every_salt()), [*keys, "_salt"], how
    ).drop("_salt")


def cross_join_catalogue(
    df: DataFrame, catalogue: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Cross join `df` with a catalogue table, such as the list of lessons.

    A catalogue of up to `max_inline_rows` rows is inlined as a literal in the query plan, avoiding a shuffle.
    Otherwise both sides are hashed into buckets and replicated, so that each pair of buckets is joined in one task.
    """
    entry_json = to_json(struct(*catalogue.columns))
    entries = [
        entry for (entry,) in catalogue.select(entry_json).take(max_inline_rows + 1)
    ]
    if len(entries) <= max_inline_rows:
        catalogue_array = from_json(
            lit(f"[{','.join(entries)}]"), ArrayType(catalogue.schema)
        )
        return df.select("*", inline(catalogue_array))

    def salt_and_replicate(
        input_df: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return input_df.select(
            "*",
            pmod(F.hash(input_df.columns[0]), lit(CATALOGUE_SHARDS)).alias(salt_col),
            explode(sequence(lit(0), lit(CATALOGUE_SHARDS - 1))).alias(replica_col),
        )

    join_keys = ["_share", "_shard"]
    return (
        salt_and_replicate(df, *join_keys)
        .join(salt_and_replicate(catalogue, *reversed(join_keys)), join_keys)
        .drop(*join_keys)
    )
