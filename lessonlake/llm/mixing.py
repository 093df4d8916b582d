"""Resample the sources of a corpus to target mixture weights using capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from lessonlake.llm.frames import (
    interim_tables,
    text_or_empty,
    unique_column_name,
    with_exclusive_prefix_sum,
)
from lessonlake.llm.texts import WORD_PATTERN
from lessonlake.operators.joins import skew_lookup_join
from lessonlake.sources.scratch import stage

MAX_EPOCHS = 3

# Documents are ranked within 2 ** 12 range buckets of their sampling hash, so no task sorts an entire source.
_RANGE_BITS = 12


def round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), source: str = "source"
) -> DataFrame:
    """Return `(source, weight)` rows, assigning `cycle` round-robin to sources in code point order, nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    indexed_sources = with_exclusive_prefix_sum(
        sources, [asc_nulls_last("source")], lit(1), "place"
    )
    weight = get(
        lit([float(value) for value in cycle]), (col("place") % len(cycle)).cast("int")
    )
    return indexed_sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` columns, overwriting any with the same names.

    Sizes are word counts. A total of `budget` times the corpus size is allocated in proportion to the
    `(source, weight)` rows. Each source's target is capped at `max_epochs` times its size, and the excess is
    redistributed to the other sources by weight. Each document gets one copy per full epoch of its source. For the
    fractional epoch, documents are sampled in seeded random order while doing so moves the source closer to its
    target, so the error is at most half a document.

    A null source is treated like any other, and a null text has zero words. A source without a positive weight
    gets no copies. Rows with the same key, text and source are each counted and are sampled together. The result is
    independent of partitioning and row order. If the table of sources is small, no text is shuffled.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    word_count = regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")
    sample_hash = xxhash64(lit(seed), key, text)
    with interim_tables(docs.sparkSession) as materialize:
        sizes = materialize(
            docs.select(
                _null_safe_key(source).alias("pool"),
                word_count.alias("size"),
                sample_hash.alias("draw"),
            )
        )
        max_weights = weights.groupBy(_null_safe_key("source").alias("pool")).agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = (
            sizes.groupBy("pool")
            .agg(F.sum("size").alias("source_size"))
            .join(max_weights, "pool", "left")
        )
        targets = _water_fill(
            materialize(sources.withColumn("weight", greatest("weight", lit(0.0)))),
            budget,
            max_epochs,
        )
        plans = stage(_with_sampling_cutoff(targets, sizes))

    join_key = unique_column_name(docs, "pool")
    plan_col = unique_column_name(docs, "plan")
    plans = plans.select(plans.pool.alias(join_key), struct("*").alias(plan_col))
    plan = col(plan_col)
    copies = plan.epochs + when(sample_hash <= plan.last_draw, 1).otherwise(0)
    cols = {
        "size": word_count,
        "source_size": plan.source_size,
        "target": plan.target,
        "copies": copies,
    }
    return (
        skew_lookup_join(
            docs.withColumn(join_key, _null_safe_key(source)), plans, [join_key]
        )
        .withColumns(cols)
        .drop(join_key, plan_col)
    )


def repeat_rows(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times."""
    copy_col = unique_column_name(mixed_docs, "copy")
    return mixed_docs.withColumn(
        copy_col, explode(array_repeat(lit(0), col("copies").cast("int")))
    ).drop(copy_col)


def _null_safe_key(source: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source).alias("name"))


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target`, raising the words per unit of weight until no more sources reach their cap."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget
            - F.sum(when(is_capped, col("source_size")).otherwise(0)) * max_epochs,
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _with_sampling_cutoff(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each source's number of full `epochs`, and `last_draw`, the highest sampling hash that gets an extra copy."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    sizes = sizes.withColumn("range", shiftright("draw", 64 - _RANGE_BITS))

    cumulative_words = F.sum("words").over(Window.partitionBy("pool").orderBy("range"))
    cutoff_bucket = (
        sizes.groupBy("pool", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", cumulative_words - col("words"))
        .join(targets, "pool")
        .filter("before < rest AND rest <= before + words")
        .select("pool", "range", (col("rest") - col("before")).alias("room"))
    )
    candidates = (
        sizes.join(cutoff_bucket, ["pool", "range"])
        .groupBy("pool", "room", "draw")
        .agg(F.sum("size").alias("words"))
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("pool").orderBy("draw"))
        - col("words") / 2
    )
    cutoffs = (
        candidates.withColumn("taken", when(midpoint <= col("room"), col("draw")))
        .groupBy("pool")
        .agg(
            coalesce(F.max("taken"), try_subtract(F.min("draw"), lit(1))).alias(
                "last_draw"
            )
        )
    )
    return targets.join(cutoffs, "pool", "left").select(
        "pool", "source_size", "target", "epochs", "last_draw"
    )
