"""An exact median for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    log2,
    signum,
    struct,
    zeroifnull,
)

from lessonlake.operators.joins import skew_lookup_join
from lessonlake.sources.scratch import stage

# About four million coarse bins, a million fine bins per coarse bin, and at most six million doubles per fine bin.
_BINS_PER_DOUBLING = (2**10, 2**30)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of the non-null values per non-null key, averaging the middle two for an even count.

    Spark's `median` holds all of a group's values in one task's memory. This instead builds a log-scale histogram,
    keeps the one or two bins containing the median ranks, and repeats with finer bins before ranking any values.
    The number of values a task ranks is therefore bounded by the precision of a double, regardless of the data.
    """
    value = col(value_col).cast("double")
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias("_value"))
        .agg(count("*").alias("_count"))
    )
    candidates = stage(value_counts).withColumns({"_below": lit(0), "_above": lit(0)})
    for bins_per_doubling in _BINS_PER_DOUBLING:
        binned_df = candidates.withColumn("_bin", _bin(bins_per_doubling))
        median_bins = stage(_find_middle_values(binned_df, keys, "_bin"))
        candidates = skew_lookup_join(
            binned_df.drop("_below", "_above"), median_bins, [*keys, "_bin"], "inner"
        )
    return (
        _find_middle_values(candidates, keys, "_value")
        .groupBy(*keys)
        .agg(avg("_value").alias(output_col))
    )


def _bin(bins_per_doubling: int) -> Column:
    """Map `_value` to an order-preserving log-scale bin."""
    sign = signum("_value")
    bin_index = floor(sign * log2(F.abs("_value")) * bins_per_doubling)
    return struct(sign.alias("sign"), zeroifnull(bin_index).alias("place"))


def _find_middle_values(
    candidates: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return each key's one or two `order_col` values at the median ranks, with the row counts below and above each."""
    group_cols = [*keys, "_below", "_above"]
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    running_total = F.sum("_count").over(window)
    total = F.sum("_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        candidates.groupBy(*group_cols, order_col)
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_below": col("_below") + running_total - col("_count"),
                "_above": col("_above") + total - running_total,
            }
        )
        .filter("abs(_below - _above) <= _count")
        .drop("_count")
    )
