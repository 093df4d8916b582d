"""Detect hot keys that are too large for one task, and split them by salting or range bucketing.

Only hot keys are split, so other keys incur no extra shuffle. Which keys count as hot affects
partitioning but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_ROWS_OPTION = "spark.lessonlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 20_000
MAX_SALT_BUCKETS = 4_096

_SAMPLES_PER_BUCKET = 200


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys: a row predicate (`test`), their total row count (`size`) and buckets per key (`pieces`)."""

    test: Column
    size: int
    pieces: int

    def salt(self, *hash_cols: str) -> Column:
        """Return a row's salt for order-independent operations. It is deterministic, so task retries are safe."""
        return when(self.test, pmod(F.hash(*hash_cols), lit(self.pieces))).otherwise(0)

    def every_salt(self) -> Column:
        """Replicate each hot-key row once per salt value, for the other side of a salted join."""
        return explode(sequence(lit(0), when(self.test, self.pieces - 1).otherwise(0)))

    def stretch(self, df: DataFrame, order_col: str) -> Column:
        """Return a row's range bucket, where buckets are contiguous ranges of the integer column `order_col`.

        Boundaries are quantiles of the hot-key rows, so buckets stay balanced regardless of gaps in the values.
        As in range partitioning, they are estimated from a bounded sample and then applied to every row.
        """
        fraction = min(1.0, _SAMPLES_PER_BUCKET * self.pieces / self.size)
        boundaries = compute_range_boundaries(
            df.filter(self.test).select(order_col).sample(fraction, seed=0),
            order_col,
            self.pieces,
        )
        return when(
            self.test, range_bucket_index(col(order_col), boundaries)
        ).otherwise(0)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the most frequent keys whose row count exceeds the hot key threshold, or None if there are none.

    At most `MAX_HOT_KEYS` key hashes are collected to the driver. Any key beyond that limit has less than
    `1 / MAX_HOT_KEYS` of the rows, which is smaller than one bucket of a key with a third of the rows.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_OPTION, str(DEFAULT_HOT_KEY_ROWS)))
    key_hash = xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("digest")).agg(count("*").alias("size"))
    top_keys = (
        key_counts.filter(col("size") > threshold)
        .orderBy(desc("size"))
        .take(MAX_HOT_KEYS)
    )
    if not top_keys:
        return None
    num_buckets = max(
        top_keys[0].size // threshold + 1, 2 * spark.sparkContext.defaultParallelism
    )
    is_hot = key_hash.isin([key.digest for key in top_keys])
    return HotKeys(
        is_hot, sum(key.size for key in top_keys), min(num_buckets, MAX_SALT_BUCKETS)
    )


def compute_range_boundaries(
    df: DataFrame, order_col: str, num_buckets: int
) -> list[int]:
    """Return ascending inclusive upper bounds that split `order_col` into up to `num_buckets` similarly sized buckets."""
    fractions = [bucket / num_buckets for bucket in range(1, num_buckets + 1)]
    quantiles = percentile_approx(
        order_col, fractions, accuracy=max(100, 4 * num_buckets)
    )
    return sorted(set(df.agg(quantiles).first()[0] or []))


def range_bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` that are less than `value`, using binary search. Returns 0 for null."""
    boundary_array = expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    ).cast("array<bigint>")
    strides = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(boundary_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )
