"""Approximate sales metrics computed from sketches, whose size does not grow with order volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from lessonlake.functions.money import is_finite
from lessonlake.plans.cafe import completed
from lessonlake.quality.profiles import SKETCH_PRECISION

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_monthly_buyers(staged_orders: DataFrame) -> DataFrame:
    """Return order counts and approximate distinct buyers per store and month, with store totals as month 'all'.

    Store totals are computed by merging the monthly sketches, so the orders are scanned only once.
    """
    monthly_sketches = (
        completed(staged_orders)
        .filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("store_location", trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "order_month", expr("explode(array(left(string(month), 7), 'all'))")
        )
        .groupBy("store_location", "order_month")
        .agg(
            F.sum("orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def estimate_order_value_quantiles(staged_orders: DataFrame) -> DataFrame:
    """Return each store's completed order count, approximate `QUANTILES` of order amount, and maximum amount."""
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        completed(staged_orders)
        .filter(is_finite(col("amount")))
        .groupBy("store_location")
        .agg(
            count("*").alias("order_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("amount").alias("max_amount"),
        )
    )
