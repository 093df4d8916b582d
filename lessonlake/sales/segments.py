"""Loyalty segmentation using k-means on order count and average order value.

Clusters are initialised from the four quadrants around the feature means. This is the baseline an analyst
would choose manually, and k-means can only improve on it. MLlib's k-means does not accept initial centroids,
and its random initialisation tends to waste a cluster on a single outlier, the shared walk-in loyalty card.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, lit, struct

from lessonlake.errors import JobError
from lessonlake.functions.money import is_finite
from lessonlake.plans.cafe import completed
from lessonlake.sources.scratch import stage

log = logging.getLogger(__name__)

NUM_SEGMENTS = 4
CONVERGENCE_THRESHOLD = 0.02
MAX_ITERATIONS = 100

# Floating-point error can shift the mean of identical points. Treat squared distances below this as zero.
_DISTANCE_EPSILON = 1e-20

Centroids = Mapping[int, tuple[float, float]]


def compute_customer_features(staged_orders: DataFrame) -> DataFrame:
    """Compute `total_orders` and `avg_order_value` for each paying customer."""
    amount = col("amount")
    return (
        completed(staged_orders)
        .filter(isnotnull("customer_id") & is_finite(amount) & (amount > 0))
        .groupBy("customer_id")
        .agg(count("*").alias("total_orders"), avg(amount).alias("avg_order_value"))
    )


def segment_customers(
    features: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Assign each customer a `segment` from 0 to 3 by clustering the two log-transformed features.

    Each iteration is one aggregation that returns a row per segment. Clustering converges when the fraction
    of customers closer to another segment's centroid than to their own is at most `CONVERGENCE_THRESHOLD`.
    Raises `JobError` if it does not converge within `max_iterations`.
    """
    points = stage(
        features.withColumns(
            {"x": F.log("total_orders"), "y": F.log("avg_order_value")}
        )
    )
    customer_count, mean_x, mean_y = points.agg(count("*"), avg("x"), avg("y")).first()
    segment = 2 * (col("x") > lit(mean_x)).cast("int") + (col("y") > lit(mean_y)).cast(
        "int"
    )
    centroids, _ = _update_centroids(points, segment, lit(None))
    for iteration in range(max_iterations if customer_count else 0):
        reseeded_centroids = _reseed_empty_segments(points, centroids)
        nearest_segment = _nearest_centroid(reseeded_centroids)["segment"]
        next_centroids, reassigned_count = _update_centroids(
            points, nearest_segment, segment
        )
        if (
            iteration
            and reassigned_count <= CONVERGENCE_THRESHOLD * customer_count
            and reseeded_centroids == centroids
        ):
            break
        if iteration + 1 >= max_iterations:
            raise JobError(
                f"The segments have not settled after {max_iterations} iterations"
            )
        segment = nearest_segment
        centroids = next_centroids
    log.info("Segment centres as (log orders, log order value): %s", centroids)
    return points.select(*features.columns, segment.alias("segment"))


def _update_centroids(
    points: DataFrame, segment: Column, previous_segment: Column
) -> tuple[Centroids, int]:
    """Return the centroid of each non-empty segment and the number of points reassigned from `previous_segment`."""
    by_segment = points.withColumns(
        {"segment": segment, "earlier": previous_segment}
    ).groupBy("segment")
    rows = by_segment.agg(
        avg("x"), avg("y"), expr("count_if(segment != earlier)")
    ).collect()
    return {segment_id: (x, y) for segment_id, x, y, _ in rows}, sum(
        reassigned_count for *_, reassigned_count in rows
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a point's nearest centroid as a struct of squared `distance` and `segment`."""
    candidates = [
        f"struct((x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D) AS distance, {segment_id} AS segment)"
        for segment_id, (x, y) in sorted(centroids.items())
    ]
    return expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_empty_segments(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty segment at the point farthest from its nearest centroid, unless all points lie on centroids."""
    centroids = dict(centroids)
    for segment_id in sorted(set(range(NUM_SEGMENTS)) - set(centroids)):
        distance, x, y = points.agg(
            F.max(struct(_nearest_centroid(centroids)["distance"], "x", "y"))
        ).first()[0]
        if distance > _DISTANCE_EPSILON:
            centroids[segment_id] = (x, y)
    return centroids
