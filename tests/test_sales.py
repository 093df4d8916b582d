"""Test approximate sales aggregates and customer segmentation against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from lessonlake.errors import JobError
from lessonlake.sales import queries
from lessonlake.sales.segments import segment_customers
from lessonlake.session import create_literal_df
from tests.compare import assert_rows_equal, run_duckdb

TABLES = ["sample_dir", "awkward_dir", "empty_dir"]
FEATURE_COLUMNS = "customer_id bigint, total_orders bigint, avg_order_value double"

EXACT_BUYERS_SQL = r"""
SELECT store, coalesce(month, 'all'), count(*), count(DISTINCT customer_id)
FROM (
    SELECT lower(store_location) AS store, order_date[:7] AS month, customer_id
    FROM cafe_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date >= '0001'
      AND regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND try_cast(order_date AS DATE) IS NOT NULL
)
GROUP BY store, ROLLUP (month)
"""
SORTED_AMOUNTS_SQL = """
SELECT lower(store_location), list(amount ORDER BY amount)
FROM cafe_orders
WHERE status = 'completed' AND isfinite(amount)
GROUP BY ALL
"""
EXACT_FEATURES_SQL = """
SELECT customer_id, count(*), avg(amount)
FROM cafe_orders
WHERE status = 'completed' AND customer_id IS NOT NULL AND isfinite(amount) AND amount > 0
GROUP BY ALL
"""


@pytest.mark.parametrize("tables", TABLES)
def test_approx_customer_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05))
        for row in run_duckdb(data_dir, EXACT_BUYERS_SQL)[1]
    }
    assert {
        row[:2]: row[2:]
        for row in queries.approx_store_customers(spark, data_dir).collect()
    } == expected


@pytest.mark.parametrize("tables", TABLES)
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    amounts_by_store = dict(run_duckdb(data_dir, SORTED_AMOUNTS_SQL)[1])
    estimates = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts_by_store)
    for store, order_count, *quantiles, max_amount in estimates:
        amounts = amounts_by_store[store]
        assert (order_count, max_amount) == (
            len(amounts),
            amounts[-1],
        ) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * order_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * order_count
                <= max_rank + tolerance
            )


def assert_good_segments(rows):
    points = np.log([[row.total_orders, row.avg_order_value] for row in rows])
    segments = np.array([row.segment for row in rows])

    def compute_inertia(labels):
        return sum(
            (
                (points[labels == label] - points[labels == label].mean(axis=0)) ** 2
            ).sum()
            for label in set(labels)
        )

    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert compute_inertia(segments) <= compute_inertia(
        (points > points.mean(axis=0)) @ [2, 1]
    )


def test_segment_inertia_does_not_exceed_quadrant_baseline(spark, sample_dir):
    assert_good_segments(queries.customer_segments(spark, sample_dir).collect())


def test_collinear_points_produce_four_segments(spark):
    features_df = create_literal_df(
        spark,
        [(customer_id, 1, 1.0 + customer_id) for customer_id in range(120)],
        FEATURE_COLUMNS,
    )
    assert_good_segments(segment_customers(features_df).collect())


def test_customers_with_identical_features_share_a_segment(spark):
    features_df = create_literal_df(
        spark, [(customer_id, 3, 0.1) for customer_id in range(7)], FEATURE_COLUMNS
    )
    assert segment_customers(features_df).select("segment").distinct().count() == 1


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_paying_customer_gets_a_segment(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segmented_df = queries.customer_segments(spark, data_dir).filter(
        "segment BETWEEN 0 AND 3"
    )
    assert_rows_equal(
        segmented_df.drop("segment"), run_duckdb(data_dir, EXACT_FEATURES_SQL)[1]
    )


def test_segmentation_raises_when_not_converged(spark):
    features_df = create_literal_df(
        spark,
        [(customer_id, customer_id + 1, 2.0**customer_id) for customer_id in range(12)],
        FEATURE_COLUMNS,
    )
    with pytest.raises(JobError, match="not settled"):
        segment_customers(features_df, max_iterations=1)
