"""Exact sales reports.

Orders are aggregated per customer before any join to avoid skew. The loyalty card shared by walk-in
guests is a hot key, and pre-aggregation reduces it to one row per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    isnull,
    lower,
    trim,
    trunc,
    unix_date,
)

from lessonlake.functions.money import MONEY_TYPE, is_finite, to_cents
from lessonlake.functions.text import first_matching_label
from lessonlake.operators.sequences import first_n_per_key
from lessonlake.plans.cafe import completed

TRAILING_DAYS = 7


def daily_sales(staged_orders: DataFrame) -> DataFrame:
    """Return order count, buyer count, revenue and trailing seven-day revenue per store and day with sales."""
    date_window = Window.partitionBy("store_location").orderBy(unix_date("order_date"))
    trailing_window = date_window.rangeBetween(1 - TRAILING_DAYS, Window.currentRow)
    return (
        completed(staged_orders)
        .filter(isnotnull("order_date"))
        .groupBy("store_location", "order_date")
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("amount").alias("revenue"),
        )
        .withColumn("revenue_7d", F.sum("revenue").over(trailing_window))
    )


def top_customers(
    staged_orders: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's `top_n` registered customers by revenue, with their share of its total revenue."""
    spend = (
        completed(staged_orders)
        .filter(is_finite(col("amount")))
        .groupBy("store_location", "customer_id")
        .agg(F.sum(to_cents(col("amount"))).cast(MONEY_TYPE).alias("revenue"))
    )
    store_totals = spend.groupBy(col("store_location").alias("store")).agg(
        F.sum("revenue").alias("store_revenue")
    )
    customer_ids = customers.selectExpr("customer_id AS card").dropna().distinct()

    # A null-safe join adds no implicit not-null filter, so both uses of `spend` share one scan and one shuffle.
    registered_spend = spend.join(customer_ids, expr("customer_id <=> card"))
    return (
        first_n_per_key(
            registered_spend,
            ["store_location"],
            [desc("revenue"), "customer_id"],
            top_n,
            "spend_rank",
        )
        .join(store_totals, expr("store_location <=> store"))
        .withColumn(
            "revenue_share", expr("try_divide(double(revenue), double(store_revenue))")
        )
        .select(
            "store_location", "spend_rank", "customer_id", "revenue", "revenue_share"
        )
    )


def reconcile_revenue(staged_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum orders and amounts per store and customer join outcome: matched once, duplicated or excluded (by reason)."""
    status = col("status")
    exclusion_reason = first_matching_label(
        {
            "status_spelling": (status != "completed")
            & (trim(lower(status)) == "completed"),
            "not_completed": ~status.eqNullSafe("completed"),
            "no_amount": ~is_finite(col("amount")),
            "no_customer": isnull("customer_id"),
        }
    )
    per_customer = staged_orders.groupBy(
        "store_location", "customer_id", exclusion_reason.alias("lost_early")
    ).agg(count("*").alias("orders"), F.sum(to_cents(col("amount"))).alias("amount"))
    customer_row_counts = customers.groupBy("customer_id").agg(
        count("*").alias("listings")
    )
    join_outcome = first_matching_label(
        {
            "unknown_customer": isnull("listings"),
            "repeated_customer": col("listings") > 1,
        },
        "counted_once",
    )
    return (
        per_customer.join(customer_row_counts, "customer_id", "left")
        .groupBy(
            "store_location", coalesce("lost_early", join_outcome).alias("outcome")
        )
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("amount").cast(MONEY_TYPE).alias("amount_total"),
        )
    )


def cohort_retention(
    staged_orders: DataFrame, staged_customers: DataFrame
) -> DataFrame:
    """Return active customer counts and retention rates by cohort (first signup month) and months since signup."""
    cohort_members = (
        staged_customers.filter("customer_id IS NOT NULL AND join_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(trunc(F.min("join_date"), "month").alias("cohort_month"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    activity = (
        completed(staged_orders)
        .select("customer_id", trunc("order_date", "month").alias("month"))
        .distinct()
    )
    month_offset = expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        activity.join(cohort_members, "customer_id")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(count("*").alias("active_members"))
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_members",
            "active_members / cohort_size AS retention",
        )
    )


def find_name_conflicts(refined_orders: DataFrame) -> DataFrame:
    """Return shop customers with multiple names, their most frequent name and their spend under the other names."""
    per_name = (
        refined_orders.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "customer_name")
        .agg(count("*").alias("orders"), F.sum("amount").alias("spent"))
    )
    most_frequent = expr(
        "min_by(struct(customer_name, spent), struct(-orders, customer_name IS NULL, customer_name))"
    )
    return (
        per_name.groupBy("customer_id")
        .agg(
            count("*").alias("name_count"),
            most_frequent.alias("main"),
            F.sum("spent").alias("total_spent"),
        )
        .filter("name_count > 1")
        .selectExpr(
            "customer_id",
            "name_count",
            "main.customer_name AS main_name",
            "total_spent",
            "total_spent - main.spent AS spent_under_other_names",
        )
    )
