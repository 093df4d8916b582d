"""Sales reports over the input tables. Each function takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlake.plans import cafe
from lessonlake.plans.queries import refined_orders
from lessonlake.sales import estimates, reports, segments
from lessonlake.sources.tables import read_table


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per store, with trailing seven-day revenue."""
    return reports.daily_sales(_read_staged_orders(spark, data_dir))


def top_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten registered customers by revenue."""
    return reports.top_customers(
        _read_staged_orders(spark, data_dir), _read_staged_customers(spark, data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store's orders against the customer dimension as matched, dropped or double-counted."""
    return reports.reconcile_revenue(
        _read_staged_orders(spark, data_dir), _read_staged_customers(spark, data_dir)
    )


def loyalty_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each signup cohort."""
    return reports.cohort_retention(
        _read_staged_orders(spark, data_dir), _read_staged_customers(spark, data_dir)
    )


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop customers whose name variants split them across several rows of the sales summary."""
    return reports.find_name_conflicts(refined_orders(spark, data_dir))


def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per store, both monthly and overall."""
    return estimates.estimate_monthly_buyers(_read_staged_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per store."""
    return estimates.estimate_order_value_quantiles(
        _read_staged_orders(spark, data_dir)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying cafe customer's purchase features and loyalty segment."""
    return segments.segment_customers(
        segments.compute_customer_features(_read_staged_orders(spark, data_dir))
    )


def _read_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cafe.stg_cafe_orders(read_table(spark, data_dir, "cafe_orders"))


def _read_staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cafe.stg_cafe_customers(read_table(spark, data_dir, "cafe_customers"))
