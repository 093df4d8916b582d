"""Cafe lesson models: build a sales fact table and a customer dimension from POS orders and loyalty cards.

cafe_orders (CSV)    -> raw_cafe_orders    -> stg_cafe_orders -> fact_sales -+
cafe_customers (CSV) -> raw_cafe_customers -> stg_cafe_customers ------------+-> dim_customers
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lower

from lessonlake.functions.times import iso_date
from lessonlake.operators.joins import skew_lookup_join
from lessonlake.plans.model import FrameModel

FACT_KEY = ("customer_id", "store_location")
CUSTOMER_PROFILE = ("customer_id", "customer_name", "region", "loyalty_points")


def raw_copy(source: DataFrame) -> DataFrame:
    """Return the source unchanged. The raw copy lets downstream layers be rebuilt while the source is reloaded."""
    return source


def stg_cafe_orders(orders: DataFrame) -> DataFrame:
    """Parse the order date, cast the amount and lowercase the store location. The status keeps its case."""
    return orders.select(
        "order_id",
        "customer_id",
        iso_date("order_date").alias("order_date"),
        lower("store_location").alias("store_location"),
        col("amount").cast("double"),
        "status",
    )


def stg_cafe_customers(customers: DataFrame) -> DataFrame:
    """Parse the join date of each loyalty card registration. Invalid dates become null."""
    return customers.select(
        "customer_id",
        "customer_name",
        "region",
        iso_date("join_date").alias("join_date"),
        "loyalty_points",
    )


def completed(staged_orders: DataFrame) -> DataFrame:
    """Filter to orders whose status is exactly 'completed' (case-sensitive)."""
    return staged_orders.filter(col("status") == "completed")


def fact_sales(staged_orders: DataFrame) -> DataFrame:
    """Aggregate sales by customer and store. Orders with a null amount are counted but excluded from the average."""
    return (
        completed(staged_orders)
        .groupBy(*FACT_KEY)
        .agg(
            count("*").alias("total_orders"),
            F.sum("amount").alias("total_revenue"),
            avg("amount").alias("avg_order_value"),
        )
    )


def dim_customers(staged_customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each distinct customer profile with its total revenue across stores, or null if it has none.

    Revenue is counted once per registration row, so a profile that appears twice has its total doubled.
    Both sides are pre-aggregated to avoid a many-to-many join between registrations and per-store sales.
    """
    profiles = staged_customers.groupBy(*CUSTOMER_PROFILE).agg(
        count("*").alias("listings")
    )
    revenue = sales.groupBy("customer_id").agg(F.sum("total_revenue").alias("revenue"))
    return skew_lookup_join(
        profiles, revenue, ["customer_id"], count_on=staged_customers
    ).select(*CUSTOMER_PROFILE, (col("revenue") * col("listings")).alias("total_spent"))


MODELS = (
    FrameModel("raw_cafe_orders", ("cafe_orders",), raw_copy),
    FrameModel("raw_cafe_customers", ("cafe_customers",), raw_copy),
    FrameModel(
        "stg_cafe_orders",
        ("raw_cafe_orders",),
        stg_cafe_orders,
        date_column="order_date",
    ),
    FrameModel(
        "stg_cafe_customers",
        ("raw_cafe_customers",),
        stg_cafe_customers,
        date_column="join_date",
    ),
    FrameModel("fact_sales", ("stg_cafe_orders",), fact_sales),
    FrameModel("dim_customers", ("stg_cafe_customers", "fact_sales"), dim_customers),
)
