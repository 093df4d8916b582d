"""Orders lesson models: compute spend per customer from a shop's order export.

raw_orders (CSV) -> staging_orders (view) -> refined_orders -> sales_summary
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lessonlake.functions.times import iso_date_sql
from lessonlake.plans.model import FrameModel, SqlModel

CUSTOMER_KEY = ("customer_id", "customer_name")

# A persistent view must be defined in SQL, so the staging function and the view share these SQL expressions.
_HAS_AMOUNT = "amount IS NOT NULL"
_STAGING_EXPRESSIONS = (
    "order_id",
    "customer_name",
    "customer_id",
    f"{iso_date_sql('order_date')} AS order_date",
    "amount",
    "lower(status) AS status",
)
STAGING_ORDERS_SQL = (
    "{{ config(materialized='view') }}\n"
    f"SELECT {', '.join(_STAGING_EXPRESSIONS)}\n"
    "FROM {{ ref('raw_orders') }}\n"
    f"WHERE {_HAS_AMOUNT}\n"
)


def staging_orders(raw_orders: DataFrame) -> DataFrame:
    """Drop orders with a null amount, lowercase the status and parse the date (null if invalid)."""
    return raw_orders.filter(_HAS_AMOUNT).selectExpr(*_STAGING_EXPRESSIONS)


def refined_orders(staged_df: DataFrame) -> DataFrame:
    """Filter to completed orders and drop the now-constant status column."""
    return staged_df.filter(col("status") == "completed").select(
        "order_id", *CUSTOMER_KEY, "order_date", "amount"
    )


def sales_summary(refined_df: DataFrame) -> DataFrame:
    """Count non-null order IDs and sum spend by customer ID and name. Each spelling of a name gets its own row."""
    return refined_df.groupBy(*CUSTOMER_KEY).agg(
        count("order_id").alias("total_orders"), F.sum("amount").alias("total_spent")
    )


MODELS = (
    SqlModel("staging_orders", STAGING_ORDERS_SQL, date_column="order_date"),
    FrameModel("refined_orders", ("staging_orders",), refined_orders),
    FrameModel("sales_summary", ("refined_orders",), sales_summary),
)
