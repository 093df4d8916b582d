"""Update the sales summary incrementally from batches of orders, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lessonlake.plans import orders
from lessonlake.sources.keyed_table import KeyedTable, TableLayout, sum_aggregates
from lessonlake.sources.warehouse import Schema

SALES_SUMMARY = TableLayout(
    "sales_summary",
    orders.CUSTOMER_KEY,
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "total_orders": "bigint",
        "total_spent": "bigint",
    },
    fold=sum_aggregates("total_orders", "total_spent"),
)


def merge_delivery(schema: Schema, batch_id: str, raw_orders: DataFrame) -> DataFrame:
    """Merge a batch of orders into the schema's sales summary table and return the summary.

    Processed batch IDs are committed with the totals, so the merge is idempotent, even across
    restarts. Orders from earlier batches are never read.
    """
    summary_table = KeyedTable(schema, SALES_SUMMARY).create()
    processed_batch_ids = summary_table.marks.get("deliveries", [])
    if batch_id not in processed_batch_ids:
        batch_totals = orders.sales_summary(
            orders.refined_orders(orders.staging_orders(raw_orders))
        )
        summary_table.add(
            batch_totals, {"deliveries": [*processed_batch_ids, batch_id]}
        )
    return summary_table.read()
