"""Reconcile purchase orders with the receipts booked in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.times import to_utc_date
from tallyhouse.model import PURCHASE_ORDERS
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ledger import filter_valid_movements


def order_receipt_match(order_lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Reconcile the quantities ordered, reported as received and booked in the ledger, per order and product."""
    keys = ["purchase_order_id", "product_id"]
    lines = drop_null_keys(order_lines, *keys).selectExpr(
        *keys, "quantity", "received_quantity", "true AS is_line"
    )
    receipts = (
        _purchase_order_receipts(movements)
        .selectExpr("movement_id", *keys, "quantity AS booked")
        .distinct()
    )
    totals = (
        union_by_name([lines, receipts])
        .groupBy(*keys)
        .agg(
            sum_or_zero("quantity").alias("ordered_qty"),
            sum_or_zero("received_quantity").alias("reported_qty"),
            sum_or_zero("booked").alias("booked_qty"),
            F.count("is_line").alias("n_lines"),
        )
    )
    outcome = """
        CASE
            WHEN n_lines = 0 THEN 'no_line'
            WHEN booked_qty < reported_qty THEN 'under_booked'
            WHEN booked_qty > reported_qty THEN 'over_booked'
            ELSE 'matched'
        END
    """
    return totals.withColumn("outcome", F.expr(outcome)).drop("n_lines")


def supplier_delivery_performance(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Calculate lead time and on-time rate per supplier, using each order's last receipt as its delivery date."""
    deliveries = (
        _purchase_order_receipts(movements)
        .groupBy("purchase_order_id")
        .agg(to_utc_date("max(created_at)").alias("delivered"))
    )
    return (
        drop_null_keys(orders, "supplier_id")
        .join(deliveries, "purchase_order_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.count("delivered").alias("n_delivered"),
            F.avg(F.datediff("delivered", "order_date")).alias("avg_lead_days"),
            F.avg((F.col("delivered") <= F.col("expected_date")).cast("int")).alias(
                "on_time_share"
            ),
        )
    )


def _purchase_order_receipts(movements: DataFrame) -> DataFrame:
    """Return the valid receipts that reference a purchase order, without deduplicating."""
    receipts = filter_valid_movements(movements, "IN").where(
        F.col("related_table") == PURCHASE_ORDERS.name
    )
    return drop_null_keys(receipts, "related_id").withColumnRenamed(
        "related_id", "purchase_order_id"
    )
