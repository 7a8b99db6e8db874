"""Plans for stock replenishment and purchase order delivery reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE
from tallyhouse.functions.table_functions import register_reorder_check
from tallyhouse.jobs.posting import replenish
from tallyhouse.operators import purchasing, reorder
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.inputs import AS_OF, create_scratch_store, utc_date_sql
from tallyhouse.plans.ledger import (
    STOCK_BALANCES_SQL,
    WITH_LEDGER,
    read_stock_and_movements,
    stock_balances,
)
from tallyhouse.sources.tables import read_table, read_tables


def reorder_check(
    spark: SparkSession, data_dir: str, warehouse_id: int | None = None
) -> DataFrame:
    """Return products at or below their reorder point plus safety stock, optionally filtered to one warehouse."""
    return reorder.reorder_check(
        *read_tables(spark, data_dir, "products", "stock").values(), warehouse_id
    )


REORDER_CHECK_SQL = """
SELECT product_id, name AS product_name, warehouse_id, coalesce(quantity, 0) AS current_qty,
       p.reorder_point, p.safety_stock
FROM products p LEFT JOIN stock USING (product_id)
WHERE current_qty <= coalesce(p.reorder_point, 0)::BIGINT + coalesce(p.safety_stock, 0)
"""


def sql_reorder_check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``check_reorder_points`` SQL function for the warehouse whose code sorts first."""
    register_reorder_check(*read_tables(spark, data_dir, "products", "stock").values())
    (warehouse_id,) = (
        read_table(spark, data_dir, "warehouses")
        .selectExpr("min_by(warehouse_id, code)")
        .first()
    )
    return spark.sql(
        "SELECT * FROM check_reorder_points(:id) WHERE :id IS NOT NULL",
        {"id": warehouse_id},
    )


SQL_REORDER_CHECK_WAREHOUSE_SQL = f"""
{REORDER_CHECK_SQL} AND warehouse_id = (SELECT warehouse_id FROM warehouses ORDER BY code LIMIT 1)
"""


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every past movement that took a stock balance from above its reorder threshold to at or below it."""
    return reorder.reorder_alerts(
        read_table(spark, data_dir, "products"),
        *read_stock_and_movements(spark, data_dir),
    )


REORDER_ALERTS_SQL = f"""
{WITH_LEDGER}
SELECT movement_id, product_id, warehouse_id, card.created_at, balance AS current_qty,
       coalesce(reorder_point, 0)::BIGINT + coalesce(safety_stock, 0) AS threshold
FROM card JOIN products USING (product_id)
WHERE balance <= threshold AND balance - change > threshold
"""


def reorder_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing stock rows at or below their own reorder threshold, with the shortfall net of pending orders."""
    order_tables = read_tables(
        spark, data_dir, "purchase_orders", "purchase_order_details"
    )
    return reorder.reorder_proposals(
        stock_balances(spark, data_dir), *order_tables.values()
    )


REORDER_PROPOSALS_SQL = f"""
WITH pending AS (
    SELECT product_id, warehouse_id, sum(greatest(coalesce(quantity, 0) - coalesce(received_quantity, 0), 0)) AS units
    FROM purchase_order_details JOIN purchase_orders USING (purchase_order_id) WHERE status = 'PENDING' GROUP BY ALL
)
SELECT product_id, warehouse_id, quantity,
       (coalesce(reorder_point, 0) + coalesce(safety_stock, 0))::DECIMAL(28,4) AS threshold,
       coalesce(units, 0)::DECIMAL(28,4) AS on_order,
       greatest(threshold - quantity - on_order, 0)::DECIMAL(28,4) AS missing_qty
FROM ({STOCK_BALANCES_SQL}) LEFT JOIN pending USING (product_id, warehouse_id)
WHERE quantity <= threshold
"""


def replenish_by_transfer(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replenish low stock from other warehouses' surplus, and return the posted transfers with final balances."""
    store = create_scratch_store(spark, data_dir, "products", "warehouses", "stock")
    transfer_keys = ("product_id", "from_warehouse_id", "to_warehouse_id")
    transfers = replenish(store, as_of).select(
        *transfer_keys, F.col("quantity").cast(TOTAL_TYPE)
    )
    for prefix in ("from", "to"):
        join_key = f"{prefix}_warehouse_id"
        balances = store.read("stock").select(
            "product_id", "warehouse_id", F.col("quantity").cast(TOTAL_TYPE)
        )
        transfers = lookup_join(
            transfers,
            balances.toDF("product_id", join_key, f"{prefix}_quantity_after"),
            ["product_id", join_key],
        )
    return transfers


REPLENISH_BY_TRANSFER_SQL = """
WITH holdings AS (
    SELECT product_id, warehouse_id, sum(quantity) AS held,
           held - greatest(any_value(coalesce(p.reorder_point::BIGINT, 0) + coalesce(p.safety_stock, 0)), 0) AS spare
    FROM stock JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)
    WHERE w.is_active GROUP BY product_id, warehouse_id
),
queued AS (
    SELECT *, sum(abs(spare)) OVER (PARTITION BY product_id, spare > 0 ORDER BY abs(spare) DESC, warehouse_id) AS stop,
           stop - abs(spare) AS start
    FROM holdings
),
moves AS (
    SELECT product_id, g.warehouse_id AS from_warehouse_id, r.warehouse_id AS to_warehouse_id, g.held AS giver_held,
           r.held AS receiver_held, least(g.stop, r.stop) - greatest(g.start, r.start) AS units
    FROM queued g JOIN queued r USING (product_id) WHERE g.spare > 0 AND r.spare < 0 AND units > 0
)
SELECT product_id, from_warehouse_id, to_warehouse_id, units::DECIMAL(28,4) AS quantity,
       (giver_held - sum(units) OVER (PARTITION BY product_id, from_warehouse_id))::DECIMAL(28,4)
           AS from_quantity_after,
       (receiver_held + sum(units) OVER (PARTITION BY product_id, to_warehouse_id))::DECIMAL(28,4)
           AS to_quantity_after
FROM moves
"""


_WITH_RECEIPTS = f"""
{WITH_LEDGER},
receipts AS (
    SELECT *, related_id AS purchase_order_id FROM valid
    WHERE movement_type = 'IN' AND related_table = 'purchase_orders' AND related_id IS NOT NULL
)
"""


def order_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchase order lines with the receipts booked against them in the ledger."""
    tables = read_tables(spark, data_dir, "purchase_order_details", "stock_movements")
    return purchasing.order_receipt_match(*tables.values())


ORDER_RECEIPT_MATCH_SQL = f"""
{_WITH_RECEIPTS},
ordered AS (
    SELECT purchase_order_id, product_id, sum(quantity) AS ordered, sum(received_quantity) AS reported, count(*) AS n
    FROM purchase_order_details WHERE purchase_order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
booked AS (SELECT purchase_order_id, product_id, sum(quantity) AS units FROM receipts GROUP BY ALL)
SELECT purchase_order_id, product_id, coalesce(o.ordered, 0)::DECIMAL(28,4) AS ordered_qty,
       coalesce(reported, 0)::DECIMAL(28,4) AS reported_qty, coalesce(units, 0)::DECIMAL(28,4) AS booked_qty,
       CASE WHEN n IS NULL THEN 'no_line' WHEN booked_qty = reported_qty THEN 'matched'
            WHEN booked_qty < reported_qty THEN 'under_booked' ELSE 'over_booked' END AS outcome
FROM ordered o FULL JOIN booked USING (purchase_order_id, product_id)
"""


def supplier_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average lead time and on-time delivery rate for each supplier."""
    tables = read_tables(spark, data_dir, "purchase_orders", "stock_movements")
    return purchasing.supplier_delivery_performance(*tables.values())


SUPPLIER_DELIVERY_PERFORMANCE_SQL = f"""
{_WITH_RECEIPTS},
deliveries AS (SELECT purchase_order_id, max({utc_date_sql("created_at")}) AS day FROM receipts GROUP BY ALL)
SELECT supplier_id, count(*) AS n_orders, count(day) AS n_delivered, avg(day - order_date) AS avg_lead_days,
       avg((day <= expected_date)::INT) AS on_time_share
FROM purchase_orders LEFT JOIN deliveries USING (purchase_order_id)
WHERE supplier_id IS NOT NULL GROUP BY supplier_id
"""
