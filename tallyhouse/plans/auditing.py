"""Queries for change data capture (CDC), audit logging and stock audit trail analysis."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.orders import get_audit_table_name, merge_changes
from tallyhouse.model import PURCHASE_ORDERS
from tallyhouse.operators import audit, changes
from tallyhouse.plans.inputs import AS_OF, AS_OF_SQL, create_scratch_store
from tallyhouse.plans.ledger import (
    STOCK_BALANCES_SQL,
    WITH_LEDGER,
    read_stock_and_movements,
    stock_balances,
)
from tallyhouse.sources.store import Append, TableStore
from tallyhouse.sources.tables import read_table, read_tables

PAST_MOMENT = datetime(2023, 10, 1, tzinfo=UTC)


def _build_merged_store(spark: SparkSession, data_dir: str) -> TableStore:
    store = create_scratch_store(spark, data_dir, PURCHASE_ORDERS.name)
    merge_changes(store, read_table(spark, data_dir, "purchase_order_changes"))
    return store


# Replays each order's changes sequentially. ``old`` and ``new`` are the row images before and after each step.
_WITH_REPLAY = f"""
WITH RECURSIVE statements AS (
    SELECT *, struct_pack({", ".join(PURCHASE_ORDERS.columns)}) AS image,
           row_number() OVER (PARTITION BY purchase_order_id ORDER BY change_id) AS step
    FROM (SELECT DISTINCT * FROM purchase_order_changes)
),
initial AS (SELECT purchase_order_id, o AS image FROM purchase_orders o),
replay AS (
    SELECT purchase_order_id, 0::BIGINT AS step, false AS effective, image AS old, image AS new
    FROM initial FULL JOIN (SELECT DISTINCT purchase_order_id FROM statements) USING (purchase_order_id)
    UNION ALL
    SELECT s.purchase_order_id, s.step,
           if(r.new IS NULL, s.operation = 'INSERT', s.operation IN ('UPDATE', 'DELETE')) AS applies, r.new,
           CASE WHEN NOT applies THEN r.new WHEN s.operation <> 'DELETE' THEN s.image END
    FROM replay r JOIN statements s ON s.purchase_order_id = r.purchase_order_id AND s.step = r.step + 1
),
merged AS (SELECT purchase_order_id, new FROM replay QUALIFY step = max(step) OVER (PARTITION BY purchase_order_id))
"""

_DIFF_SQL = """
CASE WHEN old IS NULL THEN json_object('new', new) WHEN new IS NULL THEN json_object('old', old)
     ELSE json_object('old', old, 'new', new) END::VARCHAR
"""


def merge_purchase_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a CDC feed of inserts, updates and deletes, and return the stored purchase orders."""
    return _build_merged_store(spark, data_dir).read(PURCHASE_ORDERS.name)


MERGE_PURCHASE_ORDER_CHANGES_SQL = (
    f"{_WITH_REPLAY} SELECT unnest(new) FROM merged WHERE new IS NOT NULL"
)


def purchase_order_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored audit log of applied purchase order changes, with before and after images."""
    return (
        _build_merged_store(spark, data_dir)
        .read(get_audit_table_name(PURCHASE_ORDERS))
        .select(
            "change_id",
            "table_name",
            "operation",
            "record_id",
            "changed_by",
            "changed_at",
            "old_status",
            "new_status",
            "old_total_amount",
            "new_total_amount",
            "diff",
        )
    )


PURCHASE_ORDER_AUDIT_LOG_SQL = f"""
{_WITH_REPLAY}
SELECT change_id, 'purchase_orders' AS table_name, operation, purchase_order_id AS record_id, changed_by, changed_at,
       old.status AS old_status, new.status AS new_status,
       old.total_amount AS old_total_amount, new.total_amount AS new_total_amount, {_DIFF_SQL} AS diff
FROM replay JOIN statements USING (purchase_order_id, step) WHERE effective
"""


def purchase_order_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive audit rows solely by diffing the purchase order snapshots before and after the CDC feed."""
    before, change_feed = read_tables(
        spark, data_dir, "purchase_orders", "purchase_order_changes"
    ).values()
    key = PURCHASE_ORDERS.key
    net_changes = changes.snapshot_diff(
        before, changes.apply_changes(before, change_feed, key), [key]
    )
    return audit.log_changes(net_changes, PURCHASE_ORDERS.name, key).select(
        "record_id",
        "operation",
        changes.changed_columns(before.columns).alias("changed_columns"),
        "diff",
    )


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in PURCHASE_ORDERS.columns
)

PURCHASE_ORDER_SNAPSHOT_DIFF_SQL = f"""
{_WITH_REPLAY}
SELECT purchase_order_id AS record_id,
       CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
       if(operation = 'UPDATE', concat_ws(',', {_DIFFERING_COLUMNS_SQL}), NULL) AS changed_columns, {_DIFF_SQL} AS diff
FROM merged LEFT JOIN (SELECT purchase_order_id, image AS old FROM initial) USING (purchase_order_id)
WHERE old IS DISTINCT FROM new
"""


def stock_change_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write and return the net changes from the opening stock to the closing stock of active warehouses."""
    inactive_warehouses = read_table(spark, data_dir, "warehouses").where(
        "NOT is_active"
    )
    closing_stock = stock_balances(spark, data_dir).join(
        inactive_warehouses, "warehouse_id", "left_anti"
    )
    audit_rows = audit.audit_stock_snapshots(
        read_table(spark, data_dir, "stock"), closing_stock, as_of
    )
    store = create_scratch_store(spark, data_dir)
    store.commit({"stock_snapshot_audit": Append(audit_rows)})
    return store.read("stock_snapshot_audit")


def _stock_image_sql(quantity: str) -> str:
    template = '{"product_id":%d,"warehouse_id":%d,"quantity":%s}'
    return f"printf('{template}', product_id, warehouse_id, {quantity}::VARCHAR)"


_STOCK_ROW_DATA_SQL = f"""
coalesce('{{"old":' || {_stock_image_sql("old_quantity")} || ',"new":' || {_stock_image_sql("new_quantity")} || '}}',
         {_stock_image_sql("coalesce(old_quantity, new_quantity)")})
"""

STOCK_CHANGE_AUDIT_SQL = f"""
WITH paired AS (
    SELECT product_id, warehouse_id, b.quantity::DECIMAL(28,4) AS old_quantity, a.quantity AS new_quantity
    FROM stock b FULL JOIN (
        SELECT * FROM ({STOCK_BALANCES_SQL})
        WHERE warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE NOT is_active)
    ) a USING (product_id, warehouse_id)
)
SELECT 'stock_current' AS table_name,
       CASE WHEN old_quantity IS NULL THEN 'INSERT' WHEN new_quantity IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS operation,
       *, {AS_OF_SQL} AS changed_at, NULL::VARCHAR AS changed_by, {_STOCK_ROW_DATA_SQL} AS row_data
FROM paired WHERE old_quantity IS DISTINCT FROM new_quantity
"""


def stock_posting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row for each stock row change caused by posting the movements."""
    return audit.stock_posting_audit(*read_stock_and_movements(spark, data_dir))


STOCK_POSTING_AUDIT_SQL = f"""
{WITH_LEDGER}
SELECT movement_id, side, product_id, warehouse_id, if(creates_row, 'INSERT', 'UPDATE') AS operation,
       if(creates_row, NULL, balance - change)::DECIMAL(28,4) AS old_quantity, balance AS new_quantity,
       {_STOCK_ROW_DATA_SQL} AS row_data
FROM card
"""


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full stock audit trail, with rows numbered from newest to oldest."""
    return audit.audit_trail(read_table(spark, data_dir, "audit_stock_changes"))


AUDIT_TRAIL_SQL = """
SELECT row_number() OVER (ORDER BY changed_at DESC NULLS FIRST, audit_id DESC) AS position, * FROM audit_stock_changes
"""

_WITH_IMAGES = """
WITH images AS (
    SELECT audit_id, operation, changed_at,
           TRY_CAST(new ->> 'product_id' AS BIGINT) AS product_id,
           TRY_CAST(new ->> 'warehouse_id' AS BIGINT) AS warehouse_id,
           TRY_CAST(new ->> 'quantity' AS DECIMAL(18,4)) AS quantity,
           TRY_CAST(old ->> 'quantity' AS DECIMAL(18,4)) AS old_quantity
    FROM (
        SELECT *, TRY_CAST(row_data AS JSON) AS parsed,
               if(operation = 'UPDATE', json_extract(parsed, 'old'), parsed) AS old,
               if(operation = 'UPDATE', json_extract(parsed, 'new'), parsed) AS new
        FROM audit_stock_changes WHERE table_name = 'stock_current' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
    )
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
)
"""


def audit_stock_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = PAST_MOMENT
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of the stock table from the audit trail's row images."""
    return audit.stock_as_of(read_table(spark, data_dir, "audit_stock_changes"), moment)


AUDIT_STOCK_AS_OF_SQL = f"""
{_WITH_IMAGES}
SELECT product_id, warehouse_id, quantity, audit_id, changed_at
FROM images WHERE changed_at <= TIMESTAMPTZ '2023-10-01 00:00:00+00'
QUALIFY audit_id = max(audit_id) OVER (PARTITION BY product_id, warehouse_id) AND operation <> 'DELETE'
"""


def audit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stock audit trail, where a change is inconsistent with the row's previous state."""
    return audit.find_audit_gaps(read_table(spark, data_dir, "audit_stock_changes"))


AUDIT_CHAIN_BREAKS_SQL = f"""
{_WITH_IMAGES}
SELECT audit_id, product_id, warehouse_id,
       CASE WHEN NOT present AND operation <> 'INSERT' THEN 'missing_insert'
            WHEN present AND operation = 'INSERT' THEN 'missing_delete'
            WHEN present AND old_quantity IS DISTINCT FROM previous_quantity THEN 'quantity_gap' END AS problem,
       previous_audit_id
FROM (
    SELECT *, lag(audit_id) OVER chain AS previous_audit_id, lag(quantity) OVER chain AS previous_quantity,
           lag(operation, 1, 'DELETE') OVER chain <> 'DELETE' AS present
    FROM images WINDOW chain AS (PARTITION BY product_id, warehouse_id ORDER BY audit_id)
)
WHERE problem IS NOT NULL
"""


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract field-level changes from the before and after images of each update in the audit trail."""
    return audit.extract_field_changes(
        read_table(spark, data_dir, "audit_stock_changes")
    )


def _field_text_sql(image_col: str) -> str:
    value_expr = f"json_extract_string({image_col}, field)"
    return rf"if(json_type({image_col}, field) = 'DOUBLE', regexp_replace({value_expr}, '\.0$', ''), {value_expr})"


AUDIT_FIELD_CHANGES_SQL = f"""
WITH images AS (
    SELECT audit_id, table_name, json_extract(TRY_CAST(row_data AS JSON), 'old') AS old,
           json_extract(TRY_CAST(row_data AS JSON), 'new') AS new
    FROM audit_stock_changes WHERE operation = 'UPDATE'
),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(old) || json_keys(new))) AS field
    FROM images WHERE json_type(old) = 'OBJECT' AND json_type(new) = 'OBJECT'
)
SELECT audit_id, table_name, field, {_field_text_sql("old")} AS old_value, {_field_text_sql("new")} AS new_value
FROM fields WHERE old_value IS DISTINCT FROM new_value
"""
