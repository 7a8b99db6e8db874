"""Plans for posting submitted movements to the opening stock and reporting on the resulting history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.jobs.corrections import (
    CORRECTION_LOG,
    delete_movements,
    update_movements,
)
from tallyhouse.jobs.posting import LEDGER, REJECTED, post_movements
from tallyhouse.model import STOCK_KEY
from tallyhouse.operators import history, ledger, listing, tracing
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.plans.inputs import (
    AS_OF,
    CLEAN_INVENTORY_SQL,
    clean_inventory,
    create_scratch_store,
    utc_date_sql,
)
from tallyhouse.plans.summaries import turnover_sql
from tallyhouse.sources.tables import read_table

# Default date range for the calendar reports.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 12, 31)

BALANCE_COLUMNS = [*STOCK_KEY, "quantity", *ledger.STOCK_SETTINGS, "last_movement_at"]


def read_stock_and_movements(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the opening stock and the submitted movements."""
    return read_table(spark, data_dir, "stock"), read_table(
        spark, data_dir, "stock_movements"
    )


def validate_movements(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each submitted movement with its reject reason, if any. With ``strict``, fail on any invalid movement."""
    movements = read_table(spark, data_dir, "stock_movements").select(
        "movement_id",
        "product_id",
        "movement_type",
        "quantity",
        "from_warehouse_id",
        "to_warehouse_id",
    )
    return ledger.validate_movements(movements, strict)


_JUDGED_SQL = """
SELECT DISTINCT *,
       CASE
           WHEN product_id IS NULL THEN 'no_product'
           WHEN coalesce(movement_type, '') NOT IN ('IN', 'OUT', 'TRANSFER', 'ADJUSTMENT') THEN 'bad_type'
           WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
           WHEN CASE movement_type
                    WHEN 'IN' THEN to_warehouse_id IS NULL
                    WHEN 'OUT' THEN from_warehouse_id IS NULL
                    WHEN 'TRANSFER' THEN from_warehouse_id IS NULL OR to_warehouse_id IS NULL
                    ELSE coalesce(from_warehouse_id, to_warehouse_id) IS NULL
                END THEN 'no_warehouse'
       END AS reject_reason
FROM stock_movements
"""

VALIDATE_MOVEMENTS_SQL = f"""
SELECT movement_id, product_id, movement_type, quantity, from_warehouse_id, to_warehouse_id, reject_reason
FROM ({_JUDGED_SQL})
"""

# Shared CTEs: the ``valid`` movements, their debit and credit ``legs``, the ``applied`` legs,
# and the stock ``card`` with the running balance after each applied leg.
WITH_LEDGER = f"""
WITH RECURSIVE valid AS (SELECT * FROM ({_JUDGED_SQL}) WHERE reject_reason IS NULL),
sides AS (
    SELECT *, 'debit' AS side, from_warehouse_id AS warehouse_id, -quantity AS change FROM valid
    WHERE movement_type IN ('OUT', 'TRANSFER') OR movement_type = 'ADJUSTMENT' AND to_warehouse_id IS NULL
    UNION ALL
    SELECT *, 'credit', to_warehouse_id, quantity FROM valid
    WHERE movement_type <> 'OUT' AND to_warehouse_id IS NOT NULL
),
legs AS (
    SELECT l.*, s.quantity AS opening,
           row_number() OVER in_order AS step,
           s.stock_id IS NOT NULL OR bool_or(side = 'credit') OVER in_order AS is_applied
    FROM sides l LEFT JOIN stock s USING (product_id, warehouse_id)
    WINDOW in_order AS (PARTITION BY l.product_id, l.warehouse_id ORDER BY movement_id, side DESC)
),
applied AS (SELECT *, {utc_date_sql("created_at")} AS day FROM legs WHERE is_applied),
card AS (
    SELECT *, (coalesce(opening, 0) + sum(change) OVER in_order)::DECIMAL(28,4) AS balance,
           opening IS NULL AND row_number() OVER in_order = 1 AS creates_row
    FROM applied WINDOW in_order AS (PARTITION BY product_id, warehouse_id ORDER BY step)
)
"""


def stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing stock that posting would produce, without writing anything."""
    return ledger.closing_stock(*read_stock_and_movements(spark, data_dir))


STOCK_BALANCES_SQL = f"""
{WITH_LEDGER},
moved AS (SELECT product_id, warehouse_id, sum(change) AS change, max(created_at) AS moved_at FROM applied GROUP BY ALL)
SELECT product_id, warehouse_id, (coalesce(quantity, 0) + coalesce(change, 0))::DECIMAL(28,4) AS quantity,
       coalesce(reserved_quantity, 0) AS reserved_quantity,
       if(stock_id IS NULL, 0, reorder_point) AS reorder_point,
       if(stock_id IS NULL, 0, safety_stock) AS safety_stock,
       greatest(last_movement_at, moved_at) AS last_movement_at
FROM stock FULL JOIN moved USING (product_id, warehouse_id)
"""


def post_stock_movements(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Post the submitted movements to a stored ledger, stock table and audit log, and return the updated stock."""
    store = create_scratch_store(spark, data_dir, "stock")
    post_movements(store, read_table(spark, data_dir, "stock_movements"), as_of)
    return store.read("stock").select(*BALANCE_COLUMNS)


POST_STOCK_MOVEMENTS_SQL = STOCK_BALANCES_SQL


def post_under_constraints(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Post with all ledger constraints enforced, and return each movement's outcome and resulting balances."""
    store = create_scratch_store(spark, data_dir, "stock", "products", "warehouses")
    movements = read_table(spark, data_dir, "stock_movements")
    post_movements(
        store, movements, as_of, derived={"card": history.stock_card}, constraints=True
    )
    outcomes = [
        store.read(LEDGER).select("movement_id"),
        store.read(REJECTED).select("movement_id", "reject_reason"),
    ]
    balance_exprs = (
        F.expr(f"max(if(side = '{side}', balance, NULL)) AS balance_after_{side}")
        for side in ("debit", "credit")
    )
    per_movement = union_by_name([*outcomes, store.read("card")]).groupBy("movement_id")
    return per_movement.agg(
        F.max("reject_reason").alias("reject_reason"), *balance_exprs
    )


_CONSTRAINED_SQL = f"""
SELECT * REPLACE (coalesce(reject_reason, CASE
    WHEN length(movement_reference) > 100 OR length(related_table) > 50 OR length(created_by) > 255 THEN 'too_long'
    WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
    WHEN from_warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
        OR to_warehouse_id NOT IN (SELECT warehouse_id FROM warehouses) THEN 'unknown_warehouse'
END) AS reject_reason)
FROM ({_JUDGED_SQL})
"""

POST_UNDER_CONSTRAINTS_SQL = f"""
{WITH_LEDGER.replace(_JUDGED_SQL, _CONSTRAINED_SQL)}
SELECT movement_id, judged.reject_reason,
       (max(balance) FILTER (side = 'debit'))::DECIMAL(28,4) AS balance_after_debit,
       (max(balance) FILTER (side = 'credit'))::DECIMAL(28,4) AS balance_after_credit
FROM ({_CONSTRAINED_SQL}) judged LEFT JOIN card USING (movement_id) GROUP BY ALL
"""


def correct_posted_movements(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply three corrections to the posted ledger, and return the correction log with each product's total stock.

    The corrections backfill missing receipt costs, round down quantities above 1, and delete movements of
    unknown or inactive products. They do not modify the stock table.
    """
    store = create_scratch_store(spark, data_dir, "stock")
    products = read_table(spark, data_dir, "products")
    post_movements(store, read_table(spark, data_dir, "stock_movements"), as_of)

    unpriced = store.read(LEDGER).where("movement_type = 'IN' AND unit_cost IS NULL")
    priced = unpriced.join(products, "product_id", "left").selectExpr(
        "movement_id", "purchase_price AS unit_cost"
    )
    update_movements(store, priced, "1", as_of)
    fractional = store.read(LEDGER).where("quantity > 1 AND quantity > floor(quantity)")
    update_movements(
        store,
        fractional.selectExpr("movement_id", "floor(quantity) AS quantity"),
        "2",
        as_of,
    )
    movements_to_delete = store.read(LEDGER).join(
        products.where("is_active IS NOT FALSE"), "product_id", "left_anti"
    )
    delete_movements(store, movements_to_delete, "3", as_of)

    stock_totals = (
        store.read("stock")
        .groupBy("product_id")
        .agg(sum_or_zero("quantity").alias("held"))
    )
    return lookup_join(
        store.read(CORRECTION_LOG), stock_totals, ["product_id"]
    ).selectExpr(
        "int(statement) AS statement_no",
        "record_id",
        "operation",
        *(
            f"{prefix}_{column}"
            for column in ("quantity", "unit_cost")
            for prefix in ("old", "new")
        ),
        "diff",
        "coalesce(held, 0) AS product_stock",
    )


CORRECT_POSTED_MOVEMENTS_SQL = f"""
WITH posted AS (SELECT * EXCLUDE (reject_reason) FROM ({_JUDGED_SQL}) WHERE reject_reason IS NULL),
priced AS (
    SELECT m.* REPLACE (coalesce(unit_cost, if(movement_type = 'IN', purchase_price, NULL)) AS unit_cost)
    FROM posted m LEFT JOIN products USING (product_id)
),
rounded AS (SELECT * REPLACE (if(quantity > 1, floor(quantity), quantity)::DECIMAL(18,4) AS quantity) FROM priced),
hits AS (
    SELECT 1 AS statement_no, old, new FROM posted old JOIN priced new USING (movement_id)
    WHERE old.movement_type = 'IN' AND old.unit_cost IS NULL
    UNION ALL SELECT 2, old, new FROM priced old JOIN rounded new USING (movement_id) WHERE old.quantity > new.quantity
    UNION ALL SELECT 3, old, NULL FROM rounded old
    WHERE product_id NOT IN (SELECT product_id FROM products WHERE is_active IS NOT FALSE)
),
held AS (SELECT product_id, sum(quantity) AS units FROM ({STOCK_BALANCES_SQL}) GROUP BY ALL)
SELECT statement_no, old.movement_id AS record_id, if(statement_no = 3, 'DELETE', 'UPDATE') AS operation,
       old.quantity AS old_quantity, new.quantity AS new_quantity,
       old.unit_cost AS old_unit_cost, new.unit_cost AS new_unit_cost,
       if(statement_no = 3, to_json({{'old': old}}), to_json({{'old': old, 'new': new}}))::VARCHAR AS diff,
       coalesce(units, 0)::DECIMAL(28,4) AS product_stock
FROM hits LEFT JOIN held ON held.product_id = old.product_id
"""


def stock_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running balance per product and warehouse after each posted movement."""
    return history.stock_card(*read_stock_and_movements(spark, data_dir))


STOCK_CARD_SQL = f"""
{WITH_LEDGER}
SELECT movement_id, side, product_id, warehouse_id, created_at, change AS quantity_change, balance FROM card
"""


def stock_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each balance forward through receipts, issues, transfers and adjustments, and report unapplied debits."""
    return history.stock_rollforward(*read_stock_and_movements(spark, data_dir))


STOCK_ROLLFORWARD_SQL = f"""
{WITH_LEDGER},
sums AS (
    SELECT product_id, warehouse_id, any_value(s.quantity) AS opening_qty,
           sum(l.quantity) FILTER (is_applied AND movement_type = 'IN') AS received,
           sum(l.quantity) FILTER (is_applied AND movement_type = 'OUT') AS issued,
           sum(l.quantity) FILTER (is_applied AND movement_type = 'TRANSFER' AND change > 0) AS transferred_in,
           sum(l.quantity) FILTER (is_applied AND movement_type = 'TRANSFER' AND change < 0) AS transferred_out,
           sum(change) FILTER (is_applied AND movement_type = 'ADJUSTMENT') AS adjusted,
           sum(l.quantity) FILTER (NOT is_applied) AS lost_debits
    FROM legs l FULL JOIN stock s USING (product_id, warehouse_id) GROUP BY ALL
),
filled AS (
    SELECT product_id, warehouse_id, coalesce(COLUMNS(* EXCLUDE (product_id, warehouse_id)), 0)::DECIMAL(28,4) FROM sums
)
SELECT *, (opening_qty + received - issued + transferred_in - transferred_out + adjusted)::DECIMAL(28,4) AS closing_qty
FROM filled
"""


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout periods for each product and warehouse."""
    return history.stockout_episodes(*read_stock_and_movements(spark, data_dir))


STOCKOUT_EPISODES_SQL = f"""
{WITH_LEDGER},
spans AS (
    SELECT s.product_id, s.warehouse_id, s.movement_id AS start_movement_id, s.created_at AS started_at,
           e.movement_id AS end_movement_id, e.created_at AS ended_at, s.step AS first_step, e.step AS last_step
    FROM (SELECT * FROM card WHERE balance <= 0 AND balance - change > 0) s
    ASOF LEFT JOIN (SELECT * FROM card WHERE balance > 0) e
        ON e.product_id = s.product_id AND e.warehouse_id = s.warehouse_id AND s.step < e.step
)
SELECT product_id, warehouse_id, start_movement_id, started_at, end_movement_id, ended_at,
       min(balance) AS lowest_balance, count(*) FILTER (side = 'debit') AS n_debits
FROM spans JOIN card USING (product_id, warehouse_id)
WHERE step BETWEEN first_step AND coalesce(last_step, step)
GROUP BY ALL
"""


def month_end_stock(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_DAY,
    n_months: int = 24,
) -> DataFrame:
    """Return month-end snapshots of every stock row, assigning backdated movements to months by event date."""
    return history.month_end_stock(
        *read_stock_and_movements(spark, data_dir), first_month, n_months
    )


MONTH_END_STOCK_SQL = f"""
{WITH_LEDGER},
grid AS (
    SELECT product_id, warehouse_id, last_day(DATE '2024-01-01' + to_months(unnest(range(24))::INT)) AS month_end
    FROM (SELECT product_id, warehouse_id FROM stock UNION SELECT product_id, warehouse_id FROM applied)
)
SELECT product_id, warehouse_id, month_end,
       (coalesce(any_value(s.quantity), 0) + coalesce(sum(change) FILTER (day <= month_end), 0))::DECIMAL(28,4)
           AS quantity,
       coalesce(sum(change) FILTER (last_day(day) = month_end), 0)::DECIMAL(28,4) AS net_change
FROM grid LEFT JOIN stock s USING (product_id, warehouse_id) LEFT JOIN applied USING (product_id, warehouse_id)
GROUP BY ALL
"""


def warehouse_utilization_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the daily capacity utilization of each warehouse."""
    warehouses = read_table(spark, data_dir, "warehouses")
    return history.daily_utilization(
        *read_stock_and_movements(spark, data_dir), warehouses, first_day, last_day
    )


WAREHOUSE_UTILIZATION_DAILY_SQL = f"""
{WITH_LEDGER},
changes AS (
    SELECT warehouse_id, day, sum(change) AS change FROM applied GROUP BY ALL
    UNION ALL SELECT warehouse_id, DATE '0001-01-01', sum(quantity) FROM stock GROUP BY warehouse_id
),
grid AS (SELECT warehouse_id, DATE '2024-01-01' + unnest(range(731))::INT AS date FROM warehouses)
SELECT warehouse_id, date, coalesce(sum(change) FILTER (day <= date), 0)::DECIMAL(28,4) AS quantity,
       quantity::DOUBLE / 100000 AS utilization
FROM grid LEFT JOIN changes USING (warehouse_id) GROUP BY warehouse_id, date
"""


def average_stock_turnover(
    spark: SparkSession, data_dir: str, year: int = LAST_DAY.year
) -> DataFrame:
    """Return each product's annual turnover, based on its average daily stock."""
    return history.average_stock_turnover(
        *read_stock_and_movements(spark, data_dir), year
    )


AVERAGE_STOCK_TURNOVER_SQL = f"""
{WITH_LEDGER},
changes AS (
    SELECT product_id, greatest(day, DATE '2025-01-01') AS day, change FROM applied WHERE day IS NOT NULL
    UNION ALL SELECT product_id, DATE '2025-01-01', quantity FROM stock
),
grid AS (
    SELECT product_id, DATE '2025-01-01' + unnest(range(365))::INT AS day
    FROM (SELECT product_id FROM stock UNION SELECT product_id FROM applied)
),
daily AS (
    SELECT product_id, coalesce(sum(sum(change)) OVER (PARTITION BY product_id ORDER BY day), 0) AS quantity
    FROM grid LEFT JOIN changes USING (product_id, day) GROUP BY product_id, day
),
held AS (SELECT product_id, sum(quantity)::DOUBLE / 365 AS avg_quantity FROM daily GROUP BY ALL),
sold AS (
    SELECT product_id, sum(quantity) AS units FROM applied WHERE movement_type = 'OUT' AND year(day) = 2025 GROUP BY ALL
)
SELECT product_id, avg_quantity, coalesce(units, 0)::DECIMAL(28,4) AS issued, {turnover_sql("issued", "avg_quantity")}
FROM held LEFT JOIN sold USING (product_id)
"""


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported inventory count with the ledger balance at the time of the count."""
    return history.count_reconciliation(
        clean_inventory(spark, data_dir), *read_stock_and_movements(spark, data_dir)
    )


COUNT_RECONCILIATION_SQL = f"""
{WITH_LEDGER}
SELECT c.inventory_id, c.product_id, c.site_id, c.quantity AS counted_qty,
       (coalesce(any_value(s.quantity), 0) + coalesce(sum(a.change), 0))::DECIMAL(28,4) AS book_qty,
       (counted_qty - book_qty)::DECIMAL(28,4) AS variance
FROM ({CLEAN_INVENTORY_SQL}) c
LEFT JOIN stock s ON s.product_id = c.product_id AND s.warehouse_id = c.site_id
LEFT JOIN applied a ON a.product_id = c.product_id AND a.warehouse_id = c.site_id AND a.created_at <= c.last_updated
WHERE c.product_id IS NOT NULL AND c.site_id IS NOT NULL AND c.last_updated IS NOT NULL
GROUP BY c.inventory_id, c.product_id, c.site_id, c.quantity
"""


def ledger_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stock, batches and movements in a deterministic order for verification."""
    stock, movements = read_stock_and_movements(spark, data_dir)
    return listing.ledger_listing(
        stock, read_table(spark, data_dir, "stock_in_batches"), movements
    )


LEDGER_LISTING_SQL = """
SELECT 'stock' AS table_name, row_number() OVER (ORDER BY warehouse_id, product_id) AS position,
       stock_id AS record_id, product_id, quantity
FROM stock
UNION ALL
SELECT 'stock_in_batches', row_number() OVER (ORDER BY batch_id), batch_id, product_id, remaining_qty
FROM stock_in_batches
UNION ALL
SELECT 'stock_movements', row_number() OVER (ORDER BY movement_id), movement_id, product_id, quantity
FROM (SELECT DISTINCT * FROM stock_movements)
"""


def receipt_transfer_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouses that each product's first receipt could have reached through later transfers."""
    return tracing.receipt_trace(read_table(spark, data_dir, "stock_movements"))


RECEIPT_TRANSFER_TRACE_SQL = f"""
{WITH_LEDGER},
arrivals AS (
    SELECT product_id, arg_min(to_warehouse_id, movement_id) AS warehouse_id, min(movement_id) AS reached_by,
           NULL::BIGINT AS via_warehouse_id
    FROM valid WHERE movement_type = 'IN' GROUP BY product_id
    UNION
    SELECT t.product_id, t.to_warehouse_id, min(t.movement_id), t.from_warehouse_id
    FROM arrivals a JOIN valid t ON t.product_id = a.product_id AND t.from_warehouse_id = a.warehouse_id
    WHERE t.movement_type = 'TRANSFER' AND t.movement_id > a.reached_by
    GROUP BY t.product_id, t.to_warehouse_id, t.from_warehouse_id
),
earliest AS (SELECT * FROM arrivals QUALIFY reached_by = min(reached_by) OVER (PARTITION BY product_id, warehouse_id)),
counted AS (
    SELECT *, 0 AS hops FROM earliest WHERE via_warehouse_id IS NULL
    UNION ALL
    SELECT e.*, c.hops + 1
    FROM counted c JOIN earliest e ON e.product_id = c.product_id AND e.via_warehouse_id = c.warehouse_id
)
SELECT * FROM counted
"""
