"""Queries for cost layers, the costing ledger and inventory valuation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import zero_if_null, sum_or_zero
from tallyhouse.functions.table_functions import register_stock_value
from tallyhouse.jobs import costing
from tallyhouse.model import STOCK_KEY
from tallyhouse.operators import booking, hierarchy, layers, tracing, valuation
from tallyhouse.operators.numbering import last_id
from tallyhouse.plans.inputs import AS_OF, create_scratch_store, utc_date_sql
from tallyhouse.plans.ledger import FIRST_DAY, WITH_LEDGER, read_stock_and_movements
from tallyhouse.sources.tables import read_table, read_tables


def _read_stock_and_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stock"), read_table(
        spark, data_dir, "stock_in_batches"
    )


def _read_batches_and_movements(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stock_in_batches"), read_table(
        spark, data_dir, "stock_movements"
    )


def _batch_valuation_sql(order: str) -> str:
    return f"""
    WITH queue AS (
        SELECT *, sum(remaining_qty) OVER (PARTITION BY product_id, warehouse_id ORDER BY {order})
                      - remaining_qty AS ahead
        FROM stock_in_batches WHERE remaining_qty > 0
    )
    SELECT product_id, warehouse_id, quantity AS total_qty,
           coalesce(sum(greatest(least(remaining_qty, quantity - ahead::BIGINT), 0)::DECIMAL(19,4) * unit_cost), 0)
               AS total_value
    FROM stock LEFT JOIN queue USING (product_id, warehouse_id) GROUP BY ALL
    """


def stock_value_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value on-hand stock from its cost batches, oldest first."""
    return valuation.stock_value(*_read_stock_and_batches(spark, data_dir), "FIFO")


STOCK_VALUE_FIFO_SQL = _batch_valuation_sql("received_at NULLS LAST, batch_id")


def stock_value_lifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value on-hand stock from its cost batches, newest first."""
    return valuation.stock_value(*_read_stock_and_batches(spark, data_dir), "LIFO")


STOCK_VALUE_LIFO_SQL = _batch_valuation_sql(
    "received_at DESC NULLS FIRST, batch_id DESC"
)


def stock_value_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each stock row with the AVG method: the total cost of all units received in its batches."""
    return valuation.stock_value(*_read_stock_and_batches(spark, data_dir), "AVG")


STOCK_VALUE_AVG_SQL = """
SELECT product_id, warehouse_id, quantity AS total_qty,
       coalesce(sum((received_qty - remaining_qty) * unit_cost) + sum(remaining_qty * unit_cost), 0)::DECIMAL(38,8)
           AS total_value
FROM stock LEFT JOIN stock_in_batches USING (product_id, warehouse_id) GROUP BY ALL
"""


def stock_value_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value on-hand stock at the weighted average cost of its batches."""
    return valuation.weighted_average_value(*_read_stock_and_batches(spark, data_dir))


STOCK_VALUE_WEIGHTED_SQL = """
SELECT product_id, warehouse_id, quantity AS total_qty,
       coalesce(sum(received_qty * unit_cost)::DOUBLE / nullif(sum(received_qty), 0)::DOUBLE, 0) AS avg_cost,
       total_qty::DOUBLE * avg_cost AS total_value
FROM stock LEFT JOIN stock_in_batches USING (product_id, warehouse_id) GROUP BY product_id, warehouse_id, quantity
"""


def sql_stock_value_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare FIFO, LIFO and AVG valuations per warehouse using the SQL function ``calculate_stock_value``."""
    register_stock_value(*_read_stock_and_batches(spark, data_dir))
    return spark.sql("""
        SELECT method, warehouse_id, count(*) AS n_products,
               sum(total_qty) AS total_qty, sum(total_value) AS total_value
        FROM (
            SELECT 'FIFO' AS method, * FROM calculate_stock_value('FIFO')
            UNION ALL SELECT 'LIFO', * FROM calculate_stock_value('LIFO')
            UNION ALL SELECT 'AVG', * FROM calculate_stock_value('AVG')
        )
        GROUP BY method, warehouse_id
        """)


SQL_STOCK_VALUE_BY_METHOD_SQL = f"""
SELECT method, warehouse_id, count(*) AS n_products, sum(total_qty)::DECIMAL(28,4) AS total_qty,
       sum(total_value) AS total_value
FROM (
    SELECT 'FIFO' AS method, * FROM ({STOCK_VALUE_FIFO_SQL})
    UNION ALL SELECT 'LIFO', * FROM ({STOCK_VALUE_LIFO_SQL})
    UNION ALL SELECT 'AVG', * FROM ({STOCK_VALUE_AVG_SQL})
)
GROUP BY ALL
"""


def category_stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stock quantity and value at purchase price through a category hierarchy of any depth."""
    return hierarchy.category_rollup(
        *read_tables(spark, data_dir, "categories", "products", "stock").values()
    )


CATEGORY_STOCK_ROLLUP_SQL = """
WITH RECURSIVE subtrees AS (
    SELECT category_id, category_id AS member FROM categories
    UNION SELECT s.category_id, c.category_id FROM subtrees s JOIN categories c ON c.parent_category_id = s.member
),
rooted AS (
    SELECT category_id, category_id AS root_category_id, 0 AS depth FROM categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT c.category_id, root_category_id, depth + 1
    FROM rooted r JOIN categories c ON c.parent_category_id = r.category_id
)
SELECT t.category_id, root_category_id, depth, count(DISTINCT member) AS n_categories,
       count(DISTINCT product_id) AS n_products, coalesce(sum(quantity), 0)::DECIMAL(28,4) AS quantity,
       coalesce(sum(quantity::DECIMAL(19,4) * purchase_price), 0) AS stock_value
FROM subtrees t LEFT JOIN rooted USING (category_id)
LEFT JOIN products p ON p.category_id = t.member LEFT JOIN stock USING (product_id)
GROUP BY ALL
"""


def stock_aging(
    spark: SparkSession, data_dir: str, as_of: date = FIRST_DAY
) -> DataFrame:
    """Aggregate open cost batches by warehouse and age band."""
    return valuation.stock_aging(read_table(spark, data_dir, "stock_in_batches"), as_of)


STOCK_AGING_SQL = f"""
SELECT warehouse_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age > 180 THEN 'over 180' ELSE 'unknown' END AS age_band,
       count(*) AS n_batches, sum(remaining_qty)::BIGINT AS quantity,
       coalesce(sum(remaining_qty * unit_cost), 0)::DECIMAL(38,8) AS total_value
FROM (SELECT *, DATE '2024-01-01' - {utc_date_sql("received_at")} AS age FROM stock_in_batches WHERE remaining_qty > 0)
GROUP BY ALL
"""


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock rows whose quantity differs from the remaining quantity in their open cost batches."""
    return valuation.batch_reconciliation(*_read_stock_and_batches(spark, data_dir))


_OPEN_BATCHES_SQL = """
SELECT * FROM stock_in_batches WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND remaining_qty > 0
"""
_OPEN_UNITS_SQL = f"""
SELECT product_id, warehouse_id, sum(remaining_qty)::BIGINT AS open_units FROM ({_OPEN_BATCHES_SQL}) GROUP BY ALL
"""

BATCH_RECONCILIATION_SQL = f"""
SELECT product_id, warehouse_id, quantity AS stock_qty, coalesce(open_units, 0) AS batch_qty,
       (coalesce(stock_qty, 0) - batch_qty)::DECIMAL(28,4) AS difference
FROM stock FULL JOIN ({_OPEN_UNITS_SQL}) USING (product_id, warehouse_id)
WHERE difference <> 0
"""

# Extends WITH_LEDGER with CTEs for each stock row's ``layers``, ``issues`` and issue-to-layer allocations (``draws``).
_WITH_LAYERS = f"""
{WITH_LEDGER},
queue AS (
    SELECT product_id, warehouse_id, 'batch' AS origin, batch_id AS id, remaining_qty::DECIMAL(18,4) AS change,
           unit_cost, -row_number() OVER (ORDER BY received_at DESC NULLS FIRST, batch_id DESC) AS step
    FROM ({_OPEN_BATCHES_SQL})
    UNION ALL BY NAME
    SELECT product_id, warehouse_id, 'movement' AS origin, movement_id AS id, change, unit_cost, step, created_at,
           movement_type
    FROM legs WHERE movement_type <> 'ADJUSTMENT'
),
summed AS (
    SELECT *, sum(greatest(change, 0)) OVER in_order AS received, sum(greatest(-change, 0)) OVER in_order AS asked
    FROM queue WINDOW in_order AS (PARTITION BY product_id, warehouse_id ORDER BY step)
),
layers AS (SELECT * FROM summed WHERE change > 0),
issues AS (
    SELECT *, lag(drawn, 1, 0) OVER (PARTITION BY product_id, warehouse_id ORDER BY step) AS drawn_before
    FROM (
        SELECT *, asked - greatest(max(asked - received) OVER (PARTITION BY product_id, warehouse_id ORDER BY step), 0)
                      AS drawn
        FROM summed WHERE change < 0
    )
),
draws AS (
    SELECT l.origin, l.id AS layer_id, i.id AS issue_id, l.unit_cost,
           if(i.drawn >= l.received, i.created_at, NULL) AS emptied_at,
           (least(l.received, i.drawn) - greatest(l.received - l.change, i.drawn_before))::DECIMAL(19,4) AS units
    FROM layers l JOIN issues i USING (product_id, warehouse_id) WHERE units > 0
),
leftovers AS (
    SELECT l.origin, l.id AS layer_id, l.product_id, l.warehouse_id, l.change AS opened_qty,
           (l.change - coalesce(d.units, 0))::DECIMAL(18,4) AS remaining_qty, l.unit_cost, d.consumed_at, l.step
    FROM layers l
    LEFT JOIN (SELECT origin, layer_id, sum(units) AS units, max(emptied_at) AS consumed_at FROM draws GROUP BY ALL) d
        ON d.origin = l.origin AND d.layer_id = l.id
)
"""


def cost_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost layer with its remaining quantity after applying receipts, issues and transfers."""
    return layers.cost_layers(*_read_batches_and_movements(spark, data_dir))


COST_LAYERS_SQL = f"{_WITH_LAYERS} SELECT * EXCLUDE (step) FROM leftovers"


def fifo_cost_of_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the cost of each issue and transfer by consuming batches in FIFO order."""
    return layers.cost_of_issues(*_read_batches_and_movements(spark, data_dir))


FIFO_COST_OF_ISSUES_SQL = f"""
{_WITH_LAYERS}
SELECT i.id AS movement_id, product_id, warehouse_id, movement_type, -change AS quantity,
       coalesce(sum(units), 0)::DECIMAL(18,4) AS covered_qty, (quantity - covered_qty)::DECIMAL(18,4) AS shortfall_qty,
       coalesce(sum(units * d.unit_cost), 0) AS cost
FROM issues i LEFT JOIN draws d ON d.issue_id = i.id
GROUP BY i.id, product_id, warehouse_id, movement_type, change
"""


def costing_period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end-to-end costing and return closing quantities, FIFO and LIFO values, and reorder flags."""
    tables = read_tables(
        spark, data_dir, "products", "stock", "stock_in_batches", "stock_movements"
    )
    return valuation.period_close(*tables.values())


COSTING_PERIOD_CLOSE_SQL = f"""
{_WITH_LAYERS},
closing AS (
    SELECT product_id, warehouse_id, sum(change)::DECIMAL(28,4) AS total_qty
    FROM (
        SELECT product_id, warehouse_id, change FROM legs WHERE movement_type <> 'ADJUSTMENT'
        UNION ALL SELECT product_id, warehouse_id, quantity FROM stock
    )
    GROUP BY ALL
),
placed AS (
    SELECT *, sum(remaining_qty) OVER (PARTITION BY product_id, warehouse_id ORDER BY step) - remaining_qty AS ahead,
           sum(remaining_qty) OVER (PARTITION BY product_id, warehouse_id ORDER BY step DESC) - remaining_qty AS behind
    FROM leftovers
)
SELECT c.product_id, c.warehouse_id, total_qty,
       coalesce(sum(greatest(least(remaining_qty, total_qty - ahead), 0)::DECIMAL(19,4) * unit_cost), 0) AS fifo_value,
       coalesce(sum(greatest(least(remaining_qty, total_qty - behind), 0)::DECIMAL(19,4) * unit_cost), 0) AS lifo_value,
       p.product_id IS NOT NULL AND total_qty <= coalesce(reorder_point, 0) + coalesce(safety_stock, 0) AS needs_reorder
FROM closing c LEFT JOIN placed USING (product_id, warehouse_id) LEFT JOIN products p ON p.product_id = c.product_id
GROUP BY ALL
"""


def monthly_cost_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of opening stock, receipts, issues, transfers and closing stock per warehouse and month."""
    return valuation.monthly_cost_statement(
        *_read_batches_and_movements(spark, data_dir)
    )


def transfer_cost_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the batch costs carried by each transfer through any chain of warehouses."""
    return tracing.carried_transfer_costs(*_read_batches_and_movements(spark, data_dir))


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value closing stock at the perpetual moving average cost, updated on each priced receipt."""
    return valuation.moving_average_cost(*read_stock_and_movements(spark, data_dir))


def record_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record receipts and issues, and return each stored stock row with its entry count and open batch quantity."""
    store = create_scratch_store(spark, data_dir, "stock", costing.BATCHES)
    costing.record_movements(
        store, read_table(spark, data_dir, "stock_movements"), as_of=AS_OF
    )
    entry_counts = store.read(costing.LEDGER).groupBy(*STOCK_KEY).count()
    batches = layers.open_batches(store.read(costing.BATCHES))
    open_units = batches.groupBy(*STOCK_KEY).agg(
        sum_or_zero("remaining_qty").alias("units")
    )
    return (
        store.read("stock")
        .join(entry_counts, STOCK_KEY, "left")
        .join(open_units, STOCK_KEY, "left")
        .select(
            *STOCK_KEY,
            "quantity",
            zero_if_null("count").alias("n_movements"),
            zero_if_null("units").alias("open_batch_qty"),
        )
    )


RECORD_MOVEMENTS_SQL = f"""
{WITH_LEDGER},
requests AS (
    SELECT product_id, warehouse_id, count(*) AS n, sum(change) AS net, min(so_far) AS lowest
    FROM (
        SELECT *, sum(change) OVER (PARTITION BY product_id, warehouse_id ORDER BY step) AS so_far
        FROM legs WHERE movement_type IN ('IN', 'OUT')
    )
    GROUP BY ALL
)
SELECT product_id, warehouse_id, (coalesce(quantity, 0) + coalesce(net, 0))::DECIMAL(28,4) AS quantity,
       coalesce(n, 0) AS n_movements,
       (coalesce(net, 0) + greatest(open_units, -lowest, 0))::DECIMAL(28,4) AS open_batch_qty
FROM (SELECT * FROM stock FULL JOIN requests USING (product_id, warehouse_id))
LEFT JOIN ({_OPEN_UNITS_SQL}) USING (product_id, warehouse_id)
"""


def transfer_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each transfer as an issue and a receipt, and return the stored entries with running stock balances."""
    stock, movements = read_stock_and_movements(spark, data_dir)
    store = create_scratch_store(spark, data_dir, "stock", costing.BATCHES)
    costing.transfer_stock(
        store, movements, ids_above=last_id(movements, "movement_id"), as_of=AS_OF
    )
    entries = store.read(costing.LEDGER).select(
        "ledger_id",
        "request_id",
        *STOCK_KEY,
        "movement_type",
        "quantity",
        "unit_cost",
        "created_at",
    )
    return booking.with_quantity_after(stock, entries).drop("quantity_before")


TRANSFER_STOCK_SQL = f"""
{WITH_LEDGER}
SELECT (SELECT max(movement_id) FROM stock_movements) + row_number() OVER (ORDER BY movement_id, side DESC)
           AS ledger_id,
       movement_id AS request_id, product_id, warehouse_id, if(side = 'credit', 'IN', 'OUT') AS movement_type, quantity,
       if(side = 'credit', unit_cost, NULL) AS unit_cost, created_at,
       (coalesce(opening, 0) + sum(change) OVER (PARTITION BY product_id, warehouse_id ORDER BY step))::DECIMAL(28,4)
           AS quantity_after
FROM legs WHERE legs.movement_type = 'TRANSFER'
"""


def costing_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all receipts, issues and transfers, and return the audit log of the resulting row changes."""
    store = create_scratch_store(spark, data_dir, "stock", costing.BATCHES)
    costing.book(
        store, read_table(spark, data_dir, "stock_movements"), as_of=AS_OF, audit=True
    )
    return store.read(costing.COSTING_LOG)
