"""Plans for validating, loading and deleting rows under the data model's constraints."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.jobs import loading, stock
from tallyhouse.jobs.purging import purge
from tallyhouse.model import TABLES
from tallyhouse.operators import integrity
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.inputs import AS_OF, AS_OF_SQL, create_scratch_store
from tallyhouse.sources.tables import read_table, read_tables

STAGED_TABLES = (
    "categories",
    "products",
    "stock_movements",
    "purchase_orders",
    "purchase_order_details",
)
LINKED_TABLES = ("warehouses", "stock", "stock_in_batches", *STAGED_TABLES)
ALL_TABLES = (
    *LINKED_TABLES,
    "inventory",
    "external_movements",
    "purchase_order_changes",
    "audit_stock_changes",
)

# Default cutoff for ``delete_categories``: categories created before this timestamp are deleted.
CATEGORY_CUTOFF = datetime(2020, 10, 1, tzinfo=UTC)

# Keys that should be unique, in tables whose source does not enforce uniqueness.
UNENFORCED_KEYS = {
    "products": ["sku"],
    "purchase_orders": ["po_number"],
    "stock_movements": ["movement_id"],
    "inventory": ["product_id", "site_id"],
}


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all not-null, length and check constraint violations in the staged tables."""
    tables = read_tables(spark, data_dir, *STAGED_TABLES)
    return union_by_name(
        integrity.check_violations(df, TABLES[name]) for name, df in tables.items()
    )


def _violations_sql(
    table: str, not_null: list[str], lengths: dict[str, int], checks: dict[str, str]
) -> str:
    rules = [
        *((column, "not_null", f"{column} IS NULL") for column in not_null),
        *(
            (column, "length", f"length({column}) > {limit}")
            for column, limit in lengths.items()
        ),
        *(
            (column, "check", f"{column} {violation_condition}")
            for column, violation_condition in checks.items()
        ),
    ]
    return " UNION ".join(
        f"SELECT '{table}' AS table_name, #1 AS record_id, '{column}' AS column_name, '{rule}' AS rule"
        f" FROM {table} WHERE {violation_condition}"
        for column, rule, violation_condition in rules
    )


CHECK_VIOLATIONS_SQL = " UNION ".join(
    [
        _violations_sql("categories", ["name"], {"name": 200}, {}),
        _violations_sql(
            "products",
            ["sku", "name"],
            {"sku": 100, "name": 500, "unit": 50},
            {"purchase_price": "< 0", "retail_price": "< 0"},
        ),
        _violations_sql(
            "stock_movements",
            ["product_id", "quantity", "movement_type"],
            {
                "movement_reference": 100,
                "movement_type": 20,
                "related_table": 50,
                "created_by": 255,
            },
            {
                "quantity": "<= 0",
                "movement_type": "NOT IN ('IN', 'OUT', 'TRANSFER', 'ADJUSTMENT')",
            },
        ),
        _violations_sql(
            "purchase_orders",
            ["po_number", "status", "order_date"],
            {"po_number": 100, "status": 30, "created_by": 255},
            {"status": "NOT IN ('DRAFT', 'PENDING', 'RECEIVED', 'CANCELLED')"},
        ),
        _violations_sql(
            "purchase_order_details",
            ["purchase_order_id", "product_id", "quantity"],
            {},
            {"quantity": "<= 0", "unit_price": "< 0"},
        ),
    ]
)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values of single-column or composite keys that should be unique."""
    return union_by_name(
        integrity.unique_violations(
            read_table(spark, data_dir, name), name, key_columns
        )
        for name, key_columns in UNENFORCED_KEYS.items()
    )


UNIQUE_VIOLATIONS_SQL = """
SELECT key_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'products.sku' AS key_name, sku AS key_value FROM products
    UNION ALL SELECT 'purchase_orders.po_number', po_number FROM purchase_orders
    UNION ALL SELECT 'stock_movements.movement_id', movement_id::VARCHAR FROM stock_movements
    UNION ALL SELECT 'inventory.product_id,site_id', product_id || ',' || site_id FROM inventory
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned rows that reference a missing product, warehouse, category or order."""
    return integrity.foreign_key_violations(
        read_tables(spark, data_dir, *LINKED_TABLES)
    )


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ".join(
    f"SELECT '{table}' AS table_name, #1 AS record_id, '{column}' AS column_name, {column} AS missing_id"
    f" FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent_table})"
    for table, column, parent_table in [
        ("categories", "parent_category_id", "categories"),
        ("products", "category_id", "categories"),
        ("stock", "product_id", "products"),
        ("stock", "warehouse_id", "warehouses"),
        ("stock_in_batches", "product_id", "products"),
        ("stock_in_batches", "warehouse_id", "warehouses"),
        ("stock_movements", "product_id", "products"),
        ("stock_movements", "from_warehouse_id", "warehouses"),
        ("stock_movements", "to_warehouse_id", "warehouses"),
        ("purchase_orders", "warehouse_id", "warehouses"),
        ("purchase_order_details", "purchase_order_id", "purchase_orders"),
        ("purchase_order_details", "product_id", "products"),
    ]
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each table's row count as a load validation summary."""
    store = create_scratch_store(spark, data_dir)
    loading.record_row_counts(store, read_tables(spark, data_dir, *ALL_TABLES))
    return store.read(loading.ROW_COUNTS)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
    for name in ALL_TABLES
)


def _load_staged_tables(
    spark: SparkSession,
    data_dir: str,
    staged: tuple[str, ...],
    present: tuple[str, ...] = (),
) -> DataFrame:
    store = create_scratch_store(spark, data_dir, *present)
    loading.load_tables(store, read_tables(spark, data_dir, *staged), AS_OF)
    return union_by_name(loading.load_outcomes(store, name) for name in staged)


def load_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged categories and products, and return each row's reject reason, if any."""
    return _load_staged_tables(spark, data_dir, ("categories", "products"))


def _validation_sql(table: str) -> str:
    """Build SQL that selects a table's rows with a ``fails`` flag for not-null, length or check violations."""
    return f"SELECT *, #1 IN (SELECT record_id FROM broken WHERE table_name = '{table}') AS fails FROM {table}"


LOAD_MASTER_DATA_SQL = f"""
WITH RECURSIVE broken AS ({CHECK_VIOLATIONS_SQL}),
staged AS ({_validation_sql("categories")}),
rejected AS (
    SELECT category_id FROM staged WHERE fails OR parent_category_id NOT IN (SELECT category_id FROM categories)
    UNION SELECT c.category_id FROM categories c JOIN rejected r ON c.parent_category_id = r.category_id
)
SELECT 'categories' AS table_name, category_id AS record_id,
       CASE WHEN fails THEN 'check' WHEN category_id IN (FROM rejected) THEN 'orphan' END AS reject_reason
FROM staged
UNION ALL
SELECT 'products', product_id,
       CASE WHEN fails THEN 'check'
            WHEN product_id > min(product_id) OVER (PARTITION BY sku, fails) THEN 'duplicate'
            WHEN category_id IS NOT NULL
                AND category_id NOT IN (SELECT category_id FROM categories EXCEPT FROM rejected) THEN 'orphan' END
FROM ({_validation_sql("products")})
"""


def load_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged purchase orders and their lines, and return each row's reject reason, if any."""
    return _load_staged_tables(
        spark,
        data_dir,
        ("purchase_orders", "purchase_order_details"),
        present=("products", "warehouses"),
    )


LOAD_PURCHASE_ORDERS_SQL = f"""
WITH broken AS ({CHECK_VIOLATIONS_SQL}),
headers AS (
    SELECT 'purchase_orders' AS table_name, purchase_order_id AS record_id,
           CASE WHEN fails THEN 'check'
                WHEN purchase_order_id > min(purchase_order_id) OVER (PARTITION BY po_number, fails) THEN 'duplicate'
                WHEN warehouse_id NOT IN (SELECT warehouse_id FROM warehouses) THEN 'orphan' END AS reject_reason
    FROM ({_validation_sql("purchase_orders")})
)
FROM headers
UNION ALL
SELECT 'purchase_order_details', pod_id,
       CASE WHEN fails THEN 'check'
            WHEN purchase_order_id NOT IN (SELECT record_id FROM headers WHERE reject_reason IS NULL)
                OR product_id NOT IN (SELECT product_id FROM products) THEN 'orphan' END
FROM ({_validation_sql("purchase_order_details")})
"""


def append_stock_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append and return stock rows for product-warehouse pairs found in ``inventory`` but not in ``stock``."""
    store = create_scratch_store(spark, data_dir, "stock", "products", "warehouses")
    inventory = read_table(spark, data_dir, "inventory").withColumnRenamed(
        "site_id", "warehouse_id"
    )
    return stock.append_stock_rows(store, inventory, as_of)


APPEND_STOCK_ROWS_SQL = f"""
SELECT (SELECT coalesce(max(stock_id), 0) FROM stock) + row_number() OVER (ORDER BY product_id, warehouse_id)
           AS stock_id,
       product_id, warehouse_id, 0::DECIMAL(18,4) AS quantity, 0::DECIMAL(18,4) AS reserved_quantity,
       reorder_point::DECIMAL(18,4) AS reorder_point, 0::DECIMAL(18,4) AS safety_stock,
       NULL::TIMESTAMPTZ AS last_movement_at, {AS_OF_SQL} AS created_at, {AS_OF_SQL} AS updated_at
FROM (SELECT product_id, site_id AS warehouse_id FROM inventory EXCEPT SELECT product_id, warehouse_id FROM stock)
JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)
"""


def delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive products, cascading to stock, and report which were blocked by movements or order lines."""
    store = create_scratch_store(
        spark,
        data_dir,
        "products",
        "stock",
        "stock_movements",
        "purchase_order_details",
    )
    deletion = purge(store, "products", "NOT is_active")
    per_product = union_by_name([deletion.references, deletion.requested]).groupBy(
        F.col("parent_id").alias("product_id")
    )
    return per_product.agg(
        F.expr("if(any(action = 'restrict'), 'blocked', 'deleted') AS outcome"),
        F.expr("count_if(table_name = 'stock_movements') AS n_movements"),
        F.expr("count_if(table_name = 'purchase_order_details') AS n_order_lines"),
        F.expr(
            "if(any(action = 'restrict'), 0, count_if(table_name = 'stock')) AS stock_rows_deleted"
        ),
    )


DELETE_PRODUCTS_SQL = """
SELECT product_id, if(n_movements + n_order_lines > 0, 'blocked', 'deleted') AS outcome, n_movements, n_order_lines,
       if(outcome = 'deleted', n_stock_rows, 0) AS stock_rows_deleted
FROM (
    SELECT product_id,
           (SELECT count(DISTINCT movement_id) FROM stock_movements m WHERE m.product_id = p.product_id) AS n_movements,
           (SELECT count(*) FROM purchase_order_details d WHERE d.product_id = p.product_id) AS n_order_lines,
           (SELECT count(*) FROM stock s WHERE s.product_id = p.product_id) AS n_stock_rows
    FROM products p WHERE NOT is_active
)
"""


def delete_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive warehouses, and return the cascade-deleted stock rows and the foreign keys set to null."""
    store = create_scratch_store(
        spark, data_dir, "warehouses", "stock", "stock_movements", "purchase_orders"
    )
    return purge(store, "warehouses", "NOT is_active").references.selectExpr(
        "table_name", "record_id", "column_name", "action", "parent_id AS warehouse_id"
    )


DELETE_WAREHOUSES_SQL = " UNION ".join(
    f"SELECT '{table}' AS table_name, #1 AS record_id, '{column}' AS column_name, '{action}' AS action,"
    f" {column} AS warehouse_id FROM {table}"
    f" WHERE {column} IN (SELECT warehouse_id FROM warehouses WHERE NOT is_active)"
    for table, column, action in [
        ("stock", "warehouse_id", "delete"),
        ("stock_movements", "from_warehouse_id", "set_null"),
        ("stock_movements", "to_warehouse_id", "set_null"),
        ("purchase_orders", "warehouse_id", "set_null"),
    ]
)


def delete_categories(
    spark: SparkSession, data_dir: str, created_before: datetime = CATEGORY_CUTOFF
) -> DataFrame:
    """Delete categories created before the cutoff; return them and the remaining rows whose foreign key was nulled."""
    store = create_scratch_store(spark, data_dir, "categories", "products")
    deletion = purge(
        store, "categories", F.col("created_at") < timestamp_literal(created_before)
    )
    deleted = deletion.requested.selectExpr(
        "'categories' AS table_name",
        "parent_id AS record_id",
        "'delete' AS action",
        "parent_id",
    )
    nulled_refs = deletion.references.join(
        deleted, ["table_name", "record_id"], "left_anti"
    ).select(*deleted.columns)
    return union_by_name([deleted, nulled_refs]).withColumnRenamed(
        "parent_id", "category_id"
    )


DELETE_CATEGORIES_SQL = f"""
WITH old AS (SELECT category_id FROM categories WHERE created_at < TIMESTAMPTZ '{CATEGORY_CUTOFF.isoformat()}')
SELECT 'categories' AS table_name, category_id AS record_id, 'delete' AS action, category_id FROM old
UNION ALL SELECT 'categories', category_id, 'set_null', parent_category_id FROM categories
WHERE parent_category_id IN (FROM old) AND category_id NOT IN (FROM old)
UNION ALL SELECT 'products', product_id, 'set_null', category_id FROM products WHERE category_id IN (FROM old)
"""


def delete_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cancelled purchase orders, cascading to their lines, and return the remaining lines."""
    store = create_scratch_store(
        spark, data_dir, "purchase_orders", "purchase_order_details"
    )
    purge(store, "purchase_orders", "status = 'CANCELLED'")
    return store.read("purchase_order_details").drop("created_at")


DELETE_CANCELLED_ORDERS_SQL = """
SELECT pod_id, purchase_order_id, product_id, quantity, unit_price, received_quantity
FROM purchase_order_details ANTI JOIN (FROM purchase_orders WHERE status = 'CANCELLED') USING (purchase_order_id)
"""
