"""Table definitions for the warehouse data model: columns, defaults and constraints.

Parquet does not enforce constraints, so they are declared here as metadata. ``operators.integrity`` and
``operators.deletion`` use them to build table-level checks.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, StrEnum

from tallyhouse.functions.numbers import AMOUNT_TYPE

# Composite key that uniquely identifies a stock row.
STOCK_KEY = ["product_id", "warehouse_id"]

# Allowed values for the enum columns.
MOVEMENT_TYPES = ("IN", "OUT", "TRANSFER", "ADJUSTMENT")
PURCHASE_STATUSES = ("DRAFT", "PENDING", "RECEIVED", "CANCELLED")
SALES_STATUSES = ("DRAFT", "CONFIRMED", "SHIPPED", "CANCELLED")
OPERATIONS = ("INSERT", "UPDATE", "DELETE")

POSITIVE = "> 0"
NON_NEGATIVE = ">= 0"


def one_of(values: tuple[str, ...]) -> str:
    """Build a SQL ``IN`` clause that restricts a string to ``values``."""
    return "IN (" + ", ".join(f"'{value}'" for value in values) + ")"


class Default(Enum):
    """Column defaults that are resolved at load time."""

    LOAD_TIME = "load time"


class OnDelete(StrEnum):
    """The referential action applied to a child row when its parent row is deleted."""

    CASCADE = "delete"
    SET_NULL = "set_null"
    RESTRICT = "restrict"


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        check: SQL appended to the column name to form a check constraint, such as ``> 0``. Nulls pass.
        default: the value used when the column is missing from the input entirely.
        parent: the referenced table, if this column is a foreign key.
    """

    name: str
    data_type: str = "string"
    required: bool = False
    max_length: int | None = None
    check: str | None = None
    default: object = None
    parent: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key, and ``unique`` lists additional unique constraints."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> str:
        """The table schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


def _primary_key(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _foreign_key(
    name: str, parent: str, on_delete: OnDelete, required: bool = False
) -> Field:
    return Field(name, "bigint", required=required, parent=parent, on_delete=on_delete)


def _load_timestamp(name: str) -> Field:
    return Field(name, "timestamp", default=Default.LOAD_TIME)


WAREHOUSES = Table(
    "warehouses",
    (
        _primary_key("warehouse_id"),
        Field("code", required=True, max_length=50),
        Field("name", required=True, max_length=255),
        Field("address"),
        Field("is_active", "boolean", required=True, default=True),
        _load_timestamp("created_at"),
        _load_timestamp("updated_at"),
    ),
    unique=(("code",),),
)

CATEGORIES = Table(
    "categories",
    (
        _primary_key("category_id"),
        Field("name", required=True, max_length=200),
        _foreign_key("parent_category_id", "categories", OnDelete.SET_NULL),
        Field("description"),
        _load_timestamp("created_at"),
    ),
)

SUPPLIERS = Table(
    "suppliers",
    (
        _primary_key("supplier_id"),
        Field("code", max_length=50),
        Field("name", required=True, max_length=255),
        Field("contact_name", max_length=255),
        Field("contact_phone", max_length=50),
        Field("contact_email", max_length=255),
        Field("address"),
        Field("is_active", "boolean", default=True),
        _load_timestamp("created_at"),
    ),
    unique=(("code",),),
)

PRODUCTS = Table(
    "products",
    (
        _primary_key("product_id"),
        Field("sku", required=True, max_length=100),
        Field("name", required=True, max_length=500),
        _foreign_key("category_id", "categories", OnDelete.SET_NULL),
        _foreign_key("supplier_id", "suppliers", OnDelete.SET_NULL),
        Field("purchase_price", "decimal(14,4)", check=NON_NEGATIVE),
        Field("retail_price", "decimal(14,4)", check=NON_NEGATIVE),
        Field("unit", max_length=50),
        Field("weight_kg", "decimal(10,3)"),
        Field("is_active", "boolean", default=True),
        Field("reorder_point", "int", default=0),
        Field("safety_stock", "int", default=0),
        _load_timestamp("created_at"),
        _load_timestamp("updated_at"),
    ),
    unique=(("sku",),),
)

STOCK = Table(
    "stock",
    (
        _primary_key("stock_id"),
        _foreign_key("product_id", "products", OnDelete.CASCADE, required=True),
        _foreign_key("warehouse_id", "warehouses", OnDelete.CASCADE, required=True),
        Field("quantity", AMOUNT_TYPE, required=True, default=0),
        Field("reserved_quantity", AMOUNT_TYPE, required=True, default=0),
        Field("reorder_point", AMOUNT_TYPE, default=0),
        Field("safety_stock", AMOUNT_TYPE, default=0),
        Field("last_movement_at", "timestamp"),
        _load_timestamp("created_at"),
        _load_timestamp("updated_at"),
    ),
    unique=(("product_id", "warehouse_id"),),
)

STOCK_MOVEMENTS = Table(
    "stock_movements",
    (
        _primary_key("movement_id"),
        Field("movement_reference", max_length=100),
        _foreign_key("product_id", "products", OnDelete.RESTRICT, required=True),
        _foreign_key("from_warehouse_id", "warehouses", OnDelete.SET_NULL),
        _foreign_key("to_warehouse_id", "warehouses", OnDelete.SET_NULL),
        Field("quantity", AMOUNT_TYPE, required=True, check=POSITIVE),
        Field(
            "movement_type", required=True, max_length=20, check=one_of(MOVEMENT_TYPES)
        ),
        Field("unit_cost", AMOUNT_TYPE),
        Field("reason"),
        Field("related_table", max_length=50),
        Field("related_id", "bigint"),
        Field("created_by", max_length=255),
        _load_timestamp("created_at"),
    ),
)

# Source ledger for the cost batches. Each IN entry records the batch it created.
# A transfer is recorded as an OUT followed by an IN.
COSTING_LEDGER = Table(
    "costing_ledger",
    (
        _primary_key("ledger_id"),
        Field("request_id", "bigint"),
        _foreign_key("product_id", "products", OnDelete.RESTRICT),
        _foreign_key("warehouse_id", "warehouses", OnDelete.RESTRICT),
        Field("movement_type", max_length=20),
        Field("quantity", AMOUNT_TYPE),
        Field("unit_cost", AMOUNT_TYPE),
        Field("movement_reference", max_length=100),
        Field("reference_type", max_length=50),
        Field("reference_id", "bigint"),
        Field("notes"),
        _load_timestamp("created_at"),
        Field("batch_id", "bigint"),
    ),
)

STOCK_IN_BATCHES = Table(
    "stock_in_batches",
    (
        _primary_key("batch_id"),
        _foreign_key("product_id", "products", OnDelete.RESTRICT),
        _foreign_key("warehouse_id", "warehouses", OnDelete.RESTRICT),
        _foreign_key("movement_id", "costing_ledger", OnDelete.RESTRICT),
        Field("received_qty", "int"),
        Field("remaining_qty", "int"),
        Field("unit_cost", AMOUNT_TYPE),
        _load_timestamp("received_at"),
        Field("consumed_at", "timestamp"),
    ),
)

PURCHASE_ORDERS = Table(
    "purchase_orders",
    (
        _primary_key("purchase_order_id"),
        Field("po_number", required=True, max_length=100),
        _foreign_key("supplier_id", "suppliers", OnDelete.SET_NULL),
        _foreign_key("warehouse_id", "warehouses", OnDelete.SET_NULL),
        Field(
            "status",
            required=True,
            max_length=30,
            check=one_of(PURCHASE_STATUSES),
            default="PENDING",
        ),
        Field("order_date", "date", required=True, default=Default.LOAD_TIME),
        Field("expected_date", "date"),
        Field("total_amount", AMOUNT_TYPE, default=0),
        Field("created_by", max_length=255),
        _load_timestamp("created_at"),
        _load_timestamp("updated_at"),
    ),
    unique=(("po_number",),),
)

PURCHASE_ORDER_DETAILS = Table(
    "purchase_order_details",
    (
        _primary_key("pod_id"),
        _foreign_key(
            "purchase_order_id", "purchase_orders", OnDelete.CASCADE, required=True
        ),
        _foreign_key("product_id", "products", OnDelete.RESTRICT, required=True),
        Field("quantity", AMOUNT_TYPE, required=True, check=POSITIVE),
        Field("unit_price", AMOUNT_TYPE, check=NON_NEGATIVE),
        Field("received_quantity", AMOUNT_TYPE, default=0),
        _load_timestamp("created_at"),
    ),
)

# Change data capture (CDC) feed for purchase orders. Each row holds the order's full after image.
PURCHASE_ORDER_CHANGES = Table(
    "purchase_order_changes",
    (
        _primary_key("change_id"),
        Field("operation", required=True),
        Field("changed_by"),
        Field("changed_at", "timestamp"),
        *(Field(field.name, field.data_type) for field in PURCHASE_ORDERS.fields),
    ),
)

SALES_ORDERS = Table(
    "sales_orders",
    (
        _primary_key("sales_order_id"),
        Field("so_number", required=True, max_length=100),
        Field("customer_name", max_length=255),
        _foreign_key("warehouse_id", "warehouses", OnDelete.SET_NULL),
        Field(
            "status",
            required=True,
            max_length=30,
            check=one_of(SALES_STATUSES),
            default="CONFIRMED",
        ),
        Field("order_date", "date", required=True, default=Default.LOAD_TIME),
        Field("total_amount", AMOUNT_TYPE, default=0),
        Field("created_by", max_length=255),
        _load_timestamp("created_at"),
        _load_timestamp("updated_at"),
    ),
    unique=(("so_number",),),
)

SALES_ORDER_DETAILS = Table(
    "sales_order_details",
    (
        _primary_key("sod_id"),
        _foreign_key("sales_order_id", "sales_orders", OnDelete.CASCADE, required=True),
        _foreign_key("product_id", "products", OnDelete.RESTRICT, required=True),
        Field("quantity", AMOUNT_TYPE, required=True, check=POSITIVE),
        Field("unit_price", AMOUNT_TYPE, check=NON_NEGATIVE),
        Field("shipped_quantity", AMOUNT_TYPE, default=0),
        _load_timestamp("created_at"),
    ),
)

AUDIT_LOG = Table(
    "audit_log",
    (
        _primary_key("audit_id"),
        Field("table_name", required=True, max_length=255),
        Field("operation", required=True, max_length=10, check=one_of(OPERATIONS)),
        Field("record_id", "bigint"),
        Field("changed_by", max_length=255),
        _load_timestamp("changed_at"),
        Field("diff"),
    ),
)

AUDIT_STOCK_CHANGES = Table(
    "audit_stock_changes",
    (
        _primary_key("audit_id"),
        Field("table_name"),
        Field("operation"),
        _load_timestamp("changed_at"),
        Field("changed_by"),
        Field("row_data"),
    ),
)

# Raw inventory levels reported by each site, with numeric values stored as strings.
INVENTORY = Table(
    "inventory",
    (
        _primary_key("inventory_id"),
        Field("product_id", "bigint"),
        Field("site_id", "bigint"),
        Field("quantity"),
        Field("unit_cost"),
        Field("last_updated", "timestamp"),
    ),
)

# Raw records from an external movement feed, with quantities and modification times stored as strings.
EXTERNAL_MOVEMENTS = Table(
    "external_movements",
    (
        _primary_key("line_no"),
        Field("delivered_at", "timestamp", required=True),
        Field("movement_id", "bigint"),
        Field("product_id", "bigint"),
        Field("movement_type"),
        Field("quantity"),
        Field("from_site", "bigint"),
        Field("to_site", "bigint"),
        Field("modified_date"),
        Field("reference"),
        Field("notes"),
    ),
)

# All tables by name, in dependency order (parents before children).
TABLES = {
    table.name: table
    for table in (
        WAREHOUSES,
        CATEGORIES,
        SUPPLIERS,
        PRODUCTS,
        STOCK,
        STOCK_MOVEMENTS,
        COSTING_LEDGER,
        STOCK_IN_BATCHES,
        PURCHASE_ORDERS,
        PURCHASE_ORDER_DETAILS,
        PURCHASE_ORDER_CHANGES,
        SALES_ORDERS,
        SALES_ORDER_DETAILS,
        AUDIT_LOG,
        AUDIT_STOCK_CHANGES,
        INVENTORY,
        EXTERNAL_MOVEMENTS,
    )
}
