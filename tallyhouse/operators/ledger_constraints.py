"""Additional movement validation against the ledger's length and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model import PRODUCTS, STOCK_MOVEMENTS, WAREHOUSES
from tallyhouse.operators.integrity import (
    rule_violation_sql,
    reject_where,
    reject_orphans,
)


def validate_ledger_constraints(
    movements: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Fill a null ``reject_reason`` with the first that applies: 'too_long', 'unknown_product' or 'unknown_warehouse'.

    Both warehouse columns are checked, even if the movement type uses only one.
    """
    parents = {
        PRODUCTS.name: (products, "unknown_product"),
        WAREHOUSES.name: (warehouses, "unknown_warehouse"),
    }
    validated = reject_where(
        movements, rule_violation_sql(movements, STOCK_MOVEMENTS, "length"), "too_long"
    )
    for field in STOCK_MOVEMENTS.foreign_keys:
        validated = reject_orphans(validated, field, *parents[field.parent])
    return validated
