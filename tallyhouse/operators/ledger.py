"""Validate stock movements and post them to stock balances.

A valid movement has one or two legs. A credit adds to a stock row, creating the row if it is missing.
A debit subtracts, even below zero, but is ignored if the row does not exist yet. Legs are applied in
``movement_id`` order, with a transfer's debit before its credit. Exact duplicates are applied once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, sum_or_zero
from tallyhouse.model import MOVEMENT_TYPES, STOCK_KEY, one_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordered import OrderedGroups, max_value, total

LEG_ORDER = ["movement_id", "is_credit"]

# Stock columns that posting does not modify. They default to 0 on rows created by a credit.
STOCK_SETTINGS = ["reserved_quantity", "reorder_point", "safety_stock"]

_REJECT_REASON = f"""
    CASE
        WHEN product_id IS NULL THEN 'no_product'
        WHEN (movement_type {one_of(MOVEMENT_TYPES)}) IS NOT TRUE THEN 'bad_type'
        WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity'
        WHEN movement_type IN ('IN', 'TRANSFER') AND to_warehouse_id IS NULL
            OR movement_type IN ('OUT', 'TRANSFER') AND from_warehouse_id IS NULL
            OR to_warehouse_id IS NULL AND from_warehouse_id IS NULL THEN 'no_warehouse'
    END
"""

# One ``is_credit`` flag per leg of a valid movement.
_LEG_SIDES = """
    CASE movement_type
        WHEN 'TRANSFER' THEN array(false, true)
        WHEN 'ADJUSTMENT' THEN array(to_warehouse_id IS NOT NULL)
        ELSE array(movement_type = 'IN')
    END
"""


class RejectedMovementError(ValueError):
    """Raised in strict mode when a movement cannot be posted."""


def with_reject_reason(movements: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``reject_reason``: the first rule that a movement violates, or null if it is valid.

    With ``strict``, any rejected movement raises RejectedMovementError instead.
    """
    validated = movements.withColumn("reject_reason", F.expr(_REJECT_REASON))
    if strict:
        raise_if_rejected(validated)
    return validated


def raise_if_rejected(movements: DataFrame) -> None:
    """Raise RejectedMovementError if any movement has a ``reject_reason``."""
    rejected = (
        movements.where("reject_reason IS NOT NULL")
        .select("movement_id", "reject_reason")
        .first()
    )
    if rejected:
        raise RejectedMovementError(
            f"movement {rejected.movement_id} is rejected: {rejected.reject_reason}"
        )


def validate_movements(movements: DataFrame, strict: bool = False) -> DataFrame:
    """Return the deduplicated movements with their ``reject_reason``."""
    return with_reject_reason(movements, strict).distinct()


def filter_valid_movements(movements: DataFrame, *types: str) -> DataFrame:
    """Return the valid movements of the given types (all types by default), without deduplicating."""
    candidates = movements.where(
        f"movement_type {one_of(types or MOVEMENT_TYPES)} AND quantity > 0"
    )
    return candidates.where(f"{_REJECT_REASON} IS NULL")


def explode_movement_legs(movements: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid movements into one row per leg, passing through ``extra_columns``.

    ``change`` is the signed quantity, negative for a debit. Duplicate movements produce duplicate legs.
    """
    legs = filter_valid_movements(movements).selectExpr(
        "*", f"explode({_LEG_SIDES}) AS is_credit"
    )
    return legs.selectExpr(
        *LEG_ORDER,
        "product_id",
        "if(is_credit, to_warehouse_id, from_warehouse_id) AS warehouse_id",
        "if(is_credit, quantity, -quantity) AS change",
        *extra_columns,
    )


def opening_legs(stock: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert stock rows to credit legs with no ``movement_id``, so they sort before all other legs."""
    # The id prevents two stock rows for the same product and warehouse from being deduplicated.
    id_columns = ["stock_id"] if "stock_id" in stock.columns else []
    return stock.selectExpr(
        *STOCK_KEY,
        *id_columns,
        "true AS is_credit",
        "quantity AS change",
        *extra_columns,
    )


def order_legs_for_posting(legs: DataFrame, *tie_breakers: str) -> OrderedGroups:
    """Deduplicate and order legs, flagging whether the stock row already ``existed`` and the leg is ``applied``."""
    ordered_legs = OrderedGroups.of(
        legs, STOCK_KEY, [*LEG_ORDER, *tie_breakers], drop_copies=True
    )
    return ordered_legs.preceding(existed=max_value("is_credit")).with_columns(
        applied=F.expr("is_credit OR existed IS TRUE")
    )


def build_posting_legs(
    stock: DataFrame, movements: DataFrame, *extra_columns: str
) -> OrderedGroups:
    """Union the opening stock with the movement legs and apply ``order_legs_for_posting``."""
    return order_legs_for_posting(
        union_by_name(
            [explode_movement_legs(movements, *extra_columns), opening_legs(stock)]
        )
    )


def closing_stock(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the stock balances after posting the movements.

    ``last_movement_at`` uses event time rather than processing time, so posting a ledger
    incrementally or retrying after a failure produces the same rows.
    """
    movement_legs = explode_movement_legs(movements, "created_at AS last_movement_at")
    legs = order_legs_for_posting(
        union_by_name(
            [movement_legs, opening_legs(stock, *STOCK_SETTINGS, "last_movement_at")]
        )
    )
    return (
        legs.rows.where("applied")
        .groupBy(*STOCK_KEY)
        .agg(
            sum_or_zero("change").alias("quantity"),
            *(
                F.expr(f"if(any(movement_id IS NULL), max({name}), 0) AS {name}")
                for name in STOCK_SETTINGS
            ),
            F.max("last_movement_at").alias("last_movement_at"),
        )
    )


def running_balances(
    stock: DataFrame, movements: DataFrame, *extra_columns: str
) -> OrderedGroups:
    """Return each stock row's applied legs in order, with the running ``balance`` after each leg.

    ``balance_before`` is null for the credit that creates the row.
    """
    return (
        build_posting_legs(stock, movements, *extra_columns)
        .where("applied")
        .running(balance=total("change"))
        .where("movement_id IS NOT NULL")
        .with_columns(
            balance_before=F.expr(
                f"if(existed, CAST(balance - change AS {TOTAL_TYPE}), NULL)"
            )
        )
    )


def leg_side_label() -> Column:
    """Return a ``side`` column that labels each leg as 'credit' or 'debit'."""
    return F.expr("if(is_credit, 'credit', 'debit') AS side")
