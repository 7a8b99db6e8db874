"""Detect stock at or below its reorder point plus safety stock. Null thresholds are treated as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, zero_if_null, sum_or_zero
from tallyhouse.model import STOCK_KEY
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ledger import running_balances
from tallyhouse.operators.ordered import OrderedGroups, last_non_null, total
from tallyhouse.session import materialize

_PRODUCT_THRESHOLD = "coalesce(bigint(reorder_point), 0) + coalesce(safety_stock, 0)"


def product_thresholds(products: DataFrame) -> DataFrame:
    """Return each product's reorder ``threshold``, which applies to every warehouse."""
    return products.selectExpr("product_id", f"{_PRODUCT_THRESHOLD} AS threshold")


def reorder_check(
    products: DataFrame, stock: DataFrame, warehouse_id: int | None = None
) -> DataFrame:
    """Return stock rows at or below their product's threshold, optionally filtered to one warehouse.

    A product with no stock rows appears once, with a null warehouse and quantity 0, so it is
    excluded when filtering by warehouse.
    """
    catalog = products.selectExpr(
        "product_id", "name AS product_name", "reorder_point", "safety_stock"
    )
    # Use two joins because Spark could not split the stock side of an outer join when a product is skewed.
    stocked = stock.select(*STOCK_KEY, "quantity").join(catalog, "product_id")
    unstocked = catalog.join(
        stock.select("product_id").distinct(), "product_id", "left_anti"
    )
    low_stock = (
        union_by_name([stocked, unstocked])
        .withColumn("current_qty", zero_if_null("quantity"))
        .where(f"current_qty <= {_PRODUCT_THRESHOLD}")
        .select(
            "product_id",
            "product_name",
            "warehouse_id",
            "current_qty",
            "reorder_point",
            "safety_stock",
        )
    )
    return (
        low_stock
        if warehouse_id is None
        else low_stock.where(F.col("warehouse_id") == warehouse_id)
    )


def reorder_alerts(
    products: DataFrame, stock: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return each debit that takes a balance from above its product's threshold to at or below it."""
    debits = running_balances(stock, movements, "created_at").rows.where(
        "NOT is_credit"
    )
    return (
        debits.join(product_thresholds(products), "product_id")
        .where("balance_before > threshold AND balance <= threshold")
        .selectExpr(
            "movement_id",
            *STOCK_KEY,
            "created_at",
            "balance AS current_qty",
            "threshold",
        )
    )


def reorder_proposals(
    stock: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return stock rows at or below their own threshold, with the shortfall net of pending orders."""
    pending_orders = orders.where("status = 'PENDING'").select(
        "purchase_order_id", "warehouse_id"
    )
    open_units = F.greatest(
        zero_if_null("quantity") - zero_if_null("received_quantity"), F.lit(0)
    )
    pending_lines = order_lines.join(pending_orders, "purchase_order_id")
    on_order = pending_lines.groupBy(*STOCK_KEY).agg(
        sum_or_zero(open_units).alias("on_order")
    )
    threshold = (zero_if_null("reorder_point") + zero_if_null("safety_stock")).cast(
        TOTAL_TYPE
    )
    low_stock = stock.select(
        *STOCK_KEY, "quantity", threshold.alias("threshold")
    ).where("quantity <= threshold")
    return (
        low_stock.join(on_order, STOCK_KEY, "left")
        .withColumn("on_order", zero_if_null("on_order"))
        .withColumn(
            "missing_qty",
            F.expr(
                f"CAST(greatest(threshold - quantity - on_order, 0) AS {TOTAL_TYPE})"
            ),
        )
    )


def replenishment_transfers(
    products: DataFrame, warehouses: DataFrame, stock: DataFrame
) -> DataFrame:
    """Propose transfers that replenish active warehouses to a product's threshold from others' surplus.

    The largest shortfall is filled first, from the largest surplus first, with ties going to the lower warehouse id.
    Shortfalls and surpluses are each mapped to cumulative quantity ranges, and every overlap is a transfer.
    """
    grouped_stock = stock.join(
        warehouses.where("is_active"), "warehouse_id", "left_semi"
    ).groupBy(*STOCK_KEY)
    levels = grouped_stock.agg(F.sum("quantity").alias("held")).join(
        product_thresholds(products), "product_id"
    )
    levels = levels.withColumn("spare", F.expr("held - greatest(threshold, 0)")).where(
        "spare <> 0"
    )
    imbalances = materialize(
        levels.selectExpr(
            *STOCK_KEY,
            "spare > 0 AS gives",
            f"CAST(abs(spare) AS {TOTAL_TYPE}) AS units",
        )
    )
    running_totals = OrderedGroups.of(
        imbalances, ["product_id"], [F.expr("-units"), "warehouse_id"]
    ).running(
        given=total(F.expr("if(gives, units, 0)")),
        needed=total(F.expr("if(gives, 0, units)")),
    )
    range_info = F.struct("warehouse_id", "end")
    merged = (
        running_totals.with_columns(
            end=F.expr("if(gives, given, needed)"),
            start=F.expr("if(gives, given, needed) - units"),
        )
        .reordered(["start", "gives"])
        .running(
            giver=last_non_null(F.when(F.col("gives"), range_info)),
            receiver=last_non_null(F.when(~F.col("gives"), range_info)),
        )
    )
    return merged.rows.where(
        "giver.`end` > start AND receiver.`end` > start"
    ).selectExpr(
        "product_id",
        "giver.warehouse_id AS from_warehouse_id",
        "receiver.warehouse_id AS to_warehouse_id",
        f"CAST(least(giver.`end`, receiver.`end`) - start AS {TOTAL_TYPE}) AS quantity",
    )
