"""Inventory valuation based on cost batches or the movement ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    AMOUNT_TYPE,
    RUNNING_VALUE_TYPE,
    TOTAL_TYPE,
    VALUE_TYPE,
    zero_if_null,
    sum_or_zero,
    calculate_value,
)
from tallyhouse.functions.times import to_utc_date, to_utc_month
from tallyhouse.model import STOCK_KEY
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.layers import (
    costing_entries,
    allocate_issues_to_layers,
    build_layer_queue,
    open_batches,
)
from tallyhouse.operators.ledger import build_posting_legs, opening_legs
from tallyhouse.operators.ordered import (
    OrderedGroups,
    max_value,
    last_non_null,
    nulls_last,
    total,
)
from tallyhouse.operators.reorder import product_thresholds

METHODS = ("FIFO", "LIFO", "AVG", "WAVG")

# Inclusive upper bounds of the age bands, in days. The final band is unbounded.
AGE_BAND_LIMITS = (30, 90, 180)


def stock_value(stock: DataFrame, batches: DataFrame, method: str) -> DataFrame:
    """Return ``total_qty`` and ``total_value`` per stock row. Rows without batches are valued at 0.

    FIFO allocates the on-hand quantity to the oldest open batches and LIFO to the newest. Unallocated
    units, null costs and non-positive stock are valued at 0. AVG is the total cost of all units
    received, regardless of the on-hand quantity. WAVG uses the batches' weighted average cost.
    """
    if method not in METHODS:
        raise ValueError(
            f"unknown valuation method {method!r}; expected one of {list(METHODS)}"
        )
    if method == "WAVG":
        valued_stock = weighted_average_value(stock, batches)
    elif method == "AVG":
        valued_stock = _on_hand(stock).join(_cost_received(batches), STOCK_KEY, "left")
    else:
        valued_stock = _value_from_batches(
            stock, batches, newest_first=method == "LIFO"
        )
    return valued_stock.select(
        *STOCK_KEY,
        "total_qty",
        zero_if_null("total_value").cast(VALUE_TYPE).alias("total_value"),
    )


def weighted_average_value(stock: DataFrame, batches: DataFrame) -> DataFrame:
    """Value each stock row at the weighted average cost of all its batches, including depleted ones."""
    received_qty = F.col("received_qty")
    avg_cost = F.try_divide(
        F.sum(calculate_value(received_qty, "unit_cost")).cast("double"),
        F.sum(received_qty).cast("double"),
    )
    costs = batches.groupBy(*STOCK_KEY).agg(avg_cost.alias("avg_cost"))
    return (
        _on_hand(stock)
        .join(costs, STOCK_KEY, "left")
        .withColumn("avg_cost", zero_if_null("avg_cost"))
        .withColumn("total_value", F.col("total_qty") * F.col("avg_cost"))
    )


def moving_average_cost(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Value closing stock at the perpetual moving average cost, or null if a row has no priced receipt.

    Each priced receipt weights the previous average by a retention ratio (previous balance / new
    balance) and its own cost by the remainder. The final average is therefore a weighted sum of
    receipt costs, each scaled by the product of the retention ratios of all later receipts. That
    product is computed as a cumulative sum of logarithms, from the newest receipt to the oldest.
    """
    price_expr = "if(movement_type = 'IN', unit_cost, NULL) AS price"
    retention_expr = "if(is_credit AND n_priced > 1 AND balance > change, double(balance - change) / double(balance), 0)"
    log_retention_expr = "if(price IS NULL, 0, coalesce(ln(kept), double('-infinity')))"
    legs = (
        build_posting_legs(stock, movements, price_expr)
        .where("applied")
        .running(
            balance=total("change"),
            n_priced=total(F.expr("int(price IS NOT NULL)"), "bigint"),
        )
        .with_columns(kept=F.expr(retention_expr))
        .reversed()
        .preceding(log_kept_later=total(F.expr(log_retention_expr), "double"))
    )
    closing_stock = legs.rows.groupBy(*STOCK_KEY).agg(
        sum_or_zero("change").alias("quantity"),
        F.expr(
            "sum(price * if(kept > 0, double(change) / double(balance), 1) * exp(log_kept_later)) AS avg_cost"
        ),
    )
    return closing_stock.withColumn(
        "total_value", F.col("quantity") * F.col("avg_cost")
    )


def period_close(
    products: DataFrame, stock: DataFrame, batches: DataFrame, movements: DataFrame
) -> DataFrame:
    """Apply movements to the cost layers, then value the closing stock and check reorder points.

    Unlike posting, costing never drops an issue: an issue against a missing stock row produces a
    negative balance.
    """
    # Add the stock rows to the queue as zero-quantity layers so that only one shuffle is needed.
    opening_stock = opening_legs(stock, "quantity AS held").withColumn(
        "change", F.lit(0)
    )
    queue = build_layer_queue(
        batches,
        union_by_name(
            [
                costing_entries(movements).withColumn("held", F.col("change")),
                opening_stock,
            ]
        ),
    )
    stock_groups = queue.overall(
        is_stocked=max_value(F.isnotnull("held")),
        total_qty=total("held"),
        drained=max_value(F.expr("if(is_credit, 0, `end`)")),
        received=max_value("end"),
    ).where("is_stocked")
    closing_stock = stock_groups.aggregate(
        F.max("total_qty").alias("total_qty"),
        _value_between("drained", "drained + total_qty").alias("fifo_value"),
        _value_between("greatest(drained, received - total_qty)", "received").alias(
            "lifo_value"
        ),
    )
    stock_with_thresholds = lookup_join(
        closing_stock, product_thresholds(products), ["product_id"]
    )
    return stock_with_thresholds.selectExpr(
        "* EXCEPT (threshold)", "(total_qty <= threshold) IS TRUE AS needs_reorder"
    )


def monthly_cost_statement(batches: DataFrame, movements: DataFrame) -> DataFrame:
    """Return opening value, cost flows and closing value for each warehouse and month with movements.

    Undated movements are grouped into a null month, sorted last. Null costs and unallocated units
    are valued at 0.
    """
    entries = costing_entries(movements, "movement_type").withColumn(
        "month", to_utc_month("created_at")
    )
    queue = build_layer_queue(batches, entries)
    layers = queue.rows.where("is_credit").selectExpr("*", "change AS units")
    allocations = allocate_issues_to_layers(
        queue, ["unit_cost"], ["movement_type", "month"]
    ).rows.selectExpr(
        "warehouse_id",
        "issue.month",
        "issue.movement_type",
        "false AS is_credit",
        "units",
        "layer.unit_cost",
    )
    flow_conditions = {
        "received_value": "movement_type = 'IN'",
        "transfer_in_value": "movement_type = 'TRANSFER' AND is_credit",
        "issued_cost": "movement_type = 'OUT'",
        "transfer_out_cost": "movement_type = 'TRANSFER' AND NOT is_credit",
    }
    value = calculate_value(F.col("units"), "unit_cost")
    monthly_totals = (
        union_by_name([allocations, layers.select(*allocations.columns)])
        .groupBy("warehouse_id", F.isnotnull("movement_type").alias("moves"), "month")
        .agg(
            *(
                sum_or_zero(F.when(F.expr(condition), value), VALUE_TYPE).alias(name)
                for name, condition in flow_conditions.items()
            ),
            sum_or_zero(
                F.when(F.col("is_credit"), value).otherwise(-value), RUNNING_VALUE_TYPE
            ).alias("net"),
        )
    )
    month_window = Window.partitionBy("warehouse_id").orderBy(
        "moves", *nulls_last("month")
    )
    frames = (
        month_window.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (-1, Window.currentRow)
    )
    opening_value, closing_value = (
        zero_if_null(F.sum("net").over(frame)).cast(VALUE_TYPE) for frame in frames
    )
    balances = monthly_totals.withColumns(
        {"opening_value": opening_value, "closing_value": closing_value}
    ).where("moves")
    return balances.select(
        "warehouse_id", "month", "opening_value", *flow_conditions, "closing_value"
    )


def stock_aging(
    batches: DataFrame, as_of: date, band_limits: tuple[int, ...] = AGE_BAND_LIMITS
) -> DataFrame:
    """Aggregate batches with remaining units by warehouse and age band, in calendar days."""
    age = F.col("age")
    age_band = F.when(age.isNull(), "unknown")
    for previous_limit, limit in zip((-1, *band_limits), band_limits):
        age_band = age_band.when(age <= limit, f"{previous_limit + 1}-{limit}")
    return (
        batches.where("remaining_qty > 0")
        .withColumn("age", F.datediff(F.lit(as_of), to_utc_date("received_at")))
        .groupBy(
            "warehouse_id",
            age_band.otherwise(f"over {band_limits[-1]}").alias("age_band"),
        )
        .agg(
            F.count("*").alias("n_batches"),
            F.sum("remaining_qty").alias("quantity"),
            sum_or_zero(
                calculate_value(F.col("remaining_qty"), "unit_cost"), VALUE_TYPE
            ).alias("total_value"),
        )
    )


def batch_reconciliation(stock: DataFrame, batches: DataFrame) -> DataFrame:
    """Return stock rows whose quantity differs from the remaining quantity in their open batches."""
    quantities = union_by_name(
        [
            stock.select(*STOCK_KEY, "quantity"),
            open_batches(batches).select(*STOCK_KEY, "remaining_qty"),
        ]
    )
    return (
        quantities.groupBy(*STOCK_KEY)
        .agg(
            F.sum("quantity").cast(AMOUNT_TYPE).alias("stock_qty"),
            zero_if_null(F.sum("remaining_qty")).alias("batch_qty"),
        )
        .withColumn(
            "difference",
            (zero_if_null("stock_qty") - F.col("batch_qty")).cast(TOTAL_TYPE),
        )
        .where("difference <> 0")
    )


def _on_hand(stock: DataFrame) -> DataFrame:
    return stock.selectExpr(*STOCK_KEY, "quantity AS total_qty")


def _cost_received(batches: DataFrame) -> DataFrame:
    """Sum the cost of issued and remaining units per stock key, or return null if either total is unknown."""
    remaining_qty = F.col("remaining_qty").cast(AMOUNT_TYPE)
    unit_cost = F.col("unit_cost")
    issued_qty = (F.col("received_qty") - remaining_qty).cast(AMOUNT_TYPE)
    total_cost = F.when(
        F.count(issued_qty * unit_cost) > 0,
        F.sum(zero_if_null(issued_qty * unit_cost) + remaining_qty * unit_cost),
    )
    return batches.groupBy(*STOCK_KEY).agg(total_cost.alias("total_value"))


def _value_from_batches(
    stock: DataFrame, batches: DataFrame, newest_first: bool
) -> DataFrame:
    """Value each stock row from its open batches in FIFO or LIFO order.

    Cumulative quantities identify the last batch needed to cover the on-hand quantity. The result
    is the value of all preceding batches plus the value of the units allocated from that batch.
    """
    layers = open_batches(batches).select(
        *STOCK_KEY, "received_at", "batch_id", "remaining_qty", "unit_cost"
    )
    queue = OrderedGroups.of(
        union_by_name([layers, _on_hand(stock)]),
        STOCK_KEY,
        [*nulls_last("received_at"), "batch_id"],
    )
    batch_struct = F.expr(
        "if(remaining_qty > 0, struct(units_ahead, value_ahead, remaining_qty, unit_cost), NULL)"
    )
    with_last_batch = (
        (queue.reversed() if newest_first else queue)
        .preceding(
            units_ahead=total("remaining_qty"),
            value_ahead=total(
                calculate_value(F.col("remaining_qty"), "unit_cost"), RUNNING_VALUE_TYPE
            ),
        )
        .reordered([F.expr("if(remaining_qty > 0, units_ahead, total_qty)")])
        .running(last_batch=last_non_null(batch_struct))
    )
    allocated_qty = F.expr(
        "least(last_batch.remaining_qty, total_qty - last_batch.units_ahead)"
    )
    value = F.col("last_batch.value_ahead") + calculate_value(
        allocated_qty, "last_batch.unit_cost"
    )
    return with_last_batch.rows.where("remaining_qty IS NULL").withColumn(
        "total_value", value
    )


def _value_between(lower_bound: str, upper_bound: str) -> Column:
    """Build an aggregate expression for the cost of layer units between two cumulative quantity offsets."""
    overlap_qty = F.expr(
        f"if(is_credit, greatest(least(`end`, {upper_bound}) - greatest(start, {lower_bound}), 0), 0)"
    )
    return sum_or_zero(calculate_value(overlap_qty, "unit_cost"), VALUE_TYPE)
