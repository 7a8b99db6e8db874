"""Set-based first-in, first-out (FIFO) cost layers.

The units that enter a stock row's queue are numbered consecutively from 1. Each layer covers a range
of those numbers, given by the running sum of receipts. Each issue consumes the next range, capped at
the units received so far. Shortfalls are never charged to later layers, so the cumulative shortfall
is the largest deficit that receipts minus issues has reached. Merging the two sets of ranges in
order allocates issues to layers.

``entries`` are ledger legs (see ``ledger.explode_movement_legs``) with ``unit_cost`` and ``created_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    VALUE_TYPE,
    sum_or_zero,
    calculate_value,
)
from tallyhouse.model import STOCK_KEY
from tallyhouse.operators.cleaning import conform_columns, drop_null_keys
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ledger import LEG_ORDER, explode_movement_legs
from tallyhouse.operators.ordered import OrderedGroups, last_non_null, min_value, total


def open_batches(batches: DataFrame) -> DataFrame:
    """Return the batches with a non-null stock key and a positive remaining quantity."""
    return drop_null_keys(batches, *STOCK_KEY).where("remaining_qty > 0")


def costing_entries(movements: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the receipt, issue and transfer legs, which create and consume cost layers."""
    return explode_movement_legs(
        movements.where("movement_type <> 'ADJUSTMENT'"),
        "unit_cost",
        "created_at",
        *extra_columns,
    )


def build_layer_queue(
    batches: DataFrame, entries: DataFrame, drop_copies: bool = True
) -> OrderedGroups:
    """Build the FIFO queue of layers (``is_credit``) and issues, each with its unit range from ``start`` to ``end``.

    Open batches come first, ordered by ``received_at`` with nulls last. Batches created by an earlier
    booking have a ``ledger_id`` and follow in that order.
    """
    opening_layers = conform_columns(
        open_batches(batches), {"ledger_id": (None, "bigint")}
    ).selectExpr(
        *STOCK_KEY,
        "batch_id",
        "ledger_id AS booked_as",
        "received_at",
        "true AS is_credit",
        f"CAST(remaining_qty AS {AMOUNT_TYPE}) AS change",
        "unit_cost",
    )
    # Windows share a sort only when ordered by plain columns, and each extra sort buffers a task's rows again.
    df = union_by_name([entries, opening_layers]).withColumn(
        "undated", F.isnull("received_at")
    )
    order = [*LEG_ORDER, "booked_as", "undated", "received_at", "batch_id"]
    consumed_before = "received - (surplus - change) + least(lowest_surplus, 0)"
    return (
        OrderedGroups.of(df, STOCK_KEY, order, drop_copies)
        .running(
            received=total(F.expr("if(is_credit, change, 0)")), surplus=total("change")
        )
        .preceding(lowest_surplus=min_value("surplus"))
        .with_columns(
            start=F.expr(
                f"CAST(if(is_credit, received - change, {consumed_before}) AS {TOTAL_TYPE})"
            )
        )
        .with_columns(
            end=F.expr(f"CAST(least(start + abs(change), received) AS {TOTAL_TYPE})")
        )
        .drop("received", "surplus", "lowest_surplus")
    )


def final_layers(queue: OrderedGroups) -> OrderedGroups:
    """Return the layers in FIFO order with ``remaining_qty`` and, if fully consumed, ``consumed_at``.

    The last issue that starts before a layer ends determines how much of the layer was consumed.
    """
    issue = F.expr("if(is_credit, NULL, struct(`end`, created_at))")
    return (
        queue.where("start < `end`")
        .reordered([F.expr("if(is_credit, `end`, start)"), F.expr("NOT is_credit")])
        .running(last_issue=last_non_null(issue))
        .where("is_credit")
        .with_columns(
            remaining_qty=F.expr(
                f"CAST(greatest(`end` - greatest(last_issue.`end`, start), 0) AS {AMOUNT_TYPE})"
            ),
            consumed_at=F.expr(
                "if(last_issue.`end` >= `end`, last_issue.created_at, NULL)"
            ),
        )
    )


def allocate_issues_to_layers(
    queue: OrderedGroups, layer_columns: list[str], issue_columns: list[str]
) -> OrderedGroups:
    """Return one row per issue and consumed layer, with ``issue`` and ``layer`` structs and the allocated ``units``.

    ``left_after`` is the layer's quantity after the allocation. An issue with no available stock gets one row
    with 0 units. Each allocation starts where a layer or an issue starts, so their total bounds the row count.
    """
    layer = F.when(F.col("is_credit"), F.struct("end", *layer_columns))
    issue = F.when(~F.col("is_credit"), F.struct("end", *issue_columns))
    merged = queue.reordered(["start", F.expr("NOT is_credit"), "movement_id"]).running(
        layer=last_non_null(layer), issue=last_non_null(issue)
    )
    return merged.where("NOT is_credit OR issue.`end` > start").with_columns(
        units=F.expr(f"CAST(least(layer.`end`, issue.`end`) - start AS {AMOUNT_TYPE})"),
        left_after=F.expr(
            f"CAST(greatest(layer.`end` - issue.`end`, 0) AS {AMOUNT_TYPE})"
        ),
    )


def cost_layers(batches: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the remaining quantity of each open batch and new receipt after applying the movements."""
    return final_layers(
        build_layer_queue(batches, costing_entries(movements))
    ).rows.selectExpr(
        "if(movement_id IS NULL, 'batch', 'movement') AS origin",
        "coalesce(movement_id, batch_id) AS layer_id",
        *STOCK_KEY,
        "change AS opened_qty",
        "remaining_qty",
        "unit_cost",
        "consumed_at",
    )


def cost_of_issues(batches: DataFrame, movements: DataFrame) -> DataFrame:
    """Calculate the cost of goods sold for each issue and transfer from the layers it consumed."""
    queue = build_layer_queue(batches, costing_entries(movements, "movement_type"))
    issue_costs = allocate_issues_to_layers(
        queue, ["unit_cost"], ["movement_id", "movement_type", "change"]
    ).aggregate(
        sum_or_zero("units", AMOUNT_TYPE).alias("covered_qty"),
        sum_or_zero(
            calculate_value(F.col("units"), "layer.unit_cost"), VALUE_TYPE
        ).alias("cost"),
        movement_id=F.col("issue.movement_id"),
        movement_type=F.col("issue.movement_type"),
        quantity=-F.col("issue.change"),
    )
    shortfall = f"CAST(quantity - covered_qty AS {AMOUNT_TYPE}) AS shortfall_qty"
    return issue_costs.selectExpr(
        "movement_id",
        *STOCK_KEY,
        "movement_type",
        "quantity",
        "covered_qty",
        shortfall,
        "cost",
    )
