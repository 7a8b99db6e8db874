"""Build the costing ledger and apply its entries to stock and cost batches.

Unlike posting, costing never skips an issue: an issue against a missing stock row creates that row
with a negative quantity. A transfer is booked as an OUT followed by an IN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.images import to_json_image, infer_operation, row_data
from tallyhouse.functions.numbers import TOTAL_TYPE, sum_or_zero
from tallyhouse.model import (
    COSTING_LEDGER,
    STOCK_IN_BATCHES,
    STOCK_KEY,
    STOCK_MOVEMENTS,
)
from tallyhouse.operators.audit import STOCK_AUDIT_TABLE_NAME, build_stock_image
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.layers import (
    costing_entries,
    allocate_issues_to_layers,
    final_layers,
    build_layer_queue,
    open_batches,
)
from tallyhouse.operators.ledger import LEG_ORDER, opening_legs
from tallyhouse.operators.ordered import OrderedGroups, min_value, row_count, total
from tallyhouse.session import materialize

_SIGNED_QUANTITY = "if(movement_type = 'IN', quantity, -quantity)"


def build_ledger_entries(
    requests: DataFrame,
    last_ledger_id: int,
    last_batch_id: int,
    drop_copies: bool = True,
) -> DataFrame:
    """Build costing ledger rows for valid receipts, issues and transfers, assigning the next ledger and batch IDs."""
    legs = costing_entries(
        requests,
        "movement_type",
        "movement_reference",
        "related_table",
        "related_id",
        "reason",
    )
    ordered_legs = OrderedGroups.of(materialize(legs), [], LEG_ORDER, drop_copies)
    numbered_legs = ordered_legs.running(
        n_entries=row_count(), n_opened=total(F.expr("int(is_credit)"), "bigint")
    )
    return numbered_legs.rows.selectExpr(
        f"n_entries + {last_ledger_id} AS ledger_id",
        "movement_id AS request_id",
        *STOCK_KEY,
        "if(is_credit, 'IN', 'OUT') AS movement_type",
        "abs(change) AS quantity",
        "if(is_credit OR movement_type = 'OUT', unit_cost, NULL) AS unit_cost",
        "movement_reference",
        "related_table AS reference_type",
        "related_id AS reference_id",
        "reason AS notes",
        "created_at",
        f"if(is_credit, n_opened + {last_batch_id}, NULL) AS batch_id",
    )


def apply_entries_to_stock(stock: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``quantity`` of each existing or new stock row after applying the entries."""
    changes = union_by_name(
        [
            entries.selectExpr(*STOCK_KEY, f"{_SIGNED_QUANTITY} AS change"),
            opening_legs(stock),
        ]
    )
    return changes.groupBy(*STOCK_KEY).agg(sum_or_zero("change").alias("quantity"))


def with_quantity_after(stock: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the stock quantity before and after each entry. ``quantity_before`` is null for a new stock row."""
    changes = entries.withColumn("change", F.expr(_SIGNED_QUANTITY))
    opening_balances = stock.selectExpr(*STOCK_KEY, "quantity AS change")
    history = OrderedGroups.of(
        union_by_name([changes, opening_balances]), STOCK_KEY, ["ledger_id"]
    )
    return (
        history.running(quantity_after=total("change"), step=row_count())
        .rows.where("ledger_id IS NOT NULL")
        .withColumn(
            "quantity_before",
            F.expr(
                f"if(step > 1, CAST(quantity_after - change AS {TOTAL_TYPE}), NULL)"
            ),
        )
        .drop("change", "step")
    )


def with_open_units_after(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``open_batch_qty_after``, the units remaining in the stock row's batches after each entry."""
    changes = entries.withColumn("change", F.expr(_SIGNED_QUANTITY))
    opening_balances = open_batches(batches).selectExpr(
        *STOCK_KEY, "remaining_qty AS change"
    )
    history = OrderedGroups.of(
        union_by_name([changes, opening_balances]), STOCK_KEY, ["ledger_id"]
    )
    return (
        history.running(surplus=total("change"))
        .running(lowest_surplus=min_value("surplus"))
        .rows.where("ledger_id IS NOT NULL")
        .withColumn(
            "open_batch_qty_after",
            F.expr(f"CAST(surplus - least(lowest_surplus, 0) AS {TOTAL_TYPE})"),
        )
        .drop("change", "surplus", "lowest_surplus")
    )


def apply_entries_to_batches(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the final state of each batch that the entries create or consume from."""
    changed_layers = final_layers(_build_batch_queue(batches, entries)).rows.where(
        "movement_id IS NOT NULL OR remaining_qty < change"
    )
    balances = changed_layers.selectExpr(
        "batch_id", "remaining_qty", "consumed_at AS emptied_at"
    )
    all_batches = _with_new_batches(batches, entries)
    return (
        all_batches.drop("remaining_qty")
        .join(balances, "batch_id")
        .withColumn(
            "consumed_at", F.expr("if(remaining_qty = 0, emptied_at, consumed_at)")
        )
        .select(*all_batches.columns)
    )


def build_booking_audit(
    stock: DataFrame, batches: DataFrame, entries: DataFrame
) -> DataFrame:
    """Build a stock audit record for every row-level change caused by booking the entries.

    Each entry inserts its ledger row (``step`` 1) and upserts its stock row (2). A receipt then
    inserts a batch, and an issue updates each batch that it consumes from (3).
    """
    ledger_image = F.struct(*COSTING_LEDGER.columns)
    new_batches = _build_new_batches(entries).withColumn(
        "created_at", F.col("received_at")
    )
    batch_image = F.struct(*STOCK_IN_BATCHES.columns)

    allocations = allocate_issues_to_layers(
        _build_batch_queue(batches, entries),
        ["batch_id"],
        ["movement_id", "created_at"],
    )
    batch_updates = lookup_join(
        allocations.rows.where("units > 0").selectExpr(
            "layer.batch_id",
            "issue.movement_id AS ledger_id",
            "issue.created_at",
            "units",
            "left_after",
        ),
        _with_new_batches(batches, entries).drop("ledger_id"),
        ["batch_id"],
    )
    before_image = batch_image.withField(
        "remaining_qty", F.expr(f"CAST(left_after + units AS {TOTAL_TYPE})")
    )
    after_image = batch_image.withField(
        "remaining_qty", F.col("left_after").cast(TOTAL_TYPE)
    ).withField("consumed_at", F.expr("if(left_after = 0, created_at, consumed_at)"))
    balances = with_quantity_after(stock, entries)
    return union_by_name(
        [
            _build_audit_rows(entries, 1, STOCK_MOVEMENTS.name, None, ledger_image),
            _build_audit_rows(
                balances,
                2,
                STOCK_AUDIT_TABLE_NAME,
                build_stock_image("quantity_before"),
                build_stock_image("quantity_after"),
            ),
            _build_audit_rows(new_batches, 3, STOCK_IN_BATCHES.name, None, batch_image),
            _build_audit_rows(
                batch_updates, 3, STOCK_IN_BATCHES.name, before_image, after_image
            ),
        ]
    )


def _build_audit_rows(
    df: DataFrame,
    step: int,
    table_name: str,
    before_image: Column | None,
    after_image: Column,
) -> DataFrame:
    return df.select(
        "ledger_id",
        F.lit(step).alias("step"),
        F.lit(table_name).alias("table_name"),
        (
            F.lit("INSERT")
            if before_image is None
            else infer_operation(before_image, after_image)
        ).alias("operation"),
        *STOCK_KEY,
        F.when(F.lit(table_name == STOCK_IN_BATCHES.name), F.col("batch_id")).alias(
            "batch_id"
        ),
        F.col("created_at").alias("changed_at"),
        (
            to_json_image(after_image)
            if before_image is None
            else row_data(before_image, after_image)
        ).alias("row_data"),
    )


def _build_batch_queue(batches: DataFrame, entries: DataFrame) -> OrderedGroups:
    legs = entries.selectExpr(
        "ledger_id AS movement_id",
        "movement_type = 'IN' AS is_credit",
        "batch_id",
        *STOCK_KEY,
        f"{_SIGNED_QUANTITY} AS change",
        "unit_cost",
        "created_at",
    )
    return build_layer_queue(batches, legs, drop_copies=False)


def _build_new_batches(entries: DataFrame) -> DataFrame:
    return entries.where("movement_type = 'IN'").selectExpr(
        "batch_id",
        *STOCK_KEY,
        "ledger_id AS movement_id",
        "quantity AS received_qty",
        "quantity AS remaining_qty",
        "unit_cost",
        "created_at AS received_at",
        "timestamp(NULL) AS consumed_at",
        "ledger_id",
    )


def _with_new_batches(batches: DataFrame, entries: DataFrame) -> DataFrame:
    return union_by_name([batches, _build_new_batches(entries)])
