"""Stock history reports derived from the ledger.

The stock card and stock-outs use posting order. The calendar reports use event time, so a back-dated
movement is assigned to the period in which it occurred and one with a null timestamp is excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tallyhouse.functions.times import to_utc_date, to_utc_month
from tallyhouse.model import STOCK_KEY
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ledger import (
    LEG_ORDER,
    order_legs_for_posting,
    explode_movement_legs,
    build_posting_legs,
    opening_legs,
    running_balances,
    leg_side_label,
)
from tallyhouse.operators.ordered import max_value, total
from tallyhouse.operators.turnover import with_turnover
from tallyhouse.settings import DEFAULTS, Settings


def stock_card(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the running balance of each stock row after every applied credit and debit."""
    return running_balances(stock, movements, "created_at").rows.select(
        "movement_id",
        leg_side_label(),
        *STOCK_KEY,
        "created_at",
        F.col("change").cast(AMOUNT_TYPE).alias("quantity_change"),
        "balance",
    )


def stockout_episodes(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each interval from a debit that depletes a stock row to the credit that restores a positive balance.

    An out-of-stock opening balance does not start an episode. The end is null if the row is never replenished.
    """
    movement_id = F.col("movement_id")
    created_at = F.col("created_at")
    is_start = F.expr("balance_before > 0 AND balance <= 0")
    is_end = F.expr("balance > 0")
    episode_legs = (
        running_balances(stock, movements, "created_at")
        .where("balance <= 0 OR balance_before <= 0")
        .running(start_movement_id=max_value(F.when(is_start, movement_id)))
        .where("start_movement_id IS NOT NULL")
    )
    return episode_legs.rows.groupBy(*STOCK_KEY, "start_movement_id").agg(
        F.max(F.when(is_start, created_at)).alias("started_at"),
        F.max(F.when(is_end, movement_id)).alias("end_movement_id"),
        F.max(F.when(is_end, created_at)).alias("ended_at"),
        F.min("balance").alias("lowest_balance"),
        F.count_if(~F.col("is_credit")).alias("n_debits"),
    )


def stock_rollforward(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Break down each closing balance by movement type, and report unapplied debits."""
    metrics = {
        "opening_qty": ("change", "movement_id IS NULL"),
        "received": ("change", "movement_type = 'IN'"),
        "issued": ("-change", "movement_type = 'OUT' AND applied"),
        "transferred_in": ("change", "movement_type = 'TRANSFER' AND is_credit"),
        "transferred_out": (
            "-change",
            "movement_type = 'TRANSFER' AND NOT is_credit AND applied",
        ),
        "adjusted": ("change", "movement_type = 'ADJUSTMENT' AND applied"),
        "lost_debits": ("-change", "NOT applied"),
        "closing_qty": ("change", "applied"),
    }
    agg_exprs = (
        sum_or_zero(F.expr(f"if({condition}, {units}, NULL)")).alias(name)
        for name, (units, condition) in metrics.items()
    )
    return (
        build_posting_legs(stock, movements, "movement_type")
        .rows.groupBy(*STOCK_KEY)
        .agg(*agg_exprs)
    )


def month_end_stock(
    stock: DataFrame, movements: DataFrame, first_month: date, n_months: int
) -> DataFrame:
    """Return the month-end quantity and net change of every stock row, including months without movements."""
    start = F.lit(first_month.replace(day=1))
    month_offset = F.months_between(to_utc_month("created_at"), start).cast("int")
    return _balance_per_period(
        _stock_changes_by_period(stock, movements, month_offset), STOCK_KEY, n_months
    ).select(
        *STOCK_KEY,
        F.last_day(F.add_months(start, F.col("period"))).alias("month_end"),
        "quantity",
        "net_change",
    )


def daily_utilization(
    stock: DataFrame,
    movements: DataFrame,
    warehouses: DataFrame,
    first_day: date,
    last_day: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the end-of-day stock and capacity utilization of each warehouse in ``warehouses``."""
    warehouse_ids = warehouses.select("warehouse_id")
    changes = _stock_changes_by_period(
        stock, movements, F.datediff(to_utc_date("created_at"), F.lit(first_day))
    )
    daily_balances = _balance_per_period(
        union_by_name([changes, warehouse_ids]),
        ["warehouse_id"],
        (last_day - first_day).days + 1,
    )
    return daily_balances.join(warehouse_ids, "warehouse_id", "left_semi").select(
        "warehouse_id",
        F.date_add(F.lit(first_day), F.col("period")).alias("date"),
        "quantity",
        safe_divide(F.col("quantity"), F.lit(settings.default_capacity)).alias(
            "utilization"
        ),
    )


def average_stock_turnover(
    stock: DataFrame, movements: DataFrame, year: int
) -> DataFrame:
    """Compute each product's annual turnover relative to its average end-of-day stock.

    Each change is weighted by the number of days it is in effect, which avoids generating a row per day.
    """
    first_day = date(year, 1, 1)
    n_days = (date(year + 1, 1, 1) - first_day).days
    changes = _stock_changes_by_period(
        stock,
        movements,
        F.datediff(to_utc_date("created_at"), F.lit(first_day)),
        "movement_type",
    )
    day_offset = F.col("period")
    change = F.col("change")
    days_in_effect = F.when(
        day_offset < n_days, n_days - F.greatest(day_offset, F.lit(0))
    )
    is_issue = (F.col("movement_type") == "OUT") & day_offset.between(0, n_days - 1)
    totals = changes.groupBy("product_id").agg(
        safe_divide(zero_if_null(F.sum(change * days_in_effect)), F.lit(n_days)).alias(
            "avg_quantity"
        ),
        sum_or_zero(F.when(is_issue, -change)).alias("issued"),
    )
    return with_turnover(totals, "issued", "avg_quantity")


def count_reconciliation(
    inventory: DataFrame, stock: DataFrame, movements: DataFrame
) -> DataFrame:
    """Reconcile each reported quantity with the ledger balance as of the time it was reported.

    Counts and legs are unioned into one timeline per stock row, which avoids a range join between
    each count and all earlier movements.
    """
    counts = drop_null_keys(
        inventory, "product_id", "site_id", "last_updated"
    ).selectExpr(
        "inventory_id",
        "product_id",
        "site_id AS warehouse_id",
        "quantity AS counted_qty",
        "last_updated AS moment",
    )
    legs = explode_movement_legs(movements, "created_at AS moment")
    book_balances = (
        order_legs_for_posting(
            union_by_name([counts, legs, opening_legs(stock)]), "inventory_id"
        )
        .where("movement_id IS NULL OR applied AND moment IS NOT NULL")
        .reordered(["moment", "inventory_id", *LEG_ORDER])
        .running(book_qty=total("change"))
    )
    return book_balances.rows.where("inventory_id IS NOT NULL").selectExpr(
        "inventory_id",
        "product_id",
        "warehouse_id AS site_id",
        "counted_qty",
        "book_qty",
        f"CAST(counted_qty - book_qty AS {TOTAL_TYPE}) AS variance",
    )


def _stock_changes_by_period(
    stock: DataFrame, movements: DataFrame, period: Column, *extra_columns: str
) -> DataFrame:
    """Return the applied legs with a ``period`` index, assigning opening stock to period -1."""
    legs = build_posting_legs(
        stock, movements, "created_at", *extra_columns
    ).rows.where("applied")
    return legs.withColumn(
        "period", F.when(F.col("movement_id").isNull(), -1).otherwise(period)
    )


def _balance_per_period(
    changes: DataFrame, keys: Sequence[str], n_periods: int
) -> DataFrame:
    """Return the closing ``quantity`` and ``net_change`` for every key and period, starting at period 0.

    Changes are pre-aggregated by period, so each window partition holds at most ``n_periods`` + 2 rows.
    Balances are then forward-filled across periods without changes.
    """
    clamped_period = F.expr(
        f"greatest(-1, least(coalesce(period, {n_periods}), {n_periods})) AS moved_in"
    )
    window = Window.partitionBy(*keys).orderBy("moved_in")
    intervals = (
        changes.groupBy(*keys, clamped_period)
        .agg(sum_or_zero("change").alias("change"))
        .withColumns(
            {
                "balance": F.sum("change").over(window),
                "is_first": F.row_number().over(window) == 1,
                "next_move": F.lead("moved_in", 1, n_periods).over(window),
            }
        )
    )
    periods = intervals.where("is_first OR moved_in < next_move").selectExpr(
        "*", "explode(sequence(if(is_first, -1, moved_in), next_move - 1)) AS period"
    )
    return periods.where("period >= 0").selectExpr(
        *keys,
        "period",
        f"CAST(if(period >= moved_in, balance, 0) AS {TOTAL_TYPE}) AS quantity",
        "if(period = moved_in, change, 0) AS net_change",
    )
