"""Turnover, days on hand and dead stock, from cleaned inventory and feed movements.

Both inputs are aggregated before they are joined, so the join is one-to-one regardless of
product skew.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, safe_divide, sum_or_zero
from tallyhouse.functions.times import to_utc, days_before, timestamp_literal
from tallyhouse.operators.cleaning import (
    drop_null_keys,
    is_outbound,
    with_default_amounts,
    with_default_sites,
)
from tallyhouse.settings import DAYS_PER_YEAR, DEFAULTS, Settings


def product_inventory(inventory: DataFrame) -> DataFrame:
    """Return each product's total quantity, unweighted mean cost and value (quantity times cost) across all sites."""
    totals = (
        drop_null_keys(with_default_amounts(inventory), "product_id")
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("quantity"),
            safe_divide(F.sum("unit_cost"), F.count("unit_cost")).alias("unit_cost"),
        )
    )
    return totals.withColumn(
        "inventory_value", F.col("quantity") * zero_if_null("unit_cost")
    )


def product_activity(movements: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each product's outbound units and the timestamp of its latest movement of any type."""
    return movements.groupBy("product_id").agg(
        *_activity_aggs(is_outbound(movements, settings))
    )


def dead_stock_report(
    inventory: DataFrame,
    movements: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report stock, outbound units and days since the last movement for each product in inventory.

    A product with no movements has a null age and is not flagged as dead stock.
    """
    joined = product_inventory(inventory).join(
        product_activity(movements, settings), "product_id", "left"
    )
    return joined.withColumns(
        {
            "cogs_quantity": zero_if_null("cogs_quantity"),
            "days_since_last_movement": days_before(as_of, "last_movement"),
            "dead_stock": _is_dead_stock(as_of, settings),
        }
    )


def inventory_summary(
    inventory: DataFrame,
    movements: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return stock, value, turnover, days on hand and the dead-stock flag for each product in inventory."""
    report = dead_stock_report(inventory, movements, as_of, settings)
    return with_turnover(report, "cogs_quantity", "quantity").select(
        "product_id",
        "quantity",
        "inventory_value",
        "turnover_ratio",
        "doh",
        "dead_stock",
    )


def site_turnover(
    inventory: DataFrame,
    movements: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute turnover, days on hand and the dead-stock flag per product and site.

    Units sold are attributed to the source site. For dead stock, a movement counts as activity at both
    its source and its destination.
    """
    keys = ["product_id", "site_id"]
    on_hand = (
        drop_null_keys(with_default_amounts(inventory), *keys)
        .groupBy(*keys)
        .agg(sum_or_zero("quantity").alias("quantity"))
    )
    endpoints = with_default_sites(movements).select(
        "*", F.posexplode(F.array("from_site", "to_site")).alias("end", "site_id")
    )
    is_sold = is_outbound(movements, settings) & (F.col("end") == 0)
    activity = (
        drop_null_keys(endpoints, "site_id")
        .groupBy(*keys)
        .agg(*_activity_aggs(is_sold))
    )
    joined = on_hand.join(activity, keys, "left").withColumn(
        "cogs_quantity", zero_if_null("cogs_quantity")
    )
    return with_turnover(joined, "cogs_quantity", "quantity").select(
        *keys,
        "quantity",
        "cogs_quantity",
        "turnover_ratio",
        "doh",
        _is_dead_stock(as_of, settings).alias("dead_stock"),
    )


def with_turnover(df: DataFrame, sold_col: str, on_hand_col: str) -> DataFrame:
    """Add ``turnover_ratio``, units sold per unit on hand, and ``doh``, the days of stock on hand.

    Each is null unless its divisor is positive.
    """
    turnover = safe_divide(F.col(sold_col), F.col(on_hand_col))
    return df.withColumns(
        {"turnover_ratio": turnover, "doh": safe_divide(F.lit(DAYS_PER_YEAR), turnover)}
    )


def _activity_aggs(is_sold: Column) -> list[Column]:
    return [
        sum_or_zero(F.when(is_sold, F.col("quantity"))).alias("cogs_quantity"),
        F.max("modified_date").alias("last_movement"),
    ]


def _is_dead_stock(as_of: datetime, settings: Settings) -> Column:
    cutoff = timestamp_literal(to_utc(as_of) - timedelta(days=settings.dead_stock_days))
    return (F.col("last_movement") < cutoff).eqNullSafe(True)
