"""Site capacity utilization and transfer volumes between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide, sum_or_zero
from tallyhouse.operators.cleaning import (
    drop_null_keys,
    with_default_amounts,
    with_default_sites,
)
from tallyhouse.settings import DEFAULTS, Settings

WHOLE_NETWORK = "ALL"


def site_utilization(
    inventory: DataFrame,
    settings: Settings = DEFAULTS,
    capacities: DataFrame | None = None,
) -> DataFrame:
    """Compute the ratio of stock to capacity per site, not capped at 1.

    ``capacities`` holds ``site_id`` and ``capacity`` for the sites that override the default.
    If the inventory has no site column, return one row for the whole network.
    """
    quantity = sum_or_zero("quantity").alias("quantity")
    capacity = F.lit(settings.default_capacity)
    if "site_id" not in inventory.columns:
        sites = with_default_amounts(inventory).agg(
            F.lit(WHOLE_NETWORK).alias("site_id"), quantity
        )
    else:
        sites = (
            drop_null_keys(with_default_amounts(inventory), "site_id")
            .groupBy("site_id")
            .agg(quantity)
        )
        if capacities is not None:
            sites = sites.join(
                capacities.select("site_id", "capacity"), "site_id", "left"
            )
            capacity = F.coalesce("capacity", capacity)
    return sites.withColumns(
        {
            "capacity": capacity.cast("bigint"),
            "utilization": safe_divide(F.col("quantity"), capacity),
        }
    )


def transfer_lanes(movements: DataFrame) -> DataFrame:
    """Sum the quantity moved per source and destination site, across all movement types."""
    return (
        drop_null_keys(
            with_default_sites(movements), "from_site", "to_site", "quantity"
        )
        .groupBy(F.col("from_site").alias("src"), F.col("to_site").alias("dst"))
        .agg(sum_or_zero("quantity").alias("quantity"))
    )


def warehouse_summary(
    inventory: DataFrame,
    movements: DataFrame,
    settings: Settings = DEFAULTS,
    capacities: DataFrame | None = None,
) -> DataFrame:
    """Return each site's utilization, with one row per outgoing lane or a single row if it has none.

    If the inventory has no site column, return only the network-wide utilization.
    """
    sites = site_utilization(inventory, settings, capacities)
    if "site_id" not in inventory.columns:
        return sites
    lanes = transfer_lanes(movements).withColumnRenamed("quantity", "transfer_quantity")
    return sites.join(lanes, F.col("site_id") == F.col("src"), "left")
