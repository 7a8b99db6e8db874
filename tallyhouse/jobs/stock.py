"""Maintain the stock table: one row per product and warehouse, each with a surrogate key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.model import PRODUCTS, STOCK, STOCK_KEY, WAREHOUSES
from tallyhouse.operators.integrity import apply_defaults, cast_to_schema
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.numbering import assign_ids, with_row_number
from tallyhouse.session import checkpoint, discarding_intermediates, materialize
from tallyhouse.sources.store import TableStore, Upsert


def read_affected_stock(store: TableStore, movement_legs: DataFrame) -> DataFrame:
    """Read only the stock rows that match the product and warehouse of a movement leg."""
    return materialize(
        store.read_touched(
            STOCK.name, checkpoint(movement_legs.select(*STOCK_KEY).distinct())
        )
    )


def build_stock_upsert(
    store: TableStore, opening_df: DataFrame, closing_df: DataFrame, as_of: datetime
) -> Upsert:
    """Build the upsert that updates the stored ``opening_df`` rows to their values in ``closing_df``.

    Rows found only in ``closing_df`` are inserted with new ids and defaults for the remaining columns.
    """
    unchanged_aggs = (
        F.min_by(name, STOCK.key).alias(name)
        for name in opening_df.columns
        if name not in closing_df.columns
    )
    unchanged_df = opening_df.groupBy(*STOCK_KEY).agg(*unchanged_aggs)
    joined_df = materialize(closing_df.join(unchanged_df, STOCK_KEY, "left"))
    inserts_df = joined_df.where(f"{STOCK.key} IS NULL").select(*closing_df.columns)
    last_id = store.last_id(STOCK.name, STOCK.key)
    n_inserts = inserts_df.count()
    inserts_df = with_row_number(inserts_df, STOCK_KEY, STOCK.key, last_id)
    upsert_df = union_by_name(
        [
            joined_df.where(f"{STOCK.key} IS NOT NULL"),
            apply_defaults(inserts_df, STOCK, as_of),
        ]
    )
    return Upsert(
        upsert_df.withColumn("updated_at", timestamp_literal(as_of)),
        STOCK_KEY,
        last_id + n_inserts,
    )


@discarding_intermediates()
def append_stock_rows(
    store: TableStore, pairs: DataFrame, as_of: datetime
) -> DataFrame:
    """Insert an empty stock row for each pair of a known product and warehouse that does not have one.

    New rows inherit their product's reorder point and are assigned ids in product and warehouse order.
    Returns the inserted rows.
    """
    stock = store.read(STOCK.name)
    missing_df = (
        pairs.select(*STOCK_KEY)
        .distinct()
        .join(store.read(WAREHOUSES.name), "warehouse_id", "left_semi")
        .join(stock, STOCK_KEY, "left_anti")
        .join(
            store.read(PRODUCTS.name).select("product_id", "reorder_point"),
            "product_id",
        )
    )
    inserts_df = assign_ids(stock, materialize(missing_df), STOCK.key, STOCK_KEY)
    stock_append = store.prepare_append(
        STOCK.name, cast_to_schema(apply_defaults(inserts_df, STOCK, as_of), STOCK)
    )
    store.commit({STOCK.name: stock_append})
    return stock_append.rows
