"""Deterministically ordered table previews and listings for manual inspection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.images import to_json_image
from tallyhouse.functions.numbers import AMOUNT_TYPE
from tallyhouse.model import STOCK, STOCK_IN_BATCHES, STOCK_MOVEMENTS, Table
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordered import OrderedGroups, row_count
from tallyhouse.session import run_concurrently

PREVIEW_ROWS = 10


def preview(
    sections: Mapping[str, tuple[DataFrame, Sequence[str]]], n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` of each section in key order, with each row serialized as JSON."""

    def preview_section(
        section: str, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        entry = F.struct(
            *keys,
            F.concat_ws(",", *(F.col(key).cast("string") for key in keys)).alias(
                "row_key"
            ),
            to_json_image(F.struct("*")).alias("row_json"),
        )
        top_rows = rows.orderBy(*keys).limit(n_rows).select(entry.alias("entry"))
        return top_rows.selectExpr(
            "posexplode(sort_array(collect_list(entry))) AS (index, entry)"
        ).select(
            F.lit(section).alias("section"),
            F.expr("index + 1 AS position"),
            "entry.row_key",
            "entry.row_json",
        )

    return union_by_name(
        preview_section(section, rows, keys)
        for section, (rows, keys) in sections.items()
    )


def ledger_listing(
    stock: DataFrame, batches: DataFrame, movements: DataFrame
) -> DataFrame:
    """List stock ordered by warehouse and product, and batches and movements by id, numbering each table from 1."""
    tasks = [
        partial(
            _build_table_listing,
            stock,
            STOCK,
            "quantity",
            ["warehouse_id", "product_id"],
        ),
        partial(_build_table_listing, batches, STOCK_IN_BATCHES, "remaining_qty"),
        partial(
            _build_table_listing,
            movements,
            STOCK_MOVEMENTS,
            "quantity",
            drop_copies=True,
        ),
    ]
    return union_by_name(run_concurrently(stock.sparkSession, tasks))


def _build_table_listing(
    rows: DataFrame,
    table: Table,
    quantity: str,
    order: Sequence[str] = (),
    drop_copies: bool = False,
) -> DataFrame:
    projected = rows.select(*dict.fromkeys([table.key, "product_id", quantity, *order]))
    numbered = OrderedGroups.of(
        projected, [], [*order, table.key], drop_copies
    ).running(position=row_count())
    return numbered.rows.selectExpr(
        f"'{table.name}' AS table_name",
        "position",
        f"{table.key} AS record_id",
        "product_id",
        f"CAST({quantity} AS {AMOUNT_TYPE}) AS quantity",
    )
