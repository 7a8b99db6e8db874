"""Tests for constraints, defaults, the category hierarchy, and the load and delete jobs that enforce them."""

from __future__ import annotations

import random
from datetime import date

import pytest
from tallyhouse.jobs.stock import append_stock_rows
from tallyhouse.model import PRODUCTS, WAREHOUSES
from tallyhouse.operators import integrity
from tallyhouse.sources.store import Replace
from tests.comparison import collect_tuples
from tests.frames import utc_timestamp, make_df, make_stock_df

NOW = utc_timestamp("2026-01-01 23:30")


def test_nulls_violate_only_not_null_constraints_and_are_not_duplicates(spark):
    products = make_df(
        spark,
        PRODUCTS,
        [(1, "📦" * 100, "name"), (2, None, "name", None, None, -1), (3, None, "")],
    )
    assert collect_tuples(
        integrity.check_violations(products, PRODUCTS),
        "record_id",
        "column_name",
        "rule",
    ) == [
        (2, "purchase_price", "check"),
        (2, "sku", "not_null"),
        (3, "sku", "not_null"),
    ]
    assert integrity.unique_violations(products, "products", ["sku"]).isEmpty()


def test_append_stock_rows_is_idempotent(spark, store):
    tables = {
        "products": make_df(
            spark, PRODUCTS, [{"product_id": 1, "reorder_point": 4}, {"product_id": 2}]
        ),
        "warehouses": make_df(spark, WAREHOUSES, [(1,), (2,)]),
        "stock": make_stock_df(spark, (1, 1, 5)),
    }
    store.commit({name: Replace(df) for name, df in tables.items()})
    pairs = make_df(
        spark,
        "product_id bigint, warehouse_id bigint",
        [(2, 1), (1, 2), (1, 2), (1, 1), (1, 9), (None, 1)],
    )
    append_stock_rows(store, pairs, NOW)
    assert append_stock_rows(store, pairs, NOW).isEmpty()
    columns = ("stock_id", "product_id", "warehouse_id", "quantity", "reorder_point")
    assert collect_tuples(store.read("stock"), *columns) == [
        (1, 1, 1, 5, None),
        (2, 1, 2, 0, 4),
        (3, 2, 1, 0, None),
    ]
