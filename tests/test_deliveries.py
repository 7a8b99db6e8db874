"""Tests for requests without ids, posting with constraint checks, corrections, append loads and purges."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import corrections, costing, posting
from tallyhouse.jobs.deliveries import Delivery
from tallyhouse.model import PRODUCTS, WAREHOUSES
from tallyhouse.sources.store import Replace, TableStore
from tests.comparison import collect_tuples
from tests.frames import (
    utc_timestamp,
    make_batches_df,
    make_df,
    make_movements_df,
    make_stock_df,
)

NOW = utc_timestamp("2026-01-01")
REQUESTS_SCHEMA = "product_id int, movement_type string, quantity int, from_warehouse_id int, to_warehouse_id int, line int"
STAGED_LINES_SCHEMA = (
    "pod_id int, purchase_order_id int, product_id string, quantity double"
)
STAGED_PRODUCTS_SCHEMA = (
    "product_id bigint, sku string, name string, purchase_price string"
)


@pytest.fixture
def books(spark, store) -> TableStore:
    """Return a store seeded with product 1, warehouses 1 and 2, and no stock."""
    tables = {
        "stock": make_stock_df(spark),
        costing.BATCHES: make_batches_df(spark),
        "products": make_df(spark, PRODUCTS, [(1, "A", "a")]),
        "warehouses": make_df(spark, WAREHOUSES, [(1,), (2,)]),
    }
    store.commit({name: Replace(df) for name, df in tables.items()})
    return store


@pytest.mark.parametrize(
    ("job", "ledger"),
    [(posting.post_movements, posting.LEDGER), (costing.book, costing.LEDGER)],
)
def test_ingest_batch_is_idempotent_and_keeps_duplicate_requests_without_ids(
    spark, books, job, ledger
):
    requests = make_df(
        spark,
        REQUESTS_SCHEMA,
        [(1, "IN", 100, None, 1), (1, "IN", 100, None, 1), (1, "OUT", 60, 1)],
    )
    for batch_name, expected_qty in (
        ("monday", 140),
        ("monday", 140),
        ("tuesday", 280),
    ):
        job(books, requests, as_of=NOW, delivery=Delivery(batch_name))
        assert collect_tuples(books.read("stock"), "quantity", "reserved_quantity") == [
            (expected_qty, 0)
        ]
    assert [row[0] for row in collect_tuples(books.read(ledger))] == [1, 2, 3, 4, 5, 6]

    for invalid_requests, expected_error in [
        (requests, "need a Delivery"),
        (requests.withColumn("movement_id", F.lit(None)), "is null"),
        (requests.withColumn("movement_id", F.lit(2)), "handed out"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            job(books, invalid_requests, as_of=NOW)


def test_requests_without_ids_are_applied_in_line_order(spark, books):
    requests = [
        (1, "TRANSFER", 20, 1, 2, 4),
        (1, "OUT", 60, 1, None, 3),
        (1, "IN", 50, None, 1, 2),
        (1, "IN", 100, None, 1, 1),
    ]
    costing.book(
        books,
        make_df(spark, REQUESTS_SCHEMA, requests),
        delivery=Delivery("calls", order=["line"]),
    )
    assert collect_tuples(books.read("stock"), "warehouse_id", "quantity") == [
        (1, 70),
        (2, 20),
    ]
    batches = collect_tuples(
        books.read(costing.BATCHES), "batch_id", "received_qty", "remaining_qty"
    )
    assert batches == [(1, 100, 20), (2, 50, 50), (3, 20, 20)]


def test_constraints_reject_entire_transfer_and_unknown_warehouse_even_if_unused(
    spark, books
):
    movements = make_movements_df(
        spark,
        ("IN", 9, None, 1),
        ("TRANSFER", 1, 1, 7),
        ("IN", 1, 7, 1),
        ("IN", 1, 7, 1),
        ("IN", 1, 7, 1),
    )
    movements = movements.withColumns(
        {
            "product_id": F.expr("if(movement_id > 3, 2, 1)"),
            "created_by": F.expr("repeat(' ', int(251 + movement_id))"),
        }
    )
    posting.post_movements(books, movements, NOW, constraints=True)
    expected_reasons = [
        (2, "unknown_warehouse"),
        (3, "unknown_warehouse"),
        (4, "unknown_product"),
        (5, "too_long"),
    ]
    assert (
        collect_tuples(books.read(posting.REJECTED), "movement_id", "reject_reason")
        == expected_reasons
    )
    assert collect_tuples(books.read("stock"), "warehouse_id", "quantity") == [(1, 9)]


def test_corrections_are_logged_once_and_do_not_change_stock(spark, books):
    movements = make_movements_df(spark, ("IN", 10, None, 1), ("OUT", 3, 1))
    posting.post_movements(books, movements, NOW)
    updates = make_df(spark, "movement_id bigint, quantity int", [(1, 12), (9, 1)])
    for _ in range(2):
        corrections.update_movements(books, updates, "recount", NOW)
        corrections.delete_movements(
            books, movements.where("movement_id = 2"), "mistake", NOW
        )
    with pytest.raises(ValueError, match="bad_quantity"):
        corrections.update_movements(
            books, updates.withColumn("quantity", F.lit(0)), "to nothing", NOW
        )
    posting.post_movements(books, movements, NOW)

    assert collect_tuples(books.read(posting.LEDGER), "movement_id", "quantity") == [
        (1, 12)
    ]
    assert collect_tuples(books.read("stock"), "quantity") == [(7,)]
    log = collect_tuples(
        books.read(corrections.CORRECTION_LOG),
        "audit_id",
        "operation",
        "record_id",
        "diff",
    )
    assert [entry[:3] for entry in log] == [(1, "UPDATE", 1), (2, "DELETE", 2)]
    quantities = [
        {
            side: row_image["quantity"]
            for side, row_image in json.loads(entry[3]).items()
        }
        for entry in log
    ]
    assert quantities == [{"old": 10, "new": 12}, {"old": 3}]
