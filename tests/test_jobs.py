"""Tests for the output and idempotency of the batch jobs that maintain stored tables."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse.jobs import costing, feeds, posting
from tallyhouse.model import STOCK_IN_BATCHES, STOCK_MOVEMENTS
from tallyhouse.operators import valuation
from tallyhouse.operators.ledger import RejectedMovementError
from tallyhouse.plans.costing import costing_audit_log
from tallyhouse.sources.store import Replace
from tests import replay
from tests.comparison import collect_dicts, collect_tuples
from tests.frames import (
    utc_timestamp,
    make_batches_df,
    make_df,
    make_movements_df,
    make_stock_df,
)

NOW = utc_timestamp("2026-01-01")


def test_posting_writes_ledger_stock_quarantine_and_log_exactly_once(spark, store):
    store.commit({"stock": Replace(make_stock_df(spark, (1, 1, 10), (2, 1, 3)))})
    movements = make_movements_df(
        spark,
        ("OUT", 4, 2),
        ("TRANSFER", 3, 1, 2),
        ("RETURN", 1, None, 1),
        ("OUT", 1, 2),
    )
    with pytest.raises(RejectedMovementError):
        posting.post_movements(store, movements, NOW, strict=True)
    assert posting.LEDGER not in store.refresh()

    posting.post_movements(store, movements.where("movement_id <= 3"), NOW)
    posting.post_movements(store, movements.union(movements), NOW)

    columns = (
        "stock_id",
        "warehouse_id",
        "quantity",
        "reorder_point",
        "last_movement_at",
        "created_at",
        "updated_at",
    )
    assert collect_tuples(store.read("stock"), *columns) == [
        (1, 1, 7, None, utc_timestamp("2024-01-02"), None, NOW),
        (2, 1, 3, None, None, None, None),
        (3, 2, 2, 0, utc_timestamp("2024-01-04"), NOW, NOW),
    ]
    assert collect_tuples(store.read(posting.LEDGER)) == collect_tuples(
        movements.where("movement_id <> 3")
    )
    assert collect_tuples(
        store.read(posting.REJECTED), "movement_id", "reject_reason"
    ) == [(3, "bad_type")]
    log = collect_tuples(
        store.read(posting.MOVEMENT_LOG), "record_id", "operation", "diff"
    )
    assert [entry[:2] for entry in log] == [(1, "INSERT"), (2, "INSERT"), (4, "INSERT")]
    assert list(json.loads(log[0][2])["new"]) == STOCK_MOVEMENTS.columns


def test_costing_records_and_values_receipts_issue_and_transfer(spark, store):
    store.commit(
        {
            "stock": Replace(make_stock_df(spark)),
            costing.BATCHES: Replace(make_batches_df(spark)),
        }
    )
    # The second receipt is backdated, but a later run must still consume it after the first.
    requests = make_df(
        spark,
        STOCK_MOVEMENTS,
        [
            (
                11,
                None,
                1,
                None,
                1,
                100,
                "IN",
                5,
                "first",
                "PO",
                1001,
                None,
                "2024-01-02",
            ),
            (12, None, 1, None, 1, 50, "IN", 6, None, "PO", 1002, None, "2024-01-01"),
            (
                13,
                None,
                1,
                1,
                None,
                60,
                "OUT",
                None,
                None,
                "SO",
                2001,
                None,
                "2024-01-03",
            ),
            (
                14,
                None,
                1,
                1,
                2,
                20,
                "TRANSFER",
                None,
                None,
                None,
                None,
                None,
                "2024-01-04",
            ),
            (15, None, 1, 1, None, 20, "TRANSFER"),
        ],
    )
    costing.record_movements(store, requests)
    costing.book(store, requests)

    columns = (
        "ledger_id",
        "request_id",
        "warehouse_id",
        "movement_type",
        "quantity",
        "unit_cost",
    )
    assert collect_tuples(
        store.read(costing.LEDGER), *columns, "reference_id", "notes"
    ) == [
        (1, 11, 1, "IN", 100, 5, 1001, "first"),
        (2, 12, 1, "IN", 50, 6, 1002, None),
        (3, 13, 1, "OUT", 60, None, 2001, None),
        (4, 14, 1, "OUT", 20, None, None, None),
        (5, 14, 2, "IN", 20, None, None, None),
    ]
    stock = store.read("stock")
    batches = store.read(costing.BATCHES)
    assert collect_tuples(batches, "movement_id", "received_qty", "remaining_qty") == [
        (1, 100, 20),
        (2, 50, 50),
        (5, 20, 20),
    ]
    assert batches.select("batch_id").distinct().count() == 3
    assert collect_tuples(valuation.stock_value(stock, batches, "FIFO")) == [
        (1, 1, 70, 400),
        (1, 2, 20, 0),
    ]
    assert collect_tuples(valuation.stock_value(stock, batches, "AVG")) == [
        (1, 1, 70, 800),
        (1, 2, 20, 0),
    ]


def test_replaying_costing_audit_log_reproduces_closing_tables(
    spark, awkward, awkward_dir
):
    log = sorted(
        collect_dicts(costing_audit_log(spark, awkward_dir)),
        key=lambda row: (row["ledger_id"], row["step"]),
    )
    balances = replay.balances(awkward["stock"])
    remaining_by_batch = {
        row["batch_id"]: row["remaining_qty"] for row in awkward["stock_in_batches"]
    }
    for row in log:
        data = json.loads(row["row_data"], parse_float=Decimal)
        old, new = (
            (data["old"], data["new"]) if row["operation"] == "UPDATE" else ({}, data)
        )
        if row["table_name"] == "stock_current":
            assert old.get("quantity") == balances.get(
                (new["product_id"], new["warehouse_id"])
            )
            balances[new["product_id"], new["warehouse_id"]] = new["quantity"]
        elif row["table_name"] == "stock_in_batches":
            assert list(new) == STOCK_IN_BATCHES.columns
            assert old.get("remaining_qty") == remaining_by_batch.get(new["batch_id"])
            remaining_by_batch[new["batch_id"]] = new["remaining_qty"]

    movements = [
        row
        for row in awkward["stock_movements"]
        if row["movement_type"] != "ADJUSTMENT"
    ]
    legs = list(replay.iter_legs(movements))
    expected_balances = replay.balances(awkward["stock"])
    for _, key, change in legs:
        expected_balances[key] = expected_balances.get(key, 0) + change
    assert balances == expected_balances

    layers, issues = replay.replay_cost_layers(awkward["stock_in_batches"], movements)
    new_layer_balances = [layer.left for layer in layers if layer.origin == "movement"]
    assert (
        list(remaining_by_batch.values())[len(awkward["stock_in_batches"]) :]
        == new_layer_balances
    )
    assert all(
        remaining_by_batch[layer.number] == layer.left
        for layer in layers
        if layer.origin == "batch"
    )
    assert Counter(row["table_name"] for row in log) == {
        "stock_movements": len(legs),
        "stock_current": len(legs),
        "stock_in_batches": len(new_layer_balances)
        + sum(issue.n_layers for issue in issues),
    }


def test_late_arriving_older_version_does_not_overwrite_newer(spark, store):
    schema = "line_no bigint, movement_id bigint, product_id bigint, quantity string, modified_date string"
    first = make_df(
        spark,
        schema,
        [(1, 7, 1, "1", "2025-02-01"), (2, 8, 1, "1", None), (3, None, 1, "1", None)],
    )
    second = make_df(
        spark,
        schema,
        [(4, 7, 1, "1", "2025-01-01"), (5, 8, 1, "1", None), (6, None, 1, "1", None)],
    )
    for batch in (first, second, first):
        feeds.merge_corrections(store, batch)
    assert collect_tuples(store.read(feeds.CURRENT_MOVEMENTS), "line_no") == [
        (1,),
        (3,),
        (5,),
        (6,),
    ]
