"""Tests for how much data the jobs read and how many passes they make."""

from __future__ import annotations

import random

import pytest

from tallyhouse.jobs.orders import merge_changes
from tallyhouse.jobs.posting import post_movements
from tallyhouse.model import PURCHASE_ORDER_CHANGES, PURCHASE_ORDERS, STOCK_MOVEMENTS
from tallyhouse.operators import tracing
from tallyhouse.operators.integrity import apply_defaults
from tallyhouse.sources.store import Replace
from tallyhouse.streaming.feeds import add_to_daily_totals
from tests import replay
from tests.comparison import assert_rows_equal, collect_dicts
from tests.event_log import counting_rows, counting_shuffled_rows
from tests.frames import utc_timestamp, make_batches_df, make_df, make_stock_df

N_STORED_ROWS = 100_000


def post(store, keys, batch: int) -> None:
    columns = (
        "id AS product_id",
        "1 AS to_warehouse_id",
        "'IN' AS movement_type",
        "1 AS quantity",
    )
    post_movements(
        store, keys.selectExpr(f"id + {batch * N_STORED_ROWS} AS movement_id", *columns)
    )


def merge(store, keys, batch: int) -> None:
    operation = "UPDATE" if batch else "INSERT"
    feed = keys.selectExpr(
        f"id + {batch * N_STORED_ROWS} AS change_id",
        f"'{operation}' AS operation",
        "id AS purchase_order_id",
    )
    merge_changes(
        store, apply_defaults(feed, PURCHASE_ORDER_CHANGES, utc_timestamp("2026-01-01"))
    )


def add_up(store, keys, batch: int) -> None:
    lines = keys.selectExpr(
        "id AS product_id",
        "timestamp_seconds(id % 701 * 86400) AS modified_date",
        "1 AS quantity",
    )
    add_to_daily_totals(store, lines, batch)


@pytest.mark.parametrize("apply", [post, merge, add_up])
def test_sparse_update_reads_small_fraction_of_stored_rows(
    spark, store, tmp_path, apply
):
    store.commit(
        {
            "stock": Replace(make_stock_df(spark)),
            "purchase_orders": Replace(make_df(spark, PURCHASE_ORDERS)),
        }
    )
    apply(store, spark.range(N_STORED_ROWS), 0)
    with counting_rows(spark, tmp_path) as rows_read:
        apply(store, spark.range(5, N_STORED_ROWS, N_STORED_ROWS // 10), 1)
    assert 0 < rows_read.total() < N_STORED_ROWS / 10


def test_deduplication_skips_shuffle_for_ids_above_stored_max(spark, store, tmp_path):
    store.commit({"ledger": Replace(spark.range(0, 1000, 2))})
    with counting_shuffled_rows(spark, tmp_path) as rows_shuffled:
        new_rows = store.unseen(
            spark.range(0, 500_000, numPartitions=1), "id", "ledger"
        )
        assert tuple(
            new_rows.selectExpr(
                "count(*)", "count_if(id < 1000 AND id % 2 = 1)"
            ).first()
        ) == (499_500, 500)
    assert rows_shuffled.total() < 50_000


@pytest.mark.parametrize(("n_transfers", "mixes"), [(100_000, False), (3000, True)])
def test_transfer_chain_pass_count_is_logarithmic_in_slice_count(
    spark, small_slices, monkeypatch, n_transfers, mixes
):
    rng = random.Random(0)
    rows = [
        (warehouse, None, 1, None, warehouse, 20, "IN", warehouse + 1)
        for warehouse in range(48 if mixes else 1)
    ]
    for step in range(n_transfers):
        transfer = (
            (rng.randrange(48), rng.randrange(48), rng.randint(1, 15))
            if mixes
            else (step % 48, (step + 1) % 48, 20)
        )
        rows.append((100 + step, None, 1, *transfer, "TRANSFER"))
    movements = make_df(spark, STOCK_MOVEMENTS, rows)
    slices_by_pass = []
    original_scan = tracing._scan

    def scan_spy(df, group_cols, *args):
        slices_by_pass.append(df.select(*group_cols).distinct().count())
        return original_scan(df, group_cols, *args)

    monkeypatch.setattr(tracing, "FAN_IN", 8)
    monkeypatch.setattr(tracing, "_scan", scan_spy)
    movement_records = collect_dicts(movements)
    assert_rows_equal(
        tracing.receipt_trace(movements), replay.reached_warehouses(movement_records)
    )
    assert max(slices_by_pass) > 50 and len(slices_by_pass) <= 4

    slices_by_pass.clear()
    costs = tracing.carried_transfer_costs(make_batches_df(spark), movements).select(
        "movement_id", "carried_value"
    )
    _, issues = replay.replay_cost_layers([], movement_records, carry_costs=True)
    assert_rows_equal(
        costs, [(issue.movement["movement_id"], float(issue.value)) for issue in issues]
    )
    assert max(slices_by_pass) > 50 and len(slices_by_pass) <= 8
