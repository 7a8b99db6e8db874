"""Tests for movement validation, posting and history reports."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.model import PRODUCTS
from tallyhouse.operators import history, ledger, reorder
from tests.comparison import collect_tuples
from tests.frames import utc_timestamp, make_df, make_movements_df, make_stock_df


def test_reject_reason_is_first_failed_rule(spark):
    cases = {
        ("RETURN", 0, None, None): "bad_type",
        ("in", 1, None, 1): "bad_type",
        ("IN", 0, None, None): "bad_quantity",
        ("IN", 1, 1, None): "no_warehouse",
        ("OUT", 1, None, 1): "no_warehouse",
        ("TRANSFER", 1, 1, None): "no_warehouse",
        ("ADJUSTMENT", 1, None, None): "no_warehouse",
        ("ADJUSTMENT", 1, 1, None): None,
        ("TRANSFER", 1, 1, 1): None,
    }
    movements = make_movements_df(spark, *cases)
    validated = ledger.validate_movements(movements.union(movements))
    assert collect_tuples(validated, "movement_id", "reject_reason") == list(
        enumerate(cases.values(), 1)
    )


def test_strict_mode_fails_on_any_rejected_movement(spark):
    assert (
        ledger.validate_movements(
            make_movements_df(spark, ("IN", 1, None, 1)), strict=True
        ).count()
        == 1
    )
    with pytest.raises(
        ledger.RejectedMovementError, match="movement 2 is rejected: bad_quantity"
    ):
        ledger.validate_movements(
            make_movements_df(spark, ("IN", 1, None, 1), ("IN", -1, None, 1)),
            strict=True,
        )


@pytest.mark.parametrize(
    ("movements", "closing"),
    [
        pytest.param(
            [("IN", 5, 1, 2)], [(1, 10), (2, 5)], id="receipt creates its row"
        ),
        pytest.param([("OUT", 15, 1, 2)], [(1, -5)], id="issue goes below zero"),
        pytest.param(
            [("OUT", 5, 2), ("IN", 10, None, 2), ("OUT", 12, 2)],
            [(1, 10), (2, -2)],
            id="early issue lost",
        ),
        pytest.param(
            [("TRANSFER", 5, 2, 1)],
            [(1, 15)],
            id="transfer credits even if its debit is lost",
        ),
        pytest.param(
            [("TRANSFER", 5, 2, 2)], [(1, 10), (2, 5)], id="transfer debits first"
        ),
        pytest.param(
            [("ADJUSTMENT", 5, 1, 2), ("ADJUSTMENT", 1, 2)],
            [(1, 10), (2, 4)],
            id="adjustment has one leg",
        ),
    ],
)
def test_posting_rules(spark, movements, closing):
    stock = ledger.closing_stock(
        make_stock_df(spark, (1, 1, 10)), make_movements_df(spark, *movements)
    )
    assert collect_tuples(stock, "warehouse_id", "quantity") == closing


def test_stockouts_start_only_from_positive_balance(spark):
    emptied_and_refilled = [("OUT", 1, 1), ("IN", 6, None, 1), ("TRANSFER", 5, 1, 1)]
    movements = make_movements_df(
        spark, *emptied_and_refilled, ("OUT", 7, 1), ("IN", 2, None, 1), ("OUT", 3, 1)
    )
    episodes = history.stockout_episodes(make_stock_df(spark, (1, 1, 0)), movements)
    columns = ("start_movement_id", "end_movement_id", "lowest_balance", "n_debits")
    assert collect_tuples(episodes, *columns) == [(3, 3, 0, 1), (4, None, -3, 2)]


def test_month_end_stock_includes_months_before_and_after_movements(spark):
    months = history.month_end_stock(
        make_stock_df(spark),
        make_movements_df(spark, ("IN", 4, None, 1)),
        date(2023, 12, 1),
        3,
    )
    assert collect_tuples(months, "month_end", "quantity", "net_change") == [
        (date(2023, 12, 31), 0, 0),
        (date(2024, 1, 31), 4, 4),
        (date(2024, 2, 29), 4, 0),
    ]


def test_count_reconciliation_includes_movements_with_same_timestamp(spark):
    counts = make_df(
        spark,
        "inventory_id bigint, product_id bigint, site_id bigint, quantity decimal(18,4), last_updated timestamp",
        [
            (1, 1, 1, 12, "2024-01-01"),
            (2, 1, 1, 12, "2023-12-31"),
            (3, 1, 9, 12, "2024-01-01"),
        ],
    )
    movements = make_movements_df(spark, ("IN", 2, None, 1), ("OUT", 5, 1))
    reconciled = history.count_reconciliation(
        counts, make_stock_df(spark, (1, 1, 10)), movements
    )
    assert collect_tuples(reconciled, "inventory_id", "book_qty", "variance") == [
        (1, 12, 0),
        (2, 10, 2),
        (3, 0, 12),
    ]


def test_reorder_alert_is_raised_once_per_threshold_crossing(spark):
    products = make_df(spark, PRODUCTS, [{"product_id": 1, "reorder_point": 5}])
    movements = make_movements_df(
        spark, ("OUT", 5, 1), ("OUT", 1, 1), ("IN", 2, None, 1), ("TRANSFER", 1, 1, 1)
    )
    alerts = reorder.reorder_alerts(
        products, make_stock_df(spark, (1, 1, 10)), movements
    )
    assert collect_tuples(alerts) == [
        (1, 1, 1, utc_timestamp("2024-01-01"), 5, 5),
        (4, 1, 1, utc_timestamp("2024-01-04"), 5, 5),
    ]
