"""Tests for the inventory, movement, warehouse and financial summaries, using hand-calculated expected values."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse.operators import financial, sites, trends, turnover
from tallyhouse.settings import Settings
from tests.comparison import assert_rows_equal, collect_tuples
from tests.frames import utc_timestamp, make_df

INVENTORY_SCHEMA = (
    "product_id bigint, quantity decimal(18,4), unit_cost decimal(18,4), site_id bigint"
)
MOVEMENTS_SCHEMA = (
    "product_id bigint, quantity decimal(18,4), modified_date timestamp, movement_type string,"
    " from_site bigint, to_site bigint"
)
NOW = utc_timestamp("2025-07-01")


def test_turnover_days_on_hand_and_dead_stock(spark):
    inventory = make_df(
        spark, INVENTORY_SCHEMA, [(1, 100, 10), (2, 0, 5), (None, 9, 9)]
    )
    movements = make_df(
        spark,
        MOVEMENTS_SCHEMA,
        [(1, 50, "2025-01-01", "out"), (3, 5, "2025-01-01", "out")],
    )
    summary = turnover.inventory_summary(inventory, movements, NOW)
    assert collect_tuples(summary) == [
        (1, 100, 1000, 0.5, 730, True),
        (2, 0, 0, None, None, False),
    ]


def test_dead_stock_cutoff_is_exclusive(spark):
    cutoff = NOW - timedelta(days=30)
    inventory = make_df(
        spark, INVENTORY_SCHEMA, [(product_id, 1, 1) for product_id in (1, 2, 3)]
    )
    movements = make_df(
        spark,
        MOVEMENTS_SCHEMA,
        [(1, 1, cutoff), (2, 1, cutoff - timedelta(microseconds=1)), (3, 1, None)],
    )
    report = turnover.dead_stock_report(
        inventory, movements, NOW, Settings(dead_stock_days=30)
    )
    assert collect_tuples(report, "product_id", "dead_stock") == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_product_inventory_uses_mean_cost_and_product_values_use_row_cost(spark):
    inventory = make_df(spark, INVENTORY_SCHEMA, [(1, 10, 1), (1, 30, 3)])
    assert collect_tuples(turnover.product_inventory(inventory)) == [(1, 40, 2, 80)]
    assert collect_tuples(financial.product_values(inventory)) == [(1, 100)]


def test_missing_type_and_site_columns_yield_no_sales_or_transfers(spark):
    inventory = make_df(spark, INVENTORY_SCHEMA, [(1, 10, 1, 7)])
    movements = make_df(spark, MOVEMENTS_SCHEMA, [(1, 5, NOW)]).select(
        "product_id", "quantity", "modified_date"
    )
    assert collect_tuples(turnover.inventory_summary(inventory, movements, NOW)) == [
        (1, 10, 10, 0, None, False)
    ]
    assert collect_tuples(sites.warehouse_summary(inventory, movements)) == [
        (7, 10, 100_000, 0.0001, None, None, None)
    ]


def test_daily_profile_counts_only_days_with_movements(spark):
    rows = [
        (1, 4, "2025-01-01"),
        (1, 6, "2025-01-01 23:59"),
        (1, 20, "2025-01-10"),
        (1, 9),
    ]
    movements = make_df(spark, MOVEMENTS_SCHEMA, rows)
    assert collect_tuples(trends.daily_profile(movements)) == [(1, 2, 15, 20)]


def test_trend_window_start_is_inclusive(spark):
    rows = [
        (1, quantity, NOW - timedelta(days=days_ago))
        for quantity, days_ago in [(1, 0), (2, 30), (4, 60), (8, 61)]
    ]
    summary = trends.movement_summary(
        make_df(spark, MOVEMENTS_SCHEMA, [*rows, (2, 5, "2020-01-01")])
    )
    assert collect_tuples(summary, "product_id", "w1_qty", "w2_qty", "trend_pct") == [
        (1, 3, 4, -0.25),
        (2, 0, 0, None),
    ]


def test_warehouse_summary_has_row_per_transfer_lane_and_applies_capacity_overrides(
    spark,
):
    inventory = make_df(spark, INVENTORY_SCHEMA, [(1, 50, 1, 1), (None, 20, 1, 2)])
    rows = [
        (1, 5, None, "in", 1, 2),
        (1, 6, None, "out", 1, 3),
        (1, 7, None, "out", 9, 1),
    ]
    movements = make_df(spark, MOVEMENTS_SCHEMA, rows)
    capacities = make_df(spark, "site_id bigint, capacity bigint", [(2, 10)])
    assert collect_tuples(
        sites.warehouse_summary(
            inventory, movements, Settings(default_capacity=100), capacities
        )
    ) == [
        (1, 50, 100, 0.5, 1, 2, 5),
        (1, 50, 100, 0.5, 1, 3, 6),
        (2, 20, 10, 2.0, None, None, None),
    ]


def test_missing_site_column_aggregates_to_single_row(spark):
    inventory = make_df(spark, INVENTORY_SCHEMA, [(1, 70, 1), (None, -20, 1)]).drop(
        "site_id"
    )
    movements = make_df(spark, MOVEMENTS_SCHEMA)
    assert collect_tuples(sites.warehouse_summary(inventory, movements)) == [
        ("ALL", 50, 100_000, 0.0005)
    ]
    assert collect_tuples(
        sites.warehouse_summary(inventory.drop("quantity"), movements)
    ) == [("ALL", 0, 100_000, 0)]


@pytest.mark.parametrize(
    ("values", "classes"),
    [
        ([80, 15, 5], "ABC"),
        ([9], "C"),
        ([0, 0], "AA"),
        ([5] * 5, "AAAAC"),
        ([3, -7], "CA"),
    ],
)
def test_abc_boundary_values_get_higher_class(spark, values, classes):
    inventory = make_df(
        spark,
        INVENTORY_SCHEMA,
        [(product_id, value, 1) for product_id, value in enumerate(values)],
    )
    assert collect_tuples(
        financial.abc_classification(inventory), "product_id", "class"
    ) == list(enumerate(classes))


def test_holding_cost_is_exact_to_eight_decimal_places(spark):
    max_quantity = Decimal("99999999999999.9999")
    inventory = make_df(
        spark,
        INVENTORY_SCHEMA,
        [(1, "0.0001", "0.0003"), (2, "-0.0001", "0.0002"), (3, max_quantity, 5)],
    )
    assert_rows_equal(
        financial.holding_cost(inventory).select("product_id", "annual_holding_cost"),
        [(1, Decimal("1e-8")), (2, 0), (3, max_quantity)],
    )


def test_missing_cost_column_defaults_to_zero(spark):
    summary = financial.financial_summary(
        make_df(spark, INVENTORY_SCHEMA, [(1, 5), (None, 5)]).drop("unit_cost")
    )
    assert collect_tuples(summary, "product_id", "inventory_value", "class") == [
        (None, 0, None),
        (1, 0, "A"),
    ]
