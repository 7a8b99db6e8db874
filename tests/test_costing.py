"""Tests for cost layers, valuation and tracing against hand-computed cases and a sequential reference implementation."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from tallyhouse.functions.table_functions import (
    register_reorder_check,
    register_stock_value,
)
from tallyhouse.model import PRODUCTS, STOCK_MOVEMENTS
from tallyhouse.operators import layers, reorder, tracing, valuation
from tallyhouse.plans import costing, ledger
from tests import replay
from tests.comparison import assert_rows_equal, collect_dicts, collect_tuples
from tests.frames import (
    utc_timestamp,
    make_batches_df,
    make_df,
    make_movements_df,
    make_stock_df,
)


@pytest.mark.parametrize(
    ("method", "values"),
    [
        ("FIFO", [350, 0, 0, 800]),
        ("LIFO", [400, 0, 0, 800]),
        ("AVG", [800, 800, 800, 800]),
        ("WAVG", [Decimal("373.33333333"), 0, -32, 1600]),
    ],
)
def test_valuation_methods(spark, method, values):
    stock = make_stock_df(
        spark, (1, 0, 70), (1, 1, 0), (1, 2, -6), (1, 3, 300), (1, 4, 9)
    )
    batches = make_batches_df(
        spark,
        *(
            (1, warehouse_id, *batch)
            for warehouse_id in range(4)
            for batch in [(100, 5), (50, 6)]
        ),
    )
    actual = valuation.stock_value(stock, batches, method)
    assert collect_tuples(actual, "warehouse_id", "total_value") == list(
        enumerate([*values, 0])
    )


def test_stock_rows_with_duplicate_keys_are_valued_independently(spark):
    stock = make_stock_df(spark, (1, 1, 5), (1, 1, 5), (1, 1, 6))
    batches = make_batches_df(spark, (1, 1, 5, 2), (1, 1, 5, 3))
    assert collect_tuples(
        valuation.stock_value(stock, batches, "FIFO"), "total_value"
    ) == [(10,), (10,), (13,)]


def test_unknown_valuation_method_is_rejected_in_python_and_sql(spark):
    stock = make_stock_df(spark, (1, 1, 3))
    batches = make_batches_df(spark, (1, 1, 5, 2))
    with pytest.raises(ValueError, match="unknown valuation method 'fifo'"):
        valuation.stock_value(stock, batches, "fifo")
    register_stock_value(stock, batches)
    assert collect_tuples(spark.sql("SELECT * FROM calculate_stock_value('FIFO')")) == [
        (1, 1, 3, 6)
    ]
    for argument in ("'fifo'", "NULL"):
        with pytest.raises(PySparkException, match="Unknown valuation method"):
            spark.sql(f"SELECT * FROM calculate_stock_value({argument})").collect()


def test_reorder_check_includes_unstocked_products_only_without_warehouse_filter(spark):
    products = make_df(
        spark,
        PRODUCTS,
        [{"product_id": 1, "reorder_point": 10, "safety_stock": 5}, {"product_id": 2}],
    )
    stock = make_stock_df(spark, (1, 1, 15), (1, 2, "15.0001"), (3, 1, 0))
    expected = [(1, None, 1, 15, 10, 5), (2, None, None, 0, None, None)]
    register_reorder_check(products, stock)
    assert (
        collect_tuples(reorder.reorder_check(products, stock, warehouse_id=1))
        == expected[:1]
    )
    assert (
        collect_tuples(spark.sql("SELECT * FROM check_reorder_points(1)"))
        == expected[:1]
    )
    assert collect_tuples(spark.sql("SELECT * FROM check_reorder_points()")) == expected
    assert (
        collect_tuples(spark.sql("SELECT * FROM check_reorder_points(NULL)"))
        == expected
    )


def test_shortfall_is_not_charged_to_later_layers(spark):
    movements = make_movements_df(
        spark, ("IN", 10, None, 1, 2), ("OUT", 15, 1), ("IN", 8, None, 1, 3)
    )
    actual = layers.cost_layers(make_batches_df(spark), movements)
    assert collect_tuples(actual, "layer_id", "remaining_qty", "consumed_at") == [
        (1, 0, utc_timestamp("2024-01-02")),
        (3, 8, None),
    ]


def test_cost_layers_match_reference(spark, small_slices, awkward, awkward_dir):
    expected, _ = replay.replay_cost_layers(
        awkward["stock_in_batches"], awkward["stock_movements"]
    )
    assert_rows_equal(
        costing.cost_layers(spark, awkward_dir),
        [
            (
                layer.origin,
                layer.number,
                *layer.key,
                layer.opened,
                layer.left,
                layer.cost,
                layer.consumed_at,
            )
            for layer in expected
        ],
    )


def test_cost_of_issues_matches_reference(spark, awkward, awkward_dir):
    _, issues = replay.replay_cost_layers(
        awkward["stock_in_batches"], awkward["stock_movements"]
    )
    assert_rows_equal(
        costing.fifo_cost_of_issues(spark, awkward_dir).select(
            "movement_id", "covered_qty", "cost"
        ),
        [
            (issue.movement["movement_id"], issue.covered, issue.value)
            for issue in issues
        ],
    )


def test_moving_average_matches_reference(spark, small_slices, awkward, awkward_dir):
    expected = replay.moving_averages(awkward["stock"], awkward["stock_movements"])
    assert_rows_equal(costing.moving_average_cost(spark, awkward_dir), expected)


def test_receipt_trace_matches_reference(spark, small_slices, awkward, awkward_dir):
    expected = replay.reached_warehouses(awkward["stock_movements"])
    assert_rows_equal(ledger.receipt_transfer_trace(spark, awkward_dir), expected)


def _expected_transfer_costs(batches: list[dict], movements: list[dict]) -> list[tuple]:
    _, issues = replay.replay_cost_layers(batches, movements, carry_costs=True)
    return [
        (
            issue.movement["movement_id"],
            issue.value,
            issue.value / Fraction(issue.movement["quantity"]),
        )
        for issue in issues
        if issue.movement["movement_type"] == "TRANSFER"
    ]


def test_carried_costs_match_reference(spark, small_slices, awkward, awkward_dir):
    carried_costs = costing.transfer_cost_carry(spark, awkward_dir).select(
        "movement_id", "carried_value", "unit_cost"
    )
    assert_rows_equal(
        carried_costs,
        _expected_transfer_costs(
            awkward["stock_in_batches"], awkward["stock_movements"]
        ),
    )


def test_receipt_trace_and_costs_propagate_through_long_transfer_chain(spark):
    receipt = (0, None, 1, None, 0, 4, "IN", 2.5)
    transfers = [(n, None, 1, n - 1, n, 4, "TRANSFER") for n in range(1, 30_000)]
    movements = make_df(spark, STOCK_MOVEMENTS, [receipt, *transfers])
    assert all(
        row["hops"] == row["warehouse_id"]
        for row in collect_dicts(tracing.receipt_trace(movements))
    )
    carried_costs = tracing.carried_transfer_costs(make_batches_df(spark), movements)
    assert collect_tuples(
        carried_costs.groupBy("carried_value", "unit_cost").count()
    ) == [(10, 2.5, 29_999)]
