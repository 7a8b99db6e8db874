"""Tests that rows per task stay bounded even when the session has few shuffle partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import PRODUCTS, STOCK_MOVEMENTS
from tallyhouse.operators import booking, history, layers, tracing, valuation
from tallyhouse.operators.slicing import MIN_HOT_ROWS_SETTING, TASK_ROWS_SETTING
from tests.event_log import sizing_tasks, sizing_window_tasks
from tests.frames import make_batches_df, make_df, settings_of, make_stock_df

TASK_ROWS = 250
N_CYCLES = 2000

# At these sizes, the sample used to detect hot keys also fits within the per-task row limit.
LONG_TASK_ROWS = 2000
N_LONG_CYCLES = 20_000


@pytest.fixture
def movements(spark: SparkSession) -> DataFrame:
    """Build cycles that receive 5 units at cost 2, issue 3 and transfer 2, with 20% skewed to one product."""
    cycle = [(None, 1, 5, "IN", 2), (1, None, 3, "OUT"), (1, 2, 2, "TRANSFER")]
    rows = [
        (3 * cycle_id + step, None, cycle_id if cycle_id % 5 else 0, *movement)
        for cycle_id in range(N_CYCLES)
        for step, movement in enumerate(cycle)
    ]
    return make_df(spark, STOCK_MOVEMENTS, rows + rows[:30])


@pytest.fixture
def sum_in_small_tasks(spark: SparkSession, tmp_path: Path) -> Iterator[Callable]:
    """Build a DataFrame and sum an expression over it, failing if a window task far exceeds ``TASK_ROWS``."""

    def run(build_df: Callable[[], DataFrame], expression: str) -> object:
        with sizing_window_tasks(spark, tmp_path) as task_sizes:
            (result,) = build_df().selectExpr(f"sum({expression})").first()
        assert 0 < max(task_sizes) < 3 * TASK_ROWS
        return result

    conf_overrides = {
        TASK_ROWS_SETTING: str(TASK_ROWS),
        MIN_HOT_ROWS_SETTING: "32",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings_of(spark, conf_overrides):
        yield run


@pytest.fixture
def long_ledger(spark: SparkSession) -> DataFrame:
    """Build a larger version of ``movements``, with some duplicates and half the cycles skewed to one product."""
    cycle = [
        (0, None, 0, None, 1, 5, "IN", 2),
        (1, None, 0, 1, None, 3, "OUT"),
        (2, None, 0, 1, 2, 2, "TRANSFER"),
    ]
    cycle_ids = spark.range(N_LONG_CYCLES).union(spark.range(10))
    return cycle_ids.crossJoin(
        make_df(spark, STOCK_MOVEMENTS, cycle).hint("broadcast")
    ).selectExpr(
        "* EXCEPT (id, movement_id, product_id, created_at)",
        "3 * id + movement_id AS movement_id",
        "id % 2 * id AS product_id",
        "timestamp_seconds(id) AS created_at",
    )


@pytest.fixture
def sum_with_no_large_task(spark: SparkSession, tmp_path: Path) -> Iterator[Callable]:
    """Like ``sum_in_small_tasks``, but check task sizes in every stage, including aggregates, joins and scans."""

    def run(build_df: Callable[[], DataFrame], expression: str) -> object:
        with sizing_tasks(spark, tmp_path) as task_sizes:
            (result,) = build_df().selectExpr(f"sum({expression})").first()
        assert 0 < max(task_sizes) < 2 * LONG_TASK_ROWS
        return result

    conf_overrides = dict.fromkeys(
        [TASK_ROWS_SETTING, MIN_HOT_ROWS_SETTING], str(LONG_TASK_ROWS)
    )
    with settings_of(spark, {**conf_overrides, "spark.sql.shuffle.partitions": "2"}):
        yield run


def test_cost_of_issues(spark, movements, sum_in_small_tasks):
    assert (
        sum_in_small_tasks(
            lambda: layers.cost_of_issues(make_batches_df(spark), movements), "cost"
        )
        == 10 * N_CYCLES
    )


def test_cost_layers(spark, movements, sum_in_small_tasks):
    remaining_qty = sum_in_small_tasks(
        lambda: layers.cost_layers(make_batches_df(spark), movements), "remaining_qty"
    )
    assert remaining_qty == 2 * N_CYCLES


def test_carried_transfer_costs(spark, movements, sum_in_small_tasks):
    carried_value = sum_in_small_tasks(
        lambda: tracing.carried_transfer_costs(make_batches_df(spark), movements),
        "carried_value",
    )
    assert carried_value == 4 * N_CYCLES


def test_monthly_cost_statement(spark, movements, sum_in_small_tasks):
    issued_cost = sum_in_small_tasks(
        lambda: valuation.monthly_cost_statement(make_batches_df(spark), movements),
        "issued_cost",
    )
    assert issued_cost == 6 * N_CYCLES


def test_period_close(spark, movements, sum_in_small_tasks):
    tables = (
        make_df(spark, PRODUCTS),
        make_stock_df(spark),
        make_batches_df(spark),
        movements,
    )
    assert (
        sum_in_small_tasks(
            lambda: valuation.period_close(*tables), "fifo_value + total_qty"
        )
        == 2 * N_CYCLES
    )


@pytest.mark.parametrize("n_copies", [0, 8 * TASK_ROWS])
def test_ledger_entries(spark, movements, sum_in_small_tasks, n_copies):
    requests = movements.union(
        make_df(spark, STOCK_MOVEMENTS, [(0, None, 0, None, 1, 5, "IN", 2)] * n_copies)
    )
    ledger_id_sum = sum_in_small_tasks(
        lambda: booking.build_ledger_entries(requests, 0, 0), "ledger_id"
    )
    assert ledger_id_sum == sum(range(4 * N_CYCLES + 1))


def test_count_reconciliation(spark, movements, sum_in_small_tasks):
    counts = make_df(
        spark,
        "inventory_id bigint, product_id bigint, site_id bigint, quantity decimal(18,4), last_updated timestamp",
        [
            (product_id, product_id, 2, 0, "2024-01-01")
            for product_id in range(N_CYCLES)
        ],
    )
    timestamped_movements = movements.selectExpr(
        "* EXCEPT (created_at)", "timestamp_seconds(movement_id) AS created_at"
    )
    book_qty = sum_in_small_tasks(
        lambda: history.count_reconciliation(
            counts, make_stock_df(spark), timestamped_movements
        ),
        "book_qty",
    )
    assert book_qty == 2 * N_CYCLES


def test_cost_layers_deduplicates_hot_key_with_bounded_task_size(
    spark, long_ledger, sum_with_no_large_task
):
    remaining_qty = sum_with_no_large_task(
        lambda: layers.cost_layers(make_batches_df(spark), long_ledger), "remaining_qty"
    )
    assert remaining_qty == 2 * N_LONG_CYCLES


def test_transfer_cost_aggregation_and_scan_have_bounded_task_size(
    spark, long_ledger, sum_with_no_large_task
):
    tables = make_batches_df(spark), long_ledger
    assert (
        sum_with_no_large_task(
            lambda: tracing.carried_transfer_costs(*tables), "carried_value"
        )
        == 4 * N_LONG_CYCLES
    )


def test_closing_stock_valuation_has_bounded_task_size(
    spark, long_ledger, sum_with_no_large_task
):
    tables = (
        make_df(spark, PRODUCTS),
        make_stock_df(spark),
        make_batches_df(spark),
        long_ledger,
    )
    closing_total = sum_with_no_large_task(
        lambda: valuation.period_close(*tables), "fifo_value + lifo_value + total_qty"
    )
    assert closing_total == 2 * N_LONG_CYCLES


def test_count_reconciliation_has_bounded_task_size_for_keys_near_row_limit(
    spark, sum_with_no_large_task
):
    n_products, n_receipts = 60, 45 * LONG_TASK_ROWS
    receipt_template = make_df(
        spark, STOCK_MOVEMENTS, [(0, None, 0, None, 1, 5, "IN", 2)]
    ).hint("broadcast")
    receipts = (
        spark.range(n_receipts)
        .crossJoin(receipt_template)
        .selectExpr(
            "* EXCEPT (id, movement_id, product_id, created_at)",
            "id AS movement_id",
            f"id % {n_products} AS product_id",
            "timestamp_seconds(id) AS created_at",
        )
    )
    counts = spark.range(n_products).selectExpr(
        "id AS inventory_id",
        "id AS product_id",
        "1L AS site_id",
        "0 AS quantity",
        f"timestamp_seconds({n_receipts // 2 - 1}) AS last_updated",
    )
    tables = counts, make_stock_df(spark), receipts
    with settings_of(spark, {MIN_HOT_ROWS_SETTING: str(LONG_TASK_ROWS // 4)}):
        assert (
            sum_with_no_large_task(
                lambda: history.count_reconciliation(*tables), "book_qty"
            )
            == 5 * n_receipts // 2
        )
