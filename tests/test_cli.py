"""Tests for all CLI commands except the full summary run, which is tested with its job."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.model import (
    EXTERNAL_MOVEMENTS,
    INVENTORY,
    PURCHASE_ORDER_CHANGES,
    STOCK_IN_BATCHES,
    STOCK_MOVEMENTS,
)
from tallyhouse.sources.store import TableStore
from tests.comparison import collect_tuples
from tests.frames import make_arrow_table, utc_timestamp

REQUESTS_SCHEMA = (
    "product_id bigint, to_warehouse_id bigint, movement_type string, quantity int"
)
STAGED_TABLES = {
    "warehouses": (
        "warehouse_id int, code string, name string",
        [(1, "N", "north"), (2, "S", "south")],
    ),
    "products": (
        "product_id int, sku string, name string, reorder_point int",
        [(1, "A", "a", 4)],
    ),
    "stock": ("product_id int, warehouse_id int", [(1, 1), (1, 2)]),
    "stock_in_batches": (STOCK_IN_BATCHES, []),
    "purchase_orders": (
        "purchase_order_id int, po_number string",
        [(1, "PO-1"), (2, "PO-2")],
    ),
}


def run(*args: object, as_of: str = "2025-03-01") -> None:
    main(["--as-of", as_of, *map(str, args)])


def write(directory: Path, name: str, schema, rows: list) -> Path:
    directory.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), directory / f"{name}.parquet")
    return directory / f"{name}.parquet"


@pytest.fixture
def load(store: TableStore, tmp_path: Path):
    def load_staged(*table_names: str) -> None:
        for name in table_names:
            write(tmp_path, name, *STAGED_TABLES[name])
        run("load", store.root, tmp_path, *table_names)

    return load_staged


def read_stock_quantities(store: TableStore) -> list[tuple]:
    return collect_tuples(store.refresh().read("stock"), "warehouse_id", "quantity")


def test_post_replenish_correct_and_export(store, load, tmp_path):
    load("warehouses", "products", "stock")
    requests_path = write(
        tmp_path,
        "requests",
        REQUESTS_SCHEMA,
        [(1, 1, "IN", 5), (1, 1, "IN", 5), (2, 1, "IN", 5)],
    )
    run("post", store.root, requests_path, "--delivery", "monday", "--constraints")
    run("replenish", store.root)
    assert read_stock_quantities(store) == [(1, 6), (2, 4)]
    run(
        "correct",
        store.root,
        write(tmp_path, "wrong", "movement_id bigint", [(2,)]),
        "typo",
        "--delete",
    )
    run("export", store.root, "stock_movements", tmp_path / "out")
    exported = collect_tuples(
        store.spark.read.parquet(f"{tmp_path}/out"), "movement_id", "created_at"
    )
    assert exported == [
        (1, utc_timestamp("2025-03-01")),
        (4, utc_timestamp("2025-03-01")),
    ]


def test_book_updates_stock_batches_and_audit_log(store, load, tmp_path):
    load("stock", "stock_in_batches")
    run(
        "book",
        store.root,
        write(
            tmp_path,
            "requests",
            f"{REQUESTS_SCHEMA}, movement_id int",
            [(1, 2, "IN", 5, 7)],
        ),
        "--audit",
    )
    assert (
        read_stock_quantities(store) == [(1, 0), (2, 5)]
        and store.read("costing_audit_log").count() == 3
    )
    assert collect_tuples(store.read("stock_in_batches"), "received_at") == [
        (utc_timestamp("2025-03-01"),)
    ]


def test_follow_ingests_movements_from_landing_directory(store, load, tmp_path):
    load("stock")
    write(
        tmp_path / "landing",
        "first",
        STOCK_MOVEMENTS,
        [(1, None, 1, 1, 2, 3, "TRANSFER")],
    )
    run("follow", store.root, tmp_path / "landing")
    assert read_stock_quantities(store) == [(1, -3), (2, 3)]


def test_append_merge_and_purge(store, load, tmp_path):
    load("purchase_orders")
    write(tmp_path / "more", "purchase_orders", "po_number string", [("PO-3",)])
    run("load", store.root, tmp_path / "more", "purchase_orders", "--append", "monday")
    run(
        "merge",
        store.root,
        write(
            tmp_path, "changes", PURCHASE_ORDER_CHANGES, [(1, "DELETE", None, None, 1)]
        ),
    )
    run("purge", store.root, "purchase_orders", "po_number = 'PO-2'")
    assert collect_tuples(
        store.refresh().read("purchase_orders"), "purchase_order_id", "po_number"
    ) == [(3, "PO-3")]


def test_list_and_query_with_as_of_date(spark, tmp_path, capsys):
    run("list")
    output = capsys.readouterr().out
    assert "inventory_summary" in output and "feed_lines" not in output
    write(tmp_path, "inventory", INVENTORY, [(1, 1, 1, "5")])
    write(
        tmp_path,
        "external_movements",
        EXTERNAL_MOVEMENTS,
        [{"product_id": 1, "modified_date": "2025-01-01"}],
    )
    write(
        tmp_path,
        "stock_in_batches",
        STOCK_IN_BATCHES,
        [(1, 1, 1, None, 5, 5, 1, "2025-01-01")],
    )
    for day, is_dead_stock, age_band in (
        (date(2025, 1, 9), False, "0-30"),
        (date(2025, 9, 1), True, "over 180"),
    ):
        for name, column, expected in (
            ("inventory_summary", "dead_stock", is_dead_stock),
            ("stock_aging", "age_band", age_band),
        ):
            run(
                "query",
                name,
                tmp_path,
                "--out",
                tmp_path / f"{name}-{day}",
                as_of=str(day),
            )
            assert pq.read_table(tmp_path / f"{name}-{day}")[column].to_pylist() == [
                expected
            ]
