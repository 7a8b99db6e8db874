"""Tests for the reports on a small sample dataset, using hand-calculated expected values."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.numbers import parse_amount
from tallyhouse.model import AUDIT_STOCK_CHANGES, TABLES
from tallyhouse.operators import audit
from tallyhouse.plans.catalog import all_plans
from tests.comparison import assert_rows_equal, collect_tuples
from tests.frames import make_arrow_table, utc_timestamp, make_df


def make_inventory_image(
    product_id: object, warehouse_id: object, quantity: int = 1
) -> dict:
    return {
        "product_id": product_id,
        "warehouse_id": warehouse_id,
        "quantity": quantity,
    }


# Maps table name to (relevant columns, rows). Product 9, warehouse 9 and category 9 do not exist.
SOURCE_TABLES = {
    "warehouses": ("warehouse_id is_active", [(1, True), (2, True), (3, True)]),
    "categories": (
        "category_id parent_category_id created_at",
        [(1, 1, "2020-01-01"), (2, 1, None), (3, 9, "2021-01-01")],
    ),
    "products": (
        "product_id category_id reorder_point safety_stock",
        [(1, 1, 4, 1), (2, 2, None, None)],
    ),
    "stock": (
        "stock_id product_id warehouse_id quantity reserved_quantity reorder_point",
        [(1, 1, 2, 1, 0, 20), (2, 1, 1, 10, 0, None), (3, 1, 3, 3, 0, None)],
    ),
    "stock_in_batches": (
        "batch_id product_id warehouse_id remaining_qty unit_cost received_at",
        [
            (1, 1, 1, 6, 2, "2023-12-02"),
            (2, 1, 1, 6, 1, "2023-12-01"),
            (3, 1, 2, 1, None, None),
            (4, 1, 3, 0, 9, None),
        ],
    ),
    "stock_movements": (
        "movement_id product_id movement_type quantity from_warehouse_id to_warehouse_id created_at unit_cost"
        " related_table related_id",
        [
            (1, 1, "IN", 5, None, 1, "2024-01-11", 3, "purchase_orders", 1),
            (2, 1, "OUT", 8, 1, None, "2025-10-20"),
            (2, 1, "OUT", 8, 1, None, "2025-10-20"),
            (3, 1, "TRANSFER", 2, 1, 2, None, 4),
            (4, 2, "OUT", 7, 1, None, "2024-01-12"),
            (5, 1, "ADJUSTMENT", 1, 3, None, "2024-01-02"),
            (6, 9, "RETURN", 1, 9, None, "2024-01-02"),
        ],
    ),
    "purchase_orders": (
        "purchase_order_id supplier_id warehouse_id status order_date expected_date",
        [
            (1, 7, 1, "RECEIVED", "2024-01-01", "2024-01-11"),
            (2, 7, 2, "PENDING", "2024-02-01"),
            (3, 8, 2, "pending"),
        ],
    ),
    "purchase_order_details": (
        "pod_id purchase_order_id product_id quantity received_quantity",
        [(1, 1, 1, 6, 5), (2, 2, 1, 10, 4), (3, 2, 1, 1, 3), (4, 3, 1, 50, None)],
    ),
    "purchase_order_changes": ("change_id", []),
    "inventory": (
        "inventory_id product_id site_id quantity unit_cost",
        [
            (1, 1, 1, "20", "2"),
            (2, 1, 2, "20", "2"),
            (3, 2, 1, "4", "5"),
            (4, None, 1, "1", "n/a"),
        ],
    ),
    "external_movements": (
        "line_no delivered_at product_id movement_type quantity from_site to_site modified_date reference",
        [
            (1, "2025-11-01", 1, "out", "1", 1, None, "2025-11-01", "AAAAAAAA"),
            (2, "2025-12-01", 1, "Sale", "2", 1, None, "2025-12-01", "AAAAAAAA"),
            (3, "2025-12-01", 1, "OUT", "10", 1, None, "never", "AAAAAAAA"),
            (4, "2025-12-01", 2, "transfer", "-3", 1, 2, "2025-01-01", "B"),
            (5, "2025-12-02", 1, "in", "many", None, 2, "2025-01-01", None),
            (6, "2025-12-02", None, "out", None, 1, None, "2025-12-02", None),
        ],
    ),
    "audit_stock_changes": (
        "audit_id table_name operation changed_at row_data",
        [
            (
                1,
                "stock_current",
                "INSERT",
                "2023-01-01",
                json.dumps(make_inventory_image(1, 1, 5)),
            ),
            (
                2,
                "stock_current",
                "UPDATE",
                "2023-10-01",
                json.dumps(
                    {
                        "old": make_inventory_image(1, 1, 4),
                        "new": make_inventory_image(1, 1, 6),
                    }
                ),
            ),
            (
                3,
                "stock_current",
                "DELETE",
                "2023-10-01",
                json.dumps(make_inventory_image(1, 2)),
            ),
            (
                4,
                "stock_current",
                "INSERT",
                None,
                json.dumps(make_inventory_image(1, 1, 7)),
            ),
        ],
    ),
}

# Maps report name to its expected rows, or to (filter condition, expected matching rows).
EXPECTED = {
    "site_turnover": [
        (1, 1, 20, 13, 0.65, 365 / 0.65, False),
        (1, 2, 20, 0, 0, None, True),
        (2, 1, 4, 0, 0, None, True),
    ],
    "rolling_movement_trend": [
        (1, date(2025, 1, 1), 0, 0, None),
        (1, date(2025, 11, 1), 1, 0, None),
        (1, date(2025, 12, 1), 2, 1, 1),
        (2, date(2025, 1, 1), -3, 0, None),
    ],
    "category_seasonality": (
        "n_lines > 0 OR is_peak OR month = 6",
        [
            (1, 1, 1, 0, 4, True),
            (1, 6, 0, 0, 0, False),
            (1, 11, 1, 1, 4, False),
            (1, 12, 1, 2, 4, False),
        ]
        + [(2, 1, 1, -3, 12, True), (2, 6, 0, 0, 0, False)],
    ),
    "abc_dead_stock_exposure": [
        (1, "A", 1, 0, 40, 0, 0),
        (1, "C", 1, 1, 20, 20, 4),
        (2, "A", 1, 0, 40, 0, 0),
    ],
    "stock_rollforward": [
        (1, 1, 10, 5, 8, 0, 2, 0, 0, 5),
        (1, 2, 1, 0, 0, 2, 0, 0, 0, 3),
        (1, 3, 3, 0, 0, 0, 0, -1, 0, 2),
        (2, 1, 0, 0, 0, 0, 0, 0, 7, 0),
    ],
    "warehouse_utilization_daily": (
        "warehouse_id < 3 AND date IN ('2024-01-10', '2025-12-31') OR warehouse_id = 1 AND date = '2024-01-11'",
        [
            (1, date(2024, 1, 10), 10, 1e-4),
            (1, date(2024, 1, 11), 15, 15e-5),
            (1, date(2025, 12, 31), 7, 7e-5),
        ]
        + [(2, date(2024, 1, 10), 1, 1e-5), (2, date(2025, 12, 31), 1, 1e-5)],
    ),
    # Stock is 18 units for the first 80% of the year and 10 units for the last 20%.
    "average_stock_turnover": [(1, 16.4, 8, 8 / 16.4, 365 * 16.4 / 8)],
    "ledger_listing": (
        "position IN (1, 3)",
        [("stock", 1, 2, 1, 10), ("stock", 3, 3, 1, 3)]
        + [("stock_in_batches", 1, 1, 1, 6), ("stock_in_batches", 3, 3, 1, 1)]
        + [("stock_movements", 1, 1, 1, 5), ("stock_movements", 3, 3, 1, 2)],
    ),
    "stock_aging": [
        (1, "0-30", 1, 6, 12),
        (1, "31-90", 1, 6, 6),
        (2, "unknown", 1, 1, 0),
    ],
    "batch_reconciliation": [(1, 1, 10, 12, -2), (1, 3, 3, 0, 3)],
    # Warehouse 1 values its 5 closing units from the remaining cost layers: 2 units at cost 2 and 5 at cost 3.
    "costing_period_close": [
        (1, 1, 5, 13, 15, True),
        (1, 2, 3, 8, 8, True),
        (1, 3, 3, 0, 0, True),
        (2, 1, -7, 0, 0, True),
    ],
    "monthly_cost_statement": [
        (1, date(2024, 1, 1), 18, 15, 0, 0, 0, 33),
        (1, date(2025, 10, 1), 33, 0, 0, 10, 0, 23),
        (1, None, 23, 0, 0, 0, 4, 19),
        (2, None, 0, 0, 8, 0, 0, 8),
    ],
    "reorder_proposals": [(1, 2, 3, 20, 6, 11)],
    "replenish_by_transfer": [(1, 1, 2, 4, 5, 5), (1, 1, 3, 1, 5, 4)],
    "order_receipt_match": [
        (1, 1, 6, 5, 5, "matched"),
        (2, 1, 11, 7, 0, "under_booked"),
        (3, 1, 50, 0, 0, "matched"),
    ],
    "supplier_delivery_performance": [(7, 2, 1, 10, 1), (8, 1, 0, None, None)],
    "audit_stock_as_of": [(1, 1, 6, 2, utc_timestamp("2023-10-01"))],
    "audit_chain_breaks": [
        (2, 1, 1, "quantity_gap", 1),
        (3, 1, 2, "missing_insert", None),
        (4, 1, 1, "missing_delete", 2),
    ],
    "foreign_key_violations": [
        ("categories", 3, "parent_category_id", 9),
        ("stock_movements", 6, "from_warehouse_id", 9),
        ("stock_movements", 6, "product_id", 9),
    ],
    "delete_categories": [
        ("categories", 1, "delete", 1),
        ("categories", 2, "set_null", 1),
        ("products", 1, "set_null", 1),
    ],
    "table_row_counts": [
        (name, len(rows)) for name, (_, rows) in SOURCE_TABLES.items()
    ],
    "defect_profile": [
        ("null_quantity", 2),
        ("negative_quantity", 1),
        ("short_reference", 1),
        ("repeated_reference", 2),
    ],
    "late_movement_report": [
        (date(2025, 11, 1), 1, 0, 0, 0, None),
        (date(2025, 12, 1), 3, 1, 1, -3, 304 * 86_400),
        (date(2025, 12, 2), 1, 0, 1, 0, 334 * 86_400),
    ],
    "quantity_spikes": [(3, 1, 10, 2, 5)],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("business")
    for name, (columns, rows) in SOURCE_TABLES.items():
        table = make_arrow_table(
            TABLES[name], [dict(zip(columns.split(), row)) for row in rows]
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return lambda name: all_plans()[name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(report, name):
    condition, expected = (
        EXPECTED[name]
        if isinstance(EXPECTED[name], tuple)
        else ("true", EXPECTED[name])
    )
    assert_rows_equal(report(name).where(condition), expected)


def test_audit_trail_sorts_null_timestamps_first_and_breaks_ties_by_descending_id(
    report,
):
    assert collect_tuples(report("audit_trail"), "position", "audit_id") == [
        (1, 4),
        (2, 3),
        (3, 2),
        (4, 1),
    ]


def test_report_preview(report):
    rows = collect_tuples(report("summary_report_preview"))
    assert [key for _, _, key, _ in rows] == [
        "1",
        "2",
        "3",
        "4",
        "1",
        "2",
        "1",
        "2",
        "1,2",
        "2",
    ]
    assert rows[-1][:2] == ("warehouse", 2)
    site_without_outbound_transfers = {
        "site_id": 2,
        "quantity": 20,
        "capacity": 100_000,
        "utilization": 0.0002,
    }
    assert json.loads(rows[-1][3]) == {
        **site_without_outbound_transfers,
        "src": None,
        "dst": None,
        "transfer_quantity": None,
    }


def test_row_image_requires_single_json_value_with_integer_ids(spark):
    update_json = json.dumps(
        {"old": make_inventory_image(1, 1, 1), "new": make_inventory_image(1, 1, 2)}
    )
    # Intentionally malformed: valid JSON followed by trailing content.
    malformed_payloads = [
        update_json + suffix for suffix in (',{"x":1}', "] junk", " junk", ",1]", "}")
    ]
    invalid_id_payloads = [
        json.dumps({"new": make_inventory_image(*ids)})
        for ids in ((3.7, 1), (3, True), (10**30, 1), ([3], 1))
    ]
    payloads = [
        f" {update_json}\n",
        json.dumps({"new": make_inventory_image(2.0, 2**62 + 1)}),
        *malformed_payloads,
        *invalid_id_payloads,
    ]
    rows = [
        (audit_id, "stock_current", "UPDATE", "2023-01-01", None, payload)
        for audit_id, payload in enumerate(payloads)
    ]
    audit_log = make_df(spark, AUDIT_STOCK_CHANGES, rows)
    actual = collect_tuples(
        audit.stock_as_of(audit_log, utc_timestamp("2024-01-01")),
        "audit_id",
        "product_id",
        "warehouse_id",
    )
    assert actual == [(0, 1, 1), (1, 2, 2**62 + 1)]
    assert collect_tuples(audit.find_audit_gaps(audit_log), "audit_id") == [(0,), (1,)]
    assert collect_tuples(
        audit.extract_field_changes(audit_log), "audit_id", "field"
    ) == [(0, "quantity")]


def test_parse_amount_handles_exponents_of_any_length(spark):
    cases = {
        "0e99999": 0,
        "1e-99999": 0,
        f"-1E-{'9' * 400}": 0,
        "1e99999": None,
        "1e14": None,
        "e12": None,
        ".e12": None,
    }
    cases |= {
        "-.25e+13": -25 * 10**11,
        f"0.{'0' * 20_000}15e20001": 1.5,
        f" 5{'0' * 30}.e-030 ": 5,
    }
    input_df = make_df(spark, "text string", zip(cases))
    assert (
        dict(collect_tuples(input_df.withColumn("amount", parse_amount("text"))))
        == cases
    )
