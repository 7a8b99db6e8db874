"""Small synthetic edge-case tables with deliberately malformed text.

They contain nulls in nullable columns, duplicates, ties, negative and very large ids, a deep category
hierarchy, cycles, and key skew: one product and one order account for about half of all rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.model import TABLES
from tests.frames import make_arrow_table, utc_timestamp

PRODUCTS = [-3, 0, 1, 2, 5, 8, 13, 2**53 + 1, 2**62]
WAREHOUSES = [-1, 0, 1, 2, 3, 2**40]
UNKNOWN_ID = 777

NUMBER_TEXTS = [
    *(
        "1",
        "2",
        "3",
        "5",
        "8",
        "40",
        "0",
        "-4",
        "2.5",
        " 7 ",
        "+6",
        "1e2",
        "5.",
        ".5",
        "2.00005",
        "-0.00004",
    ),
    *(
        "1E-3",
        "99999999999",
        "1e14",
        "1e400",
        "",
        "n/a",
        "NaN",
        "inf",
        "1,250",
        "12 pcs",
        "0x10",
        "\t3",
        "3\n",
        "٣",
    ),
]
TIME_TEXTS = [
    *(
        "",
        "unknown",
        "31/12/2024",
        "2025-02-30",
        "2025-1-5",
        "2025-06-01 24:00:00",
        "2025-06-01 23:59:60",
    ),
    *(
        "2025-06-01 10:00",
        "2025-06-01T10:00:00.1234567",
        "2025-06-01Z",
        "2025-06-01 10:00:00+0100",
    ),
    "1969-12-31 23:59:59",
]
TEXTS = [
    *(
        "plain",
        "",
        " ",
        " padded ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\slash\\",
        '\\"',
        "two\nlines",
    ),
    *(
        "cr\rlf\r\nend",
        "\n",
        "# hash",
        "null",
        "Größe 📦",
        "x" * 120,
        "é" * 600,
        '",\n"',
    ),
]


class _RandomValueGenerator(random.Random):
    """Generator of random column values."""

    def maybe(self, value: object, null_probability: float = 0.06) -> object:
        return None if self.random() < null_probability else value

    def ids(self, count: int) -> list[int]:
        """Return ascending ids, with a gap of 2^60 before the last three."""
        base_ids = sorted(self.sample(range(-5 * count, 5 * count), count))
        return [
            base_id + 2**60 * (index >= count - 3)
            for index, base_id in enumerate(base_ids)
        ]

    def skewed(self, values: list[int]) -> int | None:
        return self.maybe(
            1 if self.random() < 0.45 else self.choice([*values, UNKNOWN_ID])
        )

    def amount(self, low: int = -2, high: int = 30) -> Decimal | None:
        return self.maybe(
            Decimal(self.randint(low, high))
            + self.choice([0, 0, Decimal("0.25"), Decimal("0.0001")])
        )

    def time(self, start: str = "2023-11-01", days: int = 830) -> datetime:
        offsets = [0, 0, -1, 1, self.randrange(86_400_000_000)]
        return utc_timestamp(start) + timedelta(
            days=self.randrange(0, days, 3), microseconds=self.choice(offsets)
        )

    def time_text(self) -> str:
        timestamp = self.time("2025-01-01", 366)
        formats = [
            "%Y-%m-%d",
            "%Y-%m-%d %H:%M:%S",
            " %Y-%m-%dT%H:%M:%S.%fZ ",
            "%Y-%m-%d %H:%M:%S-05:30",
        ]
        return (
            self.choice(TIME_TEXTS)
            if self.random() < 0.12
            else timestamp.strftime(self.choice(formats))
        )

    def text(self) -> str | None:
        return self.maybe(self.choice(TEXTS))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 20) + [self.choice(rows)] * 60
        )
        return self.sample(with_duplicates, len(with_duplicates))


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    order_ids = [1, *range(10, 50)]
    tables = {
        "warehouses": [(w, f"W{-w}", "site", None, w != 2) for w in WAREHOUSES],
        "categories": _generate_categories(rng),
        "products": _generate_products(rng),
        "stock": _generate_stock(rng),
        "stock_in_batches": _generate_batches(rng),
        "stock_movements": rng.with_copies(_generate_movements(rng, order_ids)),
        "audit_stock_changes": _generate_audit_trail(rng),
        "inventory": _generate_inventory(rng),
        "external_movements": _generate_feed(rng),
        "purchase_orders": [
            _generate_order(rng, order_id) for order_id in order_ids[:30]
        ],
        "purchase_order_details": [
            (
                n,
                rng.skewed(order_ids),
                rng.skewed(PRODUCTS),
                rng.amount(),
                rng.amount(),
                rng.amount(),
            )
            for n in rng.ids(200)
        ],
        "purchase_order_changes": rng.with_copies(
            _generate_order_changes(rng, order_ids)
        ),
    }
    return {
        name: [
            dict.fromkeys(TABLES[name].columns) | dict(zip(TABLES[name].columns, row))
            for row in rows
        ]
        for name, rows in tables.items()
    }


def write(tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write the tables as Parquet files and return the output directory."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_categories(rng: _RandomValueGenerator) -> list[tuple]:
    chain = {100: None} | {node: node - 1 for node in range(101, 120)}
    cycles = {1: 2, 2: 3, 3: 1, 4: 3, -5: 4, 6: 6, 7: 6}
    orphans = {8: UNKNOWN_ID, 9: 8, 10: 9}
    parents = chain | cycles | orphans
    parents |= {node: rng.choice(list(parents)) for node in range(200, 220)}
    names = {112: None, 205: "n" * 201}
    return [
        (node, names.get(node, "category"), parent) for node, parent in parents.items()
    ]


def _generate_products(rng: _RandomValueGenerator) -> list[tuple]:
    return [
        (
            product_id,
            rng.maybe(
                rng.choice(
                    ["A", "a", "A ", "s" * 101, *(f"SKU-{n}" for n in range(30))]
                )
            ),
            rng.text(),
            rng.maybe(rng.choice([1, -5, 7, 10, 103, 119, 205, UNKNOWN_ID])),
            rng.maybe(3),
            rng.amount(),
            rng.amount(),
            rng.maybe(rng.choice(["pcs", "kg", "📦" * 50, "u" * 51])),
            None,
            rng.choice([True, False, None]),
            (
                rng.maybe(rng.choice([0, 10, 50, 2**31 - 1]), 0.2)
                if product_id != 1
                else 20
            ),
            rng.maybe(rng.choice([-5, 5]), 0.2),
        )
        for product_id in [*PRODUCTS, *range(300, 340)]
    ]


def _generate_stock(rng: _RandomValueGenerator) -> list[tuple]:
    keys = [
        (p, w)
        for p in [*PRODUCTS, UNKNOWN_ID, *range(300, 310)]
        for w in [*WAREHOUSES, UNKNOWN_ID]
    ]
    return [
        (
            n,
            *key,
            rng.amount(-10, 300) or 0,
            1,
            rng.amount(),
            rng.amount(),
            rng.maybe(rng.time(), 0.3),
        )
        for n, key in zip(
            rng.ids(60),
            [(1, 1), *rng.sample([key for key in keys if key != (1, 1)], 59)],
        )
    ]


def _generate_batches(rng: _RandomValueGenerator) -> list[tuple]:
    return [
        (
            batch_id,
            rng.skewed(PRODUCTS),
            rng.skewed(WAREHOUSES),
            rng.maybe(rng.randrange(100)),
            rng.maybe(rng.randint(-1, 20), 0.15),
            rng.maybe(rng.randint(-2, 12), 0.15),
            rng.amount(),
            rng.maybe(rng.time("2023-05-01", 260), 0.2),
        )
        for batch_id in rng.ids(400)
    ]


def _generate_movements(
    rng: _RandomValueGenerator, order_ids: list[int]
) -> list[tuple]:
    movement_types = ["IN", "OUT", "TRANSFER"] * 6
    movement_types += [
        "OUT",
        "TRANSFER",
        "ADJUSTMENT",
        "ADJUSTMENT",
        "RETURN",
        "in",
        "OUT ",
        None,
    ]
    return [
        (
            movement_id,
            rng.text(),
            rng.skewed(PRODUCTS),
            rng.skewed(WAREHOUSES),
            rng.skewed(WAREHOUSES),
            rng.amount(),
            rng.choice(movement_types),
            rng.maybe(rng.amount(0), 0.2),
            rng.text(),
            rng.choice(
                [
                    "purchase_orders",
                    "purchase_orders",
                    "sales_orders",
                    "Purchase_Orders",
                    None,
                ]
            ),
            rng.skewed(order_ids),
            rng.text(),
            rng.maybe(rng.time()),
        )
        for movement_id in rng.ids(1200)
    ]


def _generate_audit_trail(rng: _RandomValueGenerator) -> list[tuple]:
    rows = []
    for audit_id in rng.ids(500):
        key = {
            "product_id": rng.skewed(PRODUCTS),
            "warehouse_id": rng.skewed(WAREHOUSES),
        }
        old, new = (
            {"quantity": rng.choice([1, 1.0, 2.5, None]), **key, "note": rng.text()}
            for _ in range(2)
        )
        operation = rng.choice(
            ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "update", None]
        )
        payload = json.dumps({"old": old, "new": new} if operation == "UPDATE" else new)
        malformed = [
            None,
            "",
            "null",
            "[1]",
            payload[:-1],
            payload + " x",
            json.dumps({"new": new}),
            '{"old": 1, "new": {}}',
        ]
        table = rng.choice(["stock_current"] * 8 + ["stock_in_batches", None])
        timestamp = rng.maybe(rng.time("2023-09-01", 45))
        rows.append(
            (
                audit_id,
                table,
                operation,
                timestamp,
                None,
                rng.choice(malformed) if rng.random() < 0.1 else payload,
            )
        )
    return rows


def _generate_inventory(rng: _RandomValueGenerator) -> list[tuple]:
    return [
        (
            inventory_id,
            rng.skewed([*PRODUCTS, *range(300, 400)]),
            rng.skewed([*WAREHOUSES, 55]),
            rng.maybe(rng.choice(NUMBER_TEXTS)),
            rng.maybe(rng.choice(NUMBER_TEXTS[:16])),
            rng.maybe(rng.time("2025-06-01", 230)),
        )
        for inventory_id in rng.ids(500)
    ]


def _generate_feed(rng: _RandomValueGenerator) -> list[tuple]:
    return [
        (
            record_id,
            rng.time("2025-01-01", 366),
            rng.skewed(list(range(300))),
            rng.skewed([*PRODUCTS, *range(300, 360)]),
            rng.choice(
                [
                    "out",
                    "Sale",
                    "dispatch",
                    "ISSUED",
                    " out",
                    "in",
                    "transfer",
                    "",
                    None,
                ]
            ),
            rng.maybe(
                rng.choice(
                    [
                        *NUMBER_TEXTS,
                        *(str(rng.randrange(1, 900) / 8) for _ in range(60)),
                    ]
                )
            ),
            rng.skewed(WAREHOUSES),
            rng.skewed(WAREHOUSES),
            rng.maybe(rng.time_text()),
            rng.maybe(
                rng.choice(
                    [f"{rng.randrange(900):08}", "cut", "", "📦" * 7, "padded  "]
                )
            ),
            rng.text(),
        )
        for record_id in rng.ids(900)
    ]


def _generate_order(rng: _RandomValueGenerator, order_id: int) -> tuple:
    return (
        order_id,
        rng.maybe(rng.choice(["p" * 101, *(f"PO-{n}" for n in range(25))])),
        rng.maybe(rng.randrange(4)),
        rng.skewed(WAREHOUSES),
        rng.choice(
            [
                "DRAFT",
                "PENDING",
                "PENDING",
                "RECEIVED",
                "CANCELLED",
                "CANCELLED ",
                "pending",
                None,
            ]
        ),
        rng.maybe(rng.time().date()),
        rng.maybe(rng.time().date(), 0.3),
        rng.amount(),
        rng.text(),
        rng.maybe(rng.time()),
    )


def _generate_order_changes(
    rng: _RandomValueGenerator, order_ids: list[int]
) -> list[tuple]:
    rows = []
    for change_id in rng.ids(160):
        operation = rng.choice(
            ["INSERT", "INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "delete"]
        )
        order = _generate_order(rng, rng.skewed(order_ids) or 1)
        values = order[:1] if operation == "DELETE" or rng.random() < 0.1 else order
        rows.append((change_id, operation, rng.text(), rng.maybe(rng.time()), *values))
    return rows
