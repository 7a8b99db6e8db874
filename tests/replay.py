"""Sequential reference implementation of the inventory accounting rules, used to verify the Spark plans."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

Key = tuple[int, int]


def iter_legs(movements: list[dict]) -> Iterator[tuple[dict, Key, Decimal]]:
    """Yield (movement, stock key, quantity delta) per leg of each valid movement, deduplicated and ordered by id."""
    for _, movement in sorted({row["movement_id"]: row for row in movements}.items()):
        source = movement["from_warehouse_id"]
        target = movement["to_warehouse_id"]
        quantity = movement["quantity"] or 0
        legs = {
            "IN": [(target, quantity)],
            "OUT": [(source, -quantity)],
            "TRANSFER": [(source, -quantity), (target, quantity)],
            "ADJUSTMENT": (
                [(source, -quantity)] if target is None else [(target, quantity)]
            ),
        }.get(movement["movement_type"], [])
        if (
            movement["product_id"] is not None
            and quantity > 0
            and all(warehouse_id is not None for warehouse_id, _ in legs)
        ):
            for warehouse_id, delta in legs:
                yield movement, (movement["product_id"], warehouse_id), delta


def _stock_key(row: dict) -> Key:
    return row["product_id"], row["warehouse_id"]


def balances(stock: list[dict]) -> dict[Key, Decimal]:
    """Return on-hand quantities keyed by (product_id, warehouse_id)."""
    return {_stock_key(row): row["quantity"] for row in stock}


def moving_averages(stock: list[dict], movements: list[dict]) -> list[tuple]:
    """Return the key, quantity, perpetual moving average cost and value of each closing stock row."""
    on_hand, avg_costs = balances(stock), {}
    for movement, key, delta in iter_legs(movements):
        if key not in on_hand and delta < 0:
            continue
        previous_qty, cost = on_hand.get(key, 0), movement["unit_cost"]
        on_hand[key] = previous_qty + delta
        if movement["movement_type"] == "IN" and cost is not None:
            has_costed_stock = key in avg_costs and previous_qty > 0
            avg_costs[key] = (
                (previous_qty * avg_costs[key] + delta * cost) / on_hand[key]
                if has_costed_stock
                else cost
            )
    stock_values = {key: on_hand[key] * cost for key, cost in avg_costs.items()}
    return [
        (*key, quantity, avg_costs.get(key), stock_values.get(key))
        for key, quantity in on_hand.items()
    ]


@dataclass
class Layer:
    origin: str
    number: int
    key: Key
    opened: Decimal
    cost: Decimal | Fraction | None
    consumed_at: datetime | None = None
    left: Decimal = field(init=False)

    def __post_init__(self) -> None:
        self.left = self.opened


@dataclass
class Issue:
    movement: dict
    key: Key
    covered: Decimal = Decimal(0)
    value: Fraction = Fraction(0)
    n_layers: int = 0


def replay_cost_layers(
    batches: list[dict], movements: list[dict], carry_costs: bool = False
) -> tuple[list[Layer], list[Issue]]:
    """Create and consume cost layers in FIFO order, returning the layers and stock issues."""
    valid_batches = [row for row in batches if None not in _stock_key(row)]
    layers = [
        Layer(
            "batch",
            row["batch_id"],
            _stock_key(row),
            row["remaining_qty"],
            row["unit_cost"],
        )
        for row in sorted(
            valid_batches,
            key=lambda row: (
                row["received_at"] is None,
                row["received_at"],
                row["batch_id"],
            ),
        )
        if (row["remaining_qty"] or 0) > 0
    ]
    queues, issues = defaultdict(deque), []
    for layer in layers:
        queues[layer.key].append(layer)
    for movement, key, delta in iter_legs(
        [row for row in movements if row["movement_type"] != "ADJUSTMENT"]
    ):
        if delta > 0:
            use_carried_cost = carry_costs and movement["movement_type"] == "TRANSFER"
            cost = (
                issues[-1].value / Fraction(delta)
                if use_carried_cost
                else movement["unit_cost"]
            )
            layers.append(Layer("movement", movement["movement_id"], key, delta, cost))
            queues[key].append(layers[-1])
            continue
        issue, queue = Issue(movement, key), queues[key]
        issues.append(issue)
        while queue and issue.covered < -delta:
            consumed_qty = min(queue[0].left, -delta - issue.covered)
            issue.covered += consumed_qty
            issue.value += Fraction(consumed_qty) * Fraction(queue[0].cost or 0)
            issue.n_layers += 1
            queue[0].left -= consumed_qty
            if not queue[0].left:
                queue.popleft().consumed_at = movement["created_at"]
    return layers, issues


def reached_warehouses(movements: list[dict]) -> list[tuple]:
    """Return the key, movement id, source and hop count per warehouse reachable from each product's first receipt."""
    reached, received_products = {}, set()
    for movement, key, delta in iter_legs(movements):
        source_key = (key[0], movement["from_warehouse_id"])
        if movement["movement_type"] == "IN" and key[0] not in received_products:
            received_products.add(key[0])
            reached[key] = (movement["movement_id"], None, 0)
        elif (
            movement["movement_type"] == "TRANSFER"
            and delta > 0
            and source_key in reached
            and key not in reached
        ):
            reached[key] = (
                movement["movement_id"],
                source_key[1],
                reached[source_key][2] + 1,
            )
    return [(*key, *arrival) for key, arrival in reached.items()]
