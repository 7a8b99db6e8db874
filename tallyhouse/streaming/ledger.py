"""Streaming updates to the stock and purchase order tables.

Each micro-batch runs the batch job against the stored tables, so balances never expire, and a hot
stock key is split across tasks just as it is in batch mode. The jobs skip already processed ids,
which makes them idempotent for both replayed batches and redelivered rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.orders import merge_changes
from tallyhouse.jobs.posting import Derivation, post_movements
from tallyhouse.model import PRODUCTS
from tallyhouse.operators.audit import stock_posting_audit
from tallyhouse.operators.reorder import reorder_alerts
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.runner import start_foreach_batch

STOCK_LOG = "stock_audit_log"
ALERTS = "reorder_alerts"


def maintain_stock(
    movements: DataFrame,
    root: str,
    audit: bool = False,
    alerts: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Post a stream of movements to the ``stock`` table of the store under ``root``.

    The result matches a single batch posting if micro-batches arrive in ``movement_id`` order.
    Late movements are posted on arrival, not dropped.

    Args:
        audit: also log every change to a stock row.
        alerts: also record each debit that reduces a row to the reorder threshold in the store's
            ``products`` table.
    """

    def post_batch(store: TableStore, batch_df: DataFrame, _batch_id: int) -> None:
        derived: dict[str, Derivation] = {}
        if audit:
            derived[STOCK_LOG] = stock_posting_audit
        if alerts:
            derived[ALERTS] = partial(reorder_alerts, store.read(PRODUCTS.name))
        post_movements(store, batch_df, derived=derived)

    return start_foreach_batch(movements, root, "stock", post_batch, interval)


def maintain_purchase_orders(
    changes: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of changes into the store's ``purchase_orders`` table and log them."""
    return start_foreach_batch(
        changes,
        root,
        "purchase_orders",
        lambda store, batch_df, _: merge_changes(store, batch_df),
        interval,
    )
