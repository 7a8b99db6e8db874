"""Book receipts, issues and transfers in the costing ledger, stock and cost batch tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhouse.jobs.deliveries import Delivery, prepare_new_movements
from tallyhouse.jobs.stock import build_stock_upsert, read_affected_stock
from tallyhouse.model import COSTING_LEDGER, STOCK, STOCK_IN_BATCHES, STOCK_KEY
from tallyhouse.operators.booking import (
    apply_entries_to_batches,
    apply_entries_to_stock,
    build_booking_audit,
    build_ledger_entries,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.layers import open_batches
from tallyhouse.operators.numbering import last_id
from tallyhouse.session import discarding_intermediates, materialize, run_concurrently
from tallyhouse.sources.store import Append, TableStore, Upsert

LEDGER = COSTING_LEDGER.name
BATCHES = STOCK_IN_BATCHES.name
COSTING_LOG = "costing_audit_log"


def record_movements(store: TableStore, movements: DataFrame, **options) -> None:
    """Book the receipts and issues in ``movements``; see ``book``."""
    book(store, movements.where("movement_type IN ('IN', 'OUT')"), **options)


def transfer_stock(store: TableStore, movements: DataFrame, **options) -> None:
    """Book each transfer in ``movements`` atomically as an issue and a receipt; see ``book``."""
    book(store, movements.where("movement_type = 'TRANSFER'"), **options)


@discarding_intermediates()
def book(
    store: TableStore,
    requests: DataFrame,
    ids_above: int | None = None,
    as_of: datetime | None = None,
    audit: bool = False,
    delivery: Delivery | None = None,
) -> None:
    """Book valid requests against the store's ``stock`` and ``stock_in_batches`` tables.

    A single commit appends them to the costing ledger, updates the stock and cost batches, and logs every
    row change if ``audit`` is set. Requests already in the ledger are skipped. Requests without a
    ``movement_id`` column require ``delivery``; see ``deliveries.prepare_new_movements``. Ids in a new
    ledger start at ``ids_above + 1``, or by default after the highest id that the cost batches reference.
    """
    as_of = as_of or datetime.now(UTC)
    pending = prepare_new_movements(
        store, requests, delivery, as_of, [LEDGER], "request_id"
    )
    if ids_above is None and LEDGER not in store.counters:
        ids_above = last_id(store.read(BATCHES), "movement_id")
    ids_above = store.counters.get(LEDGER, ids_above)
    last_batch_id = store.last_id(BATCHES, "batch_id")
    ledger_append = store.prepare_append(
        LEDGER,
        build_ledger_entries(
            pending.movements, ids_above, last_batch_id, pending.may_repeat
        ),
    )
    if LEDGER in store and not ledger_append.folders:
        return
    entries = ledger_append.rows

    keys_df = entries.select(*STOCK_KEY).distinct()
    stock, batches, (n_entries, n_new_batches) = run_concurrently(
        store.spark,
        [
            lambda: read_affected_stock(store, entries),
            lambda: materialize(
                lookup_join(
                    open_batches(store.read(BATCHES)), keys_df, STOCK_KEY, "left_semi"
                )
            ),
            entries.selectExpr("count(*)", "count(batch_id)").first,
        ],
    )
    changes = {
        LEDGER: ledger_append,
        STOCK.name: lambda: build_stock_upsert(
            store, stock, apply_entries_to_stock(stock, entries), as_of
        ),
        BATCHES: lambda: Upsert(
            apply_entries_to_batches(batches, entries),
            ["batch_id"],
            last_batch_id + n_new_batches,
        ),
        **pending.changes,
    }
    if audit:
        changes[COSTING_LOG] = lambda: Append(
            build_booking_audit(stock, batches, entries)
        )
    store.commit(changes, counters={LEDGER: ids_above + n_entries, **pending.counters})
