"""Post submitted movements to the ledger and stock tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.deliveries import Delivery, prepare_new_movements
from tallyhouse.jobs.stock import build_stock_upsert, read_affected_stock
from tallyhouse.model import PRODUCTS, STOCK, STOCK_MOVEMENTS, WAREHOUSES
from tallyhouse.operators.audit import log_inserts
from tallyhouse.operators.ledger import (
    closing_stock,
    explode_movement_legs,
    raise_if_rejected,
    with_reject_reason,
)
from tallyhouse.operators.ledger_constraints import validate_ledger_constraints
from tallyhouse.operators.reorder import replenishment_transfers
from tallyhouse.session import discarding_intermediates
from tallyhouse.sources.store import Append, TableStore

LEDGER = STOCK_MOVEMENTS.name
REJECTED = "rejected_movements"
DELETED_IDS = "deleted_movement_ids"
MOVEMENT_LOG = "movement_audit_log"

# Builds the rows to append to a derived table from the opening stock and the posted movements.
Derivation = Callable[[DataFrame, DataFrame], DataFrame]


@discarding_intermediates()
def post_movements(
    store: TableStore,
    movements: DataFrame,
    as_of: datetime | None = None,
    strict: bool = False,
    derived: Mapping[str, Derivation] | None = None,
    delivery: Delivery | None = None,
    constraints: bool = False,
) -> DataFrame:
    """Validate movements, post the valid ones to the store's ``stock`` table, and return them.

    A single commit appends them to the ledger and its audit log, updates the stock, quarantines rejected
    movements with their reason, and appends to each ``derived`` table. Movements whose id was already
    processed are skipped, so reruns are idempotent. Missing columns get their defaults.

    Args:
        strict: fail the run if any movement is rejected.
        delivery: required if the movements have no ``movement_id`` column; see ``deliveries.prepare_new_movements``.
        constraints: also reject strings that are too long, and references to unknown products or warehouses.
    """
    as_of = as_of or datetime.now(UTC)
    pending = prepare_new_movements(
        store, movements, delivery, as_of, [LEDGER, REJECTED, DELETED_IDS]
    )
    validated_df = with_reject_reason(pending.movements.distinct())
    if constraints:
        validated_df = validate_ledger_constraints(
            validated_df, store.read(PRODUCTS.name), store.read(WAREHOUSES.name)
        )
    target_table = F.when(F.isnull("reject_reason"), LEDGER).otherwise(REJECTED)
    appends = store.prepare_appends(
        validated_df,
        target_table,
        {LEDGER: STOCK_MOVEMENTS.columns, REJECTED: validated_df.columns},
    )
    if strict:
        raise_if_rejected(appends[REJECTED].rows)
    valid_df = appends[LEDGER].rows
    if LEDGER in store and not any(append.folders for append in appends.values()):
        return valid_df
    opening_df = read_affected_stock(store, explode_movement_legs(valid_df))

    def build_derived_append(derive: Derivation) -> Append:
        return Append(derive(opening_df, valid_df))

    changes = {
        MOVEMENT_LOG: Append(
            log_inserts(
                valid_df, LEDGER, STOCK_MOVEMENTS.key, F.col("created_by"), as_of
            )
        ),
        STOCK.name: lambda: build_stock_upsert(
            store, opening_df, closing_stock(opening_df, valid_df), as_of
        ),
        **{
            name: partial(build_derived_append, derive)
            for name, derive in (derived or {}).items()
        },
    }
    store.commit({**appends, **changes, **pending.changes}, pending.counters)
    return valid_df


def replenish(store: TableStore, as_of: datetime | None = None) -> DataFrame:
    """Post transfers that replenish low stock from other warehouses, and return the posted movements.

    See ``reorder.replenishment_transfers``. Rerunning on the resulting stock produces no transfers.
    """
    transfers = replenishment_transfers(
        *(store.read(table.name) for table in (PRODUCTS, WAREHOUSES, STOCK))
    )
    requests = transfers.selectExpr(
        "*", "'TRANSFER' AS movement_type", "'replenishment' AS reason"
    )
    return post_movements(
        store,
        requests,
        as_of,
        delivery=Delivery(f"replenishment of version {store.version}"),
    )
