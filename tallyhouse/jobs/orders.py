"""Apply a CDC feed of inserts, updates and deletes to a stored table, with an audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import AUDIT_LOG, PURCHASE_ORDERS, Table
from tallyhouse.operators.audit import log_changes
from tallyhouse.operators.changes import effective_changes, final_images
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.session import discarding_intermediates, materialize
from tallyhouse.sources.store import DELETED, Append, TableStore, Upsert

# Order columns that the audit log also stores outside the JSON, for easy filtering.
AUDITED_ORDER_COLUMNS = ("status", "total_amount")


def get_audit_table_name(table: Table) -> str:
    """Return the name of the audit log table for ``table``."""
    return f"{table.name}_audit_log"


@discarding_intermediates()
def merge_changes(
    store: TableStore,
    feed: DataFrame,
    table: Table = PURCHASE_ORDERS,
    watched: tuple[str, ...] = AUDITED_ORDER_COLUMNS,
) -> None:
    """Apply the changes in ``feed`` to a stored table; see ``changes.effective_changes``.

    A single commit updates the table and logs each effective change with the next audit id.
    All change ids are recorded, including those of no-ops, so that a replayed change can never
    take effect.
    """
    processed_table = f"{table.name}_seen_changes"
    audit_table = get_audit_table_name(table)
    unprocessed_df = store.unseen(feed, "change_id", processed_table)
    processed_append = store.prepare_append(
        processed_table, unprocessed_df.select("change_id").distinct()
    )
    if processed_table in store and not processed_append.folders:
        return
    existing_df = store.read_touched(table.name, feed.select(table.key).distinct())
    effective_df = materialize(
        effective_changes(existing_df, unprocessed_df, table.key)
    )

    non_key_columns = [
        f"new.{name}"
        for name in effective_df.select("new.*").columns
        if name != table.key
    ]
    upsert_df = final_images(effective_df, table.key).select(
        table.key, *non_key_columns, F.col("new").isNull().alias(DELETED)
    )
    last_audit_id = store.counters.get(audit_table, 0)
    audit_df = log_changes(
        with_row_number(effective_df, ["change_id"], AUDIT_LOG.key, last_audit_id),
        table.name,
        table.key,
    )
    audited_exprs = (
        f"{image}.{name} AS {image}_{name}"
        for name in watched
        for image in ("old", "new")
    )
    store.commit(
        {
            table.name: Upsert(upsert_df, [table.key]),
            audit_table: Append(
                audit_df.selectExpr(*AUDIT_LOG.columns, "change_id", *audited_exprs)
            ),
            processed_table: processed_append,
        },
        counters={audit_table: last_audit_id + effective_df.count()},
    )
