"""Update and delete posted movements without changing stock.

Each statement has a name and is skipped if that name is already committed. A single commit updates the
ledger and logs every matched movement, even if no value changes. Ids not in the ledger are ignored.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.jobs.deliveries import build_commit_marker, is_batch_committed
from tallyhouse.jobs.posting import LEDGER, DELETED_IDS
from tallyhouse.model import AUDIT_LOG, STOCK_MOVEMENTS
from tallyhouse.operators.audit import log_changes
from tallyhouse.operators.integrity import require_unique
from tallyhouse.operators.ledger import with_reject_reason
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.session import discarding_intermediates, materialize
from tallyhouse.sources.store import DELETED, Append, TableStore, Upsert

CORRECTION_LOG = "movement_correction_log"

# Movement columns that the audit log also stores outside the JSON, for easy filtering.
AUDITED_COLUMNS = ("quantity", "unit_cost")

_ID_COLUMN = STOCK_MOVEMENTS.key


@discarding_intermediates()
def update_movements(
    store: TableStore, revised: DataFrame, statement: str, as_of: datetime | None = None
) -> None:
    """Update posted movements from ``revised``, which contains ``movement_id`` and the columns to set.

    Raises ValueError and commits nothing if an id is duplicated or a movement would become invalid.
    """
    if unknown_columns := sorted(set(revised.columns) - set(STOCK_MOVEMENTS.columns)):
        raise ValueError(f"movements have no columns {unknown_columns}")
    if is_batch_committed(store, CORRECTION_LOG, statement):
        return
    revised = materialize(revised.select(_ID_COLUMN, F.struct("*").alias("revised")))
    require_unique(revised, [_ID_COLUMN])
    update_columns = revised.schema["revised"].dataType.names
    new_values = (
        F.col("revised" if field.name in update_columns else "old")[field.name]
        .cast(field.data_type)
        .alias(field.name)
        for field in STOCK_MOVEMENTS.fields
    )
    corrections_df = materialize(
        _read_posted_movements(store, revised)
        .join(revised, _ID_COLUMN)
        .select(_ID_COLUMN, "old", F.struct(*new_values).alias("new"))
    )
    with_reject_reason(corrections_df.select("new.*"), strict=True)
    _commit_corrections(store, corrections_df, statement, as_of)


@discarding_intermediates()
def delete_movements(
    store: TableStore, doomed: DataFrame, statement: str, as_of: datetime | None = None
) -> None:
    """Delete the posted movements whose ``movement_id`` is in ``doomed``. They can never be posted again."""
    deleted_df = _read_posted_movements(
        store, materialize(doomed.select(_ID_COLUMN).distinct())
    )
    _commit_corrections(
        store,
        materialize(deleted_df.withColumn("new", F.expr("if(false, old, NULL)"))),
        statement,
        as_of,
    )


def _read_posted_movements(store: TableStore, keys_df: DataFrame) -> DataFrame:
    return store.read_touched(LEDGER, keys_df.select(_ID_COLUMN)).select(
        _ID_COLUMN, F.struct(*STOCK_MOVEMENTS.columns).alias("old")
    )


def _commit_corrections(
    store: TableStore, corrections_df: DataFrame, statement: str, as_of: datetime | None
) -> None:
    as_of = as_of or datetime.now(UTC)
    last_audit_id = store.counters.get(CORRECTION_LOG, 0)
    audit_metadata = {
        "changed_by": F.current_user(),
        "changed_at": timestamp_literal(as_of),
        "statement": F.lit(statement),
    }
    audit_df = log_changes(
        with_row_number(corrections_df, [_ID_COLUMN], AUDIT_LOG.key, last_audit_id),
        LEDGER,
        _ID_COLUMN,
    ).withColumns(audit_metadata)
    audited_exprs = (
        f"{image}.{name} AS {image}_{name}"
        for name in AUDITED_COLUMNS
        for image in ("old", "new")
    )
    upsert_df = corrections_df.selectExpr(
        "coalesce(new, old) AS row", f"new IS NULL AS {DELETED}"
    ).select("row.*", DELETED)
    changes = {
        LEDGER: Upsert(upsert_df, [_ID_COLUMN]),
        DELETED_IDS: Append(corrections_df.where("new IS NULL").select(_ID_COLUMN)),
        CORRECTION_LOG: Append(
            audit_df.selectExpr(
                *AUDIT_LOG.columns, "statement", "old.product_id", *audited_exprs
            )
        ),
        **build_commit_marker(store, CORRECTION_LOG, statement, as_of),
    }
    store.commit(
        changes, counters={CORRECTION_LOG: last_audit_id + corrections_df.count()}
    )
