"""Idempotent batch ingestion and id generation for movements that have no id.

Rows with an id are deduplicated on replay. Rows without one cannot be, because identical requests count as
separate movements. Such a batch needs a name, which the store records in the commit that applies it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.model import STOCK_MOVEMENTS
from tallyhouse.operators.integrity import apply_defaults
from tallyhouse.operators.numbering import last_id, with_row_number
from tallyhouse.operators.ordered import nulls_last
from tallyhouse.session import materialize
from tallyhouse.sources.store import Append, Change, TableStore

INGESTED_BATCHES = "deliveries"

# Default sort order for requests without ids. At the same timestamp, receipts precede issues.
REQUEST_ORDER = (
    "created_at",
    "product_id",
    "movement_type",
    "from_warehouse_id",
    "to_warehouse_id",
    "quantity",
    "unit_cost",
)

_ID_COLUMN = STOCK_MOVEMENTS.key


@dataclass(frozen=True)
class Delivery:
    """A named batch of requests. Generated ids follow the ``order`` columns, ascending with nulls last."""

    name: str
    order: Sequence[str] = REQUEST_ORDER


@dataclass(frozen=True)
class PendingMovements:
    """Movements that a job has not yet applied, plus the changes and counters to commit with them.

    ``may_repeat`` flags possible duplicates, which only occur when the input supplies its own ids.
    """

    movements: DataFrame
    changes: dict[str, Change] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)
    may_repeat: bool = True


def is_batch_committed(store: TableStore, job: str, batch_name: str) -> bool:
    """Return whether the job has written a commit marker for the batch; see ``build_commit_marker``."""
    matches_batch = (F.col("job") == job) & (F.col("delivery") == batch_name)
    return (
        INGESTED_BATCHES in store
        and not store.read(INGESTED_BATCHES).where(matches_batch).isEmpty()
    )


def build_commit_marker(
    store: TableStore, job: str, batch_name: str, as_of: datetime
) -> dict[str, Change]:
    """Build the change that marks a batch as ingested."""
    marker_df = store.spark.range(1, numPartitions=1).select(
        F.lit(batch_name), F.lit(job), timestamp_literal(as_of)
    )
    return {INGESTED_BATCHES: Append(marker_df.toDF("delivery", "job", "taken_at"))}


def prepare_new_movements(
    store: TableStore,
    requests: DataFrame,
    batch: Delivery | None,
    as_of: datetime,
    tables: Sequence[str],
    stored_id_column: str = _ID_COLUMN,
) -> PendingMovements:
    """Return the unprocessed movements in ``requests``, conformed to the ledger schema with ids and defaults.

    ``tables`` hold the ids of processed movements in ``stored_id_column``. Raises ValueError if an id is null,
    if an id falls in the store's generated range, or if the requests have neither ids nor a ``batch``.
    """
    job = tables[0]
    first_counter = f"{job}.first_handed_out"
    last_counter = f"{job}.last_handed_out"
    min_id, max_id = store.counters.get(first_counter), store.counters.get(
        last_counter, 0
    )
    with_defaults_df = apply_defaults(requests, STOCK_MOVEMENTS, as_of)
    typed_df = with_defaults_df.withColumns(
        {
            column.name: F.col(column.name).cast(column.data_type)
            for column in STOCK_MOVEMENTS.fields
        }
    )
    movements = typed_df.select(*STOCK_MOVEMENTS.columns)

    if _ID_COLUMN in requests.columns:
        if (
            min_id
            and not movements.where(F.col(_ID_COLUMN).between(min_id, max_id)).isEmpty()
        ):
            raise ValueError(
                f"the store has handed out the ids {min_id} to {max_id}, so requests cannot bring them"
            )
        unprocessed_df = store.unseen(
            movements.withColumnRenamed(_ID_COLUMN, stored_id_column),
            stored_id_column,
            *tables,
        )
        return PendingMovements(
            unprocessed_df.withColumnRenamed(stored_id_column, _ID_COLUMN)
        )
    if batch is None:
        raise ValueError(
            f"requests without a {_ID_COLUMN} need a Delivery, whose name tells a rerun from new requests"
        )
    if is_batch_committed(store, job, batch.name):
        return PendingMovements(movements.limit(0))

    higher_id_dfs = (
        store.read(name).where(F.col(stored_id_column) > max_id)
        for name in tables
        if name in store
    )
    max_id = max([max_id, *(last_id(df, stored_id_column) for df in higher_id_dfs)])
    # The hash breaks ties deterministically, and the row id lets identical requests be split across partitions.
    staged_df = materialize(
        typed_df.drop(_ID_COLUMN).withColumn("_row", F.monotonically_increasing_id())
    )
    sort_keys = [
        *(key for name in batch.order for key in nulls_last(name)),
        F.xxhash64(*movements.columns[1:]),
        "_row",
    ]
    return PendingMovements(
        with_row_number(staged_df, sort_keys, _ID_COLUMN, max_id).select(
            *movements.columns
        ),
        build_commit_marker(store, job, batch.name, as_of),
        {first_counter: min_id or max_id + 1, last_counter: max_id + staged_df.count()},
        may_repeat=False,
    )
