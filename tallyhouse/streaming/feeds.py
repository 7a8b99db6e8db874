"""Streaming ingestion of an external movement feed. There is no watermark, so late records are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.cleaning import clean_movements, empty_text_to_null
from tallyhouse.operators.trends import daily_movement
from tallyhouse.session import discarding_intermediates, materialize
from tallyhouse.sources.csv_files import stream_feed
from tallyhouse.sources.store import TableStore, Upsert
from tallyhouse.streaming.runner import start_foreach_batch, with_trigger

DAILY_TOTALS = "daily_movement"
_DAY_KEY = ["date", "product_id"]


def ingest_movement_files(
    spark: SparkSession,
    path: str,
    table_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    text_ids: bool = False,
) -> StreamingQuery:
    """Clean the CSV files arriving at ``path`` and append each to a Parquet table exactly once."""
    lines = empty_text_to_null(
        clean_movements(stream_feed(spark, path, text_ids=text_ids))
    )
    writer = lines.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint_dir
    )
    return with_trigger(writer, interval).start(table_dir)


def maintain_daily_movement(
    raw_lines: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the daily totals per product in the store at ``root``."""
    return start_foreach_batch(
        clean_movements(raw_lines), root, DAILY_TOTALS, add_to_daily_totals, interval
    )


@discarding_intermediates()
def add_to_daily_totals(store: TableStore, lines: DataFrame, batch_id: int) -> None:
    """Add a micro-batch of cleaned movement lines to the affected daily totals.

    The batch ID is committed atomically with the totals, so replayed batches are detected and skipped.
    """
    if batch_id <= store.counters.get(DAILY_TOTALS, -1):
        return
    daily_totals = daily_movement(lines)
    if DAILY_TOTALS in store:
        daily_totals = materialize(daily_totals)
        daily_totals = (
            daily_totals.unionByName(
                store.read_touched(DAILY_TOTALS, daily_totals.select(*_DAY_KEY))
            )
            .groupBy(*_DAY_KEY)
            .agg(
                sum_or_zero("quantity").alias("quantity"),
                F.sum("n_lines").alias("n_lines"),
            )
        )
    store.commit(
        {DAILY_TOTALS: Upsert(daily_totals, _DAY_KEY)},
        counters={DAILY_TOTALS: batch_id},
    )
