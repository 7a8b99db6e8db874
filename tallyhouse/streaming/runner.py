"""Helpers for starting streaming queries that write to a table store."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.model import Table
from tallyhouse.sources.store import TableStore

BatchHandler = Callable[[TableStore, DataFrame, int], None]


def stream_table(
    spark: SparkSession,
    path: str,
    table: Table,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the Parquet files arriving at ``path``, a directory or glob, as a stream."""
    return (
        spark.readStream.schema(table.schema).options(**(options or {})).parquet(path)
    )


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger every ``interval``, such as "1 minute". If None, process the available data and stop."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    root: str,
    name: str,
    handler: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with the store under ``root``, each micro-batch and its id.

    The checkpoint is saved inside the store, so the two are always kept or deleted together. Spark
    replays the last batch after a failure, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(TableStore(batch_df.sparkSession, root), batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{root}/_progress/{name}"
    )
    return with_trigger(writer, interval).start()
