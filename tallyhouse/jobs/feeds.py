"""Ingest records from an external movement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.changes import VERSION_KEY, newest_versions, with_version_key
from tallyhouse.operators.cleaning import clean_movements, empty_text_to_null
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.csv_files import read_feed
from tallyhouse.sources.store import Replace, TableStore, Upsert

FEED_LINES = "feed_lines"
CURRENT_MOVEMENTS = "current_movements"


def ingest_csv(
    store: TableStore, path: str, missing_ok: bool = False, text_ids: bool = False
) -> None:
    """Clean all CSV files at ``path`` and store them as a typed table, converting empty strings to null."""
    cleaned_df = clean_movements(
        read_feed(store.spark, path, missing_ok=missing_ok, text_ids=text_ids)
    )
    store.commit({FEED_LINES: Replace(empty_text_to_null(cleaned_df))})


def merge_corrections(store: TableStore, batch_df: DataFrame) -> None:
    """Upsert raw feed records into the table that holds the latest version of each movement.

    The latest version is chosen across both stored and incoming records, so the merge is idempotent
    and independent of batch order.
    """
    versions_df = with_version_key(clean_movements(batch_df))
    if CURRENT_MOVEMENTS in store:
        existing_df = store.read_touched(
            CURRENT_MOVEMENTS, versions_df.select(*VERSION_KEY).distinct()
        )
        versions_df = union_by_name([versions_df, existing_df])
    store.commit({CURRENT_MOVEMENTS: Upsert(newest_versions(versions_df), VERSION_KEY)})
