"""Cleaned input datasets shared by the other plans."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cleaning
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

# Default reporting timestamp for the plans.
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)
AS_OF_SQL = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

MOVEMENT_COLUMNS = [
    "line_no",
    "movement_id",
    "product_id",
    "movement_type",
    "quantity",
    "from_site",
    "to_site",
    "modified_date",
]


def create_scratch_store(spark: SparkSession, data_dir: str, *names: str) -> TableStore:
    """Create a store in the shared scratch directory, seeded from the named tables without modifying them."""
    return TableStore(spark, new_scratch_path(spark, "store")).adopt(data_dir, *names)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned movement feed with all columns."""
    return cleaning.clean_movements(read_table(spark, data_dir, "external_movements"))


def amount_sql(text_expr: str) -> str:
    """Build a SQL expression that parses a string as a decimal amount, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN TRY_CAST(trim({text_expr}) AS DECIMAL(18,4)) END"


def utc_date_sql(timestamp_expr: str) -> str:
    """Build a SQL expression that converts a timestamp to its UTC date."""
    return f"CAST({timestamp_expr} AT TIME ZONE 'UTC' AS DATE)"


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory extract with typed columns. All rows are kept, and unparseable numbers become 0."""
    return cleaning.clean_inventory(read_table(spark, data_dir, "inventory"))


CLEAN_INVENTORY_SQL = f"""
SELECT inventory_id, product_id, site_id,
       coalesce({amount_sql("quantity")}, 0) AS quantity,
       coalesce({amount_sql("unit_cost")}, 0) AS unit_cost,
       last_updated
FROM inventory
"""


def clean_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed feed rows that have a product ID. Invalid quantities become 0 and invalid timestamps become null."""
    return feed_lines(spark, data_dir).select(*MOVEMENT_COLUMNS)


_DAY_PATTERN = r"\d{4}-\d\d-\d\d"
_CLOCK_PATTERN = r"[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"

FEED_LINES_SQL = rf"""
SELECT line_no, delivered_at, movement_id, product_id, movement_type,
       coalesce({amount_sql("quantity")}, 0) AS quantity, from_site, to_site,
       CASE
           WHEN regexp_full_match(text, '{_DAY_PATTERN}({_CLOCK_PATTERN})?')
               THEN TRY_CAST(text AS TIMESTAMP) AT TIME ZONE 'UTC'
           WHEN regexp_full_match(text, '{_DAY_PATTERN}{_CLOCK_PATTERN}(Z|[+-]\d\d:\d\d)')
               THEN TRY_CAST(text AS TIMESTAMPTZ)
       END AS modified_date,
       reference, notes
FROM (SELECT *, trim(modified_date, ' ') AS text FROM external_movements)
WHERE product_id IS NOT NULL
"""

_OUTBOUND_SQL = (
    "coalesce(lower(movement_type) IN ('out', 'sale', 'dispatch', 'issued'), false)"
)

CLEAN_MOVEMENTS_SQL = f"SELECT {', '.join(MOVEMENT_COLUMNS)} FROM ({FEED_LINES_SQL})"

# Shared CTEs: ``counts`` is the cleaned inventory and ``lines`` is the cleaned movement feed.
WITH_INPUTS = f"""
WITH counts AS ({CLEAN_INVENTORY_SQL}),
lines AS (SELECT *, {_OUTBOUND_SQL} AS outbound FROM ({FEED_LINES_SQL}))
"""


def outbound_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned feed to outbound movements, which count as goods sold."""
    return cleaning.filter_outbound_movements(clean_movements(spark, data_dir))


OUTBOUND_MOVEMENTS_SQL = f"{CLEAN_MOVEMENTS_SQL} WHERE {_OUTBOUND_SQL}"
