"""Global row numbers and surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import OrderedGroups, row_count


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str = "position", after: int = 0
) -> DataFrame:
    """Add a consecutive global row number in the given order, starting at ``after + 1``."""
    numbered = OrderedGroups.of(df, [], order).running(**{name: row_count()}).rows
    return numbered.withColumn(name, F.col(name) + after)


def last_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 if ``df`` is empty."""
    return df.agg(F.max(id_column)).first()[0] or 0


def assign_ids(
    existing: DataFrame,
    new_rows: DataFrame,
    id_column: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Assign sequential ids to ``new_rows`` in the given order, starting after the maximum id in ``existing``."""
    return with_row_number(new_rows, order, id_column, last_id(existing, id_column))
