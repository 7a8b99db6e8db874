"""Clean raw extracts and cast their columns. Every step is a projection or a filter, so none shuffles."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import AMOUNT_TYPE, zero_if_null, parse_amount
from tallyhouse.functions.times import NTZ_TYPES, ntz_to_utc, parse_time
from tallyhouse.settings import DEFAULTS, Settings

logger = logging.getLogger(__name__)

# Expected columns of an inventory extract.
INVENTORY_COLUMNS = ("product_id", "site_id", "quantity", "unit_cost", "last_updated")

# Product and site ID columns. Each holds either numeric IDs or string codes.
PRODUCT_COLUMNS = ("product_id",)
SITE_COLUMNS = ("site_id", "from_site", "to_site")

# The default event time column, and the fallbacks to try in order when a feed lacks it.
EVENT_TIME = "modified_date"
EVENT_TIME_FALLBACKS = ("timestamp", "date", "movement_date")


def normalize_names(names: Sequence[str]) -> list[str]:
    """Trim and lowercase the names. Raise ValueError if the result contains duplicates."""
    normalized = [name.strip().lower() for name in names]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if duplicates:
        raise ValueError(
            f"column names collide once trimmed and lower-cased: {duplicates}"
        )
    return normalized


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names."""
    names = normalize_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def conform_columns(
    df: DataFrame, defaults: Mapping[str, tuple[object, str]]
) -> DataFrame:
    """Add missing columns from ``defaults``, a mapping of column name to (value, type)."""
    missing = {
        name: F.lit(value).cast(data_type)
        for name, (value, data_type) in defaults.items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def coerce_numeric(df: DataFrame, *names: str) -> DataFrame:
    """Parse the given columns, if present, as amounts. Null and unparseable values become 0."""
    return df.withColumns(
        {name: zero_if_null(parse_amount(name)) for name in names if name in df.columns}
    )


def coerce_timestamp(
    df: DataFrame, name: str, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse a column, if present, as a UTC timestamp. Unparseable values become null."""
    data_type = dict(df.dtypes).get(name, "timestamp")
    if data_type == "timestamp":
        return df
    return df.withColumn(
        name, ntz_to_utc(name) if data_type in NTZ_TYPES else parse_time(name, formats)
    )


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns. CSV writers encode the two inconsistently."""
    string_columns = (name for name, data_type in df.dtypes if data_type == "string")
    return df.withColumns(
        {name: F.expr(f"nullif(`{name}`, '')") for name in string_columns}
    )


def drop_null_keys(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def resolve_event_time_column(
    columns: Sequence[str], preferred: str = EVENT_TIME
) -> str:
    """Return the name of the event time column. It is resolved per feed, never per row."""
    candidates = (preferred, *EVENT_TIME_FALLBACKS)
    for name in candidates:
        if name in columns:
            return name
    raise ValueError(
        f"the feed has no event time: expected one of {list(candidates)} among {list(columns)}"
    )


def clean_inventory(raw_df: DataFrame, time_column: str = "last_updated") -> DataFrame:
    """Normalize and cast an inventory extract without dropping rows, and warn about missing columns."""
    df = normalize_columns(raw_df)
    missing = [name for name in INVENTORY_COLUMNS if name not in df.columns]
    if missing:
        logger.warning("The inventory extract lacks the columns %s", missing)
    return coerce_timestamp(coerce_numeric(df, "quantity", "unit_cost"), time_column)


def clean_movements(
    raw_df: DataFrame, time_column: str = EVENT_TIME, formats: Sequence[str] = ()
) -> DataFrame:
    """Normalize and cast a movement feed, dropping only rows with a null ``product_id``.

    The resolved event time column is copied to ``modified_date``. Rows are not deduplicated.
    """
    df = normalize_columns(raw_df)
    resolved_column = resolve_event_time_column(df.columns, time_column)
    if resolved_column != EVENT_TIME:
        df = df.withColumn(EVENT_TIME, F.col(resolved_column))
    return coerce_timestamp(
        coerce_numeric(drop_null_keys(df, "product_id"), "quantity"),
        EVENT_TIME,
        formats,
    )


def conform_feed(
    raw_df: DataFrame, time_column: str = EVENT_TIME, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize a feed with schema drift, dropping rows without a product or an event time.

    Adds ``ts`` (the event time), ``time_column`` (the name of its source column) and ``outbound``.
    """
    resolved_column = resolve_event_time_column(
        normalize_names(raw_df.columns), time_column
    )
    movements = drop_null_keys(clean_movements(raw_df, resolved_column), EVENT_TIME)
    return movements.withColumns(
        {
            "time_column": F.lit(resolved_column),
            "ts": F.col(EVENT_TIME),
            "outbound": is_outbound(movements, settings),
        }
    )


def is_outbound(movements: DataFrame, settings: Settings = DEFAULTS) -> Column:
    """Return a non-null flag for rows that count as goods sold. Matching ignores case but not whitespace."""
    if "movement_type" not in movements.columns:
        return F.lit(False)
    return (
        F.lower(F.col("movement_type").cast("string"))
        .isin(*settings.outbound_types)
        .eqNullSafe(True)
    )


def filter_outbound_movements(
    movements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the feed rows that count as goods sold."""
    return movements.where(is_outbound(movements, settings))


def with_default_amounts(inventory: DataFrame) -> DataFrame:
    """Add the ``quantity`` and ``unit_cost`` columns if missing, defaulting to 0."""
    return conform_columns(
        inventory, {"quantity": (0, AMOUNT_TYPE), "unit_cost": (0, AMOUNT_TYPE)}
    )


def with_default_sites(movements: DataFrame) -> DataFrame:
    """Add the ``from_site`` and ``to_site`` columns if missing, defaulting to null."""
    dtypes = dict(movements.dtypes)
    site_type = dtypes.get("from_site", dtypes.get("to_site", "bigint"))
    return conform_columns(
        movements, {"from_site": (None, site_type), "to_site": (None, site_type)}
    )


def align_id_types(
    inventory: DataFrame, movements: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Cast product IDs to string in both DataFrames if either uses strings, and do the same for site IDs."""
    dfs = inventory, with_default_sites(movements)
    for id_columns in (PRODUCT_COLUMNS, SITE_COLUMNS):
        if any((name, "string") in df.dtypes for df in dfs for name in id_columns):
            dfs = [
                df.withColumns(
                    {c: F.col(c).cast("string") for c in id_columns if c in df.columns}
                )
                for df in dfs
            ]
    return tuple(dfs)
