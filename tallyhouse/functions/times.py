"""UTC timestamp and date helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# JSON and CSV writer options that preserve microsecond precision.
PRECISE_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

NTZ_TYPES = ("timestamp_ntz", "date")

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO timestamp components: the date, the time with optional fractional seconds, and the UTC offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_time(name: str, formats: Sequence[str] = ()) -> Column:
    """Parse a column of ISO strings as timestamps. Returns null for malformed input or invalid dates.

    A missing offset defaults to UTC and a missing time to midnight. ``formats`` are fallback Spark
    datetime patterns, without a time zone, that are tried in order.
    """
    text = f"string(`{name}`)"
    iso_sql = rf"""
        CASE
            WHEN {text} RLIKE r'^ *{_DATE_PATTERN}(?:{_TIME_PATTERN})? *\z' THEN {_to_utc_sql(text)}
            WHEN {text} RLIKE r'^ *{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN} *\z' THEN try_cast({text} AS TIMESTAMP_LTZ)
        END
    """
    fallbacks = (
        F.try_to_timestamp(F.expr(f"trim({text}) || ' Z'"), F.lit(f"{fmt} X"))
        for fmt in formats
    )
    return F.coalesce(F.expr(iso_sql), *fallbacks)


def ntz_to_utc(name: str) -> Column:
    """Convert a DATE or TIMESTAMP_NTZ column to timestamps, interpreting its values as UTC."""
    return F.expr(_to_utc_sql(f"`{name}`"))


def build_min_time_filter(name: str, data_type: str, min_time: datetime) -> Column:
    """Build a pushdown predicate on the raw column that keeps all values from ``min_time`` on, and possibly more."""
    if data_type not in NTZ_TYPES:
        return F.lit(True)
    return F.col(f"`{name}`") >= F.lit(
        to_utc(min_time).replace(tzinfo=None).isoformat()
    ).cast(data_type)


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, given as a column name or SQL expression."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
    )


def to_utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(to_utc_date(timestamp), "month")


def days_before(as_of: datetime, timestamp: Column | str) -> Column:
    """Return the fractional days from ``timestamp`` to ``as_of``, negative if ``timestamp`` is later."""
    return (F.lit(to_micros(as_of)) - F.unix_micros(timestamp)) / MICROS_PER_DAY


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (to_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime | None) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(dt) if dt else None).cast("bigint"))


def _to_utc_sql(value: str) -> str:
    return f"timestamp_seconds(CAST(try_cast({value} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18,6)))"
