"""Helpers for building small test DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.model import STOCK, STOCK_IN_BATCHES, STOCK_MOVEMENTS, Table


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: Table | str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings.

    Omitted values are null. Plain numbers and ISO strings are coerced to the schema's decimal, date
    and timestamp types.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema.schema if isinstance(schema, Table) else schema)
    )
    records = (
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    )
    return pa.Table.from_pylist(
        [
            {f.name: _coerce_value(row.get(f.name), f.type) for f in arrow_schema}
            for row in records
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple | Mapping] = ()
) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_stock_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build stock rows from (product, warehouse, quantity) tuples."""
    return make_df(
        spark, STOCK, [(stock_id, *row, 0) for stock_id, row in enumerate(rows, 1)]
    )


def make_batches_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build unconsumed stock batches from (product, warehouse, units, cost) tuples, oldest first."""
    return make_df(
        spark,
        STOCK_IN_BATCHES,
        [
            (
                batch_id,
                product_id,
                warehouse_id,
                None,
                units,
                units,
                cost,
                f"2023-01-{batch_id:02}",
            )
            for batch_id, (product_id, warehouse_id, units, cost) in enumerate(rows, 1)
        ],
    )


def make_movements_df(
    spark: SparkSession, *rows: tuple, first_id: int = 1
) -> DataFrame:
    """Build movements of product 1, one day apart, from (type, quantity, source, destination[, cost]) tuples."""
    columns = (
        "movement_type",
        "quantity",
        "from_warehouse_id",
        "to_warehouse_id",
        "unit_cost",
    )
    return make_df(
        spark,
        STOCK_MOVEMENTS,
        [
            {
                "movement_id": movement_id,
                "product_id": 1,
                "created_at": f"2024-01-{movement_id:02}",
                **dict(zip(columns, row)),
            }
            for movement_id, row in enumerate(rows, first_id)
        ],
    )


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return utc_timestamp(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value
