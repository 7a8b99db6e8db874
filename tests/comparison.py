"""Helpers for comparing Spark results with DuckDB results or plain Python values."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.catalog import Plan

# Columns compared as parsed JSON, since key order and value formatting may differ.
JSON_COLUMNS = {"diff", "row_json"}

_TIME_TEXT = re.compile(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|\+00)")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, registering each Parquet table it references in ``data_dir`` as a view."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql).arrow())


def compare_with_sql(
    spark: SparkSession, cases: Mapping[str, tuple[Plan, str]], data_dir: str
) -> dict[str, Future]:
    """Compare each plan with its reference SQL concurrently. Return futures that raise on a mismatch."""

    def compare(plan: Plan, sql: str) -> None:
        assert_tables_equal(plan(spark, data_dir).toArrow(), run_sql(sql, data_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare, *plan_and_sql)
            for name, plan_and_sql in cases.items()
        }


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in collect_dicts(selected_df)), key=_sort_key
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order. Only doubles are compared with a tolerance."""
    actual, expected = (
        (
            collect_tuples(rows)
            if isinstance(rows, DataFrame)
            else sorted(rows, key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}, expected {_column_types(expected)}"
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    sort_columns = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and f.name not in JSON_COLUMNS
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        normalize = _normalize_json if name in JSON_COLUMNS else _normalize_value
        for index, (got, wanted) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                normalize(got), normalize(wanted)
            ), f"{name} is not {wanted!r} in {actual.slice(index, 1).to_pylist()}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted


def _normalize_value(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _normalize_json(text: str) -> object:
    def parse_timestamps(fields: dict) -> dict:
        return {
            name: (
                datetime.fromisoformat(value)
                if isinstance(value, str) and _TIME_TEXT.fullmatch(value)
                else value
            )
            for name, value in fields.items()
        }

    return json.loads(
        text,
        object_hook=parse_timestamps,
        parse_float=lambda number: Decimal(f"{float(number):.12g}"),
    )
