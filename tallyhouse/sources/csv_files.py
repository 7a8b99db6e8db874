"""Lossless reading and writing of CSV files with a header row."""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.numbers import parse_id
from tallyhouse.functions.times import PRECISE_TIMESTAMP_OPTIONS, parse_time
from tallyhouse.model import EXTERNAL_MOVEMENTS, Table
from tallyhouse.operators.cleaning import (
    PRODUCT_COLUMNS,
    SITE_COLUMNS,
    normalize_columns,
    normalize_names,
)
from tallyhouse.sources.files import exists

logger = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **PRECISE_TIMESTAMP_OPTIONS,
}
WRITE_OPTIONS = _DIALECT

# An unquoted empty field is null and a quoted one ("") is an empty string. Spark distinguishes them only
# if nullValue is non-empty, so use a sentinel of Unicode noncharacters that do not occur in real text.
READ_OPTIONS = {**_DIALECT, "enforceSchema": "false", "nullValue": "\ufffe\uffff"}

# Placeholders that exports use for a missing numeric ID.
_MISSING_ID = r"(?i)^\s*(|na|n/a|nan|none|null)\s*\z"


def read_feed(
    spark: SparkSession,
    path: str,
    table: Table = EXTERNAL_MOVEMENTS,
    missing_ok: bool = False,
    multiline: bool = True,
    text_ids: bool = False,
) -> DataFrame:
    """Read the CSV files at ``path`` (a file, directory or glob) and cast them to the table's declared types.

    Columns are matched by their trimmed, lower-cased header names, in any order. The read fails if
    names collide after normalization or if headers differ between files. Undeclared columns remain
    strings. A missing path raises an error unless ``missing_ok`` is set, in which case an empty
    DataFrame is returned.

    With ``text_ids``, product and site IDs are strings such as "SKU-1" and are preserved as is. Without
    it, a non-numeric ID fails the read, so that its record is not silently dropped.

    Multiline CSV files are not splittable, so each is read by a single task. Disable ``multiline``
    for very large files with no embedded line breaks.
    """
    if missing_ok and not exists(spark, path):
        logger.warning("No CSV feed at %s", path)
        return _cast_columns(
            spark.createDataFrame([], _string_schema(table.columns)), table, text_ids
        )
    schema, read_options = _layout(spark, path, table)
    return _cast_columns(
        spark.read.schema(schema)
        .options(**read_options)
        .csv(path, multiLine=multiline),
        table,
        text_ids,
    )


def stream_feed(
    spark: SparkSession,
    path: str,
    table: Table = EXTERNAL_MOVEMENTS,
    options: Mapping[str, str] | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Stream the CSV files arriving at ``path``, parsing them as ``read_feed`` does.

    Column names come from the header of the existing files, falling back to the table's declared columns.
    ``options`` are additional Spark file source options, such as ``maxFilesPerTrigger``.
    """
    schema, read_options = _layout(spark, path, table)
    reader = (
        spark.readStream.schema(schema)
        .options(**read_options, multiLine="true")
        .options(**(options or {}))
    )
    return _cast_columns(reader.csv(path), table, text_ids)


def _layout(
    spark: SparkSession, path: str, table: Table
) -> tuple[StructType, dict[str, str]]:
    """Infer the read options and an all-string schema with the original column names from the header."""
    first_line = spark.read.text(path, lineSep="\n").where(r"value RLIKE r'\S'").first()
    header = first_line.value if first_line else ",".join(table.columns)
    names = next(csv.reader([header]))
    normalize_names(names)
    # Set the CRLF separator explicitly, or the parser also normalizes CRLFs inside quoted values.
    line_sep_option = {"lineSep": "\r\n"} if header.endswith("\r") else {}
    return _string_schema(names), READ_OPTIONS | line_sep_option


def _string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_columns(raw_df: DataFrame, table: Table, text_ids: bool) -> DataFrame:
    df = normalize_columns(raw_df)
    parsers = {"bigint": parse_id, "timestamp": parse_time}
    parsers |= dict.fromkeys(
        PRODUCT_COLUMNS + SITE_COLUMNS,
        _parse_text_id if text_ids else _parse_numeric_id,
    )
    casts = {}
    for field in table.fields:
        if field.name in df.columns and field.data_type != "string":
            parse = parsers.get(field.name) or parsers.get(field.data_type)
            casts[field.name] = (
                parse(field.name)
                if parse
                else F.col(field.name).try_cast(field.data_type)
            )
    return df.withColumns(casts)


def _parse_text_id(name: str) -> Column:
    return F.nullif(name, F.lit(""))


def _parse_numeric_id(name: str) -> Column:
    error_message = F.format_string(
        f"the {name} '%s' is no number; read the feed with text_ids", name
    )
    return F.coalesce(
        parse_id(name),
        F.when(~F.col(name).rlike(_MISSING_ID), F.raise_error(error_message)),
    )
