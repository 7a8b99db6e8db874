"""Table-level validation of the data model's constraints, and application of its defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_utc, timestamp_literal
from tallyhouse.model import TABLES, Default, Field, Table
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.hierarchy import trace_ancestry
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.session import materialize


def check_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per record, column and violated rule ('type', 'not_null', 'length' or 'check') in one scan."""
    rules = list(_iter_validation_rules(df, table))
    rule_structs = ", ".join(
        f"named_struct('column_name', '{column}', 'rule', '{rule}', 'broken', {violation_sql})"
        for column, rule, violation_sql in rules
    )
    return (
        df.where(" OR ".join(violation_sql for _, _, violation_sql in rules))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS record_id",
            f"inline(array({rule_structs}))",
        )
        .where("broken")
        .drop("broken")
        .distinct()
    )


def unique_violations(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the duplicate values of a single or composite key. Keys containing nulls are ignored."""
    duplicates = (
        drop_null_keys(df, *columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    return duplicates.select(
        F.lit(f"{table_name}.{','.join(columns)}").alias("key_name"),
        F.concat_ws(",", *(F.col(name).cast("string") for name in columns)).alias(
            "key_value"
        ),
        "n_rows",
    )


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that reference a missing parent, for every foreign key declared among ``tables``."""

    def find_orphans(parent: str) -> DataFrame:
        parent_keys = tables[parent].selectExpr(f"{TABLES[parent].key} AS parent_id")
        return lookup_join(
            references(tables, parent), parent_keys, ["parent_id"], "left_anti"
        )

    orphans = union_by_name(
        find_orphans(parent) for parent in tables if get_foreign_keys_to(tables, parent)
    )
    return orphans.selectExpr(
        "table_name", "record_id", "column_name", "parent_id AS missing_id"
    ).distinct()


def get_foreign_keys_to(
    tables: Mapping[str, DataFrame], parent: str
) -> dict[str, list[Field]]:
    """Return the foreign keys in ``tables`` that reference ``parent``, keyed by table name."""
    schemas = (TABLES[name] for name in tables if name in TABLES)
    foreign_keys = {
        table.name: [field for field in table.foreign_keys if field.parent == parent]
        for table in schemas
    }
    return {name: fields for name, fields in foreign_keys.items() if fields}


def references(tables: Mapping[str, DataFrame], parent: str) -> DataFrame:
    """Return every non-null reference to ``parent`` with its source, on-delete ``action`` and ``parent_id``."""

    def extract_references(name: str, fields: list[Field]) -> DataFrame:
        reference_structs = ", ".join(
            f"named_struct('column_name', '{field.name}', 'action', '{field.on_delete}', 'parent_id', {field.name})"
            for field in fields
        )
        record_id = f"{TABLES[name].key} AS record_id"
        return tables[name].selectExpr(
            f"'{name}' AS table_name", record_id, f"inline(array({reference_structs}))"
        )

    return drop_null_keys(
        union_by_name(
            extract_references(*item)
            for item in get_foreign_keys_to(tables, parent).items()
        ),
        "parent_id",
    )


def apply_defaults(df: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Add the schema columns missing from ``df`` with their default values. Explicit nulls are preserved."""
    missing_fields = (field for field in table.fields if field.name not in df.columns)
    return df.withColumns(
        {
            field.name: _default_value(field, as_of).cast(field.data_type)
            for field in missing_fields
        }
    )


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast only the schema columns, in order. Values that cannot be cast become null."""
    return df.selectExpr(
        *(f"{_try_cast_sql(field)} AS {field.name}" for field in table.fields)
    )


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ValueError if ``key`` has duplicate values, treating nulls as equal."""
    if duplicate := df.groupBy(*key).count().where("count > 1").drop("count").first():
        raise ValueError(f"several rows have the key {duplicate.asDict()}")


def validate_constraints(
    df: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Add ``reject_reason``: the first type of constraint that a staged row violates, or null.

    Values are cast to their declared types, then validated within the batch and against any ``existing`` target rows.

    'check': a value cannot be cast to its type, or violates a not-null, length or check constraint.
    'duplicate_id': the primary key is already in ``existing``.
    'duplicate': a unique key is already in ``existing``, or in a row with a lower primary key and neither
    reason above. When staged rows share a primary key, all but one are also duplicates.
    'orphan': a foreign key references a row missing from one of ``parents``. In a self-referencing
    table, this also covers a missing or rejected ancestor at any depth.
    """
    cast_exprs = (f"{_try_cast_sql(field)} AS {field.name}" for field in table.fields)
    reason_expr = f"if({rule_violation_sql(df, table)}, 'check', NULL) AS reject_reason"
    validated = df.selectExpr("struct(*) AS staged", *cast_exprs, reason_expr)
    if existing is not None:
        validated = _reject_existing_keys(
            validated, existing, [table.key], "duplicate_id"
        )
    validated = _reject_duplicate_keys(validated, table)
    candidates = validated.where("reject_reason IS NULL")
    for columns in table.unique:
        grouped = drop_null_keys(candidates, *columns).groupBy(*columns)
        duplicates = (
            grouped.agg(F.min(table.key).alias("_found"), F.count("*").alias("_n"))
            .where("_n > 1")
            .drop("_n")
        )
        validated = reject_where(
            lookup_join(validated, duplicates, columns),
            f"{table.key} > _found",
            "duplicate",
        )
        if existing is not None:
            validated = _reject_existing_keys(validated, existing, columns, "duplicate")
    for field in table.foreign_keys:
        if field.parent in parents and field.parent != table.name:
            validated = reject_orphans(
                validated, field, parents[field.parent], "orphan"
            )
    for field in table.foreign_keys:
        if field.parent == table.name:
            accepted = validated.where("reject_reason IS NULL")
            nodes = accepted.selectExpr(
                f"{table.key} AS node", f"{field.name} AS parent"
            )
            roots = (
                []
                if existing is None
                else [existing.selectExpr(f"{table.key} AS node")]
            )
            orphan_flags = trace_ancestry(union_by_name([nodes, *roots])).selectExpr(
                f"node AS {table.key}", "dangling AS _found"
            )
            validated = reject_where(
                validated.join(orphan_flags, table.key, "left"), "_found", "orphan"
            )
    return validated.select("staged.*", "reject_reason")


def rule_violation_sql(
    df: DataFrame, table: Table, rule_type: str | None = None
) -> str:
    """Build a SQL predicate for rows that violate any of the table's rules, optionally limited to ``rule_type``."""
    return " OR ".join(
        violation_sql
        for _, rule, violation_sql in _iter_validation_rules(df, table)
        if rule_type in (None, rule)
    )


def reject_where(df: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set ``reject_reason`` on rows that match ``condition`` and are not already rejected."""
    first_reason = F.expr(f"coalesce(reject_reason, if({condition}, '{reason}', NULL))")
    return df.withColumn("reject_reason", first_reason).drop("_found")


def reject_orphans(
    df: DataFrame, field: Field, parent_df: DataFrame, reason: str
) -> DataFrame:
    """Reject rows whose foreign key ``field`` is non-null and has no match in ``parent_df``."""
    parent_keys = parent_df.selectExpr(
        f"{TABLES[field.parent].key} AS {field.name}", "true AS _found"
    )
    return reject_where(
        lookup_join(df, parent_keys, [field.name]),
        f"{field.name} IS NOT NULL AND _found IS NULL",
        reason,
    )


def _reject_existing_keys(
    df: DataFrame, existing: DataFrame, columns: Sequence[str], reason: str
) -> DataFrame:
    existing_keys = (
        drop_null_keys(existing, *columns)
        .selectExpr(*columns, "true AS _found")
        .distinct()
    )
    return reject_where(lookup_join(df, existing_keys, columns), "_found", reason)


def _reject_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Reject all but the first valid row per primary key, ordered by the remaining columns."""
    if unique_violations(df, table.name, [table.key]).isEmpty():
        return df
    # Exact duplicates can only be distinguished by a materialized row id.
    df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    first_row_id = F.min_by("_row", F.struct(*table.columns, "_row")).alias("_found")
    first_per_key = (
        df.where("reject_reason IS NULL").groupBy(table.key).agg(first_row_id)
    )
    return reject_where(
        lookup_join(df, first_per_key, [table.key]), "_row <> _found", "duplicate"
    ).drop("_row")


def _iter_validation_rules(
    df: DataFrame, table: Table
) -> Iterator[tuple[str, str, str]]:
    """Yield (column name, rule type, SQL violation predicate) for each rule."""
    input_types = dict(df.dtypes)
    for field in table.fields:
        if input_types.get(field.name, field.data_type) != field.data_type:
            yield field.name, "type", f"({field.name} IS NOT NULL AND {_try_cast_sql(field)} IS NULL)"
        if field.required:
            yield field.name, "not_null", f"{field.name} IS NULL"
        if field.max_length:
            yield field.name, "length", f"length({_try_cast_sql(field)}) > {field.max_length}"
        if field.check:
            yield field.name, "check", f"NOT ({_try_cast_sql(field)} {field.check})"


def _try_cast_sql(field: Field) -> str:
    return f"try_cast({field.name} AS {field.data_type})"


def _default_value(field: Field, as_of: datetime) -> Column:
    if field.default is not Default.LOAD_TIME:
        return F.lit(field.default)
    return (
        F.lit(to_utc(as_of).date())
        if field.data_type == "date"
        else timestamp_literal(as_of)
    )
