"""Build audit records for data changes and query the stock audit trail.

The general audit log stores row images in ``diff`` under the keys "old" and "new". The stock audit trail
stores them in ``row_data``, which holds a single unwrapped image unless the change is an update.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.images import (
    to_json_image,
    build_change_json,
    infer_operation,
    row_data,
)
from tallyhouse.functions.numbers import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    normalize_number_string,
)
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.model import OPERATIONS, STOCK_KEY, one_of
from tallyhouse.operators.changes import snapshot_diff
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.ledger import running_balances, leg_side_label
from tallyhouse.operators.ordered import (
    OrderedGroups,
    last_non_null,
    nulls_last,
    row_count,
)
from tallyhouse.session import materialize

# The ``table_name`` value for stock rows in the stock audit trail.
STOCK_AUDIT_TABLE_NAME = "stock_current"


def log_changes(changes: DataFrame, table_name: str, key_col: str) -> DataFrame:
    """Add the audit log columns to change records that have ``old`` and ``new`` row images."""
    old, new = F.col("old"), F.col("new")
    return changes.withColumns(
        {
            "table_name": F.lit(table_name),
            "operation": infer_operation(old, new),
            "record_id": F.col(key_col),
            "diff": build_change_json(old, new),
        }
    )


def log_inserts(
    df: DataFrame,
    table_name: str,
    key_col: str,
    changed_by: Column,
    changed_at: datetime,
) -> DataFrame:
    """Build an INSERT audit log record for each row in ``df``."""
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.lit("INSERT").alias("operation"),
        F.col(key_col).alias("record_id"),
        changed_by.alias("changed_by"),
        timestamp_literal(changed_at).alias("changed_at"),
        to_json_image(F.struct(F.struct(*df.columns).alias("new"))).alias("diff"),
    )


def audit_stock_snapshots(
    before: DataFrame, after: DataFrame, as_of: datetime
) -> DataFrame:
    """Build stock audit records for the net quantity changes between two snapshots of the stock table."""
    before, after = (
        df.selectExpr(*STOCK_KEY, f"CAST(quantity AS {TOTAL_TYPE}) AS quantity")
        for df in (before, after)
    )
    return snapshot_diff(before, after, STOCK_KEY).select(
        F.lit(STOCK_AUDIT_TABLE_NAME).alias("table_name"),
        "operation",
        *STOCK_KEY,
        F.col("old.quantity").alias("old_quantity"),
        F.col("new.quantity").alias("new_quantity"),
        timestamp_literal(as_of).alias("changed_at"),
        F.lit(None).cast("string").alias("changed_by"),
        row_data(F.col("old"), F.col("new")).alias("row_data"),
    )


def stock_posting_audit(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Build a stock audit record for each credit and debit applied when posting ``movements``."""
    old = build_stock_image("balance_before")
    new = build_stock_image("balance")
    return running_balances(stock, movements).rows.select(
        "movement_id",
        leg_side_label(),
        *STOCK_KEY,
        infer_operation(old, new).alias("operation"),
        F.col("balance_before").alias("old_quantity"),
        F.col("balance").alias("new_quantity"),
        row_data(old, new).alias("row_data"),
    )


def build_stock_image(quantity_col: str) -> Column:
    """Build a stock row struct with the quantity from ``quantity_col``, or null if that quantity is null."""
    return F.expr(
        f"if({quantity_col} IS NULL, NULL, struct(product_id, warehouse_id, {quantity_col} AS quantity))"
    )


def audit_trail(audit: DataFrame) -> DataFrame:
    """Add a ``position`` row number, ordered by ``changed_at`` descending (nulls first), then ``audit_id`` descending."""
    newest_first = OrderedGroups.of(
        audit, [], [*nulls_last("changed_at"), "audit_id"]
    ).reversed()
    return newest_first.running(position=row_count()).rows.select(
        "position", *audit.columns
    )


def stock_as_of(audit: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the stock table at ``as_of`` from each key's latest image at that time, excluding deleted rows."""
    images = _extract_stock_images(
        audit.where(F.col("changed_at") <= timestamp_literal(as_of))
    )
    latest_images = images.groupBy(*STOCK_KEY).agg(
        F.max_by("quantity", "audit_id").alias("quantity"),
        F.max("audit_id").alias("audit_id"),
        F.max_by("changed_at", "audit_id").alias("changed_at"),
        F.max_by(F.col("operation") == "DELETE", "audit_id").alias("deleted"),
    )
    return latest_images.where("NOT deleted").drop("deleted")


def find_audit_gaps(audit: DataFrame) -> DataFrame:
    """Find gaps in the audit trail: stock changes that are inconsistent with the previous record for their key."""
    problem_expr = """
        CASE
            WHEN operation = 'INSERT' THEN if(previous.present, 'missing_delete', NULL)
            WHEN previous.present IS NOT TRUE THEN 'missing_insert'
            WHEN old_quantity IS DISTINCT FROM previous.quantity THEN 'quantity_gap'
        END
    """
    row_state = F.expr("struct(audit_id, quantity, operation <> 'DELETE' AS present)")
    images = materialize(_extract_stock_images(audit).drop("changed_at"))
    with_previous = OrderedGroups.of(images, STOCK_KEY, ["audit_id"]).preceding(
        previous=last_non_null(row_state)
    )
    return with_previous.rows.selectExpr(
        "audit_id",
        *STOCK_KEY,
        f"{problem_expr} AS problem",
        "previous.audit_id AS previous_audit_id",
    ).where("problem IS NOT NULL")


def extract_field_changes(audit: DataFrame) -> DataFrame:
    """Return one row per changed top-level field in each update, for any table.

    Values are compared as text: strings unquoted, numbers in plain decimal notation, the rest as compact JSON.
    """
    images = _with_parsed_row_data(
        audit.where("operation = 'UPDATE'").select("audit_id", "table_name", "row_data")
    )
    for image_name in ("old", "new"):
        images = images.withColumn(
            image_name,
            F.try_variant_get("parsed", f"$.{image_name}", "map<string,variant>"),
        )
    # If either image is missing, there are no keys to explode. Fields with identical JSON are filtered out early.
    candidates = images.selectExpr(
        "*", "explode(array_union(map_keys(old), map_keys(new))) AS field"
    ).where(
        "to_json(old[field]) IS DISTINCT FROM to_json(new[field])"
        " OR schema_of_variant(old[field]) RLIKE '^(OBJECT|ARRAY|DOUBLE)'"
    )
    values = F.struct(
        _extract_field_text("old").alias("old_value"),
        _extract_field_text("new").alias("new_value"),
    )
    return candidates.select(
        "audit_id", "table_name", "field", F.inline(F.array(values))
    ).where("old_value IS DISTINCT FROM new_value")


def _with_parsed_row_data(audit: DataFrame) -> DataFrame:
    """Parse ``row_data`` into a ``parsed`` variant column, which is null unless the input is exactly one JSON value.

    Spark's parser ignores trailing content. To detect it, the text is wrapped in an array with its hash as a
    sentinel, which must parse as the second element. Generator expressions prevent Spark from parsing repeatedly.
    """
    sentinel = "string(xxhash64(row_data))"
    with_sentinel = audit.selectExpr(
        "*",
        f"explode(array(try_parse_json('[' || row_data || ',' || {sentinel} || ']'))) AS sealed",
    )
    value_expr = f"if(to_json(try_variant_get(sealed, '$[1]')) = {sentinel}, try_variant_get(sealed, '$[0]'), NULL)"
    return with_sentinel.selectExpr(
        "* EXCEPT (sealed)", f"explode(array({value_expr})) AS parsed"
    )


def _extract_field_text(image_name: str) -> Column:
    """Extract the value of ``field`` from the given row image as a string.

    A variant preserves decimal precision, but sorts nested keys and stores other numbers as
    doubles. Those rare values are reparsed from the raw JSON.
    """
    value = F.col(image_name)[F.col("field")]
    value_type = F.schema_of_variant(value)
    raw_value = F.from_json("row_data", f"{image_name} map<string,string>")[image_name][
        F.col("field")
    ]
    return (
        F.when(value_type == "DOUBLE", normalize_number_string(raw_value))
        .when(value_type.rlike("^(OBJECT|ARRAY)"), raw_value)
        .when(value_type.startswith("DECIMAL"), F.to_json(value))
        .otherwise(value.cast("string"))
    )


def _extract_stock_images(audit: DataFrame) -> DataFrame:
    """Extract keys and old and new quantities from stock audit records, dropping those without integer ids."""

    def build_field_expr(image_name: str, name: str, data_type: str) -> str:
        nested, top_level = (
            f"try_variant_get(parsed, '$.{path}', '{data_type}')"
            for path in (f"{image_name}.{name}", name)
        )
        return f"if(operation = 'UPDATE', {nested}, {top_level})"

    def build_id_expr(name: str) -> str:
        decimal_expr = f"try_cast(to_json({build_field_expr('new', name, 'variant')}) AS DECIMAL(38,18))"
        return f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS BIGINT), NULL)"

    stock_audit = audit.where(
        f"table_name = '{STOCK_AUDIT_TABLE_NAME}' AND operation {one_of(OPERATIONS)}"
    )
    images = _with_parsed_row_data(stock_audit).selectExpr(
        "audit_id",
        "operation",
        "changed_at",
        *(f"{build_id_expr(name)} AS {name}" for name in STOCK_KEY),
        f"{build_field_expr('new', 'quantity', AMOUNT_TYPE)} AS quantity",
        f"{build_field_expr('old', 'quantity', AMOUNT_TYPE)} AS old_quantity",
    )
    return drop_null_keys(images, *STOCK_KEY)
