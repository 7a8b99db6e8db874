"""Data quality checks for a movement feed: defects, late-arriving lines and quantity outliers."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, parse_amount, sum_or_zero
from tallyhouse.functions.times import MICROS_PER_SECOND, to_utc_date
from tallyhouse.operators.cleaning import filter_outbound_movements
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ordered import OrderedGroups, max_value, total
from tallyhouse.session import checkpoint
from tallyhouse.settings import DEFAULTS, Settings

REFERENCE_LENGTH = 8


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def defect_profile(
    raw_lines: DataFrame, reference_length: int = REFERENCE_LENGTH
) -> DataFrame:
    """Count the raw feed lines with each known defect. A line can have several defects.

    A ``reference`` shared by k lines counts as k - 1 duplicates.
    """
    lines = raw_lines.select("reference", parse_amount("quantity").alias("quantity"))
    defects = {
        "null_quantity": "count_if(quantity IS NULL)",
        "negative_quantity": "count_if(quantity < 0)",
        "short_reference": f"count_if(length(reference) < {reference_length})",
        "repeated_reference": "greatest(count(reference) - 1, 0)",
    }
    per_reference = lines.groupBy("reference").agg(
        *(F.expr(f"{count_sql} AS {name}") for name, count_sql in defects.items())
    )
    totals = per_reference.agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in defects)
    )
    return totals.unpivot([], list(defects), "defect", "n_rows")


def late_movement_report(movements: DataFrame) -> DataFrame:
    """Summarize late-arriving cleaned lines per delivery day.

    A line is late if it is dated before the high-water mark, the latest ``modified_date`` in any earlier
    delivery. An incremental extract that ran after every delivery would miss exactly those lines.
    """
    deliveries = checkpoint(
        movements.groupBy("delivered_at").agg(F.max("modified_date").alias("newest"))
    )
    watermarks = (
        OrderedGroups.of(deliveries, [], ["delivered_at"])
        .preceding(mark=max_value("newest"))
        .rows
    )
    lines = lookup_join(
        movements, watermarks.drop("newest"), ["delivered_at"]
    ).withColumn(
        "late_by",
        F.expr(
            "if(modified_date < mark, unix_micros(mark) - unix_micros(modified_date), NULL)"
        ),
    )
    return lines.groupBy(to_utc_date("delivered_at").alias("delivery_date")).agg(
        F.count("*").alias("n_lines"),
        F.expr("count_if(modified_date IS NULL) AS n_undated"),
        F.count("late_by").alias("n_late"),
        sum_or_zero(F.expr("if(late_by > 0, quantity, NULL)")).alias("late_quantity"),
        F.expr(f"max(late_by) DIV {MICROS_PER_SECOND} AS max_late_seconds"),
    )


def quantity_spikes(
    movements: DataFrame, factor: float = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return outbound lines whose quantity is at least ``factor`` times their product's exact median.

    The median is computed from a histogram of quantities. The middle quantities are those with at most
    half of the product's lines on either side.
    """
    lines = filter_outbound_movements(movements, settings).where("quantity > 0")
    histogram = checkpoint(
        lines.groupBy("product_id", "quantity").agg(F.count("*").alias("n"))
    )
    median_bins = (
        OrderedGroups.of(histogram, ["product_id"], ["quantity"])
        .preceding(below=total("n", "bigint"))
        .reversed()
        .preceding(above=total("n", "bigint"))
        .where("abs(below - above) <= n")
    )
    medians = median_bins.rows.groupBy("product_id").agg(
        F.expr("(min(quantity) + max(quantity)) * 0.5 AS median")
    )
    return (
        lookup_join(lines, medians, ["product_id"], "inner")
        .where(F.col("quantity") >= F.col("median") * Decimal(str(factor)))
        .selectExpr(
            "line_no",
            "product_id",
            "quantity",
            "double(median) AS median_quantity",
            "double(quantity) / double(median) AS ratio",
        )
    )
