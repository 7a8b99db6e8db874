"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_utc_month
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ledger import filter_valid_movements

# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch tracking m items over N rows overcounts by at most this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def estimate_active_products(movements: DataFrame) -> DataFrame:
    """Count lines and estimate distinct products per source site and month. Totals have null keys.

    Totals are computed by merging the site-month sketches, so the input is scanned only once.
    """
    site_month_sketches = (
        drop_null_keys(movements, "from_site")
        .groupBy(
            F.col("from_site").alias("site_id"),
            to_utc_month("modified_date").alias("month"),
        )
        .agg(
            F.count("modified_date").alias("n_lines"),
            F.hll_sketch_agg("product_id", _HLL_PRECISION).alias("sketch"),
        )
        .where("n_lines > 0")
    )
    totals = site_month_sketches.cube("site_id", "month").agg(
        F.sum("n_lines").alias("n_lines"), F.hll_union_agg("sketch").alias("sketch")
    )
    # An unmerged sketch's estimate depends on input order; a self-union makes it order-independent.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    counts = totals.select(
        "site_id", "month", "n_lines", estimate.alias("approx_products")
    )
    # cube() emits no grand total for empty input, so supply a zero row.
    zero_total = movements.sparkSession.sql(
        "SELECT 0L AS n_lines, 0L AS approx_products"
    )
    return (
        union_by_name([counts, zero_total])
        .groupBy("site_id", "month")
        .agg(*(F.max(c).alias(c) for c in zero_total.columns))
    )


def estimate_quantity_quantiles(
    movements: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantity percentiles of valid movements, per movement type and affected warehouse."""
    warehouse_sql = "if(movement_type = 'OUT', from_warehouse_id, coalesce(to_warehouse_id, from_warehouse_id))"
    quantities = filter_valid_movements(movements).selectExpr(
        "movement_id", "movement_type", f"{warehouse_sql} AS warehouse_id", "quantity"
    )
    quantiles = F.percentile_approx(
        "quantity", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        quantities.distinct()
        .groupBy("movement_type", "warehouse_id")
        .agg(
            F.count("*").alias("n_movements"),
            *(
                F.least(quantiles[i], F.max("quantity")).alias(f"p{p}")
                for i, p in enumerate(percentiles)
            ),
            F.max("quantity").alias("max_quantity"),
        )
    )


def estimate_top_movers(
    movements: DataFrame, min_share: float = 0.0005, error_share: float = 0.0001
) -> DataFrame:
    """Return every product that appears on at least ``min_share`` of all lines, with its estimated line count.

    Estimates never undercount, and overcount by at most ``error_share`` of all lines. Partial
    sketches are merged in two stages, so that no single task receives them all.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error_share)
    top_k = min(max_items_tracked, math.ceil(1 / (min_share - error_share)))
    partial_sketches = (
        drop_null_keys(movements, "product_id")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("n_lines"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n_lines").alias("total_lines"),
    )
    return merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (product_id, approx_lines)",
        "total_lines",
    ).where(F.col("approx_lines") >= F.col("total_lines") * Decimal(str(min_share)))
