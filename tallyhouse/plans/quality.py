"""Plans for data quality checks on the movement feed and for seeded sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality, sampling
from tallyhouse.plans.inputs import WITH_INPUTS, amount_sql, feed_lines, utc_date_sql
from tallyhouse.sources.tables import read_table


def defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movement feed lines with each known defect type."""
    return quality.defect_profile(read_table(spark, data_dir, "external_movements"))


DEFECT_PROFILE_SQL = f"""
UNPIVOT (
    SELECT count(*) FILTER (amount IS NULL) AS null_quantity, count(*) FILTER (amount < 0) AS negative_quantity,
           count(*) FILTER (length(reference) < 8) AS short_reference,
           count(reference) - count(DISTINCT reference) AS repeated_reference
    FROM (SELECT reference, {amount_sql("quantity")} AS amount FROM external_movements)
)
ON COLUMNS(*) INTO NAME defect VALUE n_rows
"""


def late_movement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving feed lines (dated before the high-water mark) by delivery date."""
    return quality.late_movement_report(feed_lines(spark, data_dir))


LATE_MOVEMENT_REPORT_SQL = f"""
{WITH_INPUTS},
marked AS (
    SELECT *, epoch_us(max(modified_date) OVER earlier) - epoch_us(modified_date) AS gap
    FROM lines WINDOW earlier AS (ORDER BY epoch_us(delivered_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT {utc_date_sql("delivered_at")} AS delivery_date,
       count(*) AS n_lines, count(*) - count(modified_date) AS n_undated,
       count(*) FILTER (gap > 0) AS n_late, coalesce(sum(quantity) FILTER (gap > 0), 0)::DECIMAL(28,4) AS late_quantity,
       max(gap) FILTER (gap > 0) // 1000000 AS max_late_seconds
FROM marked GROUP BY ALL
"""


def quantity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbound lines whose quantity is at least five times the product's median."""
    return quality.quantity_spikes(feed_lines(spark, data_dir))


QUANTITY_SPIKES_SQL = f"""
{WITH_INPUTS}
SELECT line_no, product_id, quantity, middle::DOUBLE AS median_quantity, quantity::DOUBLE / middle::DOUBLE AS ratio
FROM (
    SELECT *, median(quantity::DECIMAL(20,5)) OVER (PARTITION BY product_id) AS middle
    FROM lines WHERE outbound AND quantity > 0
)
WHERE quantity >= 5 * middle
"""


def inject_defects(
    spark: SparkSession, data_dir: str, share: float = 0.05, seed: int = 42
) -> DataFrame:
    """Inject four known defect types into a fraction (``share``) of the cleaned feed lines to test cleaning logic."""
    lines = feed_lines(spark, data_dir).select(
        "line_no", "product_id", "quantity", "reference"
    )
    return sampling.inject_defects(lines, "line_no", share, seed)


def weighted_sample(
    spark: SparkSession, data_dir: str, n_draws: int = 10_000, seed: int = 42
) -> DataFrame:
    """Sample stock rows with replacement, weighted by quantity, e.g. for inventory spot checks."""
    stock = read_table(spark, data_dir, "stock").select(
        "stock_id", "product_id", "warehouse_id", "quantity"
    )
    return sampling.weighted_sample(stock, "stock_id", "quantity", n_draws, seed)
