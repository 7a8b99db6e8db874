"""Query plans for the four inventory and movement summaries, their intermediate results, and the full ETL run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import VALUE_TYPE, sum_or_zero
from tallyhouse.jobs import etl
from tallyhouse.operators import financial, sites, trends, turnover
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.inputs import (
    AS_OF,
    AS_OF_SQL,
    WITH_INPUTS,
    clean_inventory,
    feed_lines,
    utc_date_sql,
)
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.csv_files import READ_OPTIONS
from tallyhouse.sources.extracts import ParquetSource
from tallyhouse.sources.tables import read_table, table_path


def turnover_sql(sold_qty: str, on_hand_qty: str) -> str:
    """Build the SQL expressions for ``turnover_ratio`` and ``doh`` (days on hand)."""
    ratio = f"CASE WHEN {on_hand_qty} > 0 THEN {sold_qty}::DOUBLE / {on_hand_qty}::DOUBLE END"
    return f"{ratio} AS turnover_ratio, CASE WHEN {ratio} > 0 THEN 365 / ({ratio}) END AS doh"


_TREND_SQL = "CASE WHEN w2_qty > 0 THEN (w1_qty - w2_qty)::DOUBLE / w2_qty::DOUBLE END AS trend_pct"
_ROW_VALUE_SQL = "quantity::DECIMAL(19,4) * unit_cost"


def product_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's total quantity, unweighted mean cost and value at that cost, across all sites."""
    return turnover.product_inventory(clean_inventory(spark, data_dir))


PRODUCT_INVENTORY_SQL = f"""
{WITH_INPUTS}
SELECT *, quantity::DOUBLE * unit_cost AS inventory_value
FROM (
    SELECT product_id, sum(quantity)::DECIMAL(28,4) AS quantity, sum(unit_cost)::DOUBLE / count(*) AS unit_cost
    FROM counts WHERE product_id IS NOT NULL GROUP BY product_id
)
"""


def dead_stock_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stock, mean cost, outbound units and days since the last movement for each product."""
    report = turnover.dead_stock_report(
        clean_inventory(spark, data_dir), feed_lines(spark, data_dir), as_of
    )
    return report.drop("inventory_value")


DEAD_STOCK_REPORT_SQL = f"""
{WITH_INPUTS},
moved AS (
    SELECT product_id, sum(quantity) FILTER (outbound) AS sold, max(modified_date) AS last_movement
    FROM lines GROUP BY product_id
)
SELECT product_id, quantity, unit_cost, coalesce(sold, 0)::DECIMAL(28,4) AS cogs_quantity, last_movement,
       (epoch_us({AS_OF_SQL}) - epoch_us(last_movement)) / 86400e6 AS days_since_last_movement,
       coalesce(days_since_last_movement > 180, false) AS dead_stock
FROM ({PRODUCT_INVENTORY_SQL}) LEFT JOIN moved USING (product_id)
"""


def inventory_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stock, value, turnover, days on hand and the dead-stock flag for each product."""
    return turnover.inventory_summary(
        clean_inventory(spark, data_dir), feed_lines(spark, data_dir), as_of
    )


INVENTORY_SUMMARY_SQL = f"""
SELECT product_id, quantity, quantity::DOUBLE * unit_cost AS inventory_value,
       {turnover_sql("cogs_quantity", "quantity")}, dead_stock
FROM ({DEAD_STOCK_REPORT_SQL})
"""


def site_turnover(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return turnover, days on hand and the dead-stock flag per product and site."""
    return turnover.site_turnover(
        clean_inventory(spark, data_dir), feed_lines(spark, data_dir), as_of
    )


SITE_TURNOVER_SQL = f"""
{WITH_INPUTS},
held AS (
    SELECT product_id, site_id, sum(quantity)::DECIMAL(28,4) AS quantity
    FROM counts WHERE product_id IS NOT NULL AND site_id IS NOT NULL GROUP BY ALL
),
moved AS (
    SELECT h.product_id, h.site_id, h.quantity, max(l.modified_date) AS last_movement,
           coalesce(sum(l.quantity) FILTER (l.outbound AND l.from_site = h.site_id), 0)::DECIMAL(28,4) AS cogs_quantity
    FROM held h LEFT JOIN lines l ON l.product_id = h.product_id AND h.site_id IN (l.from_site, l.to_site)
    GROUP BY ALL
)
SELECT product_id, site_id, quantity, cogs_quantity, {turnover_sql("cogs_quantity", "quantity")},
       coalesce(last_movement < {AS_OF_SQL} - to_hours(180 * 24), false) AS dead_stock
FROM moved
"""


def daily_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum movement quantity per product and UTC day."""
    return trends.daily_movement(feed_lines(spark, data_dir)).drop("n_lines")


DAILY_TOTALS_SQL = f"""
{WITH_INPUTS}
SELECT product_id, {utc_date_sql("modified_date")} AS date,
       sum(quantity)::DECIMAL(28,4) AS quantity, count(*) AS n_lines
FROM lines WHERE modified_date IS NOT NULL GROUP BY ALL
"""

DAILY_MOVEMENT_SQL = f"SELECT product_id, date, quantity FROM ({DAILY_TOTALS_SQL})"


def movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean and peak daily movement, and its trend (last 30 days vs. the previous 30)."""
    return trends.movement_summary(feed_lines(spark, data_dir))


MOVEMENT_SUMMARY_SQL = f"""
{WITH_INPUTS},
aged AS (
    SELECT *, (epoch_us(max(modified_date) OVER ()) - epoch_us(modified_date)) / 86400e6 AS days FROM lines
),
periods AS (
    SELECT product_id,
           coalesce(sum(quantity) FILTER (days <= 30), 0)::DECIMAL(28,4) AS w1_qty,
           coalesce(sum(quantity) FILTER (days > 30 AND days <= 60), 0)::DECIMAL(28,4) AS w2_qty
    FROM aged GROUP BY product_id
),
daily AS (
    SELECT product_id, sum(quantity)::DOUBLE / count(*) AS avg_daily, max(quantity) AS peak_daily
    FROM ({DAILY_TOTALS_SQL}) GROUP BY product_id
)
SELECT product_id, avg_daily, peak_daily, w1_qty, w2_qty, {_TREND_SQL} FROM daily JOIN periods USING (product_id)
"""


def rolling_movement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-day movement trend for each product and day with movements."""
    return trends.rolling_trend(feed_lines(spark, data_dir))


ROLLING_MOVEMENT_TREND_SQL = f"""
SELECT *, {_TREND_SQL}
FROM (
    SELECT product_id, date,
           (sum(quantity) OVER (days RANGE BETWEEN 29 PRECEDING AND CURRENT ROW))::DECIMAL(28,4) AS w1_qty,
           coalesce(sum(quantity) OVER (days RANGE BETWEEN 59 PRECEDING AND 30 PRECEDING), 0)::DECIMAL(28,4) AS w2_qty
    FROM ({DAILY_TOTALS_SQL})
    WINDOW days AS (PARTITION BY product_id ORDER BY date - DATE '1970-01-01')
)
"""


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movements by category and month of year, and flag each category's peak month."""
    return trends.category_seasonality(
        feed_lines(spark, data_dir), read_table(spark, data_dir, "products")
    )


CATEGORY_SEASONALITY_SQL = f"""
{WITH_INPUTS},
dated AS (
    SELECT category_id, month({utc_date_sql("modified_date")}) AS month, quantity
    FROM lines JOIN products USING (product_id) WHERE category_id IS NOT NULL AND modified_date IS NOT NULL
),
months AS (SELECT category_id, unnest(range(1, 13))::INT AS month FROM (SELECT DISTINCT category_id FROM dated)),
totals AS (
    SELECT category_id, month, count(quantity) AS n_lines, coalesce(sum(quantity), 0)::DECIMAL(28,4) AS quantity
    FROM months LEFT JOIN dated USING (category_id, month) GROUP BY ALL
)
SELECT *, 12 * n_lines / sum(n_lines) OVER (PARTITION BY category_id) AS seasonal_index,
       row_number() OVER (PARTITION BY category_id ORDER BY n_lines DESC, month) = 1 AS is_peak
FROM totals
"""


def site_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's capacity utilization."""
    return sites.site_utilization(clean_inventory(spark, data_dir))


SITE_UTILIZATION_SQL = f"""
{WITH_INPUTS}
SELECT site_id, sum(quantity)::DECIMAL(28,4) AS quantity, 100000::BIGINT AS capacity,
       sum(quantity)::DOUBLE / 100000 AS utilization
FROM counts WHERE site_id IS NOT NULL GROUP BY site_id
"""


def transfer_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantity transferred per source and destination site."""
    return sites.transfer_lanes(feed_lines(spark, data_dir))


TRANSFER_LANES_SQL = f"""
{WITH_INPUTS}
SELECT from_site AS src, to_site AS dst, sum(quantity)::DECIMAL(28,4) AS quantity
FROM lines WHERE from_site IS NOT NULL AND to_site IS NOT NULL GROUP BY ALL
"""


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site's capacity utilization to its outbound transfer lanes."""
    return sites.warehouse_summary(
        clean_inventory(spark, data_dir), feed_lines(spark, data_dir)
    )


WAREHOUSE_SUMMARY_SQL = f"""
SELECT s.*, l.src, l.dst, l.quantity AS transfer_quantity
FROM ({SITE_UTILIZATION_SQL}) s LEFT JOIN ({TRANSFER_LANES_SQL}) l ON l.src = s.site_id
"""


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by inventory value and assign class A, B or C by cumulative share."""
    return financial.abc_classification(clean_inventory(spark, data_dir))


ABC_CLASSIFICATION_SQL = f"""
{WITH_INPUTS},
valued AS (
    SELECT product_id, sum({_ROW_VALUE_SQL}) AS inventory_value FROM counts WHERE product_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT product_id, row_number() OVER by_value AS position, inventory_value,
           sum(inventory_value) OVER by_value AS cum_value,
           if(sum(inventory_value) OVER () > 0, sum(inventory_value) OVER (), 1) AS divisor
    FROM valued WINDOW by_value AS (ORDER BY inventory_value DESC, product_id)
)
SELECT * EXCLUDE (divisor), cum_value::DOUBLE / divisor::DOUBLE AS pct_cum,
       CASE WHEN cum_value * 100 <= divisor * 80 THEN 'A' WHEN cum_value * 100 <= divisor * 95 THEN 'B' ELSE 'C' END
           AS class
FROM ranked
"""


def financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row with its value, annual holding cost and product ABC class."""
    return financial.financial_summary(clean_inventory(spark, data_dir))


FINANCIAL_SUMMARY_SQL = f"""
{WITH_INPUTS}
SELECT c.*, ({_ROW_VALUE_SQL})::DECIMAL(38,8) AS inventory_value,
       round({_ROW_VALUE_SQL} * 0.2, 8)::DECIMAL(38,8) AS annual_holding_cost, abc.class
FROM counts c LEFT JOIN ({ABC_CLASSIFICATION_SQL}) abc USING (product_id)
"""


def abc_dead_stock_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate dead-stock value and holding cost by site and ABC class."""
    return financial.dead_stock_exposure(
        clean_inventory(spark, data_dir), feed_lines(spark, data_dir), as_of
    )


ABC_DEAD_STOCK_EXPOSURE_SQL = f"""
SELECT site_id, class, count(DISTINCT product_id) AS n_products,
       count(DISTINCT product_id) FILTER (dead_stock) AS n_dead_products,
       sum(f.inventory_value) AS inventory_value,
       coalesce(sum(f.inventory_value) FILTER (dead_stock), 0) AS dead_value,
       dead_value::DOUBLE * 0.2 AS dead_holding_cost
FROM ({FINANCIAL_SUMMARY_SQL}) f JOIN ({INVENTORY_SUMMARY_SQL}) USING (product_id)
GROUP BY site_id, class
"""


def summary_report_preview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the first ten rows of each of the four summaries for the run report."""
    builders = etl.summarize(
        clean_inventory(spark, data_dir), feed_lines(spark, data_dir), as_of
    )
    return etl.report_preview({name: build() for name, build in builders.items()})


SUMMARY_REPORT_PREVIEW_SQL = " UNION ALL ".join(
    f"""
    SELECT '{section}' AS section, (row_number() OVER (ORDER BY {keys} NULLS FIRST))::INT AS position,
           concat_ws(',', {keys}) AS row_key, to_json(summary)::VARCHAR AS row_json
    FROM ({summary}) summary QUALIFY position <= 10
    """
    for section, keys, summary in [
        ("inventory", "product_id", INVENTORY_SUMMARY_SQL),
        ("movement", "product_id", MOVEMENT_SUMMARY_SQL),
        ("warehouse", "site_id, dst", WAREHOUSE_SUMMARY_SQL),
        ("financial", "inventory_id", FINANCIAL_SUMMARY_SQL),
    ]
)

# The column summed as the control total for each published summary.
_CONTROL_COLUMNS = {
    "inventory_summary": "quantity",
    "movement_summary": "w1_qty",
    "warehouse_summary": "transfer_quantity",
    "financial_summary": "inventory_value",
}


def etl_full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the four summaries and return the row count and control total read back from each output."""
    out_dir = out_dir or new_scratch_path(spark, "summaries")
    sources = etl.Sources(
        *(
            ParquetSource(table_path(data_dir, name))
            for name in ("inventory", "external_movements")
        )
    )
    summaries = etl.run_full(spark, sources, out_dir, as_of)
    outputs = [(name, "parquet", df) for name, df in summaries.items()]
    for name in etl.CSV_SUMMARIES:
        reader = spark.read.schema(summaries[name].schema).options(**READ_OPTIONS)
        outputs.append((name, "csv", reader.csv(table_path(out_dir, name, "csv"))))
    return union_by_name(
        df.agg(
            F.lit(name).alias("output"),
            F.lit(file_format).alias("format"),
            F.count("*").alias("n_rows"),
            sum_or_zero(_CONTROL_COLUMNS[name], VALUE_TYPE).alias("total"),
        )
        for name, file_format, df in outputs
    )


ETL_FULL_RUN_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS output, unnest({formats}) AS format, count(*) AS n_rows,
           coalesce(sum({_CONTROL_COLUMNS[name]}), 0)::DECIMAL(38,8) AS total
    FROM ({summary})
    """
    for name, formats, summary in [
        ("inventory_summary", ["parquet", "csv"], INVENTORY_SUMMARY_SQL),
        ("movement_summary", ["parquet", "csv"], MOVEMENT_SUMMARY_SQL),
        ("warehouse_summary", ["parquet"], WAREHOUSE_SUMMARY_SQL),
        ("financial_summary", ["parquet"], FINANCIAL_SUMMARY_SQL),
    ]
)
