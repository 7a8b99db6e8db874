"""Sketch-based approximations and ML models. Results are bounded by tolerances rather than exact values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import estimates, financial, forecasting, learning, risk
from tallyhouse.plans.inputs import AS_OF, clean_inventory, feed_lines
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.tables import read_table

# Default training cutoffs. The rest of the feed is held out for model evaluation.
FORECAST_START = date(2025, 10, 1)
RISK_CUT = AS_OF - timedelta(days=DEFAULTS.dead_stock_days)


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of products with outbound movements per site and month, with totals."""
    return estimates.estimate_active_products(feed_lines(spark, data_dir))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate movement quantity quantiles per movement type and warehouse."""
    return estimates.estimate_quantity_quantiles(
        read_table(spark, data_dir, "stock_movements")
    )


def approx_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products in the feed (heavy hitters), with approximate counts."""
    return estimates.estimate_top_movers(
        read_table(spark, data_dir, "external_movements")
    )


def approx_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes using approximate value thresholds. Items near a boundary may be misclassified."""
    return financial.approximate_abc_classes(clean_inventory(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, first_month: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual outbound demand per product for a holdout quarter."""
    products = read_table(spark, data_dir, "products")
    return forecasting.demand_forecast(
        feed_lines(spark, data_dir), products, first_month
    )


def dead_stock_risk(
    spark: SparkSession, data_dir: str, cut: datetime = RISK_CUT
) -> DataFrame:
    """Return each product's predicted risk of having no movements for 180 days, with the observed outcome."""
    return risk.dead_stock_risk(feed_lines(spark, data_dir), cut)


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by movement frequency and volume."""
    return learning.product_segments(feed_lines(spark, data_dir))
