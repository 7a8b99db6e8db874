"""Daily totals, trends and seasonality of cleaned feed movements.

Quantities are summed with their own sign regardless of movement type, and undated lines are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tallyhouse.functions.times import MICROS_PER_DAY, to_utc_date
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.settings import DEFAULTS, Settings

MONTHS_PER_YEAR = 12


def daily_movement(movements: DataFrame) -> DataFrame:
    """Return the quantity and line count per product and UTC day. Days without lines are not filled in."""
    return _aggregate_daily(movements).select(
        "product_id", "date", "quantity", "n_lines"
    )


def daily_profile(movements: DataFrame) -> DataFrame:
    """Return each product's number of active days, and its mean and peak daily quantity over those days."""
    return (
        _aggregate_daily(movements)
        .groupBy("product_id")
        .agg(F.count("*").alias("active_days"), *_mean_and_peak_aggs())
    )


def movement_summary(movements: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each product's mean and peak daily movement, and its latest period-over-period trend.

    Periods are measured back from the latest movement across all products, using full timestamps. The
    latest period, ``w1_qty``, is inclusive at both ends.
    """
    period_micros = settings.trend_days * MICROS_PER_DAY
    modified_micros = F.unix_micros("modified_date")
    with_age = movements.withColumn(
        "age", movements.agg(F.max(modified_micros)).scalar() - modified_micros
    )
    age, quantity = F.col("age"), F.col("quantity")
    daily_totals = _aggregate_daily(
        with_age,
        F.sum(F.when(age <= period_micros, quantity)).alias("w1_qty"),
        F.sum(
            F.when((age > period_micros) & (age <= 2 * period_micros), quantity)
        ).alias("w2_qty"),
    )
    totals = daily_totals.groupBy("product_id").agg(
        *_mean_and_peak_aggs(),
        sum_or_zero("w1_qty").alias("w1_qty"),
        sum_or_zero("w2_qty").alias("w2_qty"),
    )
    return _with_trend(totals)


def rolling_trend(movements: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the trend as of each day that a product moved, using whole calendar days.

    The window runs over daily totals, so a product's partition has at most one row per calendar day.
    """
    window = Window.partitionBy("product_id").orderBy("day")

    def running_total(days_back: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -days_back)
        return zero_if_null(F.sum("quantity").over(frame)).cast(TOTAL_TYPE)

    daily_totals = daily_movement(movements).withColumn("day", F.unix_date("date"))
    totals = daily_totals.withColumns(
        {f"until_{n}": running_total(n * settings.trend_days) for n in range(3)}
    )
    periods = totals.select(
        "product_id",
        "date",
        (F.col("until_0") - F.col("until_1")).cast(TOTAL_TYPE).alias("w1_qty"),
        (F.col("until_1") - F.col("until_2")).cast(TOTAL_TYPE).alias("w2_qty"),
    )
    return _with_trend(periods)


def category_seasonality(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate each category's lines for all twelve months of the year and flag its peak month.

    A seasonal index of 1 is an average month. Ties for the peak go to the earlier month.
    """
    per_product = (
        drop_null_keys(movements, "modified_date")
        .groupBy("product_id", F.month(to_utc_date("modified_date")).alias("month"))
        .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("quantity"))
    )
    product_categories = drop_null_keys(products, "category_id").select(
        "product_id", "category_id"
    )
    profiles = (
        per_product.join(product_categories, "product_id")
        .groupBy("category_id", "month")
        .agg(
            F.struct(
                F.sum("n_lines").alias("n_lines"), F.sum("quantity").alias("quantity")
            ).alias("totals")
        )
        .groupBy("category_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "totals"))).alias(
                "by_month"
            ),
            F.sum("totals.n_lines").alias("all_lines"),
            F.max_by("month", F.struct("totals.n_lines", -F.col("month"))).alias(
                "peak_month"
            ),
        )
    )
    month = F.col("month")
    totals = F.try_element_at("by_month", month)
    n_lines = zero_if_null(totals["n_lines"])
    return profiles.withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_PER_YEAR)))
    ).select(
        "category_id",
        "month",
        n_lines.alias("n_lines"),
        zero_if_null(totals["quantity"]).cast(TOTAL_TYPE).alias("quantity"),
        (MONTHS_PER_YEAR * n_lines / F.col("all_lines")).alias("seasonal_index"),
        (month == F.col("peak_month")).alias("is_peak"),
    )


def _aggregate_daily(movements: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute daily totals. Undated lines are dropped after aggregating, so each timestamp is parsed only once."""
    return (
        drop_null_keys(movements, "product_id")
        .groupBy("product_id", to_utc_date("modified_date").alias("date"))
        .agg(
            sum_or_zero("quantity").alias("quantity"),
            F.count("modified_date").alias("n_lines"),
            *extra_aggs,
        )
        .where("n_lines > 0")
    )


def _mean_and_peak_aggs() -> list[Column]:
    return [
        safe_divide(F.sum("quantity"), F.count("*")).alias("avg_daily"),
        F.max("quantity").alias("peak_daily"),
    ]


def _with_trend(periods: DataFrame) -> DataFrame:
    """Add ``trend_pct``, the growth as a fraction; null unless the earlier period's quantity is positive."""
    return periods.withColumn(
        "trend_pct", safe_divide(F.col("w1_qty") - F.col("w2_qty"), F.col("w2_qty"))
    )
