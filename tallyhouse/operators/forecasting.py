"""Forecast monthly outbound demand from cleaned feed movements.

Most products move only a few times a year, too rarely to fit a model per product. Demand is instead
decomposed into factors that can each be pooled across a wider group and estimated by aggregation:

    lines per month x category seasonality x units per line x probability that the product is active
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, sum_or_zero
from tallyhouse.functions.times import to_utc_month
from tallyhouse.operators.cleaning import is_outbound
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import checkpoint
from tallyhouse.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class ForecastPriors:
    """Prior parameters for the demand forecast.

    Attributes:
        season_lines: the prior weight, in lines, that shrinks each seasonal factor towards 1.
        size_lines: the prior weight, in lines, that shrinks a product's units per line towards the global mean.
        stop_rate: the probability that a product is discontinued in any given month.
    """

    season_lines: float = 8.0
    size_lines: float = 8.0
    stop_rate: float = 0.01


def demand_forecast(
    movements: DataFrame,
    products: DataFrame,
    first_month: date,
    n_months: int = 3,
    priors: ForecastPriors = ForecastPriors(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast ``n_months`` starting at ``first_month`` for every product with an earlier movement.

    The model is fitted on all earlier lines, regardless of age. Later lines provide ``actual_qty`` for evaluation.
    """
    start = F.lit(first_month.replace(day=1))
    demand = F.when(is_outbound(movements, settings), F.greatest("quantity", F.lit(0)))
    # ``step`` is the offset in months from the first forecast month, so historical steps are negative.
    monthly_demand = checkpoint(
        movements.groupBy(
            "product_id",
            F.months_between(to_utc_month("modified_date"), start)
            .cast("int")
            .alias("step"),
        ).agg(F.count("*").alias("lines"), sum_or_zero(demand).alias("demand"))
    )
    history = monthly_demand.where("step < 0")
    expected_demand = _expected_demand(history, products, priors)

    product_ids = history.select("product_id").distinct()
    product_months = product_ids.selectExpr(
        "product_id", f"explode(sequence(0, {n_months - 1})) AS step"
    )
    return (
        product_months.join(expected_demand, "product_id", "left")
        .join(monthly_demand, ["product_id", "step"], "left")
        .select(
            "product_id",
            F.add_months(start, F.col("step")).alias("month"),
            F.expr(f"CAST(coalesce(demand, 0) AS {TOTAL_TYPE}) AS actual_qty"),
            F.expr(
                f"coalesce(level * season[step % 12] * pow({1 - priors.stop_rate}, step + 1), 0) AS forecast_qty"
            ),
        )
    )


def _expected_demand(
    history: DataFrame, products: DataFrame, priors: ForecastPriors
) -> DataFrame:
    """Estimate each product's baseline monthly demand (``level``) and its twelve ``season`` factors."""
    avg_units_per_line = history.selectExpr("double(sum(demand)) / sum(lines)").scalar()
    fitted = (
        _seasonal_factors(history, products, priors)
        .groupBy("product_id", "first", "last", "n_lines", "demand")
        .agg(
            F.expr(f"sum(factor * {_months_in_slot_sql('first', '-1')}) AS exposure"),
            F.expr("map_from_entries(collect_list(struct(slot, factor))) AS season"),
        )
        .withColumn("usual_size", avg_units_per_line)
    )
    return fitted.selectExpr(
        "product_id",
        "season",
        # Assume a product was available for about one inter-arrival time before its first line.
        "n_lines / (exposure + exposure / (n_lines + 1)) AS rate",
        f"(demand + {priors.size_lines} * usual_size) / (n_lines + {priors.size_lines}) AS size",
        # Likelihood ratio (discontinued vs. active), minus 1, of all lines preceding the current inactive period.
        "expm1(least(n_lines * ln((1 - first) / (last - first + 2)), 50)) AS surprise",
        f"rate * size / (1 + {priors.stop_rate} * surprise / rate) AS level",
    ).select("product_id", "level", "season")


def _seasonal_factors(
    history: DataFrame, products: DataFrame, priors: ForecastPriors
) -> DataFrame:
    """Return product totals and the category's seasonal ``factor`` per product and month of the year (``slot``).

    The factor is the smoothed ratio of the category's observed lines in that month to the number
    expected if each product moved at a constant rate. An uncategorized product forms its own group.
    """
    product_stats = history.groupBy("product_id").agg(
        F.min("step").alias("first"),
        F.max("step").alias("last"),
        F.sum("lines").alias("n_lines"),
        F.sum("demand").cast("double").alias("demand"),
        F.expr(
            f"array({', '.join(f'sum(if(pmod(step, 12) = {slot}, lines, 0))' for slot in range(12))}) AS by_slot"
        ),
    )
    product_slots = product_stats.join(
        products.select("product_id", "category_id"), "product_id", "left"
    ).selectExpr(
        "*",
        "if(category_id IS NULL, product_id, NULL) AS loner",
        "posexplode(by_slot) AS (slot, observed)",
    )
    expected_lines_sql = (
        f"n_lines / (last - first + 1) * {_months_in_slot_sql('first', 'last')}"
    )
    group_keys = ["category_id", "loner", "slot"]
    factors = product_slots.groupBy(*group_keys).agg(
        F.expr(
            f"(sum(observed) + {priors.season_lines}) / (sum({expected_lines_sql}) + {priors.season_lines}) AS factor"
        )
    )
    return lookup_join(product_slots, factors, group_keys)


def _months_in_slot_sql(first_step: str, last_step: str) -> str:
    """Return SQL counting the months from ``first_step`` through ``last_step`` that fall in the row's ``slot``."""
    return f"(floor(({last_step} - slot) / 12) - floor(({first_step} - 1 - slot) / 12))"
