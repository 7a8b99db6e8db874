"""Compute stock value, holding cost and ABC classes from cleaned inventory.

Products are ranked by value descending, with ties broken by ID ascending. A product's cumulative share
is its inclusive running value divided by the total, or by 1 if the total is not positive.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_FLOOR, Context, Decimal
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import RUNNING_VALUE_TYPE, VALUE_TYPE, sum_or_zero
from tallyhouse.operators.cleaning import drop_null_keys, with_default_amounts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import OrderedGroups, row_count, total
from tallyhouse.operators.turnover import dead_stock_report
from tallyhouse.session import checkpoint
from tallyhouse.settings import DEFAULTS, Settings

_MIN_VALUE = Decimal("1e-8")
_EXACT_DECIMAL_CONTEXT = Context(prec=76)

# Each log-scale bin spans a factor of about 1.004. VALUE_TYPE has 38 digits, so there are under 50,000 bins.
_BINS_PER_LOG_UNIT = 256


@dataclass(frozen=True)
class _AbcThresholds:
    """Upper bounds on the running value for classes A and B, computed exactly from the total."""

    divisor: Decimal
    class_a: Decimal
    class_b: Decimal

    @classmethod
    def of(cls, total_value: Decimal, settings: Settings) -> _AbcThresholds:
        divisor = total_value if total_value > 0 else Decimal(1)
        bounds = (
            _EXACT_DECIMAL_CONTEXT.multiply(divisor, Decimal(str(cutoff)))
            for cutoff in settings.abc_cutoffs
        )
        return cls(
            divisor,
            *(
                bound.quantize(_MIN_VALUE, ROUND_FLOOR, _EXACT_DECIMAL_CONTEXT)
                for bound in bounds
            ),
        )

    def letter(self, running_value: Decimal) -> str:
        return (
            "A"
            if running_value <= self.class_a
            else "B" if running_value <= self.class_b else "C"
        )

    def letter_column(self, running_value: Column) -> Column:
        return (
            F.when(running_value <= self.class_a, "A")
            .when(running_value <= self.class_b, "B")
            .otherwise("C")
        )


def holding_cost(inventory: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each row's ``inventory_value`` and ``annual_holding_cost``."""
    value = F.col("quantity") * F.col("unit_cost")
    rate = F.lit(Decimal(str(settings.holding_cost_rate)))
    return with_default_amounts(inventory).withColumns(
        {
            "inventory_value": value.cast(VALUE_TYPE),
            "annual_holding_cost": (value * rate).cast(VALUE_TYPE),
        }
    )


def product_values(inventory: DataFrame) -> DataFrame:
    """Return the total inventory value per product."""
    df = drop_null_keys(holding_cost(inventory), "product_id")
    return df.groupBy("product_id").agg(
        sum_or_zero("inventory_value", VALUE_TYPE).alias("inventory_value")
    )


def abc_classification(
    inventory: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's rank by value, running value, cumulative share and ABC class."""
    values = checkpoint(product_values(inventory))
    thresholds = _AbcThresholds.of(
        values.agg(sum_or_zero("inventory_value", VALUE_TYPE)).first()[0], settings
    )
    ranked = OrderedGroups.of(values, [], _value_desc_sort_keys()).running(
        position=row_count(), cum_value=total("inventory_value", RUNNING_VALUE_TYPE)
    )
    running_value = F.col("cum_value")
    return ranked.rows.select(
        "product_id",
        "position",
        "inventory_value",
        running_value.cast(VALUE_TYPE).alias("cum_value"),
        (running_value.cast("double") / float(thresholds.divisor)).alias("pct_cum"),
        thresholds.letter_column(running_value).alias("class"),
    )


def approximate_abc_classes(
    inventory: DataFrame, settings: Settings = DEFAULTS, tolerance: float = 0.004
) -> DataFrame:
    """Approximate ABC classes from a histogram of values, avoiding a global sort of the products.

    A product can be misclassified into an adjacent class only if its cumulative share is within
    ``tolerance`` of the class boundary. If a bin extends further than that on both sides of a
    boundary, as when many products tie, the products in that bin are ranked exactly.
    """
    value = F.col("inventory_value")
    magnitude = F.floor(F.log1p(F.abs(value) / float(_MIN_VALUE)) * _BINS_PER_LOG_UNIT)
    binned = checkpoint(
        product_values(inventory).withColumn(
            "bin", F.signum(value).cast("int") * magnitude
        )
    )
    histogram = sorted(binned.groupBy("bin").agg(F.sum(value)).collect(), reverse=True)
    running_totals = list(
        accumulate(
            (bin_value for _, bin_value in histogram),
            _EXACT_DECIMAL_CONTEXT.add,
            initial=Decimal(0),
        )
    )
    thresholds = _AbcThresholds.of(running_totals[-1], settings)
    abs_tolerance = thresholds.divisor * Decimal(str(tolerance))

    bin_classes, boundary_offsets = [], {}
    for (bin_id, _), start, end in zip(histogram, running_totals, running_totals[1:]):
        low, high = sorted((start, end))
        margin = min(abs_tolerance, (high - low) / 2)
        bin_classes.append((bin_id, thresholds.letter(low + margin)))
        if thresholds.letter(low + margin) != thresholds.letter(high - margin):
            boundary_offsets[bin_id] = start

    class_by_bin = F.lit(None).cast("string")
    for abc_class, group in groupby(bin_classes, key=lambda entry: entry[1]):
        class_by_bin = F.when(F.col("bin") <= next(group)[0], abc_class).otherwise(
            class_by_bin
        )
    is_boundary_bin = F.col("bin").isin(list(boundary_offsets))
    classes = binned.where(~is_boundary_bin).select(
        "product_id", value, class_by_bin.alias("class")
    )
    if not boundary_offsets:
        return classes
    bin_offset = F.coalesce(
        *(
            F.when(F.col("bin") == bin_number, start)
            for bin_number, start in boundary_offsets.items()
        )
    )
    ranked = OrderedGroups.of(
        binned.where(is_boundary_bin), ["bin"], _value_desc_sort_keys()
    ).running(within=total(value, RUNNING_VALUE_TYPE))
    abc_class = thresholds.letter_column(
        bin_offset.cast(RUNNING_VALUE_TYPE) + F.col("within")
    )
    return classes.unionByName(
        ranked.rows.select("product_id", value, abc_class.alias("class"))
    )


def financial_summary(inventory: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the value, annual holding cost and product's ABC class to every inventory row."""
    classes = abc_classification(inventory, settings).select("product_id", "class")
    return lookup_join(holding_cost(inventory, settings), classes, ["product_id"])


def dead_stock_exposure(
    inventory: DataFrame,
    movements: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the value and holding cost of dead stock per site and ABC class."""
    classes = abc_classification(inventory, settings).select("product_id", "class")
    dead_stock_flags = dead_stock_report(inventory, movements, as_of, settings).select(
        "product_id", "dead_stock"
    )
    holdings = (
        drop_null_keys(holding_cost(inventory, settings), "product_id")
        .groupBy("site_id", "product_id")
        .agg(F.sum("inventory_value").alias("inventory_value"))
    )
    exposure = (
        lookup_join(
            holdings, classes.join(dead_stock_flags, "product_id"), ["product_id"]
        )
        .groupBy("site_id", "class")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if("dead_stock").alias("n_dead_products"),
            sum_or_zero("inventory_value", VALUE_TYPE).alias("inventory_value"),
            sum_or_zero(
                F.when(F.col("dead_stock"), F.col("inventory_value")), VALUE_TYPE
            ).alias("dead_value"),
        )
    )
    return exposure.withColumn(
        "dead_holding_cost",
        F.col("dead_value").cast("double") * settings.holding_cost_rate,
    )


def _value_desc_sort_keys() -> list[Column]:
    return [-F.col("inventory_value"), F.col("product_id")]
