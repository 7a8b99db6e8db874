"""Seeded sampling. Selection is hash-based, so it is deterministic across task retries and any partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import AMOUNT_TYPE
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.ordered import OrderedGroups, last_non_null, total

# The defects assigned round-robin to sampled lines, and the length that a reference is truncated to.
DEFECTS = ("null_quantity", "negative_quantity", "short_reference", "copied_reference")
TRUNCATED_REFERENCE_LENGTH = 4

_FRACTION_BITS = 52


def weighted_sample(
    df: DataFrame, key: str, weight_col: str, n_draws: int, seed: int
) -> DataFrame:
    """Sample ``n_draws`` rows with replacement, in proportion to their weights rounded to four decimal places.

    Rows without a positive weight are never drawn. The rest are ordered by ``key`` and mapped to cumulative
    weight ranges scaled to ``[0, n_draws)``, and each draw is a random point in that range. Bucketing by unit
    interval turns the range join into an equi-join with about one draw per bucket.
    """
    weighted = df.withColumn("_weight", F.col(weight_col).cast(AMOUNT_TYPE)).where(
        "_weight > 0"
    )
    total_weight = F.lit(weighted.agg(F.sum("_weight")).first()[0]).cast("double")
    cumulative_weight = F.col("_reach")
    ranges = (
        OrderedGroups.of(weighted, [], [key])
        .running(_reach=total("_weight"))
        .rows.withColumns(
            {
                "_from": (cumulative_weight - F.col("_weight")).cast("double")
                / total_weight
                * n_draws,
                "_to": cumulative_weight.cast("double") / total_weight * n_draws,
            }
        )
        .withColumn("_interval", F.expr("explode(sequence(floor(_from), floor(_to)))"))
    )
    fraction = (
        F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 64 - _FRACTION_BITS)
        / 2**_FRACTION_BITS
    )
    points = df.sparkSession.range(1, n_draws + 1).select(
        F.col("id").alias("draw_id"), (fraction * n_draws).alias("_point")
    )
    join_condition = F.expr(
        "_interval = floor(_point) AND _from <= _point AND _point < _to"
    )
    return ranges.join(points, join_condition).select("draw_id", *df.columns)


def inject_defects(
    lines: DataFrame, key: str = "line_no", fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Corrupt exactly ``fraction`` of the lines, rounded down, and label each with its ``defect``.

    The lines with the lowest hashes are selected. A copied reference uses the original value from the
    previous line in ``key`` order, so defects never compound.
    """
    keys = lines.select(key)
    n_sampled = int(keys.count() * Decimal(str(fraction)))
    row_number = F.col("turn")
    sampled = (
        with_row_number(keys, [F.xxhash64(key, F.lit(seed)), key], "turn")
        .where(row_number <= n_sampled)
        .select(
            key,
            F.lit(list(DEFECTS))[((row_number - 1) % len(DEFECTS)).cast("int")].alias(
                "defect"
            ),
        )
    )
    with_previous = OrderedGroups.of(lines, [], [key]).preceding(
        previous=last_non_null(F.struct("reference"))
    )
    quantity_sql = """
        CASE defect
            WHEN 'null_quantity' THEN NULL
            WHEN 'negative_quantity' THEN if(quantity <> 0, -abs(quantity), -1)
            ELSE quantity
        END
    """
    reference_sql = f"""
        CASE
            WHEN defect = 'short_reference' THEN left(reference, {TRUNCATED_REFERENCE_LENGTH})
            WHEN defect = 'copied_reference' AND previous IS NOT NULL THEN previous.reference
            ELSE reference
        END
    """
    corrupted = with_previous.rows.join(sampled, key, "left").withColumns(
        {"quantity": F.expr(quantity_sql), "reference": F.expr(reference_sql)}
    )
    return corrupted.select(*lines.columns, "defect")
