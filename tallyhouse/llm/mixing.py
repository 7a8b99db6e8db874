"""Mix data sources according to target weights that change during training.

A source's schedule defines its weight at evenly spaced points from the start of training (position 0)
to the end (position 1), with linear interpolation in between. The mean weight sets the source's share
of the mix, and the integral up to a position gives the cumulative number of words required from it.
Each source's documents are shuffled and repeated once per epoch, and each document is assigned the
position at which that cumulative count reaches it. Sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sanitize_text
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import OrderedGroups, row_count
from tallyhouse.session import materialize

_SLICES_PER_PARTITION = 4


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute the training positions for each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Adds ``size`` (the row's word count), ``source_size``, ``target`` (the source's target word count) and
    ``positions`` (one entry each time the row is sampled). Documents are never split, so a source deviates
    from its target by at most half a document. Rows without words are never sampled. A null source forms
    its own group, null ids are allowed, and duplicate rows count separately. The result is deterministic.

    Args:
        schedules: one row per ``source`` with a ``weights`` array. A single weight is a constant schedule.
            Null and negative weights are treated as 0, and sources with no weight are not sampled.
        budget: the size of the mix, as a multiple of the total word count of ``docs``.
        max_epochs: the maximum number of times a row is sampled. Any resulting shortfall is redistributed
            to the other sources by weight.
    """
    # Slice each source by the top bits of the row hash, so that no single task sums an entire source.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (_SLICES_PER_PARTITION * n_partitions).bit_length()
    word_count = F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN)).cast("long")
    df = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", word_count.alias("size")
    )
    df = df.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "size"))
    df = df.withColumn(
        "slice",
        F.struct("source", F.shiftright("lot", 64 - slice_bits).alias("number")),
    )

    slices = materialize(
        df.groupBy("slice")
        .agg(F.sum("size").alias("words"))
        .select("*", "slice.source")
    )
    slice_offset = _exclusive_running_sum("words", "source", "slice.number").alias(
        "earlier"
    )
    source_targets = _compute_source_targets(slices, schedules, budget, max_epochs)
    slice_lookup = lookup_join(
        slices.select("slice", "source", slice_offset), source_targets, ["source"]
    ).drop("source")

    with_offsets = df.withColumn(
        "ahead", _exclusive_running_sum("size", "slice", "lot", "doc_id")
    ).join(slice_lookup, "slice")
    midpoint = F.col("earlier") + F.col("ahead") + F.col("size") / 2
    midpoints = F.array(
        *(midpoint + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    sampled_midpoints = F.filter(
        midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_midpoints,
        lambda offset: _position_at_fraction(offset / F.col("target")),
    )
    added_cols = ("size", "source_size", "target", "positions")
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return with_offsets.withColumn("positions", positions).select(
        *passthrough_cols, *added_cols
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` to one row per ``position``, globally sorted by position and id."""
    return (
        plan.withColumn("position", F.explode("positions"))
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources of ``docs``, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = (
        OrderedGroups.of(sources, [], [F.isnull("source"), "source"])
        .preceding(turn=row_count())
        .rows
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return numbered.select(
        "source",
        F.get(schedule_array, (F.col("turn") % len(schedules)).cast("int")).alias(
            "weights"
        ),
    )


def _exclusive_running_sum(
    value_col: str, partition_col: str, *order_cols: str
) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _compute_source_targets(
    slices: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, target word count, ``weights`` and cumulative ``areas`` under the weight curve."""
    source_weights = schedules.groupBy("source").agg(
        F.max(F.col("weights").cast("array<double>")).alias("weights")
    )
    sources = lookup_join(
        slices.groupBy("source").agg(F.sum("words").alias("source_size")),
        source_weights,
        ["source"],
    )
    sources = sources.selectExpr(
        "source",
        "source_size",
        f"source_size * {max_epochs}D AS supply",
        "transform(if(size(weights) > 1, weights, array_repeat(get(weights, 0), 2)), w -> greatest(w, 0D)) AS weights",
    )
    trapezoid = "(sums, i) -> array_append(sums, sums[i - 1] + (weights[i - 1] + weights[i]) / 2)"
    sources = sources.withColumn(
        "areas",
        F.expr(f"aggregate(sequence(1, size(weights) - 1), array(0D), {trapezoid})"),
    )
    sources = materialize(
        sources.withColumn(
            "weight", F.expr("element_at(areas, -1) / (size(areas) - 1)")
        )
    )
    target = F.least(F.col("weight") * _words_per_weight(sources, budget), "supply")
    return sources.select(
        "source", "source_size", target.alias("target"), "weights", "areas"
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words per unit of weight after redistributing the shortfall of exhausted sources."""
    rate = 0.0
    while True:
        is_exhausted = F.col("weight") * rate >= F.col("supply")
        remaining_words = F.sum("source_size") * budget - F.sum(
            F.when(is_exhausted, F.col("supply")).otherwise(0)
        )
        next_rate = sources.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_exhausted, F.col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _position_at_fraction(fraction: Column) -> Column:
    """Return the position at which a source reaches ``fraction`` of its target, for 0 < fraction < 1."""
    areas, weights = F.col("areas"), F.col("weights")
    target_area = fraction * F.element_at(areas, -1)
    n_segments = F.size(areas) - 1
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = target_area - areas[segment]
    start = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve start * x + slope * x ** 2 / 2 = residual, using the form that remains valid when the slope is zero.
    return (
        segment
        + 2
        * residual
        / (start + F.sqrt(F.greatest(start**2 + 2 * slope * residual, F.lit(0.0))))
    ) / n_segments
