"""Tests that seeded samples are unbiased and independent of input partitioning."""

from __future__ import annotations

import math
from collections import Counter

from tallyhouse.operators import sampling
from tallyhouse.plans import inputs, quality
from tallyhouse.sources.tables import read_table
from tests.comparison import assert_rows_equal, collect_dicts, collect_tuples
from tests.frames import make_stock_df


def test_weighted_sample_follows_weights_regardless_of_partitioning(spark, sample_dir):
    stock = read_table(spark, sample_dir, "stock").select(
        "stock_id", "product_id", "warehouse_id", "quantity"
    )
    candidates = [row for row in collect_tuples(stock) if row[3] > 0]
    sampled = collect_tuples(quality.weighted_sample(spark, sample_dir))
    assert [row[0] for row in sampled] == list(range(1, 10_001))
    assert {row[1:] for row in sampled} <= set(candidates)

    total_weight = sum(row[3] for row in candidates)
    for key_func in (lambda row: row[1], lambda row: row[2], lambda row: row[3] // 25):
        expected_counts, counts = Counter(), Counter(
            key_func(row[1:]) for row in sampled
        )
        for row in candidates:
            expected_counts[key_func(row)] += float(10_000 * row[3] / total_weight)
        assert all(
            abs(counts[group] - mean) <= 5 * math.sqrt(mean) + 8
            for group, mean in expected_counts.items()
        )

    assert_rows_equal(
        sampling.weighted_sample(
            stock.repartition(7), "stock_id", "quantity", 10_000, 42
        ),
        sampled,
    )


def test_weighted_sample_is_empty_without_positive_weights(spark):
    assert sampling.weighted_sample(
        make_stock_df(spark, (1, 1, 0), (1, 2, -4)), "stock_id", "quantity", 10, 1
    ).isEmpty()


def test_inject_defects_corrupts_exact_fraction_and_preserves_other_values(
    spark, sample_dir
):
    lines = inputs.feed_lines(spark, sample_dir).select(
        "line_no", "product_id", "quantity", "reference"
    )
    originals = sorted(collect_dicts(lines), key=lambda line: line["line_no"])
    corrupted = sorted(
        collect_dicts(quality.inject_defects(spark, sample_dir)),
        key=lambda line: line["line_no"],
    )

    n_defects = len(originals) // 20
    counts = Counter(line["defect"] for line in corrupted)
    assert [counts[defect] for defect in sampling.DEFECTS] == [
        len(range(offset, n_defects, 4)) for offset in range(4)
    ]
    assert (
        0.4
        < sum(line["defect"] is not None for line in corrupted[: len(corrupted) // 2])
        / n_defects
        < 0.6
    )

    for line, original, previous in zip(
        corrupted, originals, [originals[0], *originals[:-1]], strict=True
    ):
        expected_change = {
            "null_quantity": {"quantity": None},
            "negative_quantity": {"quantity": -abs(original["quantity"] or 1)},
            "short_reference": {
                "reference": original["reference"] and original["reference"][:4]
            },
            "copied_reference": {"reference": previous["reference"]},
        }.get(line["defect"], {})
        assert line == original | expected_change | {"defect": line["defect"]}

    assert_rows_equal(
        sampling.inject_defects(lines.repartition(7)),
        [tuple(line.values()) for line in corrupted],
    )
