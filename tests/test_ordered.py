"""Tests that running aggregates on skewed data match a reference loop and hot keys are split across tasks."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import slicing
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.ordered import (
    OrderedGroups,
    max_value,
    last_non_null,
    min_value,
    row_count,
    total,
)
from tallyhouse.operators.slicing import SLICE
from tests.comparison import assert_rows_equal, collect_tuples
from tests.frames import make_df

SCHEMA = "key bigint, place bigint, value bigint"


def _rows() -> list[tuple]:
    """Generate rows with two hot keys (one of them null), many small groups and long runs of null values."""
    rng = random.Random(1)
    return [
        (
            rng.choice([None, 7, rng.randrange(100)]),
            position,
            None if position % 200 < 120 else rng.randint(-9, 9),
        )
        for position in range(700)
    ]


def _compute_expected_rows(
    rows: list[tuple], descending: bool, inclusive: bool
) -> list[tuple]:
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), row[1]), reverse=descending
    )
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            values = [
                value for *_, value in group[: index + inclusive] if value is not None
            ]
            min_max_last = (
                (min(values), max(values), values[-1]) if values else (None, None, None)
            )
            expected.append((*row, index + inclusive, sum(values), *min_max_last))
    return expected


@pytest.mark.parametrize(
    ("descending", "inclusive"), [(False, True), (False, False), (True, False)]
)
def test_running_aggregates_match_reference_loop(
    spark, small_slices, descending, inclusive
):
    rows = _rows()
    ordered = OrderedGroups.of(
        make_df(spark, SCHEMA, rows + rows[:50] + rows[:1] * 200),
        ["key"],
        ["place"],
        drop_copies=True,
    )
    assert ordered.sliced is not None
    ordered = ordered.reversed() if descending else ordered
    scan = ordered.running if inclusive else ordered.preceding
    scanned = scan(
        n=row_count(),
        sum=total("value"),
        low=min_value("value"),
        high=max_value("value"),
        last=last_non_null("value"),
    )
    assert_rows_equal(scanned.rows, _compute_expected_rows(rows, descending, inclusive))


def test_groups_can_be_rescanned_in_different_order(spark, small_slices):
    forward = OrderedGroups.of(
        make_df(spark, SCHEMA, _rows()), ["key"], ["place"]
    ).running(first=row_count())
    df = forward.reordered([-F.col("first")]).running(second=row_count()).rows
    sizes = df.groupBy("key").agg(
        F.expr("count(*) + 1 AS size"), F.expr("collect_set(first + second) AS sums")
    )
    assert all(sums == [size] for size, sums in collect_tuples(sizes, "size", "sums"))


def test_hot_key_is_split_evenly_despite_ties_and_gaps(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "0 AS tied", "if(id = 3, 1e18, id) AS place"
    )
    ordered = OrderedGroups.of(df, ["key"], ["tied", "place"])
    sizes = [
        size
        for (size,) in collect_tuples(
            ordered.sliced.groupBy("key", SLICE).count(), "count"
        )
    ]
    assert sum(sizes) == 200_000
    assert max(sizes) < 600_000 / 16


def test_uniformly_distributed_keys_are_not_split(spark):
    assert (
        OrderedGroups.of(
            spark.range(600_000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
        ).sliced
        is None
    )


@pytest.mark.parametrize("n_cores", [8, 4_000])
def test_row_numbers_are_contiguous_for_any_cluster_size(
    spark, small_slices, monkeypatch, n_cores
):
    monkeypatch.setattr(slicing, "_MIN_CORES", n_cores)
    df = with_row_number(spark.range(500_000).repartition(5), [-F.col("id")], after=100)
    assert collect_tuples(
        df.selectExpr("count(*)", "count_if(position = 500100 - id)")
    ) == [(500_000, 500_000)]
