"""Tests for curriculum data mixing against hand-computed targets and demand curves."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
)
from tests.comparison import assert_rows_equal, collect_dicts, collect_tuples
from tests.frames import make_df, settings_of
from tests.llm.corpus import DOCUMENTS_SCHEMA

SCHEDULES_SCHEMA = "source string, weights array<double>"


def test_schedules_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "a", "～", "😀", None]
    assigned = assign_schedules_round_robin(
        make_df(spark, "source string", zip(sources)), [[5], [2], [1, 3]]
    )
    assert dict(collect_tuples(assigned)) == {
        "B": [5],
        "a": [2],
        "～": [1, 3],
        "😀": [5],
        None: [2],
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 100, "b": 300, "c": 1600}
    rows = enumerate(
        source for source, size in sizes.items() for _ in range(size // 10)
    )
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "word " * 10, source) for doc_id, source in rows],
    )
    planned = plan_mix(
        docs,
        make_df(spark, SCHEDULES_SCHEMA, [("a", [20]), ("b", [2]), ("c", [1])]),
        budget=1.5,
        max_epochs=2,
    )
    totals = planned.groupBy("source", "source_size", "target").agg(
        F.expr("sum(size * size(positions))")
    )
    assert_rows_equal(
        totals, [("a", 100, 200, 200), ("b", 300, 600, 600), ("c", 1600, 2200, 2200)]
    )
    assert collect_tuples(planned.select(F.size("positions")).distinct()) == [
        (1,),
        (2,),
    ]


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "word " * rng.randint(1, 9), ("up", "down", "late")[doc_id % 3])
        for doc_id in range(3000)
    ]
    schedules = make_df(
        spark, SCHEDULES_SCHEMA, [("up", [0, 2]), ("down", [2, 0]), ("late", [0, 0, 4])]
    )
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    mix = collect_dicts(build_training_order(plan_mix(docs, schedules, budget=0.5)))
    assert [row["position"] for row in mix] == sorted(row["position"] for row in mix)

    demand_curves = {
        "up": lambda x: x**2,
        "down": lambda x: 1 - (1 - x) ** 2,
        "late": lambda x: max(2 * x - 1, 0) ** 2,
    }
    cumulative_sizes = Counter()
    for row in mix:
        demand = row["target"] * demand_curves[row["source"]](row["position"])
        assert demand == pytest.approx(
            cumulative_sizes[row["source"]] + row["size"] / 2
        )
        cumulative_sizes[row["source"]] += row["size"]
    assert all(
        abs(cumulative_sizes[row["source"]] - row["target"]) <= 4.5 for row in mix
    )

    with settings_of(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_mix = collect_dicts(
            build_training_order(plan_mix(docs.repartition(5), schedules, budget=0.5))
        )
    assert [row["doc_id"] for row in repartitioned_mix] == [
        row["doc_id"] for row in mix
    ]


def test_plan_mix_handles_edge_case_rows_and_schedules(spark):
    rows = [
        (None, "a b"),
        (1, "a b c"),
        (1, "a b c"),
        (2, None),
        (3, " ", "blank"),
        (4, "x " * 50_000, "unlisted"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, (5, "y", "unwanted")]).withColumns(
        {"size": F.lit("old"), "lot": F.lit(7)}
    )
    schedules = make_df(
        spark,
        SCHEDULES_SCHEMA,
        [(None, [1]), ("blank", [1]), ("unwanted", [None, -1]), ("absent", [9])],
    )
    planned = plan_mix(docs, schedules, max_epochs=2)
    assert collect_tuples(
        planned.select("doc_id", "size", "target", F.size("positions"), "lot")
    ) == [
        (None, 2, 16, 2, 7),
        (1, 3, 16, 2, 7),
        (1, 3, 16, 2, 7),
        (2, 0, 16, 0, 7),
        (3, 0, 0, 0, 7),
        (4, 50_000, 0, 0, 7),
        (5, 1, 0, 0, 7),
    ]
    assert (
        collect_tuples(
            build_training_order(
                plan_mix(
                    docs.limit(0), assign_schedules_round_robin(docs.limit(0), [[1]])
                )
            )
        )
        == []
    )
