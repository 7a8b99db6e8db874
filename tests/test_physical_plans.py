"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.table_functions import register_stock_value
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.plans import costing, ledger, summaries
from tallyhouse.sources.tables import read_tables
from tests.frames import settings_of


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        ledger.stock_balances,
        ledger.stockout_episodes,
        ledger.month_end_stock,
        ledger.count_reconciliation,
        costing.stock_value_lifo,
        costing.cost_layers,
        costing.fifo_cost_of_issues,
        costing.moving_average_cost,
    ],
)
def test_ledger_plans_shuffle_once_and_avoid_python_udfs(spark, sample_dir, query):
    plan = _get_physical_plan(query(spark, sample_dir))
    assert plan.count("Exchange ") == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_period_close_scans_each_table_once(spark, sample_dir):
    plan = _get_physical_plan(costing.costing_period_close(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (4, 1)


def test_monthly_statement_sorts_cost_layers_once(spark, sample_dir):
    sorts = re.findall(
        r"Sort \[.*",
        _get_physical_plan(costing.monthly_cost_statement(spark, sample_dir)),
    )
    assert sum("batch_id" in sort for sort in sorts) == 1


def test_summary_prunes_unused_columns(spark, sample_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        _get_physical_plan(summaries.inventory_summary(spark, sample_dir)),
    )
    assert [re.findall(r"(\w+)#", scan) for scan in scans] == [
        ["product_id", "quantity", "unit_cost"],
        ["product_id", "movement_type", "quantity", "modified_date"],
    ]


def test_sql_valuation_plans_only_the_selected_method(spark, sample_dir):
    register_stock_value(
        *read_tables(spark, sample_dir, "stock", "stock_in_batches").values()
    )
    plan = _get_physical_plan(spark.sql("SELECT * FROM calculate_stock_value('AVG')"))
    assert plan.count("FileScan") == 2 and "Window" not in plan


def test_lookup_join_between_aggregations_uses_skew_join(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings_of(spark, skew_conf):
        df = spark.range(0, 200_000, numPartitions=8).selectExpr(
            "if(id % 4 > 0, 0, id) AS key", "id"
        )
        min_ids = df.groupBy("key").agg(F.min("id").alias("first"))
        spans = (
            lookup_join(df, min_ids, ["key"])
            .groupBy("key")
            .agg(F.expr("max(id - first) AS span"))
            .where("span > 0")
        )
        assert [tuple(row) for row in spans.collect()] == [(0, 199_999)]
        assert "skew=true" in _get_physical_plan(spans)


def test_row_numbering_computes_sort_keys_outside_slice_lookup(spark, small_slices):
    df = with_row_number(spark.range(1000), [F.xxhash64("id")])
    assert sorted(row.position for row in df.collect()) == list(range(1, 1001))
    final_plan = _get_physical_plan(df).partition("== Initial Plan ==")[0]
    (slice_lookup,) = (
        line for line in final_plan.splitlines() if "lambdafunction" in line
    )
    assert "xxhash64" not in slice_lookup
