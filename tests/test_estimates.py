"""Tests that sketches stay within their error bounds and models beat simple baselines on holdout data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators import estimates, financial, forecasting, learning, risk
from tallyhouse.operators.ledger import filter_valid_movements
from tallyhouse.plans import estimates as plans
from tallyhouse.plans.inputs import clean_inventory, feed_lines
from tallyhouse.sources.tables import read_table
from tests.comparison import assert_rows_equal, collect_dicts, collect_tuples
from tests.frames import utc_timestamp, make_df


def test_approx_distinct_products_are_within_tolerance_and_ignore_duplicates(spark):
    lines = spark.range(300_000).selectExpr(
        "pmod(hash(id), 1 + id % 7 * 20000) AS product_id",
        "id % 7 AS from_site",
        "timestamp_seconds(id * 20) AS modified_date",
    )
    month = F.expr(
        "trunc(date_from_unix_date(int(unix_seconds(modified_date) DIV 86400)), 'month') AS month"
    )
    cube = lines.select("from_site", month, "product_id").cube("from_site", "month")
    exact = collect_tuples(cube.agg(F.count("*"), F.countDistinct("product_id")))
    estimated = collect_tuples(estimates.estimate_active_products(lines))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(row[3] - exact_row[3]) <= max(3, 0.05 * exact_row[3])
        for row, exact_row in zip(estimated, exact)
    )
    with_duplicates = collect_tuples(
        estimates.estimate_active_products(lines.union(lines).coalesce(1))
    )
    assert [row[3] for row in with_duplicates] == [row[3] for row in estimated]


def test_approx_quantiles_are_within_rank_tolerance(spark, sample_dir):
    quantities = defaultdict(list)
    for row in collect_dicts(
        filter_valid_movements(
            read_table(spark, sample_dir, "stock_movements")
        ).distinct()
    ):
        at_source = row["movement_type"] == "OUT" or row["to_warehouse_id"] is None
        warehouse = row["from_warehouse_id" if at_source else "to_warehouse_id"]
        quantities[row["movement_type"], warehouse].append(row["quantity"])
    estimated = collect_tuples(plans.approx_quantity_quantiles(spark, sample_dir))
    assert [row[:2] for row in estimated] == sorted(quantities)
    for movement_type, warehouse, n_movements, *quantiles, max_quantity in estimated:
        group = sorted(quantities[movement_type, warehouse])
        assert (n_movements, max_quantity) == (len(group), group[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in group
            assert bisect_left(group, value) / len(group) <= probability + 0.005
            assert bisect_right(group, value) / len(group) >= probability - 0.005


def test_top_movers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    n_lines = 1_000_000
    hot_product_expr = "bigint(sqrt(pmod(hash(id), 160000)))"
    lines = spark.range(n_lines).selectExpr(
        f"if(id % 5 = 0, {hot_product_expr}, id + 1000) AS product_id"
    )
    frequent = dict(
        collect_tuples(lines.groupBy("product_id").count().where("count >= 400"))
    )
    reported = collect_tuples(estimates.estimate_top_movers(lines))
    required = {product for product, count in frequent.items() if count >= 500}
    assert required <= {row[0] for row in reported} <= set(frequent)
    assert all(
        abs(count - frequent[product]) <= 100 and total == n_lines
        for product, count, total in reported
    )


@pytest.mark.parametrize(
    "value",
    ["inventory_value", "5", "if(product_id % 3 = 0, 2, -1.5)"],
    ids=["spread", "all tied", "negative total"],
)
def test_approx_abc_classes_differ_only_near_thresholds(spark, sample_dir, value):
    per_product = financial.product_values(clean_inventory(spark, sample_dir))
    inventory = per_product.selectExpr(
        "product_id", f"CAST({value} AS DECIMAL(18,4)) AS quantity", "1BD AS unit_cost"
    )
    ranked = financial.abc_classification(inventory)
    exact = collect_tuples(
        ranked, "product_id", "inventory_value", "pct_cum", "class", "position"
    )
    estimated = collect_tuples(financial.approximate_abc_classes(inventory))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, approx_class), (_, _, share, exact_class, _) in zip(estimated, exact):
        assert approx_class in exact_class + "AB" * (
            abs(share - 0.8) <= 0.005
        ) + "BC" * (abs(share - 0.95) <= 0.005)
    if sum(row[1] for row in exact) > 0:
        classes_by_rank = [
            estimate[2]
            for _, estimate in sorted(zip((row[4] for row in exact), estimated))
        ]
        assert classes_by_rank == sorted(classes_by_rank)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    lines = feed_lines(spark, sample_dir)
    products = read_table(spark, sample_dir, "products")
    demand, known_products = defaultdict(float), set()
    for line in collect_dicts(lines.where("modified_date IS NOT NULL")):
        if line["modified_date"] < utc_timestamp("2025-10-01"):
            known_products.add(line["product_id"])
        if (
            str(line["movement_type"]).lower() in ("out", "sale", "dispatch", "issued")
            and line["quantity"] > 0
        ):
            demand[line["product_id"], f"{line['modified_date']:%Y-%m}"] += float(
                line["quantity"]
            )

    forecast = collect_tuples(plans.demand_forecast(spark, sample_dir))
    keys = [(product, f"{month:%Y-%m}") for product, month, *_ in forecast]
    assert keys == [
        (product, f"2025-{month}")
        for product in sorted(known_products)
        for month in (10, 11, 12)
    ]
    actual, predicted = (
        np.array([float(row[index]) for row in forecast]) for index in (2, 3)
    )
    naive = np.array([demand[product, "2025-09"] for product, _ in keys])
    assert np.allclose(actual, [demand[key] for key in keys])
    assert (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() < ((naive - actual) ** 2).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)

    training_lines = lines.where(
        F.col("modified_date") < timestamp_literal(utc_timestamp("2025-10-01"))
    )
    without_holdout = forecasting.demand_forecast(
        training_lines, products, plans.FORECAST_START
    ).drop("actual_qty")
    assert_rows_equal(
        without_holdout,
        [(product, month, units) for product, month, _, units in forecast],
    )


def _area_under_curve(score: pd.Series, outcome: pd.Series) -> float:
    positives = outcome.sum()
    negatives = (~outcome).sum()
    return (score.rank()[outcome].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_meets_constant_and_recency_baselines_without_data_leakage(
    spark, sample_dir
):
    lines = feed_lines(spark, sample_dir)
    scored = (
        pd.DataFrame(collect_dicts(plans.dead_stock_risk(spark, sample_dir)))
        .set_index("product_id")
        .sort_index()
    )
    times = (
        pd.DataFrame(collect_dicts(lines.select("product_id", "modified_date")))
        .set_index("product_id")
        .modified_date
    )
    holdout = times[
        times.between(plans.RISK_CUT, utc_timestamp("2026-01-01"), inclusive="left")
    ]
    assert scored.last_movement.equals(
        times[times < plans.RISK_CUT].groupby("product_id").max()
    )
    assert (scored.went_dead != scored.index.isin(holdout.index)).all()

    assert scored.risk.between(0, 1).all()
    assert ((scored.risk - scored.went_dead) ** 2).mean() < scored.went_dead.var(ddof=0)
    recency_auc = _area_under_curve(
        plans.RISK_CUT - scored.last_movement, scored.went_dead
    )
    assert _area_under_curve(scored.risk, scored.went_dead) >= recency_auc - 0.02

    without_holdout = risk.dead_stock_risk(
        lines.where(F.col("modified_date") < timestamp_literal(plans.RISK_CUT)),
        plans.RISK_CUT,
    )
    assert_rows_equal(without_holdout.select("product_id", "risk"), scored.risk.items())


@pytest.mark.parametrize("first_day", ["2025-01-10", "2024-12-20"])
def test_risk_beats_constant_baseline_with_little_or_no_prior_period_data(
    spark, sample_dir, first_day
):
    recent = feed_lines(spark, sample_dir).where(
        F.col("modified_date") >= timestamp_literal(utc_timestamp(first_day))
    )
    scored = pd.DataFrame(collect_dicts(risk.dead_stock_risk(recent, plans.RISK_CUT)))
    assert len(scored) >= 300 and (
        (scored.risk - scored.went_dead) ** 2
    ).mean() < scored.went_dead.var(ddof=0)


def test_forecast_uses_forty_month_old_history(spark):
    schema = "product_id bigint, movement_type string, quantity decimal(18,4), modified_date timestamp"
    products = make_df(spark, "product_id bigint, category_id bigint")
    recent = [(1, "out", 5, "2025-08-03")]
    with_old, without_old = (
        collect_tuples(
            forecasting.demand_forecast(
                make_df(spark, schema, lines), products, plans.FORECAST_START
            )
        )
        for lines in ([(1, "out", 50, "2022-06-03"), *recent], recent)
    )
    assert len(with_old) == len(without_old) == 3 and with_old != without_old


def test_active_products_include_grand_total_when_no_lines_qualify(spark):
    lines = make_df(
        spark,
        "product_id bigint, from_site bigint, modified_date timestamp",
        [(1, None, "2025-01-01"), (1, 1)],
    )
    assert collect_tuples(estimates.estimate_active_products(lines)) == [
        (None, None, 0, 0)
    ]


def test_segments_are_compact_and_deterministic(spark, sample_dir):
    segmented = collect_tuples(plans.product_segments(spark, sample_dir))
    features = np.log1p(
        np.clip([[float(value) for value in row[1:4]] for row in segmented], 0, None)
    )
    points = (features - features.mean(0)) / features.std(0)
    labels = np.array([row[4] for row in segmented])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert_rows_equal(
        learning.product_segments(feed_lines(spark, sample_dir).repartition(3)),
        segmented,
    )
