"""Tests that streaming results match the batch jobs across restarts, duplicate rows and replayed micro-batches."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.jobs import orders, posting
from tallyhouse.model import (
    EXTERNAL_MOVEMENTS,
    PURCHASE_ORDER_CHANGES,
    PURCHASE_ORDERS,
    STOCK_MOVEMENTS,
    Table,
)
from tallyhouse.plans import auditing, inputs, ledger, replenishment, summaries
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import feeds
from tallyhouse.streaming.ledger import (
    ALERTS,
    STOCK_LOG,
    maintain_purchase_orders,
    maintain_stock,
)
from tallyhouse.streaming.runner import start_foreach_batch, stream_table
from tests.comparison import assert_tables_equal, run_sql, collect_tuples
from tests.frames import make_arrow_table


@pytest.fixture
def run_in_two_deliveries(spark, awkward, tmp_path, monkeypatch):
    """Stream a table in two halves, split by key. The first micro-batch fails after its commit, forcing a replay."""

    def run(table: Table, start_query, include_duplicates: bool = True) -> None:
        rows = sorted(awkward[table.name], key=lambda row: row[table.key])
        first_half = rows[: len(rows) // 2]
        second_half = rows[len(rows) // 2 :]
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        original_commit = TableStore.commit

        def commit_then_fail(*args, **kwargs) -> None:
            original_commit(*args, **kwargs)
            raise OSError("process killed")

        pq.write_table(
            make_arrow_table(table, first_half), landing_dir / "first.parquet"
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="process killed"
        ):
            patch.setattr(TableStore, "commit", commit_then_fail)
            start_query(stream_table(spark, str(landing_dir), table)).awaitTermination()
        pq.write_table(
            make_arrow_table(table, second_half + first_half[::3] * include_duplicates),
            landing_dir / "second.parquet",
        )
        start_query(stream_table(spark, str(landing_dir), table)).awaitTermination()

    return run


def test_stock_balances_audit_log_and_alerts_match_batch(
    store, awkward, awkward_dir, run_in_two_deliveries
):
    store.adopt(awkward_dir, "stock", "products")
    run_in_two_deliveries(
        STOCK_MOVEMENTS,
        lambda stream: maintain_stock(stream, store.root, audit=True, alerts=True),
    )
    stock = store.refresh().read("stock")
    for actual_df, expected_sql in [
        (stock.select(*ledger.BALANCE_COLUMNS), ledger.STOCK_BALANCES_SQL),
        (store.read(STOCK_LOG), auditing.STOCK_POSTING_AUDIT_SQL),
        (store.read(ALERTS), replenishment.REORDER_ALERTS_SQL),
    ]:
        assert_tables_equal(actual_df.toArrow(), run_sql(expected_sql, awkward_dir))
    stored_ids = [
        *collect_tuples(store.read(posting.LEDGER), "movement_id"),
        *collect_tuples(store.read(posting.REJECTED), "movement_id"),
    ]
    assert sorted(stored_ids) == sorted(
        {(row["movement_id"],) for row in awkward["stock_movements"]}
    )
    assert collect_tuples(stock.selectExpr("count(*) = count(DISTINCT stock_id)")) == [
        (True,)
    ]


def test_purchase_orders_and_audit_log_match_batch(
    store, awkward_dir, run_in_two_deliveries
):
    store.adopt(awkward_dir, "purchase_orders")
    run_in_two_deliveries(
        PURCHASE_ORDER_CHANGES,
        lambda stream: maintain_purchase_orders(stream, store.root),
    )
    merged = store.refresh().read("purchase_orders")
    assert_tables_equal(
        merged.toArrow(),
        run_sql(auditing.MERGE_PURCHASE_ORDER_CHANGES_SQL, awkward_dir),
    )

    audit_log = store.read(orders.get_audit_table_name(PURCHASE_ORDERS))
    expected = run_sql(auditing.PURCHASE_ORDER_AUDIT_LOG_SQL, awkward_dir)
    assert_tables_equal(audit_log.select(*expected.column_names).toArrow(), expected)
    assert [
        audit_id for _, audit_id in collect_tuples(audit_log, "change_id", "audit_id")
    ] == list(range(1, expected.num_rows + 1))


def test_daily_totals_include_late_arriving_rows(
    store, awkward_dir, run_in_two_deliveries
):
    run_in_two_deliveries(
        EXTERNAL_MOVEMENTS,
        lambda stream: feeds.maintain_daily_movement(stream, store.root),
        False,
    )
    totals = store.refresh().read(feeds.DAILY_TOTALS)
    assert_tables_equal(
        totals.toArrow(), run_sql(summaries.DAILY_TOTALS_SQL, awkward_dir)
    )


def test_micro_batches_use_aqe_for_skew_handling(spark, store, awkward_dir):
    plan_names = []

    def record_plan_names(
        batch_store: TableStore, batch_df: DataFrame, _batch_id: int
    ) -> None:
        for df in (batch_df, batch_store.read("stock")):
            plan_names.append(
                df.distinct()._jdf.queryExecution().executedPlan().nodeName()
            )

    store.adopt(awkward_dir, "stock")
    movements = stream_table(spark, f"{awkward_dir}/stock_movements*", STOCK_MOVEMENTS)
    start_foreach_batch(
        movements, store.root, "plans", record_plan_names, None
    ).awaitTermination()
    assert plan_names == ["AdaptiveSparkPlan"] * 2


def _write_movements_csv(path: Path, rows: list[dict]) -> None:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, sorted(EXTERNAL_MOVEMENTS.columns))
        writer.writeheader()
        writer.writerows(rows)


def test_each_csv_file_is_ingested_once(spark, awkward, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    table_dir = str(tmp_path / "lines")
    rows = awkward["external_movements"]
    landing_dir.mkdir()
    for name, file_rows in [
        (None, []),
        ("first", rows[:400]),
        ("second", rows[400:]),
        (None, []),
    ]:
        if name:
            _write_movements_csv(landing_dir / f"{name}.csv", file_rows)
        feeds.ingest_movement_files(
            spark, str(landing_dir), table_dir, str(tmp_path / "progress")
        ).awaitTermination()
    nullif_exprs = ", ".join(
        f"nullif({name}, '') AS {name}"
        for name in ("movement_type", "reference", "notes")
    )
    expected = run_sql(
        f"SELECT * REPLACE ({nullif_exprs}) FROM ({inputs.FEED_LINES_SQL})", awkward_dir
    )
    assert_tables_equal(
        spark.read.parquet(table_dir).select(*expected.column_names).toArrow(), expected
    )
