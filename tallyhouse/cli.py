"""The command line: run the summaries, keep a store of tables, or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import load_config
from tallyhouse.jobs import corrections, costing, etl, loading, orders, posting, purging
from tallyhouse.jobs.deliveries import REQUEST_ORDER, Delivery
from tallyhouse.model import PURCHASE_ORDER_CHANGES, STOCK_MOVEMENTS, TABLES
from tallyhouse.plans.catalog import all_plans, run_plan
from tallyhouse.session import build_session
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.ledger import maintain_stock
from tallyhouse.streaming.runner import stream_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(args.log_level)
    args.run(args)


def _summarize(args: argparse.Namespace) -> None:
    """Publish the four summaries as a TOML file describes."""
    run = load_config(args.config)
    if run.state_dir:
        refresh = etl.backfill if args.backfill else etl.run_incremental
        refresh(
            _spark(),
            run.sources,
            run.out_dir,
            run.state_dir,
            args.as_of,
            run.settings,
            run.csv,
        )
    else:
        etl.run_full(
            _spark(), run.sources, run.out_dir, args.as_of, run.settings, run.csv
        )


def _load(args: argparse.Namespace) -> None:
    """Load staged Parquet tables into a store, under their constraints."""
    store = TableStore(_spark(), args.store)
    staged = {
        name: store.spark.read.parquet(table_path(args.data_dir, name))
        for name in args.tables
    }
    if args.append:
        loading.append_tables(store, staged, args.append, args.as_of)
    else:
        loading.load_tables(store, staged, args.as_of)


def _post(args: argparse.Namespace) -> None:
    """Post Parquet files of movements to a store's ledger and stock."""
    store = TableStore(_spark(), args.store)
    movements, delivery = _read_input_batch(args)
    posting.post_movements(
        store,
        movements,
        args.as_of,
        args.strict,
        delivery=delivery,
        constraints=args.constraints,
    )


def _correct(args: argparse.Namespace) -> None:
    """Update or delete the posted movements that Parquet files name, leaving stock alone."""
    correct = (
        corrections.delete_movements if args.delete else corrections.update_movements
    )
    correct(
        TableStore(_spark(), args.store),
        _spark().read.parquet(args.path),
        args.statement,
        args.as_of,
    )


def _replenish(args: argparse.Namespace) -> None:
    """Post the transfers that top up a store's low stock from other warehouses."""
    posting.replenish(TableStore(_spark(), args.store), args.as_of)


def _follow(args: argparse.Namespace) -> None:
    """Post Parquet files of movements as they land."""
    movements = stream_table(_spark(), args.path, STOCK_MOVEMENTS)
    maintain_stock(
        movements, args.store, args.audit, args.alerts, args.interval
    ).awaitTermination()


def _book(args: argparse.Namespace) -> None:
    """Book Parquet files of movements in a store's costing ledger, stock and cost batches."""
    store = TableStore(_spark(), args.store)
    requests, delivery = _read_input_batch(args)
    costing.book(store, requests, as_of=args.as_of, audit=args.audit, delivery=delivery)


def _merge(args: argparse.Namespace) -> None:
    """Apply Parquet files of changes to a store's purchase orders."""
    store = TableStore(_spark(), args.store)
    orders.merge_changes(
        store, store.spark.read.schema(PURCHASE_ORDER_CHANGES.schema).parquet(args.path)
    )


def _purge(args: argparse.Namespace) -> None:
    """Delete the rows of a stored table that meet a SQL condition, under the foreign keys."""
    purging.purge(
        TableStore(_spark(), args.store),
        args.table,
        args.condition,
        args.audit,
        args.as_of,
    )


def _export(args: argparse.Namespace) -> None:
    """Write one table of a store to a new folder as plain Parquet."""
    TableStore(_spark(), args.store).read(args.table).write.parquet(args.out)


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables, and write or show its result."""
    result = run_plan(args.name, _spark(), args.data_dir, args.as_of)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, plan in all_plans().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _read_input_batch(args: argparse.Namespace) -> tuple[DataFrame, Delivery | None]:
    """The files with just the columns that they have, so that the others take their defaults."""
    rows = _spark().read.parquet(args.path, mergeSchema=True)
    return rows, Delivery(args.delivery, args.order) if args.delivery else None


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Inventory bookkeeping and analytics on Spark."
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[argparse.Namespace], None], *arguments: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in arguments:
            added.add_argument(name)
        return added

    summarize = command(_summarize, "config")
    summarize.add_argument(
        "--backfill",
        action="store_true",
        help="take the rows that incremental runs missed",
    )
    load = command(_load, "store", "data_dir")
    load.add_argument("tables", nargs="+", choices=TABLES, metavar="table")
    load.add_argument(
        "--append",
        metavar="DELIVERY",
        help="add the rows under this name, and keep the stored ones",
    )
    post = command(_post, "store", "path")
    book = command(_book, "store", "path")
    post.add_argument(
        "--strict", action="store_true", help="fail on a rejected movement"
    )
    post.add_argument(
        "--constraints",
        action="store_true",
        help="reject unknown products and warehouses too",
    )
    book.add_argument("--audit", action="store_true", help="log every row change")
    for taking in (post, book):
        taking.add_argument(
            "--delivery",
            help="a name for files without movement_id, by which a rerun is recognized",
        )
        taking.add_argument(
            "--order",
            nargs="+",
            default=REQUEST_ORDER,
            help="the columns by which those get ids",
        )
    correct = command(_correct, "store", "path", "statement")
    correct.add_argument(
        "--delete",
        action="store_true",
        help="delete the movements; default: set the files' values",
    )
    command(_replenish, "store")
    follow = command(_follow, "store", "path")
    follow.add_argument(
        "--audit", action="store_true", help="log every change to a stock row"
    )
    follow.add_argument("--alerts", action="store_true", help="record reorder alerts")
    follow.add_argument(
        "--interval", help='such as "1 minute"; default: take what has landed and stop'
    )
    command(_merge, "store", "path")
    purge = command(_purge, "store", "table", "condition")
    purge.add_argument(
        "--audit",
        action="store_true",
        help="log every row that is deleted or loses a reference",
    )
    command(_export, "store", "table", "out")
    query = command(_query)
    query.add_argument("name", choices=all_plans(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--out", help="a new folder for the result")
    command(_list)
    return parser
