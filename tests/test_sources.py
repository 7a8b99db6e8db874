"""Tests for CSV files, database tables, watermarks and the table store."""

from __future__ import annotations

import csv
import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from tallyhouse.jobs import feeds
from tallyhouse.operators.cleaning import clean_inventory
from tallyhouse.sources.csv_files import read_feed
from tallyhouse.sources.files import ConcurrentWriteError, Journal
from tallyhouse.sources.store import DELETED, Append, Replace, TableStore, Upsert
from tallyhouse.sources.tables import save_csv
from tests.awkward_tables import TEXTS
from tests.comparison import collect_tuples
from tests.frames import utc_timestamp, make_df

# Synthetic edge cases for CSV parsing.
NOTES = [*TEXTS, "long " * 300_000]
NOTES += [
    "\r",
    "\r\n",
    "\r\nfirst",
    "tab\there",
    "\ufeffmark",
    "sep\u2028arator",
    "nul\0byte",
    '\\",\\',
]

NOTES_SCHEMA = "id bigint, note string"


def write_csv(path: Path, rows: list, encoding: str = "utf-8", **dialect) -> None:
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(rows)


@pytest.mark.parametrize(
    ("line_end", "encoding"),
    [("\n", "utf-8"), ("\r\n", "utf-8"), ("\r\n", "utf-8-sig")],
)
def test_csv_reader_preserves_text_exactly(spark, tmp_path, line_end, encoding):
    rows = [
        ("Reference", " LINE_no ", "Notes"),
        *((note, line_no, note) for line_no, note in enumerate(NOTES)),
    ]
    write_csv(tmp_path / "feed.csv", rows, encoding, lineterminator=line_end)
    lines = read_feed(spark, str(tmp_path))
    # Python's CSV writer leaves empty strings unquoted, so they are read back as null.
    expected = [(line_no, note or None) for line_no, note in enumerate(NOTES)]
    assert (
        collect_tuples(lines, "line_no", "notes")
        == collect_tuples(lines, "line_no", "reference")
        == expected
    )


def test_csv_round_trip_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = list(enumerate([*NOTES, None]))
    path = save_csv(
        make_df(spark, "line_no bigint, notes string", rows), str(tmp_path), "lines"
    )
    assert collect_tuples(read_feed(spark, path)) == rows


@pytest.mark.parametrize(
    "header", [("quantity", " Quantity"), ("quantity", "quantity")]
)
def test_duplicate_header_names_are_rejected(spark, tmp_path, header):
    write_csv(tmp_path / "feed.csv", [header, (1, 2)])
    with pytest.raises(ValueError, match="collide"):
        read_feed(spark, str(tmp_path))


def test_files_with_mismatched_column_order_are_rejected(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [("line_no", "product_id"), (1, 2)])
    write_csv(tmp_path / "b.csv", [("product_id", "line_no"), (4, 3)])
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_feed(spark, str(tmp_path)).collect()


def test_missing_feed_loads_as_empty_only_with_missing_ok(store, tmp_path):
    with pytest.raises(AnalysisException):
        feeds.ingest_csv(store, str(tmp_path / "absent"))
    feeds.ingest_csv(store, str(tmp_path / "absent"), missing_ok=True)
    stored = store.read(feeds.FEED_LINES)
    assert stored.isEmpty()
    assert {
        ("line_no", "bigint"),
        ("quantity", "decimal(18,4)"),
        ("modified_date", "timestamp"),
    } <= set(stored.dtypes)


def test_journal_finds_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for number in range(1, 13):
        journal.write(number, number)
        assert journal.read(journal.last_number()) == number


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    store.commit(
        {"a": Replace(spark.range(1)), "b": Replace(spark.range(1))}, counters={"n": 1}
    )
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('disk full'), id) AS id"
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        store.commit(
            {"a": Append(spark.range(5, 6)), "b": Replace(failing_df)},
            counters={"n": 2},
        )
    reopened = TableStore(spark, store.root)
    assert (
        collect_tuples(reopened.read("a")),
        collect_tuples(reopened.read("b")),
        reopened.counters,
    ) == ([(0,)], [(0,)], {"n": 1})


def test_concurrent_commit_of_same_version_fails(spark, store):
    other_writer = TableStore(spark, store.root)
    store.commit({"a": Replace(spark.range(1))})
    with pytest.raises(ConcurrentWriteError):
        other_writer.commit({"a": Replace(spark.range(2))})
    assert other_writer.refresh().read("a").count() == 1


def test_compaction_preserves_upserts_and_deletes(spark, store):
    change_schema = f"{NOTES_SCHEMA}, {DELETED} boolean"
    store.commit(
        {"t": Replace(make_df(spark, NOTES_SCHEMA, [(1, "a"), (2, "a"), (None, "a")]))}
    )
    initial_snapshot = store.read("t")
    store.commit(
        {
            "t": Upsert(
                make_df(spark, change_schema, [(1, "b", False), (2, None, True)]),
                ["id"],
            )
        }
    )
    store.commit(
        {
            "t": Upsert(
                make_df(spark, change_schema, [(1, None, True), (None, "c", False)]),
                ["id"],
            )
        }
    )
    store.commit({"t": Append(make_df(spark, NOTES_SCHEMA, [(2, "d")]))})
    assert collect_tuples(store.read("t")) == [(None, "c"), (2, "d")]
    assert len(get_data_directories(store, "t")) == 1
    store.commit({"t": Upsert(make_df(spark, NOTES_SCHEMA, [(3, "e")]), ["id"])})
    assert collect_tuples(store.read("t")) == [(None, "c"), (2, "d"), (3, "e")]
    assert collect_tuples(initial_snapshot) == [(None, "a"), (1, "a"), (2, "a")]


def get_data_directories(store: TableStore, table_name: str) -> set[Path]:
    return {Path(file).parent for file in store.read(table_name).inputFiles()}


def test_small_commits_are_compacted_without_rewriting_large_table(spark, store):
    store.commit(
        {"keyed": Upsert(spark.range(50_000).selectExpr("id", "'old' AS note"), ["id"])}
    )
    base_dirs = get_data_directories(store, "keyed")
    for number in range(20):
        df = make_df(
            spark,
            f"{NOTES_SCHEMA}, {DELETED} boolean",
            [(number // 2, f"note {number}", number % 4 == 1)],
        )
        store.commit(
            {
                "keyed": Upsert(df, ["id"]),
                "log": Append(df.drop(DELETED)),
                "idle": Append(df.limit(0)),
            }
        )
    assert base_dirs < get_data_directories(
        store, "keyed"
    ) and not get_data_directories(store, "idle")
    assert max(len(get_data_directories(store, name)) for name in ("keyed", "log")) <= 6
    expected = [*((key, f"note {2 * key + 1}") for key in (1, 3, 5, 7, 9)), (10, "old")]
    assert (
        collect_tuples(store.read("keyed").where("id <= 10")),
        store.read("log").count(),
    ) == (expected, 20)


def test_cached_last_id_is_invalidated_when_another_job_changes_table(spark, store):
    store.commit({"t": Upsert(spark.range(3), ["id"], last_id=2)})
    store.commit({"t": Append(spark.range(7, 9))})
    assert store.last_id("t", "id") == 8


def test_text_ids_are_preserved_when_enabled_and_rejected_otherwise(
    spark, store, tmp_path
):
    write_csv(
        tmp_path / "feed.csv",
        [
            ("product_id", "from_site", "date"),
            ("SKU-1", "WH-1", ""),
            ("007", "NaN", ""),
        ],
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="text_ids"):
        feeds.ingest_csv(store, str(tmp_path / "feed.csv"))
    feeds.ingest_csv(store, str(tmp_path / "feed.csv"), text_ids=True)
    assert collect_tuples(store.read(feeds.FEED_LINES), "product_id", "from_site") == [
        ("007", "NaN"),
        ("SKU-1", "WH-1"),
    ]
