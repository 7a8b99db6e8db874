"""Tests for parsing and cleaning raw extracts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_id, normalize_number_string
from tallyhouse.operators import cleaning
from tests.comparison import assert_rows_equal, collect_tuples
from tests.frames import utc_timestamp, make_df

# Synthetic dirty inputs mapped to their expected parsed values.
AMOUNT_CASES = {
    "7": "7",
    " -3 ": "-3",
    "+.5": "0.5",
    "5.": "5",
    "1E2": "100",
    "0.00005": "0.0001",
    "-0.00005": "-0.0001",
    "0.000049": "0",
    "0" * 60 + "1": "1",
    "99999999999999.99994": "99999999999999.9999",
    **dict.fromkeys(
        [
            "99999999999999.99995",
            "1e-999999999",
            "1e999999999",
            "NaN",
            "inf",
            "1,250",
            "$18.40",
        ],
        "0",
    ),
    **dict.fromkeys(
        ["12 pcs", "1e", ".", "- 1", "1d", "٣", "\t3", "3\n", "", None], "0"
    ),
}
TIMESTAMP_CASES = {
    "2024-02-29": "2024-02-29",
    " 2024-03-01 10:20:30 ": "2024-03-01 10:20:30",
    "2024-03-01T10:20:30.000001Z": "2024-03-01 10:20:30.000001",
    "2024-03-01 00:20:30.5+07:00": "2024-02-29 17:20:30.5",
    " 2024-03-01T22:00:00-05:30 ": "2024-03-02 03:30:00",
    "2024-09-29 03:00:00": "2024-09-29 03:00:00",
    "1969-12-31 23:59:59.999999": "1969-12-31 23:59:59.999999",
    "1500-01-01": "1500-01-01",
    "9999-12-30 23:59:59": "9999-12-30 23:59:59",
    **dict.fromkeys(
        [
            "2023-02-29",
            "2024-13-01",
            "0000-01-01",
            "2024-3-1",
            "2024",
            "2024-03-01 10:20",
            "2024-03-01Z",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-03-01 24:00:00",
            "2024-03-01 10:20:60",
            "2024-03-01 10:20:30.1234567",
            "31/12/2024",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-03-01 10:20:30+25:00",
            "2024-03-01 10:20:30 UTC",
            "2024-03-01\n",
            "now",
            "",
            None,
        ]
    ),
}


def test_amount_parsing_is_exact_and_idempotent(spark):
    raw = make_df(
        spark, "text string, quantity string", [(text, text) for text in AMOUNT_CASES]
    )
    cleaned = cleaning.clean_inventory(raw)
    assert_rows_equal(
        cleaned, [(text, Decimal(expected)) for text, expected in AMOUNT_CASES.items()]
    )
    assert_rows_equal(cleaning.clean_inventory(cleaned), cleaned)


def test_timestamps_are_parsed_as_utc(spark):
    raw = make_df(
        spark, "text string, time string", [(text, text) for text in TIMESTAMP_CASES]
    )
    assert_rows_equal(
        cleaning.coerce_timestamp(raw, "time"),
        [
            (text, expected and utc_timestamp(expected))
            for text, expected in TIMESTAMP_CASES.items()
        ],
    )


def test_fallback_timestamp_formats_are_tried_in_order(spark):
    raw = make_df(
        spark,
        "time string",
        [("31/12/2024",), ("2024-12-30",), ("29.12.2024 08:15",), ("soon",)],
    )
    parsed = cleaning.coerce_timestamp(raw, "time", ["dd/MM/yyyy", "dd.MM.yyyy HH:mm"])
    assert_rows_equal(
        parsed,
        [
            (utc_timestamp("2024-12-31"),),
            (utc_timestamp("2024-12-30"),),
            (utc_timestamp("2024-12-29 08:15"),),
            (None,),
        ],
    )


def test_ids_are_parsed_without_precision_loss(spark):
    cases = {
        "9007199254740993": 2**53 + 1,
        " -4 ": -4,
        "12.0": 12,
        "12.5": None,
        "x": None,
        "1" * 20: None,
    }
    raw = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(raw.select("text", parse_id("text")), cases.items())


def test_numbers_are_normalized_to_plain_decimal_notation(spark):
    cases = {
        "1.50E3": "1500",
        "100": "100",
        "-0.0": "0",
        "1.0E-7": "0.0000001",
        "-12.3400": "-12.34",
    }
    raw = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(
        raw.select("text", normalize_number_string(F.col("text"))), cases.items()
    )


def test_clean_inventory_normalizes_column_names_and_logs_missing_columns(
    spark, caplog
):
    cleaned = cleaning.clean_inventory(
        make_df(spark, "` Product_ID ` bigint, QUANTITY double", [(1, float("nan"))])
    )
    assert cleaned.columns == ["product_id", "quantity"]
    assert collect_tuples(cleaned) == [(1, 0)]
    assert "['site_id', 'unit_cost', 'last_updated']" in caplog.text


def test_colliding_column_names_are_rejected(spark):
    with pytest.raises(ValueError, match="collide.*quantity"):
        cleaning.normalize_columns(make_df(spark, "quantity int, `Quantity ` int"))


def test_clean_movements_drops_only_rows_without_product_id(spark):
    rows = [(None, "1", "2024-01-01"), (1,), (1,)]
    raw = make_df(
        spark, "product_id bigint, quantity string, modified_date string", rows
    )
    assert collect_tuples(cleaning.clean_movements(raw)) == [(1, 0, None)] * 2


def test_event_time_column_is_selected_per_feed_not_per_row(spark):
    raw = make_df(
        spark,
        "product_id bigint, quantity string, date string, ` TIMESTAMP` string",
        [(1, "2", "2020-01-01", "2024-05-05"), (2, "2", "2020-01-01", "unreadable")],
    )
    conformed = cleaning.conform_feed(raw).select(
        "product_id", "time_column", "ts", "outbound"
    )
    assert collect_tuples(conformed) == [
        (1, "timestamp", utc_timestamp("2024-05-05"), False)
    ]


def test_feed_without_event_time_column_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="no event time.*movement_date"):
        cleaning.conform_feed(make_df(spark, "product_id bigint, quantity string"))


def test_outbound_filter_ignores_case_but_not_whitespace(spark):
    movements = make_df(
        spark, "movement_type string", [("Sale",), (" out",), ("TRANSFER",), (None,)]
    )
    assert collect_tuples(cleaning.filter_outbound_movements(movements)) == [("Sale",)]
