"""Tests for change feeds, snapshot diffs and the JSON payloads of audit rows."""

from __future__ import annotations

from tallyhouse.model import AUDIT_STOCK_CHANGES
from tallyhouse.operators import audit
from tests.comparison import collect_tuples
from tests.frames import utc_timestamp, make_df, make_stock_df

NOTES_SCHEMA = "id bigint, note string"
CHANGE_FEED_SCHEMA = f"change_id bigint, operation string, {NOTES_SCHEMA}"


def test_stock_audit_nests_old_and_new_rows_only_for_updates(spark):
    before = make_stock_df(spark, (1, 1, 5), (1, 2, 5), (1, 4, 5))
    after = make_stock_df(spark, (1, 2, 6), (1, 3, 7), (1, 4, 5))
    format_row = '{{"product_id":1,"warehouse_id":{},"quantity":{}.0000}}'.format
    assert collect_tuples(
        audit.audit_stock_snapshots(before, after, utc_timestamp("2026-01-01")),
        "operation",
        "row_data",
    ) == [
        ("DELETE", format_row(1, 5)),
        ("INSERT", format_row(3, 7)),
        ("UPDATE", f'{{"old":{format_row(2, 5)},"new":{format_row(2, 6)}}}'),
    ]


def test_fields_are_compared_as_normalized_text(spark):
    fields = {
        "same number": ("1.50", "15e-1"),
        "same text": ('"7"', "7"),
        "same nested": ('{"b": [1, 2]}', '{"b":[1,2]}'),
        "a.b": ("12345678901234.5678", "12345678901234.5679"),
        "big": ("1e21", "1" + "0" * 40),
        "small": ("0.00000010", "1E-9"),
        "numeric text": ('"1.50"', '"1.5"'),
        "nested": ('{"z": 1, "a": "\\u00fc"}', '{"a": "ü", "z": 1}'),
        "nulled": ('"say \\"null\\""', "null"),
        "flag": ("true", '"null"'),
    }
    old, new = (
        ", ".join(f'"{name}": {values[side]}' for name, values in fields.items())
        for side in (0, 1)
    )
    row_data = (
        f'{{"old": {{{old}, "only old": null}}, "new": {{{new}, "only new": 0.0}}}}'
    )
    audit_log = make_df(
        spark, AUDIT_STOCK_CHANGES, [(1, "any", "UPDATE", None, None, row_data)]
    )
    assert collect_tuples(
        audit.extract_field_changes(audit_log), "field", "old_value", "new_value"
    ) == [
        ("a.b", "12345678901234.5678", "12345678901234.5679"),
        ("big", "1" + "0" * 21, "1" + "0" * 40),
        ("flag", "true", "null"),
        ("nested", '{"z":1,"a":"ü"}', '{"a":"ü","z":1}'),
        ("nulled", 'say "null"', None),
        ("numeric text", "1.50", "1.5"),
        ("only new", None, "0"),
        ("small", "0.0000001", "0.000000001"),
    ]
