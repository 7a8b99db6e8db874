"""The run report: one HTML page showing the first rows of each summary."""

from __future__ import annotations

import json
from collections.abc import Sequence
from html import escape

from pyspark.sql import DataFrame

from tallyhouse.sources.files import write_text

_TITLE = "Inventory run report"


def save_report(preview: DataFrame, sections: Sequence[str], path: str) -> None:
    """Write the output of ``listing.preview`` as HTML. With only a few rows per section, it is safe to collect."""
    records: dict[str, list[dict]] = {section: [] for section in sections}
    for row in sorted(preview.collect(), key=lambda row: row.position):
        records[row.section].append(json.loads(row.row_json, parse_float=str))
    body = "\n".join(
        f"<h2>{escape(section)}</h2>\n{_table(rows)}"
        for section, rows in records.items()
    )
    page = f'<!doctype html>\n<meta charset="utf-8">\n<title>{_TITLE}</title>\n<h1>{_TITLE}</h1>\n{body}\n'
    write_text(preview.sparkSession, path, page)


def _table(records: list[dict]) -> str:
    if not records:
        return "<p>This summary has no rows.</p>"
    lines = [
        _render_table_row("th", list(records[0])),
        *(_render_table_row("td", list(record.values())) for record in records),
    ]
    return (
        '<table rules="all" frame="box" cellpadding="4">\n'
        + "\n".join(lines)
        + "\n</table>"
    )


def _render_table_row(tag: str, values: list) -> str:
    cells = (
        f"<{tag}>{'' if value is None else escape(str(value))}</{tag}>"
        for value in values
    )
    return f"<tr>{''.join(cells)}</tr>"
