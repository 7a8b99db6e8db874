"""JSON before and after images of rows for audit logs.

``old`` and ``new`` are struct columns holding a row before and after a change. ``old`` is null for
an insert and ``new`` for a delete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.times import PRECISE_TIMESTAMP_OPTIONS


def to_json_image(row: Column) -> Column:
    """Serialize a struct to JSON, with explicit nulls and UTC timestamps."""
    return F.to_json(row, {"ignoreNullFields": "false", **PRECISE_TIMESTAMP_OPTIONS})


def infer_operation(old: Column, new: Column) -> Column:
    """Return INSERT, UPDATE or DELETE depending on which row images are present."""
    return (
        F.when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    )


def build_change_json(old: Column, new: Column) -> Column:
    """Build a JSON object with the "old" and "new" images, omitting the one that is null, if any."""
    return (
        F.when(old.isNull(), to_json_image(F.struct(new.alias("new"))))
        .when(new.isNull(), to_json_image(F.struct(old.alias("old"))))
        .otherwise(_build_update_json(old, new))
    )


def row_data(old: Column, new: Column) -> Column:
    """Build the stock audit trail's JSON: the row itself for an insert or delete, "old" and "new" for an update."""
    is_insert_or_delete = old.isNull() | new.isNull()
    return F.when(is_insert_or_delete, to_json_image(F.coalesce(new, old))).otherwise(
        _build_update_json(old, new)
    )


def _build_update_json(old: Column, new: Column) -> Column:
    return to_json_image(F.struct(old.alias("old"), new.alias("new")))
