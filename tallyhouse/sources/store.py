"""A Parquet table store with atomic multi-table commits.

Posting a movement updates the ledger, the stock and the audit log, but plain Parquet has no
transactions. A job therefore stages its changes in new directories, then commits one journal entry that
lists the directories of every table. Until that entry exists, readers see the previous snapshot, so a
job that fails partway has no effect. Committed directories are never rewritten or deleted.

The cost of a small commit is proportional to the rows it changes. Upserts write only those rows, as a
merge-on-read patch, and the table is kept sorted by key to enable data skipping with Parquet statistics.

A store supports one writer at a time; a commit fails if another job has committed first.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import conform_columns
from tallyhouse.operators.joins import build_range_filter, lookup_join, union_by_name
from tallyhouse.operators.numbering import last_id
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.files import (
    Journal,
    exists,
    resolve_hadoop_path,
    get_size_bytes,
)
from tallyhouse.sources.tables import read_table, table_path

# Tombstone column for ``Upsert`` rows: true if the row's key should be deleted.
DELETED = "_deleted"

# A directory is compacted with all newer ones once they total this many times its size. This keeps both
# the directory count and write amplification logarithmic in the table size.
MERGE_RATIO = 3

# Small Parquet pages let a reader skip to within this many rows of a key.
_SORTED_OPTIONS = {"parquet.page.row.count.limit": "512"}
_MAX_EMPTY_BYTES = 1 << 16


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows``, whose keys must be new. ``folders`` is set by ``TableStore.prepare_append``."""

    rows: DataFrame
    folders: list[str] | None = None


@dataclass(frozen=True)
class Upsert:
    """Insert or update ``rows``, matching on ``keys``. There must be at most one row per key.

    ``last_id``, if known, is the value that ``TableStore.last_id`` should return after the commit.
    """

    rows: DataFrame
    keys: Sequence[str]
    last_id: int | None = None


Change = Replace | Append | Upsert


@dataclass(frozen=True)
class _TableLayout:
    """A table's storage layout: base data in ``folders``, with ``patches`` applied in order by key."""

    schema: str
    folders: list[str]
    keys: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)
    last_id: int | None = None


class TableStore:
    """The tables under a root directory, as of the last commit seen by this instance.

    Attributes:
        version: the number of commits so far.
        counters: integers committed along with the tables, such as the last assigned ID.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._journal = Journal(spark, f"{self.root}/_journal")
        self.refresh()

    def refresh(self) -> TableStore:
        """Load the latest snapshot, including commits from other jobs."""
        self.version = self._journal.last_number()
        entry = (
            self._journal.read(self.version)
            if self.version
            else {"tables": {}, "counters": {}}
        )
        self._layouts = {
            name: _TableLayout(**layout) for name, layout in entry["tables"].items()
        }
        self.counters: dict[str, int] = entry["counters"]
        return self

    def __contains__(self, name: str) -> bool:
        return name in self._layouts

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later commits do not affect the DataFrame."""
        return self._rows(self._layout(name))

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables, keyed by name."""
        return {name: self.read(name) for name in self._layouts}

    def read_touched(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df``, which must hold distinct values of the table's upsert key."""
        candidates = self._rows(
            self._layout(name), build_range_filter(keys_df, keys_df.columns[0])
        )
        return lookup_join(candidates, keys_df, keys_df.columns, "left_semi")

    def last_id(self, name: str, id_column: str) -> int:
        """Return a table's maximum ID (0 if empty), scanning only if the last change did not record it."""
        cached_id = self._layout(name).last_id
        return last_id(self.read(name), id_column) if cached_id is None else cached_id

    def unseen(self, df: DataFrame, id_column: str, *names: str) -> DataFrame:
        """Return the rows whose ID is not in any of the named tables. A null ID raises ValueError.

        Stored IDs are range-filtered by the incoming IDs, so Parquet statistics skip most of a long history.
        Rows above the maximum stored ID in range are new and bypass the join. The IDs are materialized
        once because ``df`` may be a micro-batch, which Spark rereads each time without column pruning.
        """
        layouts = [self._layouts[name] for name in names if name in self]
        ids = materialize(df.select(id_column)) if layouts else df
        if not ids.where(F.isnull(id_column)).isEmpty():
            raise ValueError(
                f"{id_column} is null in some rows, so they cannot be told from repeats"
            )
        if not layouts:
            return df
        range_filter = build_range_filter(ids, id_column)
        existing_ids = union_by_name(
            self._rows(layout, range_filter).select(id_column) for layout in layouts
        )
        (max_id,) = existing_ids.agg(F.max(id_column)).first()
        if max_id is None:
            return df
        is_new = F.col(id_column) > max_id
        duplicates = existing_ids.join(
            ids.where(~is_new).distinct(), id_column, "left_semi"
        )
        return union_by_name(
            [
                df.where(is_new),
                lookup_join(df.where(~is_new), duplicates, [id_column], "left_anti"),
            ]
        )

    def adopt(self, source_dir: str, *names: str) -> TableStore:
        """Register existing Parquet tables from ``source_dir`` without copying or modifying them.

        Tables already in the store are skipped.
        """
        layouts = {
            name: _TableLayout(
                _schema_ddl(read_table(self.spark, source_dir, name)),
                [table_path(source_dir, name)],
            )
            for name in names
            if name not in self
        }
        if layouts:
            self._record(layouts, {})
        return self

    def prepare_append(self, name: str, df: DataFrame) -> Append:
        """Stage an append before its commit, so that other changes can be derived from the staged files."""
        return self._prepared(df, self._save(name, df))

    def prepare_appends(
        self, df: DataFrame, target_table: Column, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, Append]:
        """Stage appends to several tables in one pass, routing each row to the table named by ``target_table``."""
        staging_dir = self._fresh_folder(next(iter(columns)))
        df.withColumn("table", target_table).write.partitionBy("table").parquet(
            staging_dir
        )
        partition_paths = {name: f"{staging_dir}/table={name}" for name in columns}
        return {
            name: self._prepared(
                df.select(*columns[name]), [path] if exists(self.spark, path) else []
            )
            for name, path in partition_paths.items()
        }

    def commit(
        self,
        changes: Mapping[str, Change | Callable[[], Change]],
        counters: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically apply all changes and save the counters.

        Tables are written concurrently. If preparing a change runs Spark jobs, it can be passed as
        a callable so that those jobs overlap with the other writes.
        """
        writes = [
            partial(self._apply, name, change) for name, change in changes.items()
        ]
        self._record(
            dict(zip(changes, run_concurrently(self.spark, writes))), counters or {}
        )

    def _record(
        self, updated_layouts: Mapping[str, _TableLayout], counters: Mapping[str, int]
    ) -> None:
        layouts = {**self._layouts, **updated_layouts}
        counters = {**self.counters, **counters}
        tables = {name: asdict(layout) for name, layout in layouts.items()}
        self._journal.write(self.version + 1, {"tables": tables, "counters": counters})
        self.version, self._layouts, self.counters = self.version + 1, layouts, counters

    def _layout(self, name: str) -> _TableLayout:
        if name not in self:
            raise KeyError(f"no table {name!r} in {self.root}")
        return self._layouts[name]

    def _apply(self, name: str, change: Change | Callable[[], Change]) -> _TableLayout:
        """Write one change and return the resulting table layout."""
        change = change() if callable(change) else change
        layout = self._measured(
            self._merged(name, self._measured(self._written(name, change)))
        )
        return replace(
            layout, last_id=change.last_id if isinstance(change, Upsert) else None
        )

    def _written(self, name: str, change: Change) -> _TableLayout:
        layout = None if isinstance(change, Replace) else self._layouts.get(name)
        if isinstance(change, Append) and change.folders is not None:
            layout = layout or _TableLayout(_schema_ddl(change.rows), [])
            if layout.schema == _schema_ddl(change.rows) and not layout.keys:
                return replace(layout, folders=layout.folders + change.folders)

        keys = (
            list(change.keys)
            if isinstance(change, Upsert)
            else layout.keys if layout else []
        )
        patch = conform_columns(change.rows, {DELETED: (False, "boolean")})
        if layout is None:
            return self._rewritten(name, _drop_tombstones(patch), keys)

        existing_df = self._rows(layout)
        patch = union_by_name([existing_df.limit(0), patch])
        # Rewrite the full table when a column is added or widened, and on the first upsert to sort it by key.
        is_compatible = (
            _schema_ddl(patch) == _patch_schema(layout) and layout.keys == keys
        )
        if keys:
            staged = self._prepared(patch, self._save(name, patch, keys))
            if is_compatible or not staged.folders:
                return replace(layout, patches=layout.patches + staged.folders)
            patch = staged.rows
        elif is_compatible:
            return replace(
                layout,
                folders=layout.folders + self._save(name, _drop_tombstones(patch)),
            )
        return self._rewritten(name, _apply_patch(existing_df, patch, keys), keys)

    def _merged(self, name: str, layout: _TableLayout) -> _TableLayout:
        """Compact the oldest directory that meets the ``MERGE_RATIO`` threshold together with all newer ones."""
        sizes = list(layout.sizes.values())
        start = next(
            (
                i
                for i in range(len(sizes) - 1)
                if MERGE_RATIO * sizes[i] <= sum(sizes[i + 1 :])
            ),
            None,
        )
        if start is None:
            return layout
        if not layout.keys:
            recent_df = self._rows(replace(layout, folders=layout.folders[start:]))
            sorted_df = recent_df.sortWithinPartitions(recent_df[0])
            return replace(
                layout, folders=layout.folders[:start] + self._save(name, sorted_df)
            )
        if start < len(layout.folders):
            return self._rewritten(name, self._rows(layout), layout.keys)
        start -= len(layout.folders)
        sorted_df = self._newest_patch_rows(
            replace(layout, patches=layout.patches[start:])
        ).orderBy(*layout.keys)
        return replace(
            layout,
            patches=layout.patches[:start] + self._save(name, sorted_df, layout.keys),
        )

    def _measured(self, layout: _TableLayout) -> _TableLayout:
        paths = layout.folders + layout.patches
        return replace(
            layout,
            sizes={
                path: layout.sizes.get(path) or get_size_bytes(self.spark, path)
                for path in paths
            },
        )

    def _rewritten(self, name: str, df: DataFrame, keys: list[str]) -> _TableLayout:
        return _TableLayout(
            _schema_ddl(df),
            self._save(name, df.orderBy(*keys) if keys else df, keys),
            keys,
        )

    def _save(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> list[str]:
        """Write ``df`` to a new directory, sorting each file by any keys. Return ``[path]``, or ``[]`` if empty."""
        path = self._fresh_folder(name)
        (
            df.sortWithinPartitions(*keys).write.options(**_SORTED_OPTIONS)
            if keys
            else df.write
        ).parquet(path)
        if (
            get_size_bytes(self.spark, path) > _MAX_EMPTY_BYTES
            or not self._prepared(df, [path]).rows.isEmpty()
        ):
            return [path]
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        file_system.delete(hadoop_path, True)
        return []

    def _prepared(self, template_df: DataFrame, paths: list[str]) -> Append:
        return Append(self._scan(_schema_ddl(template_df), paths), paths)

    def _fresh_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{self.version + 1}-{uuid.uuid4().hex}"

    def _scan(self, schema: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _rows(self, layout: _TableLayout, key_filter: str = "true") -> DataFrame:
        df = self._scan(layout.schema, layout.folders).where(key_filter)
        return (
            _apply_patch(df, self._newest_patch_rows(layout, key_filter), layout.keys)
            if layout.patches
            else df
        )

    def _newest_patch_rows(
        self, layout: _TableLayout, key_filter: str = "true"
    ) -> DataFrame:
        patches = [
            self._scan(_patch_schema(layout), [path]).where(key_filter)
            for path in layout.patches
        ]
        if len(patches) == 1:
            return patches[0]
        ranked_df = union_by_name(
            patch.withColumn("_age", F.lit(age))
            for age, patch in enumerate(reversed(patches))
        )
        latest_row = F.min_by(F.struct(*patches[0].columns), "_age")
        return (
            ranked_df.groupBy(*layout.keys)
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )


def _apply_patch(
    base_df: DataFrame, patch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    unchanged_df = (
        lookup_join(base_df, patch.select(*keys), keys, "left_anti")
        if keys
        else base_df
    )
    return union_by_name([unchanged_df, _drop_tombstones(patch)])


def _drop_tombstones(patch: DataFrame) -> DataFrame:
    return patch.where(~F.col(DELETED)).drop(DELETED)


def _patch_schema(layout: _TableLayout) -> str:
    return f"{layout.schema}, `{DELETED}` boolean"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
