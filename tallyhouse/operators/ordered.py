"""Skew-tolerant running aggregates over ordered groups of any size.

A plain window processes each group in a single task, which fails when one product accounts for a third
of the ledger, or when the group is the entire table. ``OrderedGroups`` samples the rows and splits each
hot group (one much larger than the target task size) into consecutive slices. A running aggregate is
then a window within each slice, merged with the prefix aggregate of the preceding slices. Other groups
are not split, so without skew the plan is a single window.

The number of tasks scales with the row count. Spark would use a fixed setting or the compressed size,
but a task holds its rows uncompressed and buffers them again for every sort and aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL_TYPE, zero_if_null
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.slicing import (
    SLICE,
    SlicePartitioner,
    split_hot_groups,
    plan_table_slices,
    get_partition_count,
)
from tallyhouse.session import materialize


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over consecutive row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result
    positional: bool = False


def total(value: Column | str, data_type: str = TOTAL_TYPE) -> MergeableAggregate:
    """Return a sum aggregate that evaluates to 0 for empty input."""

    def finalize(result: Column) -> Column:
        return zero_if_null(result).cast(data_type)

    return MergeableAggregate(
        _to_column(value), F.sum, lambda acc, x: finalize(acc) + x, finalize
    )


def row_count() -> MergeableAggregate:
    """Return an aggregate that counts rows."""
    return total(F.lit(1), "bigint")


def min_value(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the minimum non-null value."""
    return MergeableAggregate(_to_column(value), F.min, F.least)


def max_value(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the maximum non-null value."""
    return MergeableAggregate(_to_column(value), F.max, F.greatest)


def last_non_null(value: Column | str) -> MergeableAggregate:
    """Return an aggregate for the last non-null value."""
    return MergeableAggregate(
        _to_column(value),
        lambda column: F.last(column, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        positional=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ready for running aggregates.

    Attributes:
        whole: the rows of the unsplit groups, or None if the entire table is sliced.
        sliced: the rows of the hot groups with their ``SLICE`` column, or None if there are no hot groups.
        slicing: the partitioner that splits hot groups into slices.
    """

    whole: DataFrame | None
    sliced: DataFrame | None
    keys: Sequence[str]
    order: Sequence[Column]
    slicing: SlicePartitioner | None
    descending: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        drop_copies: bool = False,
    ) -> OrderedGroups:
        """Group by ``keys`` and sort each group ascending, nulls first. With no keys, the whole table is one group.

        Rows that tie on ``order`` stay in the same slice, in unspecified order. ``drop_copies`` removes
        exact duplicates. ``df`` is sampled eagerly, so materialize it first if it is expensive to compute.
        """
        order = [_to_column(key) for key in order]
        return (
            cls._of_groups(df, keys, order, drop_copies)
            if keys
            else cls._of_table(df, order, drop_copies)
        )

    @classmethod
    def _of_groups(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        drop_copies: bool,
    ) -> OrderedGroups:
        groups = split_hot_groups(df, keys, order, thin_copies=drop_copies)
        unsliced = groups.whole
        sliced = groups.slicing.deal(groups.hot) if groups.slicing else None
        if groups.n_tasks:
            unsliced = unsliced.repartition(groups.n_tasks, *keys)
        elif drop_copies:
            unsliced = unsliced.repartition(*keys)
        ordered = cls(unsliced, sliced, keys, order, groups.slicing)
        # Groups and slices are small even with duplicates, so deduplication and the windows share one shuffle.
        return (
            ordered._each_part(lambda part: part.distinct()) if drop_copies else ordered
        )

    @classmethod
    def _of_table(
        cls, df: DataFrame, order: Sequence[Column], drop_copies: bool
    ) -> OrderedGroups:
        partitioner = plan_table_slices(df)
        part = (
            partitioner.deal(partitioner.cut(df, order, thin_copies=drop_copies))
            if partitioner
            else df
        )
        part = part.distinct() if drop_copies else part
        return (
            cls(None, part, [], order, partitioner)
            if partitioner
            else cls(part, None, [], order, None)
        )

    @property
    def rows(self) -> DataFrame:
        """All rows as a single DataFrame, including the aggregate columns added so far."""
        return union_by_name(
            part.drop(SLICE) for part in (self.whole, self.sliced) if part is not None
        )

    def running(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Add a column per aggregate, computed over the group's rows up to and including the current row."""
        return self._scan(aggs, Window.currentRow)

    def preceding(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Add a column per aggregate, computed over the group's rows strictly before the current row."""
        return self._scan(aggs, -1)

    def overall(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Add a column per aggregate, computed over the entire group. The aggregates must be order-independent."""

        def build_agg_columns(over: Callable[[Column], Column]) -> dict[str, Column]:
            return {
                name: agg.finish(over(agg.aggregate(agg.value))).alias(name)
                for name, agg in aggs.items()
            }

        unsliced, sliced = self.whole, self.sliced
        if unsliced is not None:
            unsliced = unsliced.withColumns(
                build_agg_columns(
                    lambda value: value.over(Window.partitionBy(*self.keys))
                )
            )
        if sliced is not None:
            # Safe to broadcast: there are fewer hot groups than ``slicing.MAX_SLICES``.
            per_group = sliced.groupBy(*self.keys).agg(
                *build_agg_columns(lambda value: value).values()
            )
            sliced = lookup_join(sliced, F.broadcast(per_group), self.keys)
        return replace(self, whole=unsliced, sliced=sliced)

    def aggregate(self, *agg_exprs: Column, **group_by: Column) -> DataFrame:
        """Aggregate by the group keys and the ``group_by`` columns. Only hot groups are reshuffled."""
        keyed = self.with_columns(**group_by)
        group_keys = [*self.keys, *group_by]
        unsliced, sliced = keyed.whole, keyed.sliced
        # Without ``group_by``, partial aggregation reduces a hot group to one row per task before the shuffle.
        if sliced is not None and group_by:
            sliced = sliced.repartition(
                get_partition_count(sliced.sparkSession, self.slicing.n_rows),
                *group_keys,
            )
        return union_by_name(
            part.groupBy(*group_keys).agg(*agg_exprs)
            for part in (unsliced, sliced)
            if part is not None
        )

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows by ``condition``."""
        return self._each_part(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace columns, which must not be group or sort keys."""
        return self._each_part(lambda df: df.withColumns(columns))

    def drop(self, *names: str) -> OrderedGroups:
        """Drop columns, which must not be group or sort keys."""
        return self._each_part(lambda df: df.drop(*names))

    def reversed(self) -> OrderedGroups:
        """Return the same groups in reverse sort order."""
        return replace(self, descending=not self.descending)

    def reordered(self, order: Sequence[Column | str]) -> OrderedGroups:
        """Return the same groups with a new sort order. Only hot groups are resliced and reshuffled."""
        order, sliced = [_to_column(key) for key in order], self.sliced
        if sliced is not None:
            sliced = self.slicing.deal(
                self.slicing.cut(materialize(sliced.drop(SLICE)), order)
            )
        return replace(self, sliced=sliced, order=order, descending=False)

    def _each_part(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        unsliced, sliced = (
            None if part is None else transform(part)
            for part in (self.whole, self.sliced)
        )
        return replace(self, whole=unsliced, sliced=sliced)

    def _scan(
        self, aggs: dict[str, MergeableAggregate], frame_end: int
    ) -> OrderedGroups:
        def apply_window(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
            window = self._window(partition_keys, self.order, frame_end)
            return df.withColumns(
                {
                    name: agg.finish(agg.aggregate(agg.value).over(window))
                    for name, agg in aggs.items()
                }
            )

        unsliced = None if self.whole is None else apply_window(self.whole, self.keys)
        if self.sliced is None:
            return replace(self, whole=unsliced)
        slice_keys = [*self.keys, SLICE]
        # The prefix aggregates have one row per slice, so ``slicing.MAX_SLICES`` bounds the broadcast size.
        joined = lookup_join(
            apply_window(self.sliced, slice_keys),
            F.broadcast(self._carried_in(aggs)),
            slice_keys,
        )
        combined = joined.withColumns(
            {
                name: agg.finish(
                    agg.combine(F.col(_carry_column_name(name)), F.col(name))
                )
                for name, agg in aggs.items()
            }
        )
        return replace(
            self, whole=unsliced, sliced=combined.drop(*map(_carry_column_name, aggs))
        )

    def _carried_in(self, aggs: dict[str, MergeableAggregate]) -> DataFrame:
        """Return one row per slice with the prefix aggregates over the preceding slices in its group."""
        per_slice = self.sliced.groupBy(*self.keys, SLICE).agg(
            *(
                self._over_slice(agg).alias(_carry_column_name(name))
                for name, agg in aggs.items()
            )
        )
        prefix_window = self._window(self.keys, [F.col(SLICE)], -1)
        return per_slice.withColumns(
            {
                _carry_column_name(name): agg.aggregate(
                    F.col(_carry_column_name(name))
                ).over(prefix_window)
                for name, agg in aggs.items()
            }
        )

    def _over_slice(self, agg: MergeableAggregate) -> Column:
        if not agg.positional:
            return agg.aggregate(agg.value)
        last_by = F.min_by if self.descending else F.max_by
        return last_by(agg.value, F.when(agg.value.isNotNull(), F.struct(*self.order)))

    def _window(
        self, partition_keys: Sequence[str], order: Sequence[Column], frame_end: int
    ) -> WindowSpec:
        sort_keys = [key.desc() if self.descending else key for key in order]
        return (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )


def nulls_last(name: str) -> list[Column]:
    """Return sort keys that order a column ascending, nulls last."""
    return [F.col(name).isNull(), F.col(name)]


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
