"""Skew handling: detect hot groups that are too large for one task and range-partition them into slices."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import PRECISE_TIMESTAMP_OPTIONS
from tallyhouse.session import materialize

# The slice id column. Within a hot group, ids increase with the sort order of the rows.
SLICE = "_slice"

# Caps the number of slices, and therefore the size of the boundary sample, regardless of input size.
MAX_SLICES = 65_536

# Target number of rows for one task to sort and scan, regardless of input size.
TASK_ROWS_SETTING = "spark.tallyhouse.rowsPerTask"
_TASK_ROWS = 200_000

# A group is hot if it fills half a task or holds half of one core's share of the rows, with this session
# setting as the minimum. A single-group table has no other parallelism, so it uses a lower minimum.
MIN_HOT_ROWS_SETTING = "spark.tallyhouse.minHotGroupRows"
_MIN_HOT_ROWS = 16_384
_MIN_HOT_TABLE_ROWS = 256
_MIN_CORES = 8

# Inputs up to this size skip sampling, unless MIN_HOT_ROWS_SETTING is set.
_ONE_TASK_BYTES = 4 << 20

# The number of slices for a group at the hot threshold, and the rows sampled per slice to choose boundaries.
_SLICES_PER_HOT_GROUP = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicePartitioner:
    """Range partitioner that splits a table's hot groups into slices.

    Attributes:
        group: a numeric id for a row's group. Collisions are harmless: those groups are sliced together.
        is_hot: whether a row's group is hot.
        n_rows: the estimated total row count of the hot groups.
        hot_rows: the row count at which a group becomes hot.
    """

    group: Column
    is_hot: Column
    n_rows: float
    hot_rows: float

    @property
    def slice_rows(self) -> float:
        return max(self.hot_rows / _SLICES_PER_HOT_GROUP, _SAMPLES_PER_SLICE)

    @property
    def n_slices(self) -> int:
        return math.ceil(self.n_rows / self.slice_rows)

    @property
    def sample_rate(self) -> float:
        """The fraction of rows sampled to choose slice boundaries."""
        return _SAMPLES_PER_SLICE / self.slice_rows

    def cut(
        self, df: DataFrame, order: Sequence[Column], thin_copies: bool = False
    ) -> DataFrame:
        """Add the ``SLICE`` column to the rows of the hot groups.

        Duplicate rows cannot be split across slices, so ``thin_copies`` deduplicates them on the map side
        if they would produce an oversized slice.
        """
        sort_key = _place(self.group, order)
        sample = df.select(sort_key.alias("place")).sample(self.sample_rate, seed=0)
        return _slice_by_sample(df, sort_key, sample, thin_copies)

    def deal(self, sliced: DataFrame) -> DataFrame:
        """Distribute slices evenly across partitions, in one shuffle that all downstream consumers in a plan reuse.

        Each row is packed into a single column for the shuffle. Otherwise column pruning would give each
        consumer a different projection and prevent exchange reuse.
        """
        n_partitions = min(
            self.n_slices, get_partition_count(sliced.sparkSession, self.n_rows)
        )
        packed = sliced.selectExpr(SLICE, f"array(struct(* EXCEPT ({SLICE}))) AS row")
        return packed.repartitionById(n_partitions, SLICE).selectExpr(
            SLICE, "inline(row)"
        )


@dataclass(frozen=True)
class SkewSplit:
    """A table's rows, split into hot and non-hot groups.

    Attributes:
        whole: the rows of the non-hot groups.
        n_tasks: the number of tasks needed for ``whole``, or None if it fits in one task.
        hot: the rows of the hot groups with their ``SLICE``, or None if no group is hot.
        slicing: the partitioner for the hot groups.
    """

    whole: DataFrame
    n_tasks: int | None = None
    hot: DataFrame | None = None
    slicing: SlicePartitioner | None = None


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    thin_copies: bool = False,
) -> SkewSplit:
    """Isolate the hot groups and slice them; see ``SlicePartitioner.cut`` for ``thin_copies``.

    One sample provides both the group sizes and the slice boundaries. There are fewer hot groups than ``MAX_SLICES``.
    """
    if _fits_one_task(df):
        return SkewSplit(df)
    spark = df.sparkSession
    min_hot_rows = _get_min_hot_rows(spark)
    rate = min(_SLICES_PER_HOT_GROUP * _SAMPLES_PER_SLICE / min_hot_rows, 1.0)
    group_hash = f"xxhash64({', '.join(keys)})"
    sort_key = _place(F.expr(group_hash), order)
    sample = materialize(df.select(sort_key.alias("place")).sample(rate, seed=0))
    n_rows = sample.count() / rate
    # Unsliced groups are hash-partitioned, so large ones can collide in a task on top of its share of small ones.
    hot_threshold = _hot_group_threshold(
        spark, n_rows, min_hot_rows, _get_rows_per_task(spark) / 2
    )
    group_sizes = sample.groupBy(F.col("place._0").alias("hash")).agg(
        F.expr(f"count(*) / {rate}D AS n_rows")
    )
    hot_groups = group_sizes.where(F.col("n_rows") >= hot_threshold).collect()
    n_hot_rows = sum(row.n_rows for row in hot_groups)
    n_tasks = (
        get_partition_count(spark, n_rows - n_hot_rows)
        if n_rows - n_hot_rows > _get_rows_per_task(spark)
        else None
    )
    if not hot_groups:
        return SkewSplit(df, n_tasks)
    hot_in_clause = f"IN ({', '.join(str(row.hash) for row in hot_groups)})"
    partitioner = SlicePartitioner(
        F.expr(group_hash),
        F.expr(f"{group_hash} {hot_in_clause}"),
        n_hot_rows,
        hot_threshold,
    )
    sample = sample.where(f"place._0 {hot_in_clause}").sample(
        min(partitioner.sample_rate / rate, 1.0), seed=1
    )
    sliced = _slice_by_sample(
        df.where(partitioner.is_hot), sort_key, sample, thin_copies
    )
    return SkewSplit(df.where(~partitioner.is_hot), n_tasks, sliced, partitioner)


def plan_table_slices(df: DataFrame) -> SlicePartitioner | None:
    """Return a partitioner for a single-group table, or None if the table is too small to need slicing."""
    if _fits_one_task(df):
        return None
    n_rows = df.count()
    min_hot_rows = min(_get_min_hot_rows(df.sparkSession), _MIN_HOT_TABLE_ROWS)
    hot_threshold = _hot_group_threshold(
        df.sparkSession, n_rows, min_hot_rows, _get_rows_per_task(df.sparkSession)
    )
    return (
        SlicePartitioner(F.lit(0), F.lit(True), n_rows, hot_threshold)
        if n_rows >= hot_threshold
        else None
    )


def get_partition_count(spark: SparkSession, n_rows: float) -> int:
    """Return the partition count for ``n_rows`` rows, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_rows / _get_rows_per_task(spark) / n_cores)


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: float) -> DataFrame:
    """Repartition by ``keys``, sized for ``n_rows`` rows. If they fit in one task, Spark picks the partition count."""
    if n_rows <= _get_rows_per_task(df.sparkSession):
        return df.repartition(*keys)
    return df.repartition(get_partition_count(df.sparkSession, n_rows), *keys)


def count_at_most(sorted_values: Column, size: int, value: Column) -> Column:
    """Count how many of the ``size`` sorted values are at most ``value``, using binary search.

    This must remain a single expression. A chain of projections, one per step, does not finish with
    tens of thousands of values.
    """
    steps = F.lit([1 << bit for bit in reversed(range(max(size, 1).bit_length()))])

    def advance(position: Column, step: Column) -> Column:
        candidate = position + step
        return F.when(
            F.try_element_at(sorted_values, candidate) <= value, candidate
        ).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)


def _place(group_id: Column, order: Sequence[Column]) -> Column:
    return F.struct(
        *(key.alias(f"_{index}") for index, key in enumerate([group_id, *order]))
    )


def _slice_by_sample(
    df: DataFrame, sort_key: Column, sample: DataFrame, thin_copies: bool = False
) -> DataFrame:
    """Assign rows to slices, using evenly spaced sort keys from ``sample`` as boundaries.

    The boundaries are embedded as a literal, so slice assignment is deterministic under recomputation.
    """
    bounds_agg = F.expr(
        f"filter(sort_array(collect_list(place)), (cut, i) -> i > 0 AND i % {_SAMPLES_PER_SLICE} = 0)"
    )
    bounds_json, n_bounds, n_distinct = sample.select(
        F.to_json(bounds_agg, PRECISE_TIMESTAMP_OPTIONS),
        F.size(bounds_agg),
        F.size(
            F.array_distinct(F.transform(bounds_agg, lambda bound: F.xxhash64(bound)))
        ),
    ).first()
    key_type = dict(sample.dtypes)["place"]
    bounds = F.from_json(
        F.lit(bounds_json), f"array<{key_type}>", PRECISE_TIMESTAMP_OPTIONS
    )
    # The explode stops Spark from re-evaluating a row's sort key at every step of the binary search.
    keyed = df.withColumn("_place", F.explode(F.array(sort_key.cast(key_type))))
    sliced = keyed.withColumn(
        SLICE, count_at_most(bounds, n_bounds, F.col("_place"))
    ).drop("_place")
    return sliced.distinct() if thin_copies and n_distinct < n_bounds else sliced


def _fits_one_task(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is too small for skew detection to be worthwhile."""
    if df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, None):
        return False
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _ONE_TASK_BYTES
    )


def _get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS)))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))


def _hot_group_threshold(
    spark: SparkSession, n_rows: float, smallest: int, largest: float
) -> float:
    """Return the row count at which a group becomes hot in a table of ``n_rows`` rows."""
    n_cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    straggler_threshold = min(n_rows / (2 * n_cores), largest)
    return max(
        straggler_threshold, n_rows / (MAX_SLICES // _SLICES_PER_HOT_GROUP), smallest
    )
