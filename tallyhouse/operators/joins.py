"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits on the distinct keys that ``build_range_filter`` collects and the ranges that it generates.
_MAX_COVERED_KEYS = 20_000
_MAX_RANGES = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join only if each side reads directly from its own
    shuffle, which is not the case when ``lookup_df`` was just aggregated by the join keys. Null-safe
    equality hashes differently from a grouping, so it forces that shuffle on both sides and keeps a
    downstream aggregate from depending on the join's partitioning. Spark still broadcasts a side
    that is small enough at runtime.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def build_range_filter(df: DataFrame, key: str) -> str:
    """Build a SQL range filter covering every value of an id or date column, for predicate pushdown.

    Ranges are split at the largest gaps. Falls back to a single range if there are too many values to collect.
    """
    # The first rows usually show whether the key limit is exceeded, which avoids a full shuffle.
    head = df.select(key).limit(2 * _MAX_COVERED_KEYS).toArrow()[key]
    values = head.unique()
    if len(head) == 2 * _MAX_COVERED_KEYS and len(values) <= _MAX_COVERED_KEYS:
        values = df.select(key).distinct().limit(_MAX_COVERED_KEYS + 1).toArrow()[key]
    if len(values) > _MAX_COVERED_KEYS:
        ranges = [df.agg(F.min(key), F.max(key)).first()]
    else:
        sorted_values = np.sort(values.drop_null().to_numpy(zero_copy_only=False))
        gaps = np.diff(sorted_values.astype(np.int64).astype(float))
        gap_indices = np.sort(np.argsort(-gaps)[: _MAX_RANGES - 1])
        ranges = [
            (run[0], run[-1])
            for run in np.split(sorted_values, gap_indices[gaps[gap_indices] > 1] + 1)
            if len(run)
        ]
    key_type = dict(df.dtypes)[key]
    predicates = (
        f"{key} >= {key_type}('{low}') AND {key} <= {key_type}('{high}')"
        for low, high in ranges
    )
    return " OR ".join([*predicates, f"{key} IS NULL"])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
