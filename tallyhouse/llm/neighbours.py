"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its nearest buckets. Spark groups
vectors and queries by bucket for exact scoring. Oversized buckets are split into cells of bounded size,
so no candidates are dropped. The number of probes is tuned to the minimum that reaches the target
recall on a sample of the queries, measured against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.cross_polytope import CrossPolytopeTables
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize, ship_library

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

# Approximate number of array elements processed per scoring chunk.
_CHUNK_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class NeighbourSearch:
    """Configuration for an approximate nearest neighbour search.

    Attributes:
        k: the number of neighbours to return per query.
        recall: the target recall on the sampled queries.
        sample_queries: the maximum sample size for measuring recall. Only these queries and their neighbours
            are collected to the driver.
        n_tables: the number of hash tables. More tables shuffle more but need fewer candidates for the same recall.
        bucket_rows: the target number of vectors per bucket, which determines the bucket count.
        cell_rows: the approximate limit on vectors, and on queries, held by a task at once. Does not affect results.
    """

    k: int = 20
    recall: float = 0.97
    sample_queries: int = 128
    n_tables: int = 16
    bucket_rows: int = 256
    cell_rows: int = 1024

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return each query's nearest vectors as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Only ``vec_id`` and ``embedding`` are read from each input. The score is the double-precision inner
        product. Ties are broken by ascending id, and a query never matches its own id. Rows are ignored if the
        id is null or the vector is null, empty, all zeros or has a null or non-finite component. Duplicate ids
        are resolved by keeping the lexicographically largest vector. Shorter vectors are zero-padded.
        """
        spark = vectors.sparkSession
        ship_library(spark)
        vectors = materialize(self._reachable(_clean_embeddings(vectors)))
        queries = materialize(_clean_embeddings(queries))
        sample = (
            queries.orderBy(F.xxhash64("vec_id"))
            .limit(self.sample_queries)
            .toArrow()
            .sort_by("vec_id")
        )
        n_vectors = vectors.count()
        if not n_vectors or not len(sample):
            return spark.createDataFrame([], _RESULT_SCHEMA)
        dimensions = (
            vectors.union(queries).selectExpr("max(size(embedding))").first()[0]
        )
        tables = CrossPolytopeTables(
            dimensions,
            max(round(math.log2(n_vectors / self.bucket_rows)), 1),
            self.n_tables,
        )
        n_probes = self._probes_needed(tables, vectors, sample)

        def assign_buckets(
            df: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray], is_query: bool
        ) -> DataFrame:
            def hash_batch(embeddings: pa.ListArray) -> pa.ListArray:
                buckets = bucket_fn(_to_matrix(embeddings, dimensions))
                return RaggedArray(
                    buckets.ravel(), np.arange(len(buckets) + 1) * buckets.shape[1]
                ).to_arrow()

            buckets = map_batches(
                F.col("embedding"), lambda: hash_batch, "array<long>", _CHUNK_ELEMENTS
            )
            return df.select(
                "vec_id",
                F.lit(is_query).alias("is_query"),
                buckets.alias("buckets"),
                "embedding",
            )

        def score_cell(cell: pa.Table) -> pa.Table:
            is_query = cell["is_query"].to_numpy()
            return self._shortlists(
                cell.filter(is_query), cell.filter(~is_query), dimensions
            )

        query_probes = assign_buckets(
            queries, lambda matrix: tables.probes(matrix, n_probes), True
        )
        cells = self._cells(
            materialize(
                assign_buckets(vectors, tables.buckets, False).union(query_probes)
            )
        )
        return self._merge(
            cells.groupBy("bucket", "cell").applyInArrow(score_cell, _CANDIDATE_SCHEMA)
        )

    def _reachable(self, vectors: DataFrame) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per embedding. Ties break by id, so other duplicates are never returned."""
        row_number = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        return (
            vectors.withColumn("turn", row_number)
            .where(F.col("turn") <= self.k + 1)
            .drop("turn")
        )

    def _probes_needed(
        self, tables: CrossPolytopeTables, vectors: DataFrame, sample: pa.Table
    ) -> int:
        """Return the minimum probe count that reaches the target recall on the sample, at least one per table."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._shortlists(
                    sample, pa.table(batch), tables.dimensions
                ).to_batches()

        exact_neighbours = self._merge(
            vectors.mapInArrow(score_batches, _CANDIDATE_SCHEMA)
        )
        # Safe to broadcast and collect: there are at most k rows per sampled query.
        ground_truth = vectors.join(F.broadcast(exact_neighbours), "vec_id").toArrow()
        if len(ground_truth) < self.k * len(sample):
            return tables.n_buckets  # Every candidate is needed, so probe all buckets.
        neighbour_buckets = tables.buckets(
            _to_matrix(ground_truth["embedding"].combine_chunks(), tables.dimensions)
        )
        query_indices = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        query_matrix = _to_matrix(
            sample["embedding"].combine_chunks(), tables.dimensions
        )
        min_hits = math.ceil(self.recall * len(ground_truth))
        n_probes = tables.n_tables
        while n_probes < tables.n_buckets:
            n_probes *= 2
            probes = tables.probes(query_matrix, n_probes)
            hits = (
                np.isin(probes[query_idx], buckets)
                for query_idx, buckets in zip(query_indices, neighbour_buckets)
            )
            first_hit_ranks = sorted(int(hit.argmax()) + 1 for hit in hits if hit.any())
            if len(first_hit_ranks) >= min_hits:
                return max([*first_hit_ranks[:min_hits], tables.n_tables])
        return tables.n_buckets

    def _cells(self, bucketed: DataFrame) -> DataFrame:
        """Split each probed bucket into a grid so that each of its query-vector pairs falls in exactly one cell."""
        assignments = bucketed.select(
            "vec_id", "is_query", F.explode("buckets").alias("bucket")
        )
        grids = assignments.groupBy("bucket").agg(
            F.ceil(F.count_if("is_query") / self.cell_rows).alias("height"),
            F.ceil(F.count_if(~F.col("is_query")) / self.cell_rows).alias("width"),
        )
        row = "transform(sequence(0L, width - 1), x -> pmod(xxhash64(vec_id), height) * width + x)"
        column = "transform(sequence(0L, height - 1), y -> y * width + pmod(xxhash64(vec_id), width))"
        assignments = lookup_join(
            assignments, grids.where("height > 0 AND width > 0"), ["bucket"], "inner"
        )
        cells = assignments.selectExpr(
            "vec_id",
            "is_query",
            "bucket",
            f"explode(if(is_query, {row}, {column})) AS cell",
        )
        return cells.join(bucketed.drop("buckets"), ["vec_id", "is_query"])

    def _shortlists(
        self, queries: pa.Table, vectors: pa.Table, dimensions: int
    ) -> pa.Table:
        """Return one row per query with its top ``k`` candidates from ``vectors``."""
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = vectors["vec_id"].to_numpy()
        query_matrix, vec_matrix = (
            _to_matrix(table["embedding"].combine_chunks(), dimensions)
            for table in (queries, vectors)
        )
        is_other_id = query_ids[:, None] != vec_ids
        approx_scores = np.where(is_other_id, query_matrix @ vec_matrix.T, -np.inf)
        # Matrix product rounding depends on a vector's position, so use it only to select pairs for rescoring.
        tolerance = (
            1e-15
            * dimensions
            * np.abs(query_matrix).sum(axis=1)
            * np.abs(vec_matrix).max(initial=0)
        )
        kth_score = (
            np.partition(approx_scores, -self.k, axis=1)[:, -self.k]
            if len(vec_ids) > self.k
            else -np.inf
        )
        query_idx, vec_idx = np.nonzero(
            is_other_id & ~(approx_scores < (kth_score - tolerance)[:, None])
        )
        chunks = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * dimensions // _CHUNK_ELEMENTS + 1,
        )
        scores = np.concatenate(
            [
                (query_matrix[query_idx[chunk]] * vec_matrix[vec_idx[chunk]]).sum(
                    axis=1
                )
                for chunk in chunks
            ]
        )
        order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
        top_k = RaggedArray.from_lengths(
            order, np.bincount(query_idx, minlength=len(query_ids))
        ).heads(self.k)
        list_columns = (
            top_k.with_values(values[top_k.values]).to_arrow()
            for values in (vec_ids[vec_idx], scores)
        )
        return pa.table([query_ids, *list_columns], ["query_id", "vec_ids", "scores"])

    def _merge(self, candidates: DataFrame) -> DataFrame:
        """Merge each query's candidate lists into a ranked top ``k``, one batch at a time."""

        def rank_top_k(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            ids, scores = np.zeros(0, np.int64), np.zeros(0)
            for batch in batches:
                ids, first_idx = np.unique(
                    np.append(ids, batch["vec_ids"].flatten()), return_index=True
                )
                scores = np.append(scores, batch["scores"].flatten())[first_idx]
                top_k = np.argsort(-scores, kind="stable")[: self.k]
                ids, scores = ids[top_k], scores[top_k]
            columns = [
                np.full(len(ids), key[0].as_py()),
                np.arange(1, len(ids) + 1, dtype=np.int32),
                ids,
                scores,
            ]
            yield pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])

        return candidates.groupBy("query_id").applyInArrow(rank_top_k, _RESULT_SCHEMA)


def _clean_embeddings(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    vectors = RaggedArray.from_arrow(embeddings)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.lengths[:, None]] = vectors.values
    return matrix
