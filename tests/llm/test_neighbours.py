"""Tests for cross-polytope LSH nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from tallyhouse.llm.neighbours import NeighbourSearch
from tests.comparison import collect_tuples
from tests.frames import make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, score string"


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    values = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(values), matrix @ values)


@pytest.mark.parametrize("bits", [1, 6, 9])
def test_vector_probes_its_own_bucket_first_and_every_bucket_once(bits):
    tables = CrossPolytopeTables(20, bits, n_tables=3)
    vectors = np.random.default_rng(0).normal(size=(50, 20))
    probes = tables.probes(vectors, tables.n_buckets)
    buckets = tables.buckets(vectors * 1e200)
    assert (buckets == probes[:, :1]).any(axis=1).all()
    assert (np.sort(probes) == np.arange(tables.n_buckets)).all()
    assert (tables.probes(vectors, 4) == probes[:, :4]).all()


def test_recall_with_varying_norms_duplicate_vectors_and_split_buckets(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    neighbours = collect_tuples(
        NeighbourSearch(k=10, bucket_rows=32, cell_rows=40).search(
            vectors, vectors.where("vec_id % 20 = 0")
        )
    )
    n_hits = 0
    for query_id in range(0, 3000, 20):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        _, ranks, ids, actual_scores = zip(
            *(row for row in neighbours if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(ids) == sorted(
            ids, key=exact_ranking.index
        )
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        n_hits += len(set(ids) & set(exact_ranking[:10]))
    assert n_hits / len(neighbours) >= 0.93


def test_search_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (4, [-3.0, 1.0]),
    ]
    vectors = make_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
    )
    neighbours = NeighbourSearch().search(
        vectors, vectors.where("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_tuples(neighbours) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -3.0),
    ]
    empty_result = NeighbourSearch().search(vectors.limit(0), vectors)
    assert (collect_tuples(empty_result), empty_result.dtypes) == (
        [],
        neighbours.dtypes,
    )
