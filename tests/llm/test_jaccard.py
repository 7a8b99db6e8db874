"""Tests for the Jaccard similarity join and its helpers, checked against brute-force comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.signature_tree import find_similar_sets
from tests.comparison import assert_rows_equal, collect_tuples
from tests.frames import make_df, settings_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    mixed_texts,
    shingles,
    words,
)


def jaccard_similarity(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def reference_component_ids(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def near_duplicate_texts() -> list[str | None]:
    """Generate a shuffled corpus of near-duplicates.

    It includes variants of one text near the similarity threshold, a chain of successive edits, texts
    with a shared passage, duplicates and edge cases.
    """
    rng = random.Random(3)

    def replace_random_words(original: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(original)), n_edits)
        return [
            words(rng, 1)[0] if position in positions else word
            for position, word in enumerate(original)
        ]

    base = words(rng, 150)
    chain = [words(rng, 100)]
    passage = words(rng, 70)
    for _ in range(30):
        chain.append(replace_random_words(chain[-1], 1))
    variants = [replace_random_words(base, rng.randint(1, 5)) for _ in range(80)]
    overlapping = [words(rng, rng.randint(2, 60)) + passage for _ in range(30)]
    numbered = [
        f"w{number}" for number in range(23)
    ]  # The 20-word prefix shares 17 of 20 shingles: exactly 0.85.
    texts = [
        " ".join(tokens)
        for tokens in (
            *variants,
            *chain,
            *overlapping,
            numbered,
            numbered[:20],
            numbered[:17],
        )
    ]
    texts += [
        *mixed_texts(),
        texts[0],
        texts[0].upper(),
        texts[0].replace(" ", "\n "),
        "One",
        "",
        None,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("n_left", [1, 40, 150])
@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_find_similar_sets_matches_brute_force(n_left, threshold):
    rng = random.Random(n_left)
    starts = rng.choices(range(200), k=150)
    sets = [
        {token for token in range(start, start + 30) if rng.random() < 0.95}
        for start in starts
    ]
    actual = find_similar_sets(
        RaggedArray.from_lists(list(map(sorted, sets))),
        np.arange(150) < n_left,
        threshold,
    )
    pairs = [
        (i, j)
        for i, j in combinations(range(150), 2)
        if n_left == 150 or i < n_left <= j
    ]
    expected = [
        (i, j, len(sets[i] & sets[j]))
        for i, j in pairs
        if jaccard_similarity(sets[i], sets[j]) >= threshold
    ]
    assert (
        sorted((min(i, j), max(i, j), overlap) for i, j, overlap in zip(*actual))
        == expected
    )


def test_connected_components_handles_long_chain_across_partitions(spark):
    nodes = np.random.default_rng(0).permutation(2000).tolist()
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [*zip(nodes, nodes[1:]), (5000, 5000), (7000, 6000), (6000, 7000)],
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_tuples(connected_components(edges_df)) == [
            *((node, 0) for node in range(1, 2000)),
            (7000, 6000),
        ]


@pytest.mark.parametrize(
    "join", [JaccardJoin(4, 0.85, tile_shingles=3000), JaccardJoin(5, 0.8)]
)
def test_components_match_brute_force(spark, join):
    texts = near_duplicate_texts()
    sets = [shingles(text, join.shingle_words) for text in texts]
    edges = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if float(jaccard_similarity(sets[i], sets[j])) >= join.threshold
    ]
    expected = zip(
        range(len(sets)), map(len, sets), reference_component_ids(len(sets), edges)
    )
    assert collect_tuples(join.components(make_documents_df(spark, texts))) == list(
        expected
    )


def test_pairs_link_similar_distinct_sets_and_each_duplicate_to_its_original(spark):
    texts = near_duplicate_texts()
    sets = [shingles(text, 4) for text in texts]
    original_ids = [
        i
        for i, shingle_set in enumerate(sets)
        if shingle_set and sets.index(shingle_set) == i
    ]
    duplicate_pairs = [
        (i, sets.index(shingle_set), 1.0)
        for i, shingle_set in enumerate(sets)
        if shingle_set and i not in original_ids
    ]
    scored_pairs = (
        (j, i, float(jaccard_similarity(sets[i], sets[j])))
        for i, j in combinations(original_ids, 2)
    )
    pairs_df = JaccardJoin(4, 0.85, tile_shingles=8000).pairs(
        make_documents_df(spark, texts)
    )
    assert_rows_equal(
        pairs_df,
        [*duplicate_pairs, *(pair for pair in scored_pairs if pair[2] >= 0.85)],
    )


def test_deduplicate_handles_nulls_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b", "x"),
        (None, "a b", "y"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "c"),
        (3, "c"),
        (4,),
        (5,),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: F.lit(7) for name in ("component_id", "row", "turn")}
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text", "turn") == [
        (None, "a b", 7)
    ] * 2 + [(1, "a b", 7), (4, None, 7), (5, None, 7)]


def test_empty_table_has_no_components(spark):
    assert collect_tuples(JaccardJoin().components(make_documents_df(spark, []))) == []
