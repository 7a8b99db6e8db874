"""Tests for one-permutation MinHash, checked against exact Jaccard similarity."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import MinHash, add_fingerprints, as_hex
from tests.comparison import collect_tuples
from tests.frames import make_df
from tests.llm.corpus import make_documents_df, mixed_texts, shingles, words


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(3, 1024, 1), MinHash(1, 128, 32)]
)
@pytest.mark.parametrize("n_words", [12, 1500])
def test_jaccard_estimate_is_unbiased_for_sparse_and_full_bins(spark, minhash, n_words):
    rng = random.Random(n_words)
    rows = []
    exact_jaccard = []
    for pair_id in range(60):
        base_words = words(rng, n_words)
        n_shared = n_words * pair_id // 59
        rows.append(
            (
                pair_id,
                " ".join(base_words),
                " ".join(base_words[:n_shared] + words(rng, n_words - n_shared)),
            )
        )
        left, right = (shingles(text, minhash.shingle_words) for text in rows[-1][1:])
        exact_jaccard.append(len(left & right) / len(left | right))
    pairs_df = make_df(spark, "n int, a string, b string", rows)
    similarity = minhash.likeness(
        minhash.fingerprint("a"), minhash.fingerprint("b")
    ).alias("likeness")
    errors = (
        np.array(collect_tuples(pairs_df.select("n", similarity)))[:, 1] - exact_jaccard
    )
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.16 and errors[-1] == 0


def test_fingerprints_match_iff_normalized_tokens_match(spark):
    texts = [*mixed_texts(), "ONE\n"]
    docs_df = make_documents_df(spark, texts).withColumn("fingerprint", F.lit("old"))
    fingerprints = [
        row[1]
        for row in collect_tuples(
            add_fingerprints(docs_df).select("doc_id", as_hex("fingerprint"))
        )
    ]
    token_lists = [(text or "").lower().split() for text in texts]
    assert all(
        re.fullmatch("[0-9a-f]{256}", fingerprint) for fingerprint in fingerprints
    )
    assert list(map(fingerprints.index, fingerprints)) == list(
        map(token_lists.index, token_lists)
    )
    assert collect_tuples(add_fingerprints(make_documents_df(spark, []))) == []


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = (
        add_fingerprints(spark.range(3).selectExpr("string(id) AS text"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Exchange", plan.toString())


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="power of two"):
        MinHash(n_bins=100)
