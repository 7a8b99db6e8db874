"""Tests for the toxicity and quality classifiers, evaluated on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.heuristics import ABSTAIN, BAD, GOOD
from tallyhouse.llm.quality import (
    LabelModel,
    drop_low_quality,
    score_quality,
    train_quality,
)
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tallyhouse.llm.training import (
    SampleLimit,
    sampling_columns,
    collect_training_sample,
)
from tests.comparison import collect_tuples
from tests.frames import make_df
from tests.llm.corpus import make_documents_df, mixed_texts, generate_prose

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up insults, and misspellings of them that are held out from training.
INSULTS = ["grubchump", "flobhead", "sludgewit"]
MISSPELLINGS = ["grubchuump", "fl0bhead", "SLUDGEWITS!"]

TEXT_CORRUPTIONS = [
    lambda words: [f"{word}$$$" for word in words],
    lambda words: [f"{word.upper()}!!" for word in words[:15]] * 5,
    lambda words: [f"{word} |" for word in words if len(word) > 4],
    lambda words: [word for word in words[:6] for _ in range(12)],
]


def generate_toxic_text(rng: random.Random, insults: list[str]) -> str:
    return " ".join(f"{generate_prose(rng, 3)} {rng.choice(insults)}" for _ in range(3))


def collect_scores(df, score_column: str) -> list[float]:
    return [score for _, score in collect_tuples(df, "doc_id", score_column)]


def test_toxicity_model_generalizes_to_misspellings_without_flagging_edge_cases(spark):
    rng = random.Random(0)
    train_df = make_documents_df(
        spark,
        [
            generate_toxic_text(rng, INSULTS) if n % 8 == 0 else generate_prose(rng)
            for n in range(400)
        ]
        + [None],
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n % 8 == 0)) for n in range(401)), (1, None), (None, 1), (0, 1)],
    )
    model = train_toxicity(train_df, labels_df)

    clean = mixed_texts()
    texts = [
        *clean,
        *(generate_toxic_text(rng, INSULTS) for _ in range(10)),
        *(generate_toxic_text(rng, MISSPELLINGS) for _ in range(10)),
    ]
    docs_df = make_documents_df(spark, texts).withColumn("toxicity", F.lit("old"))
    scores = collect_scores(score_toxicity(docs_df, model), "toxicity")
    assert scores[:3] == [0, 0, 0] and max(scores[: len(clean)]) < 0.5 < min(
        scores[len(clean) : -10]
    )
    assert np.median(scores[-10:]) > 0.5 and min(scores[-10:]) > max(
        scores[: len(clean)]
    )
    assert collect_tuples(
        drop_toxic(docs_df.limit(len(clean) + 10), model), "doc_id", "toxicity"
    ) == [(n, "old") for n in range(len(clean))]


def test_toxicity_model_flags_nothing_without_positive_labels(spark):
    docs_df = make_documents_df(spark, mixed_texts())
    for labels in ([], [(4, 0), (5, 0)]):
        assert (
            max(
                collect_scores(
                    score_toxicity(
                        docs_df,
                        train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels)),
                    ),
                    "toxicity",
                )
            )
            < 0.5
        )


def test_label_model_recovers_accuracies_of_simulated_labellers():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.85, 0.97])
    accuracy_on_bad = np.array([0.4, 0.8, 0.7, 0.85, 0.6])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(
        [model.good_share, *model.on_good, *model.on_bad],
        [0.7, *accuracy_on_good, *accuracy_on_bad],
        atol=0.02,
    )


def test_quality_model_learns_without_labels(spark):
    rng = random.Random(0)

    def generate_corpus(size: int) -> list[str]:
        return [
            (
                generate_prose(rng)
                if n % 5
                else " ".join(TEXT_CORRUPTIONS[n % 4](generate_prose(rng).split()))
            )
            for n in range(size)
        ]

    model = train_quality(
        make_documents_df(
            spark, [*generate_corpus(300), *mixed_texts(), *["$$$ $$$ $$$"] * 200]
        )
    )
    holdout_df = make_documents_df(
        spark, [*generate_corpus(100), None, "", generate_prose(rng, 3000)]
    ).withColumn("quality", F.lit("old"))
    assert collect_scores(score_quality(holdout_df, model), "quality")[100:102] == [
        0,
        0,
    ]
    assert collect_tuples(drop_low_quality(holdout_df, model), "doc_id", "quality") == [
        (n, "old") for n in [*range(100), 102] if n % 5
    ]


@pytest.mark.parametrize("n_texts", [0, 1, 200])
def test_quality_filter_keeps_all_documents_in_clean_corpus(spark, n_texts):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark, [generate_prose(rng, rng.randint(1, 30)) for _ in range(n_texts)]
    )
    assert drop_low_quality(docs_df, train_quality(docs_df)).count() == n_texts


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(spark, [generate_prose(rng) for _ in range(50)] * 2)

    def sample_texts(df, limit: SampleLimit) -> list[str]:
        labelled_df = df.select(*sampling_columns("text"), F.lit(1).alias("label"))
        return collect_training_sample(df, "text", labelled_df, limit)[0].to_pylist()

    assert len(set(sample_texts(docs_df, SampleLimit(max_docs=7)))) == 7
    sample = sample_texts(docs_df, SampleLimit(max_bytes=2000))
    assert 1000 < len("".join(sample)) <= 2000 and sample == sample_texts(
        docs_df.repartition(5), SampleLimit(max_bytes=2000)
    )
