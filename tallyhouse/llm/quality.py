"""A weakly supervised text quality classifier that needs no labeled data.

Heuristic labeling functions vote on every text in the corpus. Expectation-maximization estimates each
function's accuracy from their agreement (Dawid and Skene, 1979), which converts a text's votes into the
probability that it is good. These soft labels are used to train a linear scorer on hashed features,
which generalizes to texts where the labeling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_bounded_slices, map_batches, sanitize_text
from tallyhouse.llm.heuristics import (
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    LabelingFunction,
    TextBatch,
)
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.training import (
    SampleLimit,
    SparseRowMatrix,
    optimize_adam,
    sampling_columns,
    sigmoid,
    collect_training_sample,
)
from tallyhouse.llm.words import hash_to_bucket, combine, hash_strings, hash_ngrams
from tallyhouse.session import discarding_intermediates, materialize

_BUCKET_BITS = 18
# The first buckets are reserved for three word types: ordinary, repeated, and ending a repeated trigram.
_N_RESERVED = 3
_LEARNING_RATES = np.linspace(0.5, 0.05, 120)
_WEIGHT_DECAY = 0.01
_TRAINING_BATCH_BYTES = 1 << 20

_MAX_STEPS = 200
# Accuracies are clipped to these bounds. This prevents a vote's meaning from being inverted, and
# prevents a clean corpus from being split on an irrelevant difference.
_ON_GOOD_BOUNDS = (0.8, 0.999)
_ON_BAD_BOUNDS = (0.25, 0.9)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labeling function's accuracy on good and bad texts."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by expectation-maximization on the distinct vote patterns and their counts."""
        voted_good = votes == GOOD
        voted_bad = votes == BAD
        model = cls(0.8, np.full(votes.shape[1], 0.95), np.full(votes.shape[1], 0.5))
        prior, posterior = model, model.posterior(votes)
        for _ in range(_MAX_STEPS):
            n_good = counts * posterior
            n_bad = counts * (1 - posterior)
            # The prior has a pseudo-count of one, which determines any parameters the data leaves unconstrained.
            model = cls(
                (n_good.sum() + prior.good_share) / (counts.sum() + 1),
                np.clip(
                    (n_good @ voted_good + prior.on_good)
                    / (n_good @ (voted_good | voted_bad) + 1),
                    *_ON_GOOD_BOUNDS,
                ),
                np.clip(
                    (n_bad @ voted_bad + prior.on_bad)
                    / (n_bad @ (voted_good | voted_bad) + 1),
                    *_ON_BAD_BOUNDS,
                ),
            )
            previous = posterior
            posterior = model.posterior(votes)
            if np.allclose(previous, posterior, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        good_weights = np.log(self.on_good / (1 - self.on_bad))
        bad_weights = np.log(self.on_bad / (1 - self.on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained scorer and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, batch: pa.Array) -> pa.Array:
        """Return each text's probability of being good."""
        texts = TextBatch(batch)
        total = sum(
            bag.with_values(self.weights[bag.values]).sums()
            for bag in _extract_features(texts)
        )
        return pa.array(
            np.where(
                texts.n_words > 0,
                sigmoid(total / np.maximum(texts.n_words, 1) + self.bias),
                0.0,
            )
        )


@discarding_intermediates()
def train_quality(
    docs: DataFrame,
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    bound: SampleLimit = SampleLimit(max_docs=6_000),
    text: str = "text",
) -> QualityModel:
    """Fit the label model on all texts and the scorer on a sample limited by ``bound``. Duplicates count once.

    Besides the sample, the driver collects only one count per vote pattern: at most ``3 ** len(labellers)`` rows.
    """
    place_values = 3 ** np.arange(len(labellers))

    def encode_votes(batch: pa.Array) -> pa.Array:
        texts = TextBatch(batch)
        return pa.array(
            np.column_stack([labeller.vote(texts) for labeller in labellers])
            @ place_values
        )

    pattern = map_batches(sanitize_text(text), lambda: encode_votes, "long").alias(
        "pattern"
    )
    doc_votes = materialize(
        docs.select(*sampling_columns(text), pattern).distinct()
    ).where("pattern > 0")
    pattern_counts = doc_votes.groupBy("pattern").count().toArrow().sort_by("pattern")
    votes = pattern_counts["pattern"].to_numpy()[:, None] // place_values % 3
    label_model = LabelModel.fit(votes, pattern_counts["count"].to_numpy())
    posteriors = docs.sparkSession.createDataFrame(
        pattern_counts.append_column("label", [label_model.posterior(votes)])
    )
    doc_labels = doc_votes.join(F.broadcast(posteriors), "pattern")
    return QualityModel(
        label_model,
        *_fit_scorer(*collect_training_sample(docs, text, doc_labels, bound)),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``quality`` column with each text's probability of being good. Nulls and texts without words score 0."""
    return docs.withColumn("quality", _predict_quality(text, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Texts without words are dropped."""
    return docs.where(_predict_quality(text, model) >= threshold)


def _predict_quality(text: str, model: QualityModel) -> Column:
    return map_batches(sanitize_text(text), lambda: model.score, "double")


def _extract_features(texts: TextBatch) -> list[RaggedArray]:
    """Return bags of feature indices for each text: words, word-shape unigrams and bigrams, and repetitions."""

    def to_buckets(values: np.ndarray) -> np.ndarray:
        return np.maximum(hash_to_bucket(values, _BUCKET_BITS), _N_RESERVED)

    shapes = texts.word_shapes()
    shapes_with_length = combine(
        shapes, np.minimum(texts.word_lengths, 16).astype(np.uint64)
    )
    word_features = (
        hash_strings(texts.words),
        texts.word_kinds.astype(np.uint64),
        shapes,
        shapes_with_length,
    )
    shape_bigrams = hash_ngrams(texts.in_order(shapes), 2)
    return [
        *(texts.in_order(to_buckets(values)) for values in word_features),
        shape_bigrams.with_values(to_buckets(shape_bigrams.values)),
        texts.echoes.with_values(texts.echoes.values.astype(np.int32)),
        RaggedArray.from_lengths(
            np.full(texts.n_repeated_triples.sum(), 2, np.int32),
            texts.n_repeated_triples,
        ),
    ]


def _fit_scorer(sample: pa.Array, posteriors: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on features normalized by word count, and return its weights and bias."""
    bucket_weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    bias = np.ones(1)
    if len(sample):
        batches = (
            TextBatch(sample[chunk])
            for chunk in iter_bounded_slices(sample, _TRAINING_BATCH_BYTES)
        )
        features = SparseRowMatrix.concat(
            [
                SparseRowMatrix.from_bags(
                    RaggedArray.zip(_extract_features(batch)), batch.n_words
                )
                for batch in batches
            ]
        )
        active_buckets, columns = np.unique(
            features.columns.values, return_inverse=True
        )
        features, weights = SparseRowMatrix(
            features.columns.with_values(columns), features.values
        ), np.zeros(len(active_buckets))

        def compute_gradients() -> list[np.ndarray]:
            errors = sigmoid(features.dot(weights) + bias) - posteriors
            return [
                features.transposed_dot(errors, len(active_buckets))
                + _WEIGHT_DECAY * weights,
                errors.sum(keepdims=True),
            ]

        optimize_adam([weights, bias], compute_gradients, _LEARNING_RATES)
        bucket_weights[active_buckets] = weights
    return bucket_weights, float(bias[0])
