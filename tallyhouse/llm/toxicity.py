"""Toxicity classification using a bag of subword embeddings (Joulin et al., 2017).

A word embedding is the sum of its character n-gram embeddings, and a text embedding is the mean of its
word embeddings. A linear softmax layer, trained jointly with the embeddings, outputs class probabilities.
The model generalizes to unseen misspellings because they share n-grams with the intended word.

Toxic words are rare even in toxic texts, so averaging over all n-grams would dilute their signal. The
vocabulary is therefore limited to n-grams that are significantly overrepresented in toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Kernel,
    iter_bounded_slices,
    map_batches,
    sanitize_text,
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
from tallyhouse.llm.words import (
    hash_to_bucket,
    to_code_points,
    distinct_values,
    hash_strings,
    hash_ngrams_by_length,
    tokenize_words,
)
from tallyhouse.operators.joins import lookup_join

_NGRAM_LENGTHS = (3, 4, 5, 6, 7)
_EDGE_PUNCTUATION = "\"'()[]{}<>.,;:!?*#$%&|«»“”‘’¿¡…"
_BUCKET_BITS = 23

# An n-gram needs a minimum log-likelihood ratio to enter the vocabulary. Within a text, it is counted once
# per distinct word containing it, up to a cap. This favours stems shared by many words.
_MAX_VOCABULARY = 1 << 14
_MIN_LIKELIHOOD_RATIO_SCORE = 6.0
_VOTES_PER_TEXT = 3

# A softmax over two classes is the sigmoid of the difference between their logits.
_CONTRAST = np.array([-1.0, 1.0])

_EMBEDDING_DIM = 8
_LEARNING_RATES = np.linspace(0.1, 0.01, 100)
_WEIGHT_DECAY = 1.0
# Maximum embedding scale factor. N-grams that are more specific to toxic texts get a larger scale.
_GAIN = 300.0
# Neutral words added to the mean's denominator so that a single word cannot dominate a very short text.
_PADDING_WORDS = 30
_TRAINING_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    Attributes:
        buckets: the hash buckets of the n-grams in the vocabulary.
        embeddings: one embedding vector per vocabulary entry.
        output, bias: the softmax layer's weights and bias, with one column per class (clean, toxic).
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self) -> Kernel:
        """Return a function that maps a batch of texts to toxicity probabilities."""
        vocab_lookup = _build_vocabulary_lookup(self.buckets)
        # The layer is linear, so logits can be precomputed per embedding before averaging.
        vocab_logits = self.embeddings @ self.output @ _CONTRAST

        def score(texts: pa.Array) -> pa.Array:
            subwords, word_ids = _extract_subwords(texts)
            vocab_ids = _map_to_vocabulary(subwords, vocab_lookup)
            word_logits = vocab_ids.with_values(vocab_logits[vocab_ids.values]).sums()
            text_logits = word_ids.with_values(word_logits[word_ids.values]).sums()
            probabilities = sigmoid(
                text_logits / _smoothed_lengths(word_ids) + self.bias @ _CONTRAST
            )
            return pa.array(np.where(word_ids.lengths > 0, probabilities, 0.0))

        return score


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on a bounded sample of documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Text is the only feature. Null ids and labels are ignored, and identical texts are deduplicated with
    their labels averaged. If there are no toxic examples, the model classifies every text as clean.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND double(toxic) IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("avg(double(toxic)) AS label")
    )
    labelled_docs = lookup_join(
        docs.select("doc_id", *sampling_columns(text_col)),
        doc_labels,
        ["doc_id"],
        "inner",
    )
    return fit(*collect_training_sample(docs, text_col, labelled_docs, sample_limit))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` probability column. Null texts and texts without words score 0."""
    return docs.withColumn("toxicity", _predict_toxicity(text_col, model))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Texts without words are kept."""
    return docs.where(_predict_toxicity(text_col, model) < threshold)


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train a model on texts with labels ranging from 0 (clean) to 1 (toxic)."""
    bias = np.log([(1 - labels).sum() + 1.0, labels.sum() + 0.5])
    weights = np.random.default_rng(0).normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, 2)
    )
    buckets, scales = _select_vocabulary(texts, labels >= 0.5)
    embeddings = np.zeros((len(buckets), _EMBEDDING_DIM))
    if not len(buckets):
        return ToxicityModel(buckets, embeddings, weights, bias)
    vocab_lookup = _build_vocabulary_lookup(buckets)
    features = SparseRowMatrix.concat(
        [
            SparseRowMatrix.from_bags(
                word_ids.expand(_map_to_vocabulary(subwords, vocab_lookup)),
                _smoothed_lengths(word_ids),
            )
            for _, subwords, word_ids in _iter_subword_batches(texts)
        ]
    )

    def compute_gradients() -> list[np.ndarray]:
        errors = (
            sigmoid(
                features.dot(scales * embeddings @ weights @ _CONTRAST)
                + bias @ _CONTRAST
            )
            - labels
        )
        logit_grad = scales * np.outer(
            features.transposed_dot(errors, len(buckets)), _CONTRAST
        )
        embedding_grad = logit_grad @ weights.T + _WEIGHT_DECAY * embeddings
        weight_grad = embeddings.T @ logit_grad + _WEIGHT_DECAY * weights
        return [embedding_grad, weight_grad, errors.sum() * _CONTRAST]

    optimize_adam([embeddings, weights, bias], compute_gradients, _LEARNING_RATES)
    return ToxicityModel(buckets, scales * embeddings, weights, bias)


def _predict_toxicity(text_col: str, model: ToxicityModel) -> Column:
    return map_batches(sanitize_text(text_col), model.scorer, "double")


def _select_vocabulary(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select toxic n-grams with a likelihood-ratio test and return their buckets and embedding scale factors."""
    counts = np.zeros(
        (2, 1 << _BUCKET_BITS), np.min_scalar_type(len(texts) * _VOTES_PER_TEXT)
    )
    for batch_slice, subwords, word_ids in _iter_subword_batches(texts):
        for distinct_word_ids, label in zip(
            distinct_values(word_ids), is_toxic[batch_slice]
        ):
            buckets, n_words = np.unique(
                subwords.take(distinct_word_ids).values, return_counts=True
            )
            counts[int(label), buckets] += np.minimum(n_words, _VOTES_PER_TEXT).astype(
                counts.dtype
            )
    buckets = np.flatnonzero(counts[1])
    n_clean, n_toxic = counts[:, buckets].astype(float)
    base_rate = (is_toxic.sum() + 0.5) / (len(is_toxic) + 1)
    toxic_rate = (n_toxic + 1e-6) / (n_toxic + n_clean + 2e-6)
    llr_scores = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    significant = np.flatnonzero(
        (toxic_rate > base_rate) & (llr_scores >= _MIN_LIKELIHOOD_RATIO_SCORE)
    )
    selected = significant[
        np.argsort(-llr_scores[significant], kind="stable")[:_MAX_VOCABULARY]
    ]
    return (
        buckets[selected],
        _GAIN * (n_toxic / (n_toxic + n_clean + 1))[selected, None] ** 2,
    )


def _extract_subwords(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the whole-word and n-gram hash buckets of each distinct word, and the word ids of each text."""
    raw_words, word_ids = tokenize_words(texts)
    encoded = pc.utf8_trim(
        pc.utf8_lower(raw_words), _EDGE_PUNCTUATION
    ).dictionary_encode()
    words = pc.binary_join_element_wise("<", encoded.dictionary, ">", "")
    hash_groups = [RaggedArray(hash_strings(words), np.arange(len(words) + 1))]
    hash_groups += hash_ngrams_by_length(to_code_points(words), _NGRAM_LENGTHS)
    subwords = RaggedArray.zip(
        [
            group.with_values(hash_to_bucket(group.values, _BUCKET_BITS))
            for group in hash_groups
        ]
    )
    return subwords, word_ids.with_values(encoded.indices.to_numpy()[word_ids.values])


def _iter_subword_batches(
    texts: pa.Array,
) -> Iterator[tuple[slice, RaggedArray, RaggedArray]]:
    return (
        (batch_slice, *_extract_subwords(texts[batch_slice]))
        for batch_slice in iter_bounded_slices(texts, _TRAINING_BATCH_BYTES)
    )


def _build_vocabulary_lookup(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup table from hash bucket to vocabulary index, with -1 for out-of-vocabulary buckets."""
    lookup = np.full(1 << _BUCKET_BITS, -1, np.int16)
    lookup[buckets] = np.arange(len(buckets))
    return lookup


def _map_to_vocabulary(subwords: RaggedArray, vocab_lookup: np.ndarray) -> RaggedArray:
    vocab_ids = vocab_lookup[subwords.values]
    return subwords.with_values(vocab_ids).where(vocab_ids >= 0)


def _smoothed_lengths(word_ids: RaggedArray) -> np.ndarray:
    return word_ids.lengths + _PADDING_WORDS
