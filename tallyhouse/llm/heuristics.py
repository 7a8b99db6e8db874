"""Heuristic labeling functions for text quality. They overlap, and each is noisy and may abstain."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.words import (
    to_code_points,
    distinct_values,
    hash_ngrams,
    tokenize_words,
)

ABSTAIN, GOOD, BAD = range(3)

# Character class bit flags. Letters in caseless scripts count as lowercase.
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL = (1 << bit for bit in range(5))
LETTER = LOWER | UPPER

# Characters that Unicode classifies as punctuation but that are rare in prose.
_NOISE_PUNCTUATION = "!#%&*@\\_"


class TextBatch:
    """A batch of tokenized texts with word-level and character class features."""

    def __init__(self, texts: pa.Array) -> None:
        self.words, self.of_text = tokenize_words(texts)
        code_points = to_code_points(self.words)
        self._kinds = code_points.with_values(
            _build_char_class_table()[code_points.values]
        )
        self.n_words = self.of_text.lengths
        self.word_lengths = code_points.lengths
        self.word_kinds = np.bitwise_or.reduceat(
            self._kinds.values, code_points.offsets[:-1]
        )

    def word_shapes(self) -> np.ndarray:
        """Pack each distinct word's character class mask and its first and last character classes into an integer."""
        first = self._kinds.values[self._kinds.offsets[:-1]]
        last = self._kinds.values[self._kinds.offsets[1:] - 1]
        return (
            self.word_kinds.astype(np.uint64) << 16
            | first.astype(np.uint64) << 8
            | last
        )

    def in_order(self, word_values: np.ndarray) -> RaggedArray:
        """Map each text's words to their entries in ``word_values``, preserving word order."""
        return self.of_text.with_values(word_values[self.of_text.values])

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        return self.in_order(word_values).means()

    def character_share(self, class_mask: int) -> np.ndarray:
        """Return the fraction of each text's non-whitespace characters that belong to the given classes."""
        counts_per_word = self._kinds.with_values(
            self._kinds.values & class_mask > 0
        ).sums()
        return self.mean(counts_per_word) / np.maximum(self.mean_word_length, 1)

    @cached_property
    def mean_word_length(self) -> np.ndarray:
        return self.mean(self.word_lengths)

    @cached_property
    def echoes(self) -> RaggedArray:
        """A per-text mask of the words that repeat the preceding word."""
        is_repeat = np.append(np.diff(self.of_text.values, prepend=-1) == 0, False)
        is_repeat[self.of_text.offsets] = False
        return self.of_text.with_values(is_repeat[:-1])

    @cached_property
    def n_repeated_triples(self) -> np.ndarray:
        """The number of word trigrams in each text that duplicate an earlier one."""
        trigrams = hash_ngrams(
            self.of_text.with_values(self.of_text.values.astype(np.uint64)), 3
        )
        return trigrams.lengths - distinct_values(trigrams).lengths


@dataclass(frozen=True)
class LabelingFunction:
    """Votes GOOD if the ``flaw`` score is below ``good_below``, BAD if above ``bad_above``, and otherwise abstains."""

    name: str
    flaw: Callable[[TextBatch], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 1

    def vote(self, texts: TextBatch) -> np.ndarray:
        scores = self.flaw(texts)
        conditions = [
            texts.n_words < self.min_words,
            scores < self.good_below,
            scores > self.bad_above,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


def _function_word_deficit(texts: TextBatch) -> np.ndarray:
    """Return 1 minus the fraction of short lowercase words, a language-agnostic proxy for articles and prepositions."""
    return 1 - texts.mean((texts.word_lengths <= 3) & (texts.word_kinds == LOWER))


def _lexical_diversity_deficit(texts: TextBatch) -> np.ndarray:
    """Return 1 minus the estimated Heaps' law exponent (vocabulary size grows as a power of text length)."""
    return 1 - np.log1p(distinct_values(texts.of_text).lengths) / np.log1p(
        np.maximum(texts.n_words, 1)
    )


LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbols", lambda texts: texts.character_share(SYMBOL), 0.02, 0.06
    ),
    LabelingFunction(
        "few letters",
        lambda texts: 1 - texts.character_share(LETTER),
        0.1,
        0.25,
        min_words=20,
    ),
    LabelingFunction(
        "capitals", lambda texts: texts.character_share(UPPER), 0.15, 0.4, min_words=3
    ),
    LabelingFunction(
        "words with symbols",
        lambda texts: texts.mean(texts.word_kinds & SYMBOL > 0),
        0.1,
        0.25,
    ),
    LabelingFunction(
        "non-words",
        lambda texts: texts.mean(texts.word_kinds & LETTER == 0),
        0.1,
        0.25,
        min_words=20,
    ),
    LabelingFunction(
        "long words", lambda texts: texts.mean_word_length, 8.0, 12.0, min_words=5
    ),
    LabelingFunction(
        "no function words", _function_word_deficit, 0.85, 0.93, min_words=20
    ),
    LabelingFunction(
        "echoes", lambda texts: texts.echoes.means(), 0.1, 0.3, min_words=4
    ),
    LabelingFunction(
        "repeated phrases",
        lambda texts: texts.n_repeated_triples / (texts.n_words + 1),
        0.2,
        0.5,
        min_words=8,
    ),
    LabelingFunction(
        "small vocabulary", _lexical_diversity_deficit, 0.12, 0.2, min_words=8
    ),
)


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {
        "Lu": UPPER,
        "Lt": UPPER,
        "L": LOWER,
        "M": LOWER,
        "N": DIGIT,
        "P": PUNCTUATION,
        "Z": PUNCTUATION,
    }
    get_char_class = cache(
        lambda category: class_by_category.get(category)
        or class_by_category.get(category[0], SYMBOL)
    )
    table = np.fromiter(
        map(
            get_char_class,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    table[list(map(ord, _NOISE_PUNCTUATION))] = SYMBOL
    return table
