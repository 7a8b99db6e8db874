"""Batch tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.ragged import RaggedArray

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The standard Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FOLD_BITS = np.uint64(29)


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace, returning the distinct words and each text as a sequence of indices into them."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    token_ids = RaggedArray.from_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    # Drop the empty tokens produced by empty texts and by leading or trailing whitespace.
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    word_ids = token_ids.with_values(
        (np.cumsum(is_word, dtype=np.int32) - 1)[token_ids.values]
    )
    return encoded.dictionary.filter(is_word), word_ids.where(is_word[token_ids.values])


def to_code_points(strings: pa.Array) -> RaggedArray:
    """Convert each string to a sequence of Unicode code points."""
    utf32_bytes = (
        RaggedArray.from_strings(strings).values.tobytes().decode().encode("utf-32-le")
    )
    return RaggedArray.from_lengths(
        np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(strings).to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each pair of values into an order-sensitive hash."""
    return (left ^ (left >> _FOLD_BITS)) * _HASH_MULTIPLIER + right


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets."""
    return ((hashes * _HASH_MULTIPLIER) >> np.uint64(64 - bits)).astype(np.int32)


def hash_ngrams(sequences: RaggedArray, n: int) -> RaggedArray:
    """Hash every n-gram in each sequence. Sequences shorter than ``n`` produce no hashes."""
    return next(hash_ngrams_by_length(sequences, [n]))


def hash_ngrams_by_length(
    sequences: RaggedArray, lengths: Collection[int]
) -> Iterator[RaggedArray]:
    """Yield the result of ``hash_ngrams`` for each length in ascending order, computing hashes incrementally."""
    values = sequences.values.astype(np.uint64, copy=False)
    hashes = np.full(len(values), _HASH_MULTIPLIER)
    scratch = np.empty_like(values)
    in_bounds = np.ones(len(values) + max(lengths), bool)
    for n in range(1, max(lengths) + 1):
        # In-place equivalent of ``combine``.
        hashes ^= np.right_shift(hashes, _FOLD_BITS, out=scratch)
        hashes *= _HASH_MULTIPLIER
        hashes[: max(len(values) - n + 1, 0)] += values[n - 1 :]
        if n in lengths:
            yield RaggedArray.from_lengths(
                hashes[in_bounds[: len(values)]],
                np.maximum(sequences.lengths - n + 1, 0),
            )
        in_bounds[sequences.offsets - n] = False


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's sorted, distinct hashes of ``shingle_size``-word shingles, after ASCII lowercasing.

    A shorter text produces a single shingle of all its words. A text without words produces none.
    """
    words, word_ids = tokenize_words(pc.ascii_lower(texts))
    padding = np.where(
        word_ids.lengths > 0, np.maximum(shingle_size - word_ids.lengths, 0), 0
    )
    padded = np.insert(
        hash_strings(words)[word_ids.values],
        np.repeat(word_ids.offsets[1:], padding),
        0,
    )
    return distinct_values(
        hash_ngrams(
            RaggedArray.from_lengths(padded, word_ids.lengths + padding), shingle_size
        )
    )


def distinct_values(sequences: RaggedArray) -> RaggedArray:
    """Sort and deduplicate each sequence."""
    sorted_sequences = sequences.with_values(sequences.values.copy())
    for sequence in sorted_sequences:
        sequence.sort()
    is_first = np.ones(len(sorted_sequences.values) + 1, bool)
    is_first[1:-1] = sorted_sequences.values[1:] != sorted_sequences.values[:-1]
    is_first[sorted_sequences.offsets] = True
    return sorted_sequences.where(is_first[:-1])
