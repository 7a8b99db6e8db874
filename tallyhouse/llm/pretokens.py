"""Split texts at guaranteed token boundaries so that each distinct word is encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from tallyhouse.llm.batches import iter_bounded_slices
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.word_index import CAPACITY, WordIndex

# Pre-tokenization pattern for byte-level BPE. Each match is a pre-token and is encoded independently.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Number of cached token ids that triggers a cache reset, and the chunk size in bytes for encoding new words.
_MAX_CACHED_IDS = 1 << 23
_CHUNK_BYTES = 256 << 10


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR``, if set.

    The contents are shipped with the job, so executors do not need a copy of the file.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible in Latin-1, otherwise one from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading whitespace, and the offset of each text's first word.

    Texts are split before a space or line feed that follows a visible character, and before a period
    or comma that follows an ASCII letter. No pre-token spans these boundaries. The split is lossless and zero-copy.
    """
    text_bytes = RaggedArray.from_strings(texts)
    data = text_bytes.values
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), _CHUNK_BYTES):
        is_boundary[start + 2 : min(start + 2 + _CHUNK_BYTES, len(data))] = (
            _word_start_mask(data[start : start + 2 + _CHUNK_BYTES])
        )
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return words, np.searchsorted(boundaries, text_bytes.offsets)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask over ``data[2:]`` marking the bytes that start a word."""
    prev2 = data[:-2]
    prev = data[1:-1]
    byte = data[2:]
    may_be_space = (prev >= 0x80) & np.logical_or.reduce(
        [prev2 == space_byte for space_byte in _WIDE_SPACE_BYTES]
    )
    is_space_start = (
        ((byte == ord(" ")) | (byte == ord("\n"))) & (prev > ord(" ")) & ~may_be_space
    )
    prev_lower = prev | 0x20
    return is_space_start | ((byte == ord(".")) | (byte == ord(","))) & (
        prev_lower >= ord("a")
    ) & (prev_lower <= ord("z"))


def pretokenize_words(
    words: pa.Array, split_fn: Callable[[str], list[str]]
) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct pre-tokens of ``words``, and each word as a sequence of indices into them."""
    pretokens = pa.array(
        [split_fn(word) for word in np.asarray(words)], pa.list_(pa.string())
    )
    dict_encoded = pretokens.flatten().dictionary_encode()
    return dict_encoded.dictionary, RaggedArray.from_lengths(
        dict_encoded.indices.to_numpy(), pretokens.value_lengths().to_numpy()
    )


class MergeBoundaries:
    """Lookup table of the byte pairs that no BPE merge rule spans.

    Splitting between them leaves the tokens unchanged and avoids thousands of merge steps on very long pre-tokens.
    """

    def __init__(self, mergeable_pairs: Iterable[tuple[int, int]]) -> None:
        self._is_seam = np.ones((256, 256), bool)
        for pair in set(mergeable_pairs):
            self._is_seam[pair] = False

    def merge_between(
        self, sequences: RaggedArray, merge_fn: Callable[[RaggedArray], RaggedArray]
    ) -> RaggedArray:
        """Split byte sequences at merge boundaries, apply ``merge_fn`` and regroup the results by sequence."""
        is_boundary = np.zeros(len(sequences.values) + 1, bool)
        is_boundary[1:-1] = self._is_seam[sequences.values[:-1], sequences.values[1:]]
        is_boundary[sequences.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        merged = merge_fn(RaggedArray(sequences.values, boundaries))
        return RaggedArray(
            merged.values,
            merged.offsets[np.searchsorted(boundaries, sequences.offsets)],
        )


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses."""

    def __init__(self, encode_words: Callable[[pa.Array], RaggedArray]) -> None:
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        entries = self._look_up(texts).to_arrow()
        chunks = (
            RaggedArray.from_arrow(entries[chunk])
            for chunk in iter_bounded_slices(entries, 1 << 14)
        )
        return RaggedArray.concat(
            [RaggedArray.from_lists([]), *(chunk.expand(self._ids) for chunk in chunks)]
        ).to_arrow()

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        entries = self._look_up(texts)
        return pa.array(entries.with_values(self._ids.lengths[entries.values]).sums())

    def _look_up(self, texts: pa.Array) -> RaggedArray:
        """Return each text as a sequence of cache indices, encoding and caching any missing words."""
        if len(self._ids) > CAPACITY or len(self._ids.values) > _MAX_CACHED_IDS:
            self._forget()
        words, offsets = split_into_words(texts)
        entries = self._index.find(words)
        misses = np.flatnonzero(entries < 0)
        dict_encoded = words.take(misses).dictionary_encode()
        new_words, entries[misses] = (
            dict_encoded.dictionary,
            len(self._ids) + dict_encoded.indices.to_numpy(),
        )
        for chunk in iter_bounded_slices(new_words, _CHUNK_BYTES):
            cached = self._ids
            encoded = self._encode_words(new_words[chunk])
            end_offsets = encoded.offsets[1:] + len(cached.values)
            self._ids = RaggedArray(
                _append_amortized(cached.values, encoded.values),
                _append_amortized(cached.offsets, end_offsets),
            )
        self._index.add(new_words)
        return RaggedArray(entries, offsets)

    def _forget(self) -> None:
        self._index, self._ids = WordIndex(), RaggedArray.from_lists([])


def _append_amortized(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Append ``tail`` to ``head``, over-allocating the buffer so that later appends can avoid a copy."""
    size, buffer = len(head) + len(tail), head.base
    if buffer is None or len(buffer) < size:
        buffer = np.empty(size + 2 * _MAX_CACHED_IDS, head.dtype)
        buffer[: len(head)] = head
    buffer[len(head) : size] = tail
    return buffer[:size]
