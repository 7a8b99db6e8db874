"""A hash table for short words with vectorized linear probing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.ragged import RaggedArray, gather
from tallyhouse.llm.words import hash_to_bucket, combine

_SLOT_BITS = 22
CAPACITY = 1 << (_SLOT_BITS - 1)

# Each key is packed into two 64-bit integers: up to 15 bytes of the word, with its length in the last byte.
_KEY_BYTES = 15
_MASKS = np.array(
    [divmod(256 ** min(length, _KEY_BYTES) - 1, 1 << 64) for length in range(17)],
    np.uint64,
).T

# Process words in chunks of this size so that the arrays fit in the CPU cache.
_CHUNK_WORDS = 1 << 14


class WordIndex:
    """Assigns word ids in insertion order. Words over 15 bytes, and those beyond ``CAPACITY``, are not stored."""

    def __init__(self) -> None:
        self._number_in = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._keys = np.zeros((CAPACITY, 2), np.uint64)
        self._n_added = 0

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the id of each word, or -1 if it is not in the index."""
        return np.concatenate(
            [
                np.zeros(0, np.int32),
                *(self._find(*keys) for keys in _iter_key_chunks(words)),
            ]
        )

    def add(self, words: pa.Array) -> None:
        """Assign the next sequential ids to ``words``, which must be distinct and not already in the index."""
        for keys_low, keys_high in _iter_key_chunks(words):
            word_ids = self._n_added + np.arange(len(keys_low))
            self._n_added += len(keys_low)
            is_storable = (keys_high >> 56 <= _KEY_BYTES) & (word_ids < CAPACITY)
            word_ids = word_ids[is_storable]
            slots = _initial_probe_slots(keys_low, keys_high)[is_storable]
            self._keys[word_ids] = np.column_stack([keys_low, keys_high])[is_storable]
            while len(word_ids):
                is_free = self._number_in[slots] < 0
                self._number_in[slots[is_free]] = word_ids[is_free]
                has_collision = self._number_in[slots] != word_ids
                word_ids = word_ids[has_collision]
                slots = (slots[has_collision] + 1) % len(self._number_in)

    def _find(self, keys_low: np.ndarray, keys_high: np.ndarray) -> np.ndarray:
        slots = _initial_probe_slots(keys_low, keys_high)
        word_ids = gather(self._number_in, slots)
        pending = self._mismatches(word_ids, keys_low, keys_high)
        while len(pending):
            slots[pending] += 1
            word_ids[pending] = self._number_in.take(slots[pending], mode="wrap")
            pending = pending[
                self._mismatches(
                    word_ids[pending], keys_low[pending], keys_high[pending]
                )
            ]
        return word_ids

    def _mismatches(
        self, word_ids: np.ndarray, keys_low: np.ndarray, keys_high: np.ndarray
    ) -> np.ndarray:
        stored_keys = gather(self._keys, word_ids)
        return np.flatnonzero(
            ((stored_keys[:, 0] != keys_low) | (stored_keys[:, 1] != keys_high))
            & (word_ids >= 0)
        )


def _iter_key_chunks(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(words), _CHUNK_WORDS):
        word_bytes = RaggedArray.from_strings(words[start : start + _CHUNK_WORDS])
        padded = np.append(word_bytes.values, np.zeros(16, np.uint8))
        windows = np.ndarray(len(word_bytes.values) + 1, "V16", padded, strides=1)[
            word_bytes.offsets[:-1]
        ].view("<u8")
        lengths = np.minimum(word_bytes.lengths, _KEY_BYTES + 1)
        keys_high = windows[1::2] & _MASKS[0][lengths] | lengths.view(np.uint64) << 56
        yield windows[::2] & _MASKS[1][lengths], keys_high


def _initial_probe_slots(keys_low: np.ndarray, keys_high: np.ndarray) -> np.ndarray:
    return hash_to_bucket(combine(keys_low, keys_high), _SLOT_BITS)
