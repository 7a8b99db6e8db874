"""Find similar pairs among a bounded number of sets with a dual traversal of two signature trees.

A leaf stores one set's size and token bitmap. An internal node stores the bitwise OR of its leaves'
bitmaps and their size range. These give an upper bound on the overlap of any two sets under a pair
of nodes, and the pair is pruned if the bound is too low. Tokens never share a bit, so for two leaves
the bound is the exact overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyhouse.llm.ragged import RaggedArray

_FAN_OUT = 4
_CHILD_PAIRS = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)

# Approximate number of bitmap words compared per traversal chunk.
_CHUNK_WORDS = 1 << 20


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one level of a tree. ``max_bits`` is the maximum popcount of any leaf under each node."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_bits: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> _TreeLevel:
        child_offsets = np.arange(0, len(self), _FAN_OUT)
        return _TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.min_size, child_offsets),
            np.maximum.reduceat(self.max_size, child_offsets),
            np.maximum.reduceat(self.max_bits, child_offsets),
        )


def find_similar_sets(
    sets: RaggedArray, is_left: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left indices, right indices and overlaps of pairs with Jaccard similarity >= ``threshold``.

    Performs a self-join if ``is_left`` is true for every set. Each set must be sorted and non-empty.
    """
    bitmaps = _build_bitmaps(sets)
    sizes = sets.lengths
    # Similar sets tend to share their smallest token, so sorting by it keeps internal node bitmaps sparse.
    order = np.lexsort((sizes, sets.values[sets.offsets[:-1]]))
    is_self_join = bool(is_left.all())
    left_indices = order[is_left[order]]
    right_indices = order if is_self_join else order[~is_left[order]]

    def build_leaves(indices: np.ndarray) -> _TreeLevel:
        return _TreeLevel(
            bitmaps[indices],
            sizes[indices],
            sizes[indices],
            _count_bits(bitmaps[indices]),
        )

    levels = [(build_leaves(left_indices), build_leaves(right_indices))]
    while max(map(len, levels[-1])) > _FAN_OUT:
        levels.append(tuple(level.parents() for level in levels[-1]))
    left_matches, right_matches, overlaps = _traverse(levels, is_self_join, threshold)
    return left_indices[left_matches], right_indices[right_matches], overlaps


def _traverse(
    levels: list[tuple[_TreeLevel, _TreeLevel]], is_self_join: bool, threshold: Fraction
) -> np.ndarray:
    """Traverse both trees depth-first and return the similar leaf pairs as three rows: left, right and overlap."""
    chunk_size = max(
        _CHUNK_WORDS // (_FAN_OUT**2 * (levels[0][0].bitmaps.shape[1] + 1)), 1
    )
    matches = [np.zeros((3, 0), np.int64)]
    stack = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, parents = stack.pop()
        left, right = levels[height]
        pairs = (parents[:, :, None] * _FAN_OUT + _CHILD_PAIRS).reshape(2, -1)
        pairs = pairs[:, (pairs[0] < len(left)) & (pairs[1] < len(right))]
        if is_self_join:
            pairs = pairs[:, pairs[0] <= pairs[1] if height else pairs[0] < pairs[1]]
        pairs, overlaps = _prune_node_pairs(left, right, pairs, threshold)
        if height:
            stack += [
                (height - 1, pairs[:, i : i + chunk_size])
                for i in range(0, len(overlaps), chunk_size)
            ]
        else:
            matches.append(np.vstack([pairs, overlaps]))
    return np.hstack(matches)


def _prune_node_pairs(
    left: _TreeLevel, right: _TreeLevel, pairs: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs that may contain similar sets, with an upper bound on each pair's overlap."""
    numer, denom = threshold.as_integer_ratio()
    i, j = pairs
    # A Jaccard similarity of t requires an overlap of at least t / (1 + t) * (|A| + |B|).
    min_overlap = -(-numer * (left.min_size[i] + right.min_size[j]) // (numer + denom))
    larger = np.maximum(left.min_size[i], right.min_size[j])
    smaller = np.minimum(left.max_size[i], right.max_size[j])
    is_candidate = (denom * smaller >= numer * larger) & (
        np.minimum(left.max_bits[i], right.max_bits[j]) >= min_overlap
    )
    overlaps = _count_bits(
        left.bitmaps[i[is_candidate]] & right.bitmaps[j[is_candidate]]
    )
    meets_threshold = overlaps >= min_overlap[is_candidate]
    return pairs[:, is_candidate][:, meets_threshold], overlaps[meets_threshold]


def _build_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Build one row of 64-bit words per set. Tokens unique to one set are omitted, as they cannot add to an overlap."""
    _, token_indices, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bits = sets.with_values((np.cumsum(is_shared) - 1)[token_indices]).where(
        is_shared[token_indices]
    )
    n_words = int(is_shared.sum()) // 64 + 1
    words = np.zeros(len(sets) * n_words, np.uint64)
    np.add.at(
        words,
        bits.owners * n_words + (bits.values >> 6),
        np.uint64(1) << (bits.values & 63).astype(np.uint64),
    )
    return words.reshape(len(sets), n_words)


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
