"""Cross-polytope LSH (Andoni et al., 2015): vectors with high cosine similarity tend to share a bucket.

Each hash applies a pseudo-random rotation (three rounds of random sign flips and a fast Hadamard transform)
and returns the nearest signed axis. Each table concatenates hashes to reach the required number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SIGN_FLIPS = 3

# Vectors are hashed in chunks whose intermediate arrays hold about this many elements.
_CHUNK_ELEMENTS = 1 << 19


@dataclass(frozen=True)
class CrossPolytopeTables:
    """``n_tables`` hash tables of ``2 ** bits`` buckets each. Bucket ids are unique across tables."""

    dimensions: int
    bits: int
    n_tables: int
    seed: int = 0

    @property
    def n_buckets(self) -> int:
        return self.n_tables << self.bits

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table."""
        chunk_buckets = []
        for chunk in self._lots(vectors, 1):
            buckets = np.arange(self.n_tables)
            for projections in self._along_axes(chunk):
                buckets = buckets * projections.shape[-1] + projections.argmax(axis=-1)
            chunk_buckets.append(buckets)
        return np.concatenate(chunk_buckets)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest buckets across all tables, nearest first."""
        return np.concatenate(
            [self._probe(chunk, n_probes) for chunk in self._lots(vectors, n_probes)]
        )

    @property
    def _width(self) -> int:
        return 1 << max(self.dimensions - 1, 15).bit_length()

    def _lots(self, vectors: np.ndarray, n_probes: int) -> Iterator[np.ndarray]:
        size = max(
            _CHUNK_ELEMENTS
            // (
                self.n_tables
                * max(min(2 * self._width * n_probes, 1 << self.bits), self._width)
            ),
            1,
        )
        return (vectors[start : start + size] for start in range(0, len(vectors), size))

    def _probe(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        shape = (len(vectors), self.n_tables, -1)
        buckets = np.tile(np.arange(self.n_tables), len(vectors)).reshape(shape)
        scores = np.zeros(buckets.shape, np.float32)
        for projections in self._along_axes(vectors):
            n_axes = projections.shape[-1]
            scores = (scores[..., None] + projections[..., None, :]).reshape(shape)
            buckets = (buckets[..., None] * n_axes + np.arange(n_axes)).reshape(shape)
            scores, buckets = _select_nearest_buckets(scores, buckets, n_probes)
        return _select_nearest_buckets(
            scores.reshape(len(vectors), -1),
            buckets.reshape(len(vectors), -1),
            n_probes,
        )[1]

    def _along_axes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each hash, yield the per-table projections of the rotated unit vectors onto the signed axes."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._width, len(vectors), 1), np.float32)
        unit_vectors[: self.dimensions, :, 0] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        rng = np.random.default_rng(self.seed)
        bits_per_hash = self._width.bit_length()
        for remaining_bits in range(self.bits, 0, -bits_per_hash):
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_SIGN_FLIPS, self._width, 1, self.n_tables)
            ):
                rotated = hadamard_transform(rotated * signs)
            # The last hash may need fewer bits, in which case it uses only the leading axes.
            projections = np.moveaxis(
                rotated[: 1 << (min(remaining_bits, bits_per_hash) - 1)], 0, -1
            )
            yield np.concatenate([projections, -projections], axis=-1)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = values * len(values) ** -0.5
    for level in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return result.reshape(values.shape)


def _select_nearest_buckets(
    scores: np.ndarray, buckets: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=-1, kind="stable")[..., :top_k]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(buckets, order, -1)
