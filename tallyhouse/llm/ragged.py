"""Ragged arrays: variable-length sequences stored as a flat values array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> RaggedArray:
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
        return cls(values, offsets)

    @classmethod
    def from_lists(
        cls, lists: Sequence[Sequence[int]], dtype: type = np.int32
    ) -> RaggedArray:
        return cls.from_lengths(
            np.fromiter(chain.from_iterable(lists), dtype),
            [len(items) for items in lists],
        )

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def from_strings(cls, strings: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the bytes in a string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def concat(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate ragged arrays along the first axis."""
        shifts = accumulate(len(array.values) for array in arrays)
        offsets = [
            arrays[0].offsets,
            *(array.offsets[1:] + shift for array, shift in zip(arrays[1:], shifts)),
        ]
        return cls(
            np.concatenate([array.values for array in arrays]), np.concatenate(offsets)
        )

    @classmethod
    def zip(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the sequences at each index across arrays of equal length."""
        stacked = cls.concat(arrays)
        interleaved = stacked.take(
            np.arange(len(stacked)).reshape(len(arrays), -1).T.ravel()
        )
        return cls(interleaved.values, interleaved.offsets[:: len(arrays)])

    @classmethod
    def interleave(
        cls, from_second: np.ndarray, first: RaggedArray, second: RaggedArray
    ) -> RaggedArray:
        """Merge two arrays that were split by the ``from_second`` mask, restoring the original order."""
        return cls.concat([first, second]).take(
            np.argsort(np.argsort(from_second, kind="stable"))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at ``indices``."""
        starts = gather(self.offsets, indices)
        return self._runs(starts, gather(self.offsets[1:], indices) - starts)

    def heads(self, max_lengths: np.ndarray | int) -> RaggedArray:
        """Truncate each sequence to its maximum length."""
        return self._runs(self.offsets[:-1], np.minimum(self.lengths, max_lengths))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each sequence to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value ``v`` with ``lookup[v]``, flattening the result within each sequence."""
        expanded = lookup.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence, or 0 if it is empty."""
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        sums = np.zeros(len(self), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def means(self) -> np.ndarray:
        """Return the mean of each sequence, or 0 if it is empty."""
        return self.sums() / np.maximum(self.lengths, 1)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def _runs(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        source_indices = np.repeat(starts - offsets[:-1], lengths)
        source_indices += np.arange(len(source_indices))
        return RaggedArray(gather(self.values, source_indices), offsets)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def gather(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``array[indices]`` for indices known to be in range. Skipping bounds checks is several times faster."""
    return array.take(indices, axis=0, mode="clip")
