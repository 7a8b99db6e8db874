"""Document fingerprints using one-permutation MinHash, implemented as shuffle-free Spark expressions.

Each shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe
sequence (optimal densification; Shrivastava, 2017). Only a few low-order bits of each bin are stored,
and similarity estimates correct for the resulting collisions (b-bit MinHash; Li and König, 2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sanitize_text
from tallyhouse.llm.words import WORD_PATTERN

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Fingerprints are comparable only if they use the same configuration.

    Attributes:
        shingle_words: number of words per shingle. Case and whitespace differences are ignored.
        n_bins: number of bins. Must be a power of two, at least 64.
        bits: number of bits stored per bin: 1, 2, 4, 8, 16 or 32.
    """

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.n_bins < 64
            or self.n_bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
        ):
            raise ValueError(
                "n_bins must be a power of two from 64 on, and bits one up to 32"
            )

    def fingerprint(self, text_col: Column | str) -> Column:
        """Return each text's MinHash bins, bit-packed into an array of longs.

        A text shorter than one shingle uses its whole word sequence as a single shingle. All texts without
        words, including nulls, therefore share one fingerprint, which is dissimilar to all others.
        """
        minima = _eval_once(
            F.sort_array(self._shingle_hashes(text_col)), self._bin_minima
        )
        return _eval_once(_eval_once(minima, self._densified_bits), self._packed)

    def likeness(self, left_col: Column | str, right_col: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        n_mismatches = F.aggregate(
            F.zip_with(left_col, right_col, count_mismatches),
            F.lit(0),
            lambda acc, n: acc + n,
        )
        return F.greatest(
            1 - n_mismatches / (self.n_bins * (1 - 2.0**-self.bits)), F.lit(0.0)
        )

    def _shingle_hashes(self, text_col: Column | str) -> Column:
        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - (self.shingle_words - 1), F.lit(1))
            )
            return F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
            )

        return _eval_once(
            F.regexp_extract_all(
                F.lower(sanitize_text(text_col)), F.lit(WORD_PATTERN), 0
            ),
            hash_shingles,
        )

    def _bin_of(self, hash_value: Column) -> Column:
        """Return the bin index of a signed hash. The mapping preserves sort order."""
        return (
            F.shiftright(hash_value, 65 - self.n_bins.bit_length()).cast("int")
            + self.n_bins // 2
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda x, i: ~self._bin_of(x).eqNullSafe(
                self._bin_of(F.get(sorted_hashes, i - 1))
            ),
        )

    def _densified_bits(self, minima: Column) -> Column:
        def pad_empty_bins(value: Column, i: Column) -> Column:
            n_empty = self._bin_of(value) - F.coalesce(
                self._bin_of(F.get(minima, i - 1)) + 1, F.lit(0)
            )
            return F.array_append(
                F.array_repeat(F.lit(None).cast("long"), n_empty), value
            )

        def encode_bin(bins: Column, bin_id: Column) -> Column:
            probes = (
                self._bin_of(F.xxhash64(bin_id, F.lit(attempt)))
                for attempt in range(_DIRECT_PROBES)
            )
            # Probing continues over all bins in random order, so an argmin finds the first non-empty bin directly.
            probe_ranks = F.transform(
                minima,
                lambda value: F.xxhash64(bin_id, self._bin_of(value) + _DIRECT_PROBES),
            )
            fallback = _eval_once(
                probe_ranks,
                lambda ranks: F.get(
                    minima, F.array_position(ranks, F.array_min(ranks)) - 1
                ),
            )
            value = F.coalesce(
                F.get(bins, bin_id), *(F.get(bins, probe) for probe in probes), fallback
            )
            # Salt with the bin id so that bins that copied the same hash do not have correlated collisions.
            return F.xxhash64(value, bin_id).bitwiseAND((1 << self.bits) - 1)

        return _eval_once(
            F.flatten(F.transform(minima, pad_empty_bins)),
            lambda bins: F.transform(
                F.sequence(F.lit(0), F.lit(self.n_bins - 1)),
                lambda bin_id: encode_bin(bins, bin_id),
            ),
        )

    def _packed(self, codes: Column) -> Column:
        codes_per_long = 64 // self.bits

        def pack(start: Column) -> Column:
            chunk = F.slice(codes, start, codes_per_long)
            zero = F.lit(0).cast("long")
            return F.aggregate(
                chunk,
                zero,
                lambda acc, code: F.shiftleft(acc, self.bits).bitwiseOR(code),
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.n_bins), F.lit(codes_per_long)), pack
        )


def add_fingerprints(
    docs: DataFrame, minhash: MinHash = MinHash(), text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column. Identical texts get identical fingerprints, and null text is treated as empty."""
    return docs.withColumn("fingerprint", minhash.fingerprint(text_col))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if lambdas in ``func`` read it repeatedly."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
