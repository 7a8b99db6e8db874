"""Compress token ids with an adaptive context-mixing range coder.

Three experts predict each id: order 0 uses id frequencies, while orders 1 and 2 predict the usual
successor of the previous one or two ids. Their mixing weights are learned from each expert's hit rate
at the same confidence levels. The model is trained online during coding and reset for each block, so
no model is stored and every block can be decoded independently.

A block is split into lanes of consecutive ids. Each lane has its own coder, all lanes share the model,
and they advance in lockstep, so each step takes only a few vectorized operations.

The block layout is little-endian: a header, a zlib-compressed bitmap of the ids present, the coders'
32-bit words in decoding order, and a CRC-32 of all preceding bytes. The header contains a second
CRC-32, computed over the uncompressed ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tallyhouse.llm.ragged import gather

MAX_SYMBOLS = 1 << 19

_MAGIC = b"TRC2"
_HEADER = struct.Struct(
    "<4sIII"
)  # magic, number of ids, bitmap size in bytes, checksum of the ids
_CHECKSUM = struct.Struct("<I")

_IDS_PER_LANE = 512
_WORD_BITS = 32
_FULL_RANGE, _LEAST_RANGE = (1 << 63) - 1, 1 << 31
_WEIGHT_BITS = 8
# Extra precision for order-0 frequencies: at least 2 ** this many slots per id in the block's alphabet.
_SPARE_FREQUENCY_BITS = 3
_ORDER2_SLOTS = 1 << 16
_ORDER2_MULTIPLIER = 40_503

# Update the model at every step during warm-up, then at a fixed stride.
_EAGER_STEPS, _LEARNING_STRIDE = 32, 6

# A choice byte packs the order-1 and order-2 confidences (at these shifts), an agreement flag and an expert index.
_CONFIDENCE_SHIFTS = (5, 3)
_AGREEMENT = 4
_EXPERT_MASK = 3
_N_CHOICES, _N_EXPERTS = 128, 3


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a possibly empty array of ids in the range ``[0, MAX_SYMBOLS)``."""
    if ids.max(initial=0) >= MAX_SYMBOLS or ids.min(initial=0) < 0:
        raise ValueError(f"token ids must be from 0 to {MAX_SYMBOLS - 1}")
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    lanes = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps)
    is_present = np.zeros(ids.max(initial=0) + 1, bool)
    is_present[0] = is_present[ids] = True
    id_to_symbol = np.cumsum(is_present) - 1
    model = _ContextMixingModel(int(is_present.sum()), n_lanes)
    encoder = _RangeEncoder(n_lanes)
    for step_ids in _blocked_transpose(lanes):
        symbols = gather(id_to_symbol, step_ids)
        choices = model.choose(symbols)
        encoder.narrow(*model.interval(symbols, choices), model.total_bits)
        model.advance(symbols, choices)
    bitmap = zlib.compress(np.packbits(is_present))
    header = _HEADER.pack(_MAGIC, len(ids), len(bitmap), ids_crc32(ids))
    body = header + bitmap + encoder.finish().astype("<u4").tobytes()
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlockError`` if either checksum fails."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, n_ids, bitmap_size, expected_crc = _HEADER.unpack_from(body)
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    bitmap = zlib.decompress(body[_HEADER.size : _HEADER.size + bitmap_size])
    alphabet = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))).astype(
        np.int32
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + bitmap_size)
    model = _ContextMixingModel(len(alphabet), n_lanes)
    decoder = _RangeDecoder(words, n_lanes)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in ids_by_step:
        symbols, choices = model.identify(decoder.points(model.total_bits))
        decoder.narrow(*model.interval(symbols, choices))
        model.advance(symbols, choices)
        step_ids[:] = gather(alphabet, symbols)
    ids = _blocked_transpose(ids_by_step).ravel()[:n_ids]
    if ids_crc32(ids) != expected_crc:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(-(-n_ids // _IDS_PER_LANE), 1)
    return n_lanes, -(-n_ids // n_lanes)


def _blocked_transpose(matrix: np.ndarray, block_rows: int = 32) -> np.ndarray:
    """Return a transposed copy, processing ``block_rows`` rows at a time for CPU cache locality."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), block_rows):
        result[:, start : start + block_rows] = matrix[start : start + block_rows].T
    return result


def _quantize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale counts to integer frequencies summing to ``2 ** bits`` along the last axis. Nonzero counts stay nonzero."""
    scale = (1 << bits) - counts.shape[-1]
    cumulative = counts.cumsum(axis=-1) * scale // counts.sum(axis=-1, keepdims=True)
    freqs = np.diff(cumulative, prepend=0) + (counts > 0)
    freqs[..., 0] += (1 << bits) - freqs.sum(axis=-1)
    return freqs


class _SuccessorTable:
    """Maps each context to its predicted next symbol, packed with a confidence from 0 to 3 in the low byte."""

    def __init__(self, n_contexts: int, confidence_shift: int) -> None:
        self._table = np.zeros(n_contexts, np.int32)
        self._shift = confidence_shift

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        self._contexts, self._entries = contexts, gather(self._table, contexts)
        return self._entries

    def learn(self, symbols: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. A miss at zero replaces the prediction."""
        predicted = self._entries >> 8
        confidence = self._entries >> self._shift & 3
        confidence += 2 * (symbols == predicted).view(np.int8) - 1
        predicted += (symbols - predicted) * (confidence < 0)
        self._table[self._contexts] = (
            predicted << 8 | np.minimum(np.maximum(confidence, 0), 3) << self._shift
        )


class _ContextMixingModel:
    """Predicts each lane's next symbol by mixing the experts. Symbols are indices into the block's alphabet."""

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self._frequency_bits = (
            max((n_symbols - 1).bit_length(), 10) + _SPARE_FREQUENCY_BITS
        )
        self.total_bits = _WEIGHT_BITS + self._frequency_bits
        self._symbol_counts = np.zeros(n_symbols, np.int64)
        self._choice_counts = (
            np.arange(_N_CHOICES) & _EXPERT_MASK < _N_EXPERTS
        ).astype(np.int64)
        self._order1, self._order2 = map(
            _SuccessorTable, (n_symbols, _ORDER2_SLOTS), _CONFIDENCE_SHIFTS
        )
        self._lanes = np.arange(n_lanes)
        self._previous = np.zeros(n_lanes, np.int64)
        self._guesses = np.zeros((_N_EXPERTS, n_lanes), np.int32)
        self._uncounted: list[np.ndarray] = []
        self._n_steps = self._n_lessons = 0
        self._reweigh()
        self._predict(self._previous)

    def choose(self, symbols: np.ndarray) -> np.ndarray:
        """Select the highest-order expert that predicted each symbol, falling back to order 0."""
        order1_hits, order2_hits = (self._guesses[1:] == symbols.astype(np.int32)).view(
            np.uint8
        )
        return self._situations + np.maximum(order1_hits, 2 * order2_hits)

    def identify(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and choices whose intervals contain ``points``."""
        row_starts = (self._situations // _AGREEMENT).astype(np.int64) << _WEIGHT_BITS
        choices = gather(self._choice_at, row_starts + (points >> self._frequency_bits))
        order0_slots = (points / gather(self._weights, choices)).astype(np.int64)
        self._guesses[0] = self._symbol_at.take(order0_slots, mode="clip")
        experts = (choices & _EXPERT_MASK).astype(np.int64)
        return (
            gather(self._guesses.ravel(), experts * len(self._lanes) + self._lanes),
            choices,
        )

    def interval(
        self, symbols: np.ndarray, choices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and size. An order-1 or order-2 hit spans its expert's full interval."""
        self._rows = (symbols + 1) * (choices == self._situations)
        choices = choices.astype(np.int64)
        weights = gather(self._weights, choices)
        starts = gather(self._weight_starts, choices) + weights * gather(
            self._symbol_starts, self._rows
        )
        return starts, weights * gather(self._symbol_sizes, self._rows)

    def advance(self, symbols: np.ndarray, choices: np.ndarray) -> None:
        """Consume the symbols just coded, update the model if due, and predict the next symbols."""
        if self._n_steps < _EAGER_STEPS or self._n_steps % _LEARNING_STRIDE == 0:
            self._learn(symbols.astype(np.int32), choices)
        self._n_steps += 1
        self._predict(symbols)

    def _learn(self, symbols: np.ndarray, choices: np.ndarray) -> None:
        """Update the experts and counts, rebuilding the frequency tables less often as the model converges."""
        self._order1.learn(symbols)
        self._order2.learn(symbols)
        self._choice_counts += np.bincount(choices, minlength=_N_CHOICES)
        self._uncounted.append(self._rows)
        self._n_lessons += 1
        if 3 * len(self._uncounted) >= self._n_lessons:
            self._symbol_counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._symbol_sizes)
            )[1:]
            self._uncounted.clear()
            self._reweigh()

    def _predict(self, symbols: np.ndarray) -> None:
        order1_entries = self._order1.predict(symbols)
        order2_entries = self._order2.predict(
            (self._previous * _ORDER2_MULTIPLIER + symbols) & (_ORDER2_SLOTS - 1)
        )
        self._previous, self._guesses[1], self._guesses[2] = (
            symbols,
            order1_entries >> 8,
            order2_entries >> 8,
        )
        diff_bits = order1_entries ^ order2_entries
        self._situations = (
            diff_bits.astype(np.uint8) + (diff_bits < 256).view(np.uint8) * _AGREEMENT
        )

    def _reweigh(self) -> None:
        weights = _quantize_frequencies(
            self._choice_counts.reshape(-1, _EXPERT_MASK + 1), _WEIGHT_BITS
        )
        self._weight_starts = (
            ((weights.cumsum(axis=1) - weights) << self._frequency_bits)
            .ravel()
            .astype(np.int32)
        )
        self._weights = weights.ravel().astype(np.int32)
        self._choice_at = np.repeat(
            np.arange(_N_CHOICES, dtype=np.uint8), self._weights
        )
        # A pseudocount of 1/4 covers unseen symbols. Row 0 is reserved for order-1 and order-2 hits.
        freqs = _quantize_frequencies(4 * self._symbol_counts + 1, self._frequency_bits)
        self._symbol_starts = np.append(0, freqs.cumsum() - freqs).astype(np.int32)
        self._symbol_sizes = np.append(1 << self._frequency_bits, freqs).astype(
            np.int32
        )
        self._symbol_at = np.repeat(
            np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))), freqs
        )


class _RangeEncoder:
    """One 64-bit range encoder per lane. Lower bounds wrap on overflow, and carries are propagated in ``finish``."""

    def __init__(self, n_lanes: int) -> None:
        self._low = np.zeros(n_lanes, np.int64)
        self._range = np.full(n_lanes, _FULL_RANGE)
        self._shifted_lanes: list[np.ndarray] = []
        self._shifted_lows: list[np.ndarray] = []

    def narrow(self, starts: np.ndarray, sizes: np.ndarray, total_bits: int) -> None:
        unit = self._range >> total_bits
        self._low += unit * starts
        self._range = unit * sizes
        self._shift(np.flatnonzero(self._range < _LEAST_RANGE))

    def finish(self) -> np.ndarray:
        """Flush and return all words in decoding order. The decoder reads each lane two words ahead of the encoder."""
        n_lanes = len(self._low)
        for _ in range(2):
            self._shift(np.arange(n_lanes))
        lanes = np.concatenate(self._shifted_lanes).astype(np.min_scalar_type(n_lanes))
        lows = np.concatenate(self._shifted_lows).view(np.uint64)[
            np.argsort(lanes, kind="stable")
        ]
        words = (lows >> _WORD_BITS).astype(np.uint32)
        carry_indices = np.flatnonzero(lows[1:] < lows[:-1] << _WORD_BITS)
        while len(carry_indices):
            words[carry_indices] += 1
            carry_indices = carry_indices[words[carry_indices] == 0] - 1
        ordered_words = np.empty_like(words)
        ordered_words[np.argsort(np.roll(lanes, 2 * n_lanes), kind="stable")] = words
        return ordered_words

    def _shift(self, lanes: np.ndarray) -> None:
        self._shifted_lanes.append(lanes)
        self._shifted_lows.append(gather(self._low, lanes))
        self._low[lanes] = self._shifted_lows[-1] << _WORD_BITS
        self._range[lanes] = gather(self._range, lanes) << _WORD_BITS


class _RangeDecoder:
    """One range decoder per lane. Tracks the code value's offset from the lower bound of the range."""

    def __init__(self, words: np.ndarray, n_lanes: int) -> None:
        high_words, low_words, self._words = np.split(
            words.astype(np.int64), [n_lanes, 2 * n_lanes]
        )
        self._excess = high_words << _WORD_BITS | low_words
        self._range = np.full(n_lanes, _FULL_RANGE)

    def points(self, total_bits: int) -> np.ndarray:
        """Return each lane's offset in range units. Float division plus a correction is faster than int64 division."""
        self._unit = self._range >> total_bits
        points = (self._excess / self._unit + 1e-4).astype(np.int64)
        return points - (points * self._unit > self._excess)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._excess -= self._unit * starts
        self._range = self._unit * sizes
        lanes = np.flatnonzero(self._range < _LEAST_RANGE)
        self._excess[lanes] = (
            gather(self._excess, lanes) << _WORD_BITS | self._words[: len(lanes)]
        )
        self._range[lanes] = gather(self._range, lanes) << _WORD_BITS
        self._words = self._words[len(lanes) :]
