"""Count byte-level BPE tokens with merges vectorized across pre-tokens.

A batch's pre-tokens are stored in one ragged array of symbols. Each iteration finds the lowest-ranked
pair in every pre-token and applies all the merges at once. Pre-tokens with no applicable merge leave
the active set, and their remaining symbols are the final tokens.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_batches, sanitize_text
from tallyhouse.llm.pretokens import (
    SPLIT_PATTERN,
    MergeBoundaries,
    WordCache,
    build_byte_alphabet,
    read_vocabulary,
    pretokenize_words,
)
from tallyhouse.llm.ragged import RaggedArray

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    docs_df: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column matching the ``tokenizers`` library's count for a byte-level BPE file.

    No special tokens are added, but any that appear in the text count as one token each. Null and empty
    texts have 0 tokens, and nothing is truncated. Raises ``ValueError`` for other tokenizer types.
    """
    merger = PairMerger(read_vocabulary(tokenizer_file))
    counts = map_batches(
        sanitize_text(text_col), lambda: WordCache(merger.encode_words).count, "long"
    )
    return docs_df.withColumn("n_tokens", counts)


class PairMerger:
    """Applies the merge rules of a byte-level BPE tokenizer using array operations."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        pretok = config["pre_tokenizer"] or {}
        is_byte_level = (
            pretok.get("type") == "ByteLevel"
            and pretok["use_regex"]
            and not pretok["add_prefix_space"]
        )
        if model["type"] != "BPE" or config["normalizer"] or not is_byte_level:
            raise ValueError(
                "only byte-level BPE without a normalizer or a prefix space can be counted"
            )
        vocab = model["vocab"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        char_to_byte = {char: byte for byte, char in enumerate(build_byte_alphabet())}
        self._byte_ids = np.array([vocab[char] for char in char_to_byte], np.int32)
        self._seams = MergeBoundaries(
            (char_to_byte[left[-1]], char_to_byte[right[0]]) for left, right in merges
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        specials_by_length = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word."""
        pretokens, word_pretokens = pretokenize_words(words, self._split)
        merged = self._seams.merge_between(
            RaggedArray.from_strings(pretokens), self.merge
        )
        specials = RaggedArray.from_lists(
            [[token_id] for token_id in self._specials.values()]
        )
        special_indices = (
            pc.index_in(pretokens, pa.array(self._specials, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        indices = np.where(
            special_indices < 0, np.arange(len(merged)), len(merged) + special_indices
        )
        return word_pretokens.with_values(indices[word_pretokens.values]).expand(
            RaggedArray.concat([merged, specials])
        )

    def merge(self, byte_sequences: RaggedArray) -> RaggedArray:
        """Apply BPE merges to each byte sequence until no rule matches. Sequences must be non-empty."""
        symbols = byte_sequences.with_values(self._byte_ids[byte_sequences.values])
        active_indices = np.arange(len(symbols))
        finished_indices = [active_indices[:0]]
        finished_symbols = [symbols.take(active_indices[:0])]
        while len(active_indices):
            ranks = self._ranks(symbols)
            min_ranks = np.minimum.reduceat(ranks, symbols.offsets[:-1])
            pair_starts = np.flatnonzero(
                (ranks == np.repeat(min_ranks, symbols.lengths)) & (ranks != _NO_MERGE)
            )
            symbols = self._contract(
                symbols, _drop_overlapping_pairs(pair_starts), ranks
            )
            finished = np.flatnonzero(min_ranks == _NO_MERGE)
            remaining = np.flatnonzero(min_ranks != _NO_MERGE)
            if len(finished):
                finished_indices.append(active_indices[finished])
                finished_symbols.append(symbols.take(finished))
                active_indices = active_indices[remaining]
                symbols = symbols.take(remaining)
        return RaggedArray.concat(finished_symbols).take(
            np.argsort(np.concatenate(finished_indices))
        )

    def _ranks(self, symbols: RaggedArray) -> np.ndarray:
        """Return the merge rank of the pair starting at each symbol, or ``_NO_MERGE`` if there is none."""
        values = symbols.values.astype(np.int64)
        ranks = self._pairs.get_indexer(values << 32 | np.roll(values, -1))
        ranks[symbols.offsets[1:] - 1] = -1
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _contract(
        self, symbols: RaggedArray, pair_starts: np.ndarray, ranks: np.ndarray
    ) -> RaggedArray:
        values = symbols.values.copy()
        keep_mask = np.ones(len(symbols.values), bool)
        values[pair_starts], keep_mask[pair_starts + 1] = (
            self._merged_ids[ranks[pair_starts]],
            False,
        )
        return symbols.with_values(values).where(keep_mask)

    def _split(self, word: str) -> list[str]:
        pretokens = []
        for part in self._special_pattern.split(word):
            pretokens += (
                [part] if part in self._specials else SPLIT_PATTERN.findall(part)
            )
        return pretokens


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, such as in a run of identical symbols, by keeping alternate pairs from the left."""
    is_run_start = np.diff(pair_starts, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, pair_starts, 0))
    return pair_starts[(pair_starts - run_starts) % 2 == 0]
