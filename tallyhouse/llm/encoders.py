"""Encode text with the ``tokenizers`` library, minimizing per-word overhead without changing the output."""

from __future__ import annotations

import codecs
from collections.abc import Iterable
from itertools import batched
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import Kernel
from tallyhouse.llm.pretokens import WordCache, build_byte_alphabet
from tallyhouse.llm.ragged import RaggedArray

# Tokenizer call overhead exceeds the cost of encoding a word, so words are batched and delimited by a special
# token. No word can contain it, because text is split before any space that follows a letter.
_SEPARATOR = "a \x01"
_WORDS_PER_CALL = 256

# A plain word contains only Latin-1 letters. The samples are used to check how a tokenizer handles such words.
_PLAIN_WORD = "^[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PLAIN_SAMPLES = ["plain", " mixedCase", "\nÉTÉ", "  Straße", "\n\nAñoÿ"]


def text_encoder(vocabulary: str, by_word: bool) -> Kernel:
    """Return a kernel that encodes texts to token ids, without added special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        return WordCache(_WordEncoder(tokenizer).encode).encode
    return lambda texts: _encode(tokenizer, texts.to_pylist()).to_arrow()


class _WordEncoder:
    """A word encoder with a fast path that skips normalization and pre-tokenization, which dominate tokenizer time.

    If those steps would only trim and lowercase plain words, such words are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.add_special_tokens([_SEPARATOR])
        self._tokenizer = tokenizer
        self._byte_characters = "".join(build_byte_alphabet())
        self._bare_words = WordCache(self._tokenize)
        pipeline_ids = self._in_full(_PLAIN_SAMPLES)
        fast_path_ids = self._by_model(pa.array(_PLAIN_SAMPLES))
        self._only_lower_cases = pipeline_ids.to_arrow().equals(
            fast_path_ids.to_arrow()
        )

    def encode(self, words: pa.Array) -> RaggedArray:
        use_fast_path = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
            & self._only_lower_cases
        )
        pipeline_ids = self._in_full(np.asarray(words.filter(~use_fast_path)))
        return RaggedArray.interleave(
            use_fast_path, pipeline_ids, self._by_model(words.filter(use_fast_path))
        )

    def _in_full(self, words: Iterable[str]) -> RaggedArray:
        joined_batches = [
            _SEPARATOR.join([*batch, ""]) for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids = _encode(self._tokenizer, joined_batches).values
        is_token = ids != self._tokenizer.token_to_id(_SEPARATOR)
        return RaggedArray(ids, np.append(0, np.flatnonzero(~is_token) + 1)).where(
            is_token
        )

    def _by_model(self, words: pa.Array) -> RaggedArray:
        return RaggedArray.from_arrow(
            self._bare_words.encode(pc.utf8_lower(pc.ascii_ltrim_whitespace(words)))
        )

    def _tokenize(self, words: pa.Array) -> RaggedArray:
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        ids = []
        offsets = [0]
        for tokens in map(tokenize, self._spelled_in_bytes(np.asarray(words))):
            ids += map(get_id, tokens)
            offsets.append(len(ids))
        return RaggedArray(np.fromiter(ids, np.int32), np.fromiter(offsets, np.int64))

    def _spelled_in_bytes(self, words: Iterable[str]) -> list[str]:
        byte_level_text, _ = codecs.charmap_decode(
            "\0".join([*words, ""]).encode(), "strict", self._byte_characters
        )
        return byte_level_text.split(self._byte_characters[0])[:-1]


def _encode(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    return RaggedArray.from_lists(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )
