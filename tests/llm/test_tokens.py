"""Tests for token counts, BPE and token files against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import random
import string
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import BpeCodec, decode_bpe, encode_bpe, round_trip_bpe
from tallyhouse.llm.encoders import text_encoder
from tallyhouse.llm.pretokens import SPLIT_PATTERN, WordCache, read_vocabulary
from tallyhouse.llm.queries import BYTE_RANKS, BYTE_TOKENIZER, WORD_TOKENIZER
from tallyhouse.llm.range_coder import (
    MAX_SYMBOLS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tallyhouse.llm.token_counts import PairMerger, count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.comparison import collect_tuples
from tests.frames import make_df, settings_of
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents_df, mixed_texts

TEXTS = [
    *mixed_texts(),
    "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000)),
]
TEXT_FRAGMENTS = [
    *"aeAÉßÿ.,'1 \n\t=",
    "  ",
    "'s",
    "'ll",
    "the",
    " in",
    " ",
    " ",
    "́",
    "語",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def by_ranks() -> tiktoken.Encoding:
    lines = map(str.split, read_vocabulary(BYTE_RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_encoder(tokenizer_file: str):
    tokenizer = Tokenizer.from_str(read_vocabulary(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encodings_match(encode_batch, encode_one) -> None:
    @given(TRICKY_TEXTS)
    @settings(max_examples=60, deadline=None, derandomize=True, database=None)
    def check(texts):
        assert encode_batch(pa.array(texts, pa.string())).to_pylist() == list(
            map(encode_one, texts)
        )

    check()


def test_pair_merger_matches_reference_tokenizer():
    merger = PairMerger(read_vocabulary(BYTE_TOKENIZER))
    assert_encodings_match(
        WordCache(merger.encode_words).encode, reference_encoder(BYTE_TOKENIZER)
    )


def test_bpe_codec_matches_tiktoken(by_ranks):
    assert_encodings_match(
        WordCache(BpeCodec(read_vocabulary(BYTE_RANKS)).encode_words).encode,
        by_ranks.encode_ordinary,
    )


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(file):
    assert_encodings_match(
        text_encoder(read_vocabulary(file), by_word=True), reference_encoder(file)
    )


def test_count_tokens_overwrites_existing_column_and_keeps_duplicate_rows(spark):
    docs = make_documents_df(spark, TEXTS).withColumn("n_tokens", F.lit("old"))
    encode = reference_encoder(BYTE_TOKENIZER)
    expected = [(doc_id, len(encode(text))) for doc_id, text in enumerate(TEXTS)]
    assert collect_tuples(
        count_tokens(docs.union(docs), BYTE_TOKENIZER), "doc_id", "n_tokens"
    ) == sorted(2 * expected)


def test_count_tokens_requires_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, []), WORD_TOKENIZER)


def test_bpe_round_trip_restores_text(spark, by_ranks):
    docs = make_documents_df(spark, TEXTS).withColumn("ids", F.lit("old")).coalesce(1)
    texts = [text or "" for text in TEXTS]
    expected = [
        (doc_id, by_ranks.encode_ordinary(text), text.encode())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_tuples(
            decode_bpe(encode_bpe(docs, BYTE_RANKS), BYTE_RANKS),
            "doc_id",
            "ids",
            "decoded",
        )
        == expected
    )
    assert (
        collect_tuples(
            docs.withColumn("both", round_trip_bpe("text", BYTE_RANKS)),
            "doc_id",
            "both.*",
        )
        == expected
    )


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(spark):
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [64, None], [64, 99_999], [64, 127]]),
    ).coalesce(1)
    assert [
        row[1] for row in collect_tuples(decode_bpe(ids_df, BYTE_RANKS), "n", "decoded")
    ] == [b"", b"", None, None, b"a\xc3"]


@pytest.mark.parametrize("n_ids", [0, 1, 511, 513, 100_000])
@pytest.mark.parametrize("n_symbols", [1, 3, MAX_SYMBOLS])
def test_blocks_round_trip(n_ids, n_symbols):
    ids = np.random.default_rng(n_ids).integers(n_symbols, size=n_ids)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_range_coder_compresses_using_two_token_context():
    # Each triple has two random ids (16 values each) and a third that is determined only by the pair.
    # A triple costs 10 bits if the third id is predicted, and 16.8 bits otherwise.
    first, second = np.random.default_rng(0).integers(16, size=(2, 100_000))
    ids = np.column_stack([first, 16 + second, 32 + (first + second) % 16]).ravel()
    assert 8 * len(encode_block(ids)) / len(first) < 11


def test_range_coder_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(1000))
    # Deliberately corrupted blocks: truncated, bit-flipped and empty.
    for corrupted in (
        block[:-1],
        block[:50] + bytes([block[50] ^ 1]) + block[51:],
        b"",
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)
    with pytest.raises(ValueError, match="ids must be"):
        encode_block(np.array([MAX_SYMBOLS]))


@pytest.mark.parametrize("by_word", [True, False])
def test_token_stream_is_contiguous_and_ordered_by_doc_id_across_shards_and_blocks(
    spark, tmp_path, by_word
):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(TEXTS)]
    docs = make_df(spark, f"{DOCUMENTS_SCHEMA}, block string", reversed(rows))
    with settings_of(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        write_token_files(
            docs,
            f"{tmp_path}/ids",
            WORD_TOKENIZER,
            end_id=2,
            block_ids=500,
            by_word=by_word,
        )
    encode = reference_encoder(WORD_TOKENIZER)
    sequences = [[*encode(text), 2] for _, text in rows]
    expected = [
        (start, doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (doc_id, _), ids, start in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    actual = read_token_files(spark, f"{tmp_path}/ids")
    assert (
        collect_tuples(actual, "start", "doc_id", "n_tokens", "ids_crc32", "ids")
        == expected
    )


def test_empty_input_returns_empty_results(spark, tmp_path):
    empty_docs = make_documents_df(spark, [])
    write_token_files(empty_docs, f"{tmp_path}/ids", WORD_TOKENIZER, end_id=2)
    assert collect_tuples(read_token_files(spark, f"{tmp_path}/ids")) == []
    assert collect_tuples(count_tokens(empty_docs, BYTE_TOKENIZER)) == []
    assert (
        collect_tuples(decode_bpe(encode_bpe(empty_docs, BYTE_RANKS), BYTE_RANKS)) == []
    )
