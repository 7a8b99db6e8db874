"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task.

A pre-token starts as one row per byte. A recursive query joins these rows to the merge table and
merges the leftmost lowest-ranked pair of every pre-token until no mergeable pairs remain.
Decoding joins ids to the vocabulary and concatenates their bytes in order.
"""

from __future__ import annotations

import base64

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Kernel,
    iter_bounded_slices,
    map_batches,
    sanitize_text,
)
from tallyhouse.llm.pretokens import (
    SPLIT_PATTERN,
    MergeBoundaries,
    WordCache,
    read_vocabulary,
    pretokenize_words,
)
from tallyhouse.llm.ragged import RaggedArray

_DECODE_BATCH_IDS = 1 << 17

# One merge per iteration is quadratic in the pre-token length, so at this many bytes or more the query
# that applies several merges per iteration is faster. Both queries produce the same tokens.
_LONG_PRETOKEN_BYTES = 64

# Each row is a token spanning the bytes from start to stop. A merged token's id is its rank.
_CONTRACT_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, settled) AS (
    SELECT word, position, position + 1, token, next_token, false FROM symbols
    UNION ALL (
        WITH pending AS (FROM tokens WHERE NOT settled),
        chosen AS (
            SELECT word, min(rank) AS rank,
                   arg_min(start, rank::BIGINT << 32 | start) AS start,
                   arg_min(stop, rank::BIGINT << 32 | start) AS stop
            FROM pending JOIN merges USING (token, next_token)
            GROUP BY word
        )
        SELECT word, if(p.start = c.stop, c.start, p.start), p.stop, if(p.start = c.stop, c.rank, p.token),
               if(p.stop = c.start, c.rank, p.next_token), c.rank IS NULL
        FROM pending p LEFT JOIN chosen c USING (word)
        WHERE p.start IS DISTINCT FROM c.start
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY start
"""

# Merges the leftmost pair and its later occurrences in one iteration. They would be merged next anyway,
# because in a trained vocabulary a merge only creates pairs of higher rank.
_CONTRACT_REPEATS_SQL = """
WITH RECURSIVE tokens(word, start, token, settled) AS (
    SELECT word, position, token, false FROM symbols
    UNION ALL (
        WITH pending AS (
            SELECT word, start, token, lead(token) OVER in_word AS next_token, row_number() OVER in_word AS place
            FROM tokens WHERE NOT settled
            WINDOW in_word AS (PARTITION BY word ORDER BY start)
        ),
        pairs AS (SELECT word, place, rank FROM pending JOIN merges USING (token, next_token)),
        lowest AS (SELECT word, min(rank) AS rank FROM pairs GROUP BY word),
        occurrences AS (
            SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run
            FROM pairs JOIN lowest USING (word, rank)
        ),
        chosen AS (FROM occurrences QUALIFY (place - min(place) OVER (PARTITION BY word, run)) % 2 = 0)
        SELECT p.word, p.start, coalesce(c.rank, p.token), l.rank IS NULL
        FROM pending p
        ANTI JOIN chosen absorbing ON absorbing.word = p.word AND absorbing.place + 1 = p.place
        LEFT JOIN chosen c ON c.word = p.word AND c.place = p.place
        LEFT JOIN lowest l ON l.word = p.word
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY start
"""

_DECODE_SQL = """
SELECT sequence, unhex(string_agg(hex, '' ORDER BY position)) AS bytes
FROM ids JOIN vocabulary USING (token)
GROUP BY sequence
"""


def encode_bpe(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column by encoding each text with a ``.tiktoken`` rank file. The output matches tiktoken.

    Special tokens are encoded as ordinary text. Null and empty texts produce an empty list.
    """
    rank_lines = read_vocabulary(rank_file)
    ids = map_batches(
        sanitize_text(text_col),
        lambda: WordCache(BpeCodec(rank_lines).encode_words).encode,
        "array<int>",
    )
    return docs.withColumn("ids", ids)


def decode_bpe(df: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the bytes for each list of token ids, which may not be valid UTF-8.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    rank_lines = read_vocabulary(rank_file)
    return df.withColumn(
        "decoded",
        map_batches(
            F.col(ids_col),
            lambda: BpeCodec(rank_lines).decode,
            "binary",
            _DECODE_BATCH_IDS,
        ),
    )


def round_trip_bpe(text_col: Column | str, rank_file: str) -> Column:
    """Return a struct of each text's ``ids`` and their ``decoded`` bytes; see ``encode_bpe`` and ``decode_bpe``.

    Running both steps in one Python worker uses half the memory of chaining them.
    """
    rank_lines = read_vocabulary(rank_file)

    def make_kernel() -> Kernel:
        codec = BpeCodec(rank_lines)
        cache = WordCache(codec.encode_words)

        def round_trip(texts: pa.Array) -> pa.StructArray:
            ids = cache.encode(texts)
            decoded = pa.concat_arrays(
                [
                    codec.decode(ids[chunk])
                    for chunk in iter_bounded_slices(ids, _DECODE_BATCH_IDS)
                ]
            )
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return round_trip

    return map_batches(
        sanitize_text(text_col), make_kernel, "struct<ids: array<int>, decoded: binary>"
    )


class BpeCodec:
    """A BPE codec that stores one vocabulary and its merge table in a single-threaded, in-memory database."""

    def __init__(self, rank_lines: str) -> None:
        entries = (line.split() for line in rank_lines.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._tokens = pa.array(ranks, pa.binary())
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        pairs = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        self._seams = MergeBoundaries((left[-1], right[0]) for left, right in pairs)
        merges = [
            (ranks[left], ranks[right], ranks[left + right]) for left, right in pairs
        ]
        merge_columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.execute("SET enable_progress_bar = false")
        self._database.from_arrow(
            pa.table(merge_columns, ["token", "next_token", "rank"])
        ).create("merges")
        vocabulary_table = pa.table(
            {"token": self._ids, "hex": [token.hex() for token in ranks]}
        )
        self._database.from_arrow(vocabulary_table).create("vocabulary")

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word. Pre-tokens already in the vocabulary skip merging."""
        pretokens, word_pretokens = pretokenize_words(words, SPLIT_PATTERN.findall)
        pretoken_bytes = RaggedArray.from_strings(pretokens)
        vocab_indices = (
            pc.index_in(pretokens.cast(pa.binary()), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        out_of_vocab = np.flatnonzero(vocab_indices < 0)
        direct_ids = RaggedArray(
            self._ids[vocab_indices[in_vocab]], np.arange(len(in_vocab) + 1)
        )
        merged_ids = self._seams.merge_between(
            pretoken_bytes.take(out_of_vocab), self._merge
        )
        return word_pretokens.expand(
            RaggedArray.interleave(vocab_indices < 0, direct_ids, merged_ids)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains an out-of-vocabulary id."""
        ids = RaggedArray.from_arrow(id_lists)
        columns = {
            "sequence": ids.owners,
            "position": np.arange(len(ids.values)),
            "token": id_lists.flatten(),
        }
        result = self._query(_DECODE_SQL, "ids", columns)
        decoded = result["bytes"].take(
            pc.index_in(np.arange(len(ids)), result["sequence"])
        )
        decoded = decoded.combine_chunks().cast(pa.binary()).fill_null(b"")
        n_unknown = ids.with_values(~np.isin(ids.values, self._ids)).sums()
        return pc.if_else(n_unknown == 0, decoded, None)

    def _merge(self, byte_sequences: RaggedArray) -> RaggedArray:
        is_long = byte_sequences.lengths >= _LONG_PRETOKEN_BYTES
        short_ids = self._contract(
            byte_sequences.take(np.flatnonzero(~is_long)), _CONTRACT_SQL
        )
        long_ids = self._contract(
            byte_sequences.take(np.flatnonzero(is_long)), _CONTRACT_REPEATS_SQL
        )
        return RaggedArray.interleave(is_long, short_ids, long_ids)

    def _contract(self, byte_sequences: RaggedArray, sql: str) -> RaggedArray:
        if not len(byte_sequences):
            return RaggedArray.from_lists([])
        tokens = self._byte_ids[byte_sequences.values]
        next_tokens = np.roll(tokens, -1)
        next_tokens[byte_sequences.offsets[1:] - 1] = -1
        word_indices = byte_sequences.owners.astype(np.int32)
        positions = np.arange(len(tokens), dtype=np.int32)
        columns = {
            "word": word_indices,
            "position": positions,
            "token": tokens,
            "next_token": next_tokens,
        }
        result = self._query(sql, "symbols", columns)
        return RaggedArray.from_lengths(
            result["token"].to_numpy(), np.bincount(result["word"].to_numpy())
        )

    def _query(
        self, sql: str, view_name: str, columns: dict[str, np.ndarray | pa.Array]
    ) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()
