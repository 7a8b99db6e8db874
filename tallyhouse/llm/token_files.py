"""Write and read a corpus as a single compressed stream of token ids.

The stream is split into shards, one per task, and each shard into blocks of whole documents compressed
by ``range_coder``. Each block is stored as one Parquet row with its document ids and lengths, so Spark
handles file commits, task retries and input splits as it does for any other table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    iter_bounded_slices,
    get_cached_kernel,
    new_kernel_key,
    sanitize_text,
)
from tallyhouse.llm.encoders import text_encoder
from tallyhouse.llm.pretokens import read_vocabulary
from tallyhouse.llm.ragged import RaggedArray, chunk_by_size
from tallyhouse.llm.range_coder import decode_block, encode_block, ids_crc32
from tallyhouse.session import ship_library

_BLOCK_SCHEMA = "shard long, offset long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Blocks are large and already compressed. Keep only a few per row group to bound reader memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_BATCH_BYTES = 16 << 20


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 1 << 21,
    by_word: bool = True,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null ``doc_id`` values sort first, ties are broken by
    text, and duplicate rows are preserved. Other columns are ignored.

    Args:
        tokenizer_file: a tokenizer file in the ``tokenizers`` library format. No special tokens are added.
        block_ids: maximum number of token ids per block; a longer document gets its own block.
        by_word: encode each distinct word once. Disable for tokenizers whose tokens can span
            ``pretokens.split_into_words`` boundaries, or that add a prefix to every text.
    """
    make_encoder = partial(text_encoder, read_vocabulary(tokenizer_file), by_word)
    kernel_key = new_kernel_key()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        offset = 0
        for batch in (
            batch[part]
            for batch in batches
            for part in iter_bounded_slices(batch["text"], _BATCH_BYTES)
        ):
            encoded = get_cached_kernel(kernel_key, make_encoder)(batch["text"])
            for block_slice in chunk_by_size(
                encoded.value_lengths().to_numpy() + 1, block_ids
            ):
                doc_tokens = RaggedArray.from_arrow(encoded[block_slice])
                token_ids = np.insert(doc_tokens.values, doc_tokens.offsets[1:], end_id)
                yield pa.record_batch(
                    {
                        "shard": [shard_id],
                        "offset": [offset],
                        "n_ids": [len(token_ids)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(doc_tokens)], batch["doc_id"][block_slice]
                        ),
                        "lengths": [doc_tokens.lengths + 1],
                        "block": [encode_block(token_ids)],
                    }
                )
                offset += len(token_ids)

    text_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sorted_df = text_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_df.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode each document into a row of ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    ``start`` is the document's token offset in the stream; the token columns include its end id.
    Reading a corrupt block raises ``CorruptBlockError``.
    """
    ship_library(spark)
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    # This collect is cheap: it returns one row per writer task and scans only the small metadata columns.
    shard_sizes = dict(sorted(blocks_df.groupBy("shard").agg(F.sum("n_ids")).collect()))
    shard_offsets = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            doc_tokens = RaggedArray.from_lengths(
                decode_block(row["block"]), row["lengths"]
            )
            index_columns = {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": shard_offsets[row["shard"]]
                + row["offset"]
                + doc_tokens.offsets[:-1],
                "n_tokens": doc_tokens.lengths,
                "ids_crc32": [ids_crc32(token_ids) for token_ids in doc_tokens],
            }
            yield pa.record_batch(
                {**index_columns, "ids": doc_tokens.to_arrow()}
                if with_ids
                else index_columns
            )

    return blocks_df.mapInArrow(
        decode_partition,
        f"{_INDEX_SCHEMA}, ids array<int>" if with_ids else _INDEX_SCHEMA,
    )
