"""Predefined corpus queries. Each takes a directory containing the tables as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). Tokenizer files are looked up in ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sanitize_text
from tallyhouse.llm.bpe import round_trip_bpe
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.mixing import plan_mix, assign_schedules_round_robin
from tallyhouse.llm.neighbours import NeighbourSearch
from tallyhouse.llm.quality import score_quality, train_quality
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2
CONTEXT_TOKENS = 1024

# Hold out 20% of the documents from training to evaluate the toxicity model.
HOLDOUT_CONDITION = "crc32(cast(string(doc_id) AS binary)) % 5 = 0"

# Weight schedules with means of 5, 2 and 1. High weights decay during training and low weights ramp up.
CURRICULUM = ([7.0, 5.0, 3.0], [2.0], [0.5, 0.5, 2.5])


def token_stream_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, then read it back to build a per-document index."""
    output_dir = new_scratch_path(spark, "token-stream")
    write_token_files(
        read_table(spark, sf_dir, "documents"), output_dir, WORD_TOKENIZER, END_ID
    )
    return read_token_files(spark, output_dir, with_ids=False)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(read_table(spark, sf_dir, "documents"), BYTE_TOKENIZER).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    bpe_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", round_trip_bpe("text", BYTE_RANKS).alias("coded")
    )
    return bpe_df.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, using a model trained only on heuristic labels."""
    df = read_table(spark, sf_dir, "documents")
    return score_quality(df, train_quality(df)).selectExpr(
        "doc_id", "quality AS score", "quality >= 0.5 AS keep"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    return NeighbourSearch(k=20).search(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0")
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near duplicates into connected components by Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_table(spark, sf_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored_df = score_toxicity(
        read_table(spark, sf_dir, "documents"), build_toxicity_model(spark, sf_dir)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
    )


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the mix, ordered by first position."""
    plan_df = plan_curriculum(read_table(spark, sf_dir, "documents"))
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "positions",
    )
    return plan_df.selectExpr(*columns).orderBy(
        F.get("positions", 0).asc_nulls_last(), "doc_id"
    )


def build_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels_df = read_table(spark, sf_dir, "labels").where(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return train_toxicity(read_table(spark, sf_dir, "documents"), train_labels_df)


def plan_curriculum(docs_df: DataFrame) -> DataFrame:
    """Plan a ``CURRICULUM`` mix with a budget of 1.5x the corpus size and at most two epochs per document."""
    return plan_mix(
        docs_df,
        assign_schedules_round_robin(docs_df, CURRICULUM),
        budget=1.5,
        max_epochs=2,
    )
