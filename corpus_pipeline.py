"""Pipeline that converts raw documents to token ids in training order.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's output, and the table directory. All stages except the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sanitize_text
from tallyhouse.llm.bpe import round_trip_bpe
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.mixing import build_training_order
from tallyhouse.llm.quality import drop_low_quality, train_quality
from tallyhouse.llm.queries import BYTE_RANKS, plan_curriculum, build_toxicity_model
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import build_session, materialize_and_clean_up, materialize
from tallyhouse.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Keeps null and empty texts."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts, using a model trained on ``docs``."""
    return drop_low_quality(docs, train_quality(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (Jaccard threshold 0.8 on five-word shingles).

    Exact duplicates are kept once. Rows without an id or without words are not clustered and are always kept.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero, one or two times by the curriculum.

    A null source is treated as its own source. Texts without words are never sampled.
    """
    extra_columns = [
        name for name in docs.columns if name not in ("doc_id", "source", "text")
    ]
    packed_df = docs.select(
        "doc_id",
        "source",
        "text",
        F.struct(*(docs[f"`{name}`"] for name in extra_columns)).alias("others"),
    )
    mixed_df = build_training_order(plan_curriculum(packed_df))
    return mixed_df.select(
        *(
            F.col("others")[name].alias(name) if name in extra_columns else name
            for name in docs.columns
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, token ``ids``, token count, and whether the ids decode to the text.

    Null and empty texts have no tokens. Spark does not guarantee file read order, so ``place`` records each
    row's position in the files of ``docs``. Sort by it to restore the training order.
    """
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    part_number = (
        F.regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("int").alias("part")
    )
    position = F.struct(
        part_number,
        F.input_file_block_start().alias("byte"),
        F.monotonically_increasing_id().alias("row"),
    )
    positioned_df = docs.select("doc_id", "source", "text", position.alias("place"))
    return positioned_df.withColumn("coded", round_trip_bpe("text", BYTE_RANKS)).select(
        "doc_id",
        "source",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == sanitize_text("text").cast("binary")).alias(
            "decodes_exactly"
        ),
        "place",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to the shared directory."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(run_stages)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids in training order."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
