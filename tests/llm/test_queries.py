"""Tests for the built-in corpus queries and the corpus pipeline, using the sample tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table
from tests.comparison import collect_dicts, collect_tuples
from tests.frames import make_df, settings_of
from tests.llm.corpus import shingles

CONFLICTING_COLUMNS = (
    "toxicity",
    "quality",
    "component_id",
    "size",
    "position",
    "others",
    "ids",
)


@pytest.fixture(scope="module")
def labelled(sample_dir) -> pd.DataFrame:
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


def index_by_doc_id(df) -> pd.DataFrame:
    return pd.DataFrame(collect_dicts(df)).set_index("doc_id").sort_index()


def test_encoders_agree_on_token_counts_and_decoding_restores_text(
    spark, sample_dir, labelled
):
    counts = index_by_doc_id(queries.token_counts(spark, sample_dir))
    round_trip = index_by_doc_id(queries.bpe_round_trip(spark, sample_dir))
    assert counts.n_tokens.equals(round_trip.n_tokens) and counts.over_limit.equals(
        counts.n_tokens > 1024
    )
    assert list(round_trip.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in labelled.text
    ]


def test_classifiers_are_accurate_on_held_out_labels(spark, sample_dir, labelled):
    quality = index_by_doc_id(queries.quality_scores(spark, sample_dir))
    assert (quality.keep == labelled.quality)[labelled.quality.notna()].mean() > 0.98
    toxicity = index_by_doc_id(queries.toxicity_scores(spark, sample_dir))
    assert list(toxicity.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labelled.index
    ]
    assert (toxicity.predicted == labelled.toxic)[
        toxicity.held_out & labelled.toxic.notna()
    ].mean() > 0.95


def test_page_texts_extracts_article_text(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_tuples(read_table(spark, sample_dir, "pages"), "page_id", "html")
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert (
        collect_tuples(
            queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_nearest_embeddings_meets_recall_threshold(spark, data_root):
    data_dir = data_root / "sf0.1"
    matrix = np.array(
        pq.read_table(data_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    scores = matrix @ matrix.T - np.diag(np.full(len(matrix), np.inf))
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(matrix), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    actual = collect_tuples(
        queries.nearest_embeddings(spark, str(data_dir)), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.93 * len(expected)


@pytest.fixture(scope="module")
def stages(spark, sample_dir) -> dict[str, DataFrame]:
    """Return the output of each stage except the last, adding a null row and conflicting columns to the input."""
    docs = read_table(spark, sample_dir, "documents")
    docs = union_by_name([docs, make_df(spark, "doc_id bigint", [(-1,)])]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        # Disable partition coalescing for the mixing stage so its output spans multiple files, as it does at scale.
        with settings_of(
            spark,
            {"spark.sql.adaptive.coalescePartitions.enabled": str(name != "mixing")},
        ):
            docs = outputs[name] = materialize(stage(spark, docs, sample_dir))
    return outputs


@pytest.fixture(scope="module")
def kept(stages, labelled) -> dict[str, pd.DataFrame]:
    """Return the labelled documents remaining after each stage, in output file order."""
    ids_by_stage = {
        name: pd.concat(map(pd.read_parquet, sorted(df.inputFiles()))).doc_id
        for name, df in stages.items()
    }
    return {
        name: labelled.loc[doc_ids[doc_ids >= 0]]
        for name, doc_ids in ids_by_stage.items()
    }


def test_stages_preserve_input_columns(stages):
    for df in stages.values():
        assert df.dtypes == stages["input"].dtypes
        assert collect_tuples(df.select(*CONFLICTING_COLUMNS).distinct()) == [
            ("mine",) * len(CONFLICTING_COLUMNS)
        ]


def test_filters_drop_toxic_and_low_quality_documents_and_keep_clean_ones(
    kept, labelled
):
    # Some low-quality documents are labelled toxic but no longer contain insults. Only the quality filter drops them.
    assert kept["toxicity"].query("toxic == 1 and quality == 1").empty
    assert len(kept["quality"].query("toxic == 1 or quality == 0")) <= 1
    assert (
        labelled.query("toxic == 0 and quality == 1")
        .index.isin(kept["quality"].index)
        .mean()
        > 0.98
    )


def test_deduplication_drops_only_near_duplicates_and_keeps_lowest_id(kept):
    shingle_sets = {
        doc_id: shingles(text, 5) for doc_id, text in kept["quality"].text.items()
    }
    for doc_id, current in shingle_sets.items():
        candidates = (
            (other_id, other)
            for other_id, other in shingle_sets.items()
            if 0.8 <= len(other) / len(current) <= 1.25
        )
        similar_ids = [
            other_id
            for other_id, other in candidates
            if 9 * len(current & other) >= 4 * (len(current) + len(other))
        ]
        assert (
            min(similar_ids) == doc_id
            if doc_id in kept["near_duplicates"].index
            else len(similar_ids) > 1
        )


def test_mix_matches_budget_and_order_is_recoverable_after_tokenization(
    spark, sample_dir, stages, kept
):
    n_words = {name: pdf.text.str.split().str.len().sum() for name, pdf in kept.items()}
    assert n_words["mixing"] == pytest.approx(
        1.5 * n_words["near_duplicates"], rel=0.02
    )
    encoded = collect_dicts(
        corpus_pipeline.tokenize(spark, stages["mixing"], sample_dir).drop("ids")
    )
    encoded.sort(key=lambda row: tuple(row["place"].values()))
    assert [row["doc_id"] for row in encoded] == list(kept["mixing"].index)
    assert all(row["decodes_exactly"] for row in encoded)


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
