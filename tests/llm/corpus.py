"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.frames import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "It's 12:30, and we'll  GO.\n\n  Then   stop. ",
    "Straße ÉTÉ año İstanbul ΟΔΟΣ é 日本語のテキスト。 😀👍🏽",
    "no break  wide　\nspace\u0085   x\x1c y  z",
    "before<|endoftext|>after <|startoftext|> a \x01 nul\0byte",
    "a" * 700 + " " * 300 + "=" * 129 + "1234567890" * 20,
    "tie tie tie tie tie tie tie",
]

_SYLLABLES = "ba den ki lo mar nu pe quin ra sol ti ver wa zu an es or".split()
_FUNCTION_WORDS = "the of and to a in is it on".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words, about a third of which are common function words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_sentences: int = 8) -> str:
    """Generate sentences of random words."""
    return " ".join(
        " ".join(words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )


def mixed_texts() -> list[str | None]:
    """Return the edge-case texts, some prose, a duplicate and a very long text."""
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng) for _ in range(20)),
        EDGE_CASE_TEXTS[4],
        generate_prose(rng, 3000),
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def shingles(text: str | None, n_words: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased word n-grams. A text with at least one word but fewer than ``n_words`` is one shingle."""
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + n_words])
        for start in range(max(len(tokens) - n_words + 1, 1))
        if tokens
    }
