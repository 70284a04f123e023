"""Small documents that the text operators must all survive.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, doc string, score double"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank, one-word and very long texts, copies and repeated rows."""
    texts = ["", None, " \t\n ", "word", prose(1, 40), prose(1, 40).replace(" ", " \n"), prose(2, 30_000), prose(3, 60), "ünï ✓ 漢字 🙂 x"]
    rows = [(i, t, "en", "ab"[i % 2], 1) for i, t in enumerate(texts)]
    rows += [(4, texts[4], "en", "a", 1)] * 3 + [(None, texts[7], None, None, None), (None, None, None, None, None), (7, "same id, other text", "en", "c", 1)]
    return [(*r, "clash", "clash", 0.5) for r in rows]


@pytest.fixture()
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
