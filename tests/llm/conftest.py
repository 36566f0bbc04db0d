"""Small tables with odd rows, shared by the tests of text preparation."""

from __future__ import annotations

import pytest

# Made up for the tests: nulls, empty and white-space texts, repeated rows, other scripts.
ODD_TEXTS = [
    None, "", " ", "  \n ", "a  b   c ", "one two three four five six seven", "one two three four five six seven",
    "Élan  vital\n\n\nnaïve café", "日本語 テキスト", "don't <|endoftext|> stop", "x" * 5000, "word " * 3000, "tab\tand\x0bfeed", "\x00 nul \x00",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, two repeated rows, a null doc_id and columns that operators also produce."""
    rows = [(i, t, "odd", i) for i, t in enumerate(ODD_TEXTS)] + [(5, ODD_TEXTS[5], "odd", 5), (None, "one two", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, length long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def documents(spark, base):
    return spark.read.parquet(f"{base}/documents.parquet")


@pytest.fixture(scope="session")
def texts(documents):
    return {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
