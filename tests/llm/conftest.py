from __future__ import annotations

import os

import pytest

# Python workers import the package from here.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, part string, spans string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and very long texts, copies, null ids and sources, and columns named like operators' own."""
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    rows = [
        (1, "the quick brown fox jumps over the lazy dog and runs", "en", "a"), (2, "the  quick brown\nfox jumps over the lazy dog and runs", "en", "a"),
        (3, None, None, None), (4, "", "en", "b"), (5, " \t\n", "en", "b"), (6, long, "en", "a"), (7, long + " end", "de", "c"), (8, "one", None, "c"),
        (9, "日本語 ☃  x y", "ja", "c"), (9, "日本語 ☃  x y", "ja", "c"), (None, "no id here at all", "en", "a"),
    ]
    return spark.createDataFrame([(i, t, l, s, len(t or ""), "clash", "clash", "clash") for i, t, l, s in rows], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    """The documents of the test tables, as rows in memory."""
    return {r["doc_id"]: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
