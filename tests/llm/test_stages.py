"""The stages of the corpus pipeline, alone and in a row."""

from __future__ import annotations

import pytest

import corpus_pipeline

CLASHES = ["digest", "bad_id", "key_id", "key_digest", "copies", "copy", "mix_id", "id", "doc", "text_digest", "host", "first", "n", "part", "stays"]
KEEPING = [stage for stage in corpus_pipeline.STAGES if stage[0] != "SentencePiece encoding and decoding"]


def words(i: int, n: int = 60) -> str:
    return " ".join(f"w{(i * 7919 + j * j * 31) % 5003}" for j in range(n))


@pytest.mark.parametrize("stage", [f for _, f in KEEPING], ids=[n for n, _ in KEEPING])
def test_other_columns_pass_through(spark, sf001, stage):
    rows = [(i, words(i), "en", "s", 0, *[f"{c} {i}" for c in CLASHES]) for i in range(30)] + [(30, words(3), "en", "s", 0, *CLASHES), (None, None, None, None, None, *[None] * len(CLASHES))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES))
    kept = stage(spark, docs, sf001)
    assert kept.columns == docs.columns
    found = {r["doc_id"]: r for r in kept.collect()}
    assert len(found) >= 20
    for i, r in found.items():
        assert i is None or [r[c] for c in CLASHES] == ([f"{c} {i}" for c in CLASHES] if i < 30 else CLASHES)


def test_near_copies_keep_one_full_text(spark, sf001):
    """Near copies that make up 8 % of a source: one stays, with all its lines."""
    lines = "\n".join(words(1000 + k, 12) for k in range(20))
    docs = [(i, words(i)) for i in range(184)] + [(500 + i, f"{lines}\nnumber {i}") for i in range(16)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, sf001)
    copies = [r["text"] for r in docs.filter("doc_id >= 500").collect()]
    assert 1 <= len(copies) < 8 and all(t.startswith(lines) for t in copies)


def test_the_whole_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tokens = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows = tokens.collect()
    assert rows and {r["doc_id"] for r in rows} < {r["doc_id"] for r in documents.select("doc_id").collect()}
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in rows)
