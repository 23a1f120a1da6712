from __future__ import annotations

import hashlib
import random

import pytest

from sluice.llm import pieces


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())


def test_documents_encode_like_the_library(spark, sf001, documents, library):
    got = {r["doc_id"]: tuple(r[1:]) for r in pieces.document_tokens(spark, sf001).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, r in documents.items():
        ids = library.encode(r["text"] or "", add_eos=True)
        assert got[i] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))), i


def test_odd_texts_encode_like_the_library(library):
    encoder = pieces.PieceEncoder(pieces.model_bytes())
    rng = random.Random(3)
    texts = ["", " ", "a", "☃🎉", "\x00", "▁ ▁", "é", "�", "%%%%%%%", "rrrrrrr", "x" * 5000, " " * 99 + "x", "x" + " " * 99]
    texts += ["".join(rng.choice("abcdeorst   \n\tABCé漢ñ01234....===-(({{__;:'%%$$##&&") for _ in range(rng.randint(1, 80))) for _ in range(4000)]
    for t in texts:
        assert encoder.encode(t).tolist() == library.encode(t, add_eos=True), t


def test_odd_rows(odd_docs, no_docs, library):
    clash = odd_docs.withColumnRenamed("part", "ids")
    got = pieces.with_tokens(clash, pieces.model_bytes())
    assert got.columns == [c for c in clash.columns if c != "ids"] + ["ids", "decoded"]
    for r in got.collect():
        assert r["ids"] == library.encode(r["text"] or "", add_eos=True) and r["decoded"] == library.decode(r["ids"])
    assert pieces.with_tokens(no_docs, pieces.model_bytes()).count() == 0
