from __future__ import annotations

import numpy as np

from sluice.llm import toxicity


def test_label_model_finds_accuracies_and_dependence():
    """Votes drawn from a known model: voter 1 mostly repeats voter 0."""
    rng = np.random.default_rng(2)
    truth = rng.random(40_000) < 0.15
    m = toxicity.LEXICONS + 2
    hit, false = np.linspace(0.4, 0.7, m), np.full(m, 0.01)
    votes = (rng.random((len(truth), m)) < np.where(truth[:, None], hit, false)).astype(int)
    votes[:, 1] = np.where(rng.random(len(truth)) < 0.9, votes[:, 0], votes[:, 1])
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior, single, edges = toxicity.fit_label_model(patterns, counts, 0.15)
    assert ((posterior[at.ravel()] > 0.5) == truth).mean() > 0.995
    assert np.abs(single[1][2:] - hit[2:]).max() < 0.03 and np.abs(single[0][2:] - 0.01).max() < 0.01
    assert {0, 1} in map(set, edges)


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = toxicity.document_toxicity(spark, folder).collect()
    assert len(scores) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in scores)
    truth = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    tested = [(r["predicted"], truth[r["doc_id"]]) for r in scores if r["held_out"] and r["doc_id"] in truth]
    assert np.mean([p for p, t in tested if t]) > 0.6 and np.mean([p for p, t in tested if not t]) < 0.04


def test_odd_rows(odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
    assert toxicity.toxicity_scores(odd_docs, labels).count() == odd_docs.count()
    assert {r["score"] for r in toxicity.toxicity_scores(odd_docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.toxicity_scores(no_docs, labels).count() == 0
