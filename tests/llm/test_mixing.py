from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.llm import mixing


def water_level(sizes, weights, budget, limit):
    """Targets by bisection."""
    low, high = 0.0, budget + 1
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(min(limit * s, mid * w) for s, w in zip(sizes, weights)) < budget else (low, mid)
    return [min(limit * s, low * w) for s, w in zip(sizes, weights)]


def test_mix_meets_its_targets(spark, sf001, documents):
    rows = mixing.document_mix(spark, sf001).collect()
    again = mixing.document_mix(spark, sf001).collect()
    assert sorted(rows) == sorted(again) and len(rows) == len(documents)
    size = {i: len((r["text"] or "").encode().split()) for i, r in documents.items()}
    names = sorted({r["source"] for r in documents.values()}, key=lambda s: (s is None, s))
    total = {s: sum(size[i] for i, r in documents.items() if r["source"] == s) for s in names}
    want = dict(zip(names, water_level(list(total.values()), [(5, 2, 1)[i % 3] for i in range(len(names))], sum(total.values()), 3)))
    taken = dict.fromkeys(names, 0)
    for r in rows:
        s = documents[r["doc_id"]]["source"]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], total[s]) and r["target"] == pytest.approx(want[s])
        assert r["taken"] <= 3 * r["size"] and r["taken"] % max(1, r["size"]) == 0
        taken[s] += r["taken"]
    longest = max(size.values())
    assert all(abs(taken[s] - want[s]) <= longest for s in names)
    assert sum(taken.values()) <= sum(total.values()) < sum(taken.values()) + longest


def test_a_small_source_runs_out(spark):
    docs = spark.createDataFrame([(i, "a" if i < 3 else "b", 10) for i in range(100)] + [(100, None, 0), (None, None, None)], "doc_id long, source string, size long")
    rows = {r["doc_id"]: r for r in mixing.mix(docs).collect()}
    assert all(rows[i]["copies"] == 3 and rows[i]["target"] == 90 for i in range(3))
    assert sum(rows[i]["copies"] for i in range(3, 100)) == 91 and len(rows) == 102


def test_mixing_odd_rows(odd_docs, no_docs):
    got = mixing.mixed_documents(odd_docs)
    assert got.columns == odd_docs.columns
    assert {r["doc_id"] for r in got.collect()} <= {r["doc_id"] for r in odd_docs.collect()}
    assert mixing.mixed_documents(no_docs).count() == 0
