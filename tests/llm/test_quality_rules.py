from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from sluice.llm import quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    n = Counter(windows)
    covered = {j for i, w in enumerate(windows) if n[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_brute_force(spark, sf001, documents):
    got = quality.document_quality(spark, sf001).collect()
    assert len(got) == len(documents)
    for r in got:
        want = counts(documents[r["doc_id"]]["text"])
        assert tuple(r)[1:6] == want, r["doc_id"]
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_counts_of_odd_rows(odd_docs, no_docs):
    got = {r["doc_id"]: tuple(r["counts"])[:5] for r in quality.text_counts(odd_docs).collect()}
    assert got == {r["doc_id"]: counts(r["text"]) for r in odd_docs.collect()}
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"))
    kept = quality.keep_good(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() == 0  # all too short or repeating
    assert quality.keep_good(no_docs, labels).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 100, 0.1), (25, 10_000, 0.004), (50, 100, 0.1), (0, 0, 0.1)]
    for k, n, p in cases:
        got = spark.range(1).select(quality.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        want = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) if k < n * p else 1.0
        assert abs(got - want) < 1e-9


def test_cutoffs_reject_few_good_documents(spark):
    """Made-up signals: bad documents are full of symbols; good ones of one stratum often are, too."""
    zero = {s: 0.0 for s, _ in quality.CUTOFFS}
    rows = [("clean", zero | {"symbols_per_word": 0.0 if i % 5 else 0.9 * (i % 5 == 0) * (g == 0)}, g) for g in (0, 1) for i in range(5000)]
    rows += [("mixed", zero | {"symbols_per_word": 0.9 if i % 20 == 0 or g == 0 else 0.0}, g) for g in (0, 1) for i in range(5000)]
    rows += [("few", zero | {"symbols_per_word": 0.9 * (1 - g)}, g) for g in (0, 1) for i in range(50)] + [(None, zero, None)]
    df = spark.createDataFrame(rows, "stratum string, signals map<string,double>, good int")
    cuts = {r["stratum"]: r["cutoffs"] for r in quality.certified_cutoffs(df).collect()}
    assert set(cuts) == {"clean"} and cuts["clean"] == {"symbols_per_word": 0.5}


def test_a_few_hundred_labels_certify_a_rule(spark):
    """Made-up signals: 300 good documents of a language show that a rule loses none, but not that two rules lose few together."""
    zero = {s: 0.0 for s, _ in quality.CUTOFFS}
    rows = [("small", zero | {"symbols_per_word": 0.9 * (1 - g)}, g) for g in (0, 1) for i in range(300)]
    lossy = lambda i: {"symbols_per_word": 2.0 * (i % 80 == 0), "exclamations": 2.0 * (i % 80 == 1)}  # each 1.25 % of good documents
    rows += [("both", zero | (lossy(i) if g else {"symbols_per_word": 2.0, "exclamations": 2.0}), g) for g in (0, 1) for i in range(4000)]
    df = spark.createDataFrame(rows, "stratum string, signals map<string,double>, good int")
    cuts = {r["stratum"]: r["cutoffs"] for r in quality.certified_cutoffs(df).collect()}
    assert cuts == {"small": {"symbols_per_word": 0.5}, "both": {"symbols_per_word": 1.0}}
