from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import exact_dedup, line_dedup, simhash


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_match_brute_force(spark, sf001, documents):
    groups = {}
    for i, r in documents.items():
        groups.setdefault(norm(r["text"]), []).append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.document_copies(spark, sf001).collect()} == want


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    rows = exact_dedup.mark_duplicates(odd_docs.repartition(5)).collect()
    assert len(rows) == odd_docs.count()
    by = {r["doc_id"]: r for r in rows}
    assert (by[2]["keep_id"], by[2]["kept"], by[1]["group_size"]) == (1, False, 2)
    assert by[4]["keep_id"] == 3 and by[5]["keep_id"] == 5  # null is empty; white space alone is one space
    assert by[None]["kept"] and by[9]["kept"] and by[9]["group_size"] == 2
    assert exact_dedup.mark_duplicates(no_docs).count() == 0


def test_site_boilerplate(spark):
    pages = [(i, "big", f"own line {i}\nfooter\n\nend {i}") for i in range(40)] + [(100 + i, "small", "footer\nx") for i in range(3)]
    pages += [(200 + i, "big", f"rare\nline {i}") for i in range(3)] + [(300, None, None), (301, None, ""), (302, "big", "footer")]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "id int, site string, text string, lines_dropped string")
    got = {r["id"]: r for r in line_dedup.drop_boilerplate(df, F.col("site")).collect()}
    assert len(got) == len(pages)
    assert got[3]["text"] == "own line 3\n\nend 3" and got[3]["lines_dropped"] == 1
    assert got[100]["text"] == "footer\nx"  # too few pages to tell
    assert got[200]["text"] == "rare\nline 0"  # 3 of 44 pages
    assert got[300]["text"] is None and got[301]["text"] == "" and got[302]["text"] == ""
    assert line_dedup.drop_boilerplate(df.limit(0), F.col("site")).count() == 0


def test_boilerplate_of_small_sites(spark):
    pages = [(i, "three", f"own {i}\nfooter") for i in range(3)] + [(10 + i, "two", f"own {i}\nfooter") for i in range(2)]
    df = spark.createDataFrame(pages, "id int, site string, text string")
    got = {r["id"]: r["lines_dropped"] for r in line_dedup.drop_boilerplate(df, F.col("site")).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 10: 0, 11: 0}


def test_copies_are_no_boilerplate(spark):
    """A text copied often keeps its lines; a short text loses the line it shares with others, however much of it that is."""
    shared = "a line that many documents of this source have in common"
    docs = [(i, f"{shared}\nown {i}") for i in range(20)] + [(100 + i, "a copied text\nof two lines") for i in range(20)]
    df = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.site_lines(spark, df, "").collect()}
    assert got == {i: (f"own {i}", len(f"own {i}")) if i < 100 else (t, len(t)) for i, t in docs}


def test_lines_common_in_a_source(spark):
    """Of a source's documents, 8 % share one line and 4 % another."""
    docs = [(i, ("common line\n" if i < 16 else "rare line\n" if i < 24 else "") + f"own {i}") for i in range(200)]
    df = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.site_lines(spark, df, "").collect()}
    assert got == {i: t.removeprefix("common line\n") for i, t in docs}


def test_page_text_has_a_line_per_block(spark):
    html = "<html><head><title>T</title><style>p{}</style><script>a='</p>';</script></head><body><!-- no --><p>one <b>bold</b></p><li>two<br>three</body>"
    row = spark.createDataFrame([(html,)], "h string").select(line_dedup.page_lines(F.col("h"))).first()
    assert [x for x in row[0].split("\n") if x] == ["T", "one bold", "two", "three"]


def test_long_pages_without_an_end(spark):
    pages = ["<" * 300_000, "<p " * 100_000, "<!-- " * 60_000, "a<script>" * 30_000, "<b>x</b> 1 < 2 <i>y</i>"]
    got = [r[0] for r in spark.createDataFrame([(h,) for h in pages], "h string").select(line_dedup.page_lines(F.col("h"))).collect()]
    assert got == ["<" * 300_000, "<p " * 100_000, "", "a", "x 1 < 2 y"]


def test_page_lines_match_a_plain_count(spark, sf001):
    """Boilerplate of every site, counted page by page."""
    from collections import Counter, defaultdict
    from urllib.parse import urlsplit

    html = {r["page_id"]: r for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    text = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", line_dedup.page_lines(F.col("html"))).collect()}
    sites = defaultdict(list)
    for i, r in html.items():
        sites[(urlsplit(r["url"]).hostname or "") if r["url"] is not None else None].append(i)
    strip, want = (lambda line: line.strip(" \t\r\x0b\x0c")), {}
    for pages in sites.values():
        lines = lambda t: {strip(x) for x in (t or "").split("\n") if strip(x)}
        count = Counter(x for i in pages for x in lines(text[i]))
        texts = Counter(x for t in {text[i] or "" for i in pages} for x in lines(t))
        common = {x for x, n in count.items() if n > 0.1 * len(pages) and texts[x] >= 3}
        for i in pages:
            want[i] = None if text[i] is None else "\n".join(x for x in text[i].split("\n") if strip(x) not in common)
    assert {r["page_id"]: r["text"] for r in line_dedup.pages_without_boilerplate(spark, sf001).collect()} == want


def plain_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(fps, bits):
    """fps: id to fingerprint."""
    root = {i: i for i in fps}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(fps)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (fps[i] ^ fps[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_near_duplicates_match_brute_force(spark, sf001, documents):
    fps = {i: plain_fingerprint(r["text"]) for i, r in documents.items()}
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.document_groups(spark, sf001).collect()}
    groups = brute_groups(fps, 2)
    assert got == {i: (fps[i], groups[i]) for i in fps}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    by = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == odd_docs.count()
    assert by[1] == by[2] == 1 and by[3] == by[4] == by[5] == 3 and by[6] == by[7] == 6
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] or -1) for r in kept.collect()) == [-1, 1, 3, 6, 8, 9]


def test_groups_from_spark_operations_alone(spark, sf001, odd_docs):
    """The same fingerprints and groups as with Python workers, of which the plans have none."""
    copies = spark.createDataFrame([(10**6 + i, "a text with  COPIES\nÀ" if i < 30 else None if i < 32 else "two words") for i in range(34)], "doc_id long, text string")
    for docs in (spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(copies), odd_docs.select("doc_id", "text")):
        found = simhash.sql_grouped(docs, "doc_id", "text").select("doc_id", "fp", "component_id", "root")
        want = simhash.grouped(docs, "doc_id", "text").select(found.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_boilerplate_needs_no_python_workers(spark, monkeypatch):
    """Near copies count once without a Python function on the executors."""
    def refuse(*args, **kwargs):
        raise AssertionError("a Python function was applied to rows")

    monkeypatch.setattr(F, "pandas_udf", refuse)
    monkeypatch.setattr(type(spark.range(1)), "mapInPandas", refuse)
    pages = [(i, "s", f"own {i}\nfooter") for i in range(5)]
    df = spark.createDataFrame(pages, "id int, site string, text string")
    got = line_dedup.drop_boilerplate(df, F.col("site"), near_copies_once=True).collect()
    assert {r["text"] for r in got} == {f"own {i}" for i in range(5)}


def test_one_row_of_each_group_stays(spark):
    """Made-up rows: an id with two texts, repeats of a kept row, and copies without an id."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (1, a), (None, a), (None, c), (None, c)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c)], key=str)


def test_links_descend_to_nodes_that_fit(spark):
    """Small nodes force the joins down the trie; chains of near fingerprints make one group."""
    rng = random.Random(5)
    fps = {rng.getrandbits(64) for _ in range(150)}
    for f in list(fps)[:60]:
        for _ in range(rng.randint(1, 6)):
            f ^= 1 << rng.randrange(64)
            f ^= 1 << rng.randrange(64)
            fps.add(f)
    fps |= {0, 1, 3, 2**64 - 1}
    rows = spark.createDataFrame([(int(np.uint64(f).astype(np.int64)),) for f in fps], "fp long").checkpoint()
    found = simhash.components(simhash.links(rows, 2, node_size=20)).collect()
    unsigned = lambda x: x % 2**64
    got = {f: f for f in fps} | {unsigned(r["node"]): unsigned(r["root"]) for r in found}
    want = brute_groups({f: f for f in fps}, 2)
    parts = lambda groups: {frozenset(f for f in fps if groups[f] == g) for g in set(groups.values())}
    assert parts(got) == parts(want)


def test_trie_join_finds_each_pair_once():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 2**12, 900).astype(np.uint64) << np.uint64(50))
    pairs = [(int(x), int(y)) for i, j in simhash.trie_join(a, a, 2, True) for x, y in zip(i, j)]
    want = {(int(x), int(y)) for x in a for y in a if x < y and (int(x) ^ int(y)).bit_count() <= 2}
    assert len(pairs) == len(set(pairs)) and set(pairs) == want
