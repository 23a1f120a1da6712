"""Secrets in texts: known forms, and strings that are random by a battery of tests.

Passwords in assignments, access keys and long hexadecimal strings are found by
their form. Other strings are tested for randomness. Text, names and counters
use some characters more than others, stay within one class of characters, and
have neighbours that resemble each other; a string is a secret only if it is
too even, too varied and too uncorrelated for that. Short strings can look
random by chance, so the limit is set for each length such that few of the
strings reported are expected to be false.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")

# Strings to test: a run of these characters with a letter and a digit, this long.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
# Encodings from the narrowest alphabet to the widest, with how often two characters of structured text in it agree.
ENCODINGS = (
    ("0123456789abcdef", 0.13), ("0123456789ABCDEF", 0.13), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.09),
    ("0123456789abcdefghijklmnopqrstuvwxyz", 0.07), ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.07),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=", 0.06),
)
# Structured strings change between digits, capitals and small letters at most so often, and their neighbours correlate at least so much.
CHANGES, CORRELATION = 0.2, 0.5
# Share of the reported random strings that may be false, and the steps of a factor of ten in p at which limits are set.
FALSE_SHARE = 0.1
STEPS = 10


def _below(z: float) -> float:
    """Probability that a standard normal value is below z."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def p_structured(s: str) -> float:
    """How likely a structured string of this length and encoding looks as random as this one: the largest p of three tests."""
    alphabet, agree = next(((a, p) for a, p in ENCODINGS if set(s) <= set(a)), ENCODINGS[-1])
    n, k = len(s), len(alphabet)
    codes = np.array([alphabet.index(c) for c in s], float)
    counts = np.unique(codes, return_counts=True)[1]
    chi = k / n * float((counts**2).sum()) - n  # against equal shares of all characters
    excess = (n - 1) * (k * agree - 1)
    uniform = _below((chi - (k - 1) - excess) / math.sqrt(2 * (k - 1) + 4 * excess))
    kind = np.array([c.isdigit() + 2 * c.isupper() for c in s])
    changes = int((kind[1:] != kind[:-1]).sum())
    runs = _below(((n - 1) * CHANGES - changes + 0.5) / math.sqrt((n - 1) * CHANGES * (1 - CHANGES)))
    spread = codes.std()
    r = float(((codes[1:] - codes.mean()) * (codes[:-1] - codes.mean())).mean() / spread**2) if spread else 1.0
    serial = _below((math.atanh(min(abs(r), 0.999)) - math.atanh(CORRELATION)) * math.sqrt(n - 3))
    return max(uniform, runs, serial)


def find_spans(text: str | None) -> list[tuple[int, int, int, float]]:
    """Spans (start, end, kind, p) in code points, the end exclusive; p is 0 for known forms.

    Strings that overlap a known form are not tested.
    """
    text = text or ""
    low = text.lower()
    spans = [(*m.span(), 0, 0.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if any(k in low for k in KEYWORDS) else []
    spans += [(*m.span(), 1, 0.0) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(*m.span(), 2, 0.0) for m in HEX.finditer(text)]
    known, found, ends, i = sorted(spans), [], 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(known) and known[i][0] < m.end():
            ends, i = max(ends, known[i][1]), i + 1
        if ends <= m.start():  # how far all known forms reach that begin before its end
            found.append((*m.span(), 3, p_structured(m[0])))
    return sorted(spans + found)


def _length_class(start: Column, end: Column) -> Column:
    """Lengths that are judged together: two classes for each doubling."""
    return F.floor(F.log2(end - start) * 2).cast("int")


def _strength(p: Column) -> Column:
    """Evidence against a structured string in whole steps: p is at most 10 ** (-strength / STEPS)."""
    return F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * STEPS).cast("int")


def _digest(s: str) -> int:
    return int.from_bytes(hashlib.blake2b(s.encode(), digest_size=8).digest(), "big", signed=True)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, its secrets in order as structs of start, end, kind and p.

    ``kind`` is the place in ``KINDS``. Null and empty texts have none.
    """

    @F.pandas_udf("array<struct<start:int,end:int,kind:int,p:double,digest:bigint>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(start=a, end=b, kind=k, p=p, digest=_digest(t[a:b]) if KINDS[k] == "random" else 0) for a, b, k, p in find_spans(t)])

    rows = stored(docs.select(F.col(id_col), spans(F.col(text_col)).alias("spans")))
    # Benjamini-Hochberg within each class of lengths, on p rounded up to a step, so that only counts are gathered.
    # Each different string counts once, however many texts repeat it.
    tested = rows.select(F.explode("spans").alias("s")).select("s.*").filter(f"kind = {KINDS.index('random')}")
    strings = tested.select(_length_class(F.col("start"), F.col("end")).alias("c"), _strength(F.col("p")).alias("g"), "digest").distinct()
    counts = strings.groupBy("c", "g").agg(F.count("*").alias("n")).collect()
    limits = {}
    for c in {r["c"] for r in counts}:
        mine = sorted(((r["g"], r["n"]) for r in counts if r["c"] == c), reverse=True)
        total, upto = sum(n for _, n in mine), 0
        for g, n in mine:
            upto += n
            if 10 ** (-g / STEPS) <= FALSE_SHARE * upto / total:
                limits[c] = g
    bounds = F.create_map(*[F.lit(v) for c, g in limits.items() for v in (c, g)]) if limits else F.create_map().cast("map<int,int>")
    random = lambda x: F.coalesce(_strength(x["p"]) >= F.element_at(bounds, _length_class(x["start"], x["end"])), F.lit(False))
    found = F.filter("spans", lambda x: (x["kind"] != KINDS.index("random")) | random(x))
    return rows.withColumn("spans", F.transform(found, lambda x: x.dropFields("digest")))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    rows = secret_spans(read(spark, source_dir, "documents"))
    name = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(name, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
    placed = F.array_sort(F.col("spans"), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]))
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long")
    return rows.withColumn("spans", placed).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda x: x["kind"] < 3)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
