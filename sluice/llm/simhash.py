"""Near duplicates by SimHash: texts whose fingerprints differ in few bits form a group.

Fingerprints are looked up against each other by a self-join of their binary
trie. Pairs of nodes are traversed together, the differing bits on the way down
are added up, and a pair is dropped as soon as it exceeds the allowed distance.
The top of the trie is traversed with Spark joins until two nodes fit a task;
tasks traverse the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import join_light, read, stored, whole, words

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Fingerprints of a trie node that a task takes whole (0.25 MB), and levels the joins descend at a time.
NODE_SIZE = 32_768
LEVELS = 2
# Rows with one fingerprint above which they are not gathered in one task.
FREQUENT = 1_000
# Node pairs or links a task holds at once.
CHUNK = 500_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit number; a text without words has 0.

    ASCII letters count in lower case and ASCII white space separates words. A
    text shorter than a shingle is one shingle. A bit is set where more than
    half of the shingles' hashes have it.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, shingles)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds ``fp``, the fingerprint of the whole text."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return docs.withColumn("fp", fingerprints(F.col(text_col)))


def with_sql_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The same ``fp`` from Spark's own operations, for jobs that do without Python workers.

    Each shingle is a row, and 32 sums count the 64 bits, two in the halves of each. Copies of a
    text don't change which bits most of its shingles have, so each part of the input counts its
    own and any of the results will do.
    """
    digest, half = F.unhex(F.md5(F.coalesce(text_col, F.lit("")))), F.lit(2**32 - 1)
    split = words(F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (shingle_words - 1), F.lit(1)))
    shingles = F.transform(starts, lambda i: F.array_join(F.slice("words", i, shingle_words), " "))
    rows = docs.select(digest.alias("digest"), F.spark_partition_id().alias("part"), split.alias("words")).filter(F.size("words") > 0)
    hashes = rows.select("digest", "part", F.explode(shingles).alias("shingle")).select("digest", "part", F.xxhash64("shingle").alias("h"))
    pair = lambda b: F.shiftrightunsigned("h", b).bitwiseAND(F.lit(2**32 + 1))
    sums = hashes.groupBy("digest", "part").agg(F.count("*").alias("n"), *[F.sum(pair(b)).alias(f"ones{b}") for b in range(32)])
    fp = F.lit(0).cast("long")
    for b in range(32):
        for ones, bit in ((F.col(f"ones{b}").bitwiseAND(half), b), (F.shiftrightunsigned(f"ones{b}", 32), b + 32)):
            fp = fp.bitwiseOR(F.when(2 * ones > F.col("n"), F.lit(2**bit if bit < 63 else -(2**63))).otherwise(F.lit(0)).cast("long"))
    found = stored(sums.select("digest", fp.alias("fp")).groupBy("digest").agg(F.first("fp").alias("found_fp")).withColumnRenamed("digest", "found_digest"))
    joined = join_light(docs.select("*", digest.alias("text_digest")), found, F.col("text_digest") == F.col("found_digest"), "left")
    return joined.withColumn("fp", F.coalesce("found_fp", F.lit(0))).drop("text_digest", "found_digest", "found_fp")


def trie_join(a: np.ndarray, b: np.ndarray, max_bits: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs from two sorted arrays that differ in at most ``max_bits`` bits; ``same``: of one array with itself, each pair once.

    A trie node is a range of a sorted array. A frontier holds pairs of nodes
    and the bits they differ in so far.
    """
    zero = np.zeros(1, np.int64)
    stack = [(63, zero, zero + len(a), zero, zero + len(b), zero)]
    while stack:
        bit, a0, a1, b0, b1, differ = stack.pop()
        if len(a0) > CHUNK:
            half = len(a0) // 2
            stack += [(bit, *(x[:half] for x in (a0, a1, b0, b1, differ))), (bit, *(x[half:] for x in (a0, a1, b0, b1, differ)))]
            continue
        few = (a1 - a0) * (b1 - b0) <= 8
        if few.any():
            wide = (b1 - b0)[few]
            n = (a1 - a0)[few] * wide
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i, j = np.repeat(a0[few], n) + k // np.repeat(wide, n), np.repeat(b0[few], n) + k % np.repeat(wide, n)
            near = (np.bitwise_count(a[i] ^ b[j]) <= max_bits) & ((i < j) if same else True)
            yield a[i[near]], b[j[near]]
            a0, a1, b0, b1, differ = (x[~few] for x in (a0, a1, b0, b1, differ))
        if not len(a0):
            continue
        one, above = np.uint64(1 << bit), np.uint64(2**64 - 2 ** (bit + 1))
        am = np.clip(np.searchsorted(a, a[a0] & above | one), a0, a1)
        bm = np.clip(np.searchsorted(b, b[b0] & above | one), b0, b1)
        mirrored = same & (a0 == b0)  # a node with itself: its children meet once
        children = [(a0, am, b0, bm, differ), (am, a1, bm, b1, differ), (a0, am, bm, b1, differ + 1), (am, np.where(mirrored, am, a1), b0, bm, differ + 1)]
        joined = [np.concatenate(x) for x in zip(*children)]
        live = (joined[0] < joined[1]) & (joined[2] < joined[3]) & (joined[4] <= max_bits)
        stack.append((bit - 1, *(x[live] for x in joined)))


def stars(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same groups as the given links, as one link from each member to its group's first member."""
    nodes, at = np.unique(np.concatenate([x, y]), return_inverse=True)
    i, j = at[: len(x)], at[len(x) :]
    first = np.arange(len(nodes))
    while True:
        least = np.minimum(first[i], first[j])
        new = first.copy()
        for ends in (i, j, first[i], first[j]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == first).all():
            break
        first = new
    member = first != np.arange(len(nodes))
    return nodes[member], nodes[first[member]]


def _links_of_nodes(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for same, a, b in zip(batch["same"], batch["a_fps"], batch["b_fps"]):
            a, b = (np.sort(np.asarray(x, np.int64).view(np.uint64)) for x in (a, b))
            x = y = np.empty(0, np.uint64)
            for i, j in trie_join(a, b, max_bits, same):
                x, y = np.concatenate([x, i]), np.concatenate([y, j])
                if len(x) > CHUNK:
                    x, y = stars(x, y)
            x, y = stars(x, y)
            yield pd.DataFrame({"a": x.view(np.int64), "b": y.view(np.int64)})


def _node(fp: Column, depth: int) -> Column:
    return F.shiftrightunsigned(fp, 64 - depth) if depth else F.lit(0).cast("long")


def links(fps: DataFrame, max_bits: int = MAX_BITS, node_size: int = NODE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that join all different fingerprints within ``max_bits`` of each other into the right groups.

    ``fps`` is a stored table of different non-null values ``fp``. The links of
    a task are reduced to one per member, so a dense group adds few.
    """
    n = fps.count()
    pairs = fps.sparkSession.range(1).select(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), F.lit(n).alias("nx"), F.lit(n).alias("ny"))
    found, depth = None, 0
    while True:
        fit = F.lit(True) if depth >= 64 else F.col("nx") + F.col("ny") <= 2 * node_size
        ready = pairs.filter(fit).select("x", "y")
        ends = ready.select(F.explode(F.array("x", "y")).alias("node")).distinct()
        nodes = fps.select(_node(F.col("fp"), depth).alias("node"), "fp").join(ends, "node").groupBy("node").agg(F.collect_list("fp").alias("fps"))
        work = (
            ready.join(nodes.select(F.col("node").alias("x"), F.col("fps").alias("a_fps")), "x")
            .join(nodes.select(F.col("node").alias("y"), F.col("fps").alias("b_fps")), "y")
            .select((F.col("x") == F.col("y")).alias("same"), "a_fps", "b_fps")
        )
        level = work.mapInPandas(partial(_links_of_nodes, max_bits=max_bits), "a long, b long")
        found = level if found is None else found.union(level)
        pairs = pairs.filter(~fit)
        if depth >= 64 or pairs.isEmpty():
            return found
        depth += LEVELS
        counts = fps.groupBy(_node(F.col("fp"), depth).alias("node")).agg(F.count("*").alias("n"))
        up = F.shiftrightunsigned("node", LEVELS)
        left = counts.select(up.alias("x"), F.col("node").alias("x2"), F.col("n").alias("nx"))
        right = counts.select(up.alias("y"), F.col("node").alias("y2"), F.col("n").alias("ny"))
        pairs = stored(
            pairs.select("x", "y").join(left, "x").join(right, "y")
            .filter((F.col("x2") <= F.col("y2")) & (F.bit_count(F.col("x2").bitwiseXOR(F.col("y2"))) <= max_bits))
            .select(F.col("x2").alias("x"), F.col("y2").alias("y"), "nx", "ny")
        )


def sql_links(fps: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all different fingerprints within two bits of each other, from Spark's own operations.

    Two fingerprints are within two bits exactly if some value is within one bit of both. All
    around one value are in one group, so each is linked to the least of them.
    """
    around = F.expr("explode(concat(array(fp), transform(sequence(0, 63), b -> fp ^ shiftleft(1L, b))))")
    least = F.min("fp").over(Window.partitionBy("around"))
    return fps.select("fp", around.alias("around")).select(F.col("fp").alias("a"), least.alias("b")).filter("a != b")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links ``a``, ``b``: each linked ``node`` with the least node of its component, ``root``.

    Neighbours are handed to the least node around them, alternately among
    larger and smaller ones, until every component is a star.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    sign = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = sign(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        small = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").filter("a != b").distinct())
        after = sign(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per input row: the id, ``fp`` and ``component_id``, the smallest id of its group.

    Null and empty texts have fingerprint 0. Null ids never name a group, except
    one that has no other ids.
    """
    return grouped(docs.select(id_col, text_col), id_col, text_col, shingle_words, max_bits).select(id_col, "fp", "component_id")


def grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows with ``fp``, ``component_id`` and ``root``, a fingerprint that no other group has, in place of the text."""
    return _grouped(stored(with_fingerprint(docs, text_col, shingle_words).drop(text_col)), id_col, partial(links, max_bits=max_bits))


def sql_grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """What ``grouped`` returns for fingerprints within two bits, from Spark's own operations."""
    return _grouped(stored(with_sql_fingerprint(docs, text_col, shingle_words).drop(text_col)), id_col, sql_links)


def _grouped(rows: DataFrame, id_col: str, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    groups = stored(rows.groupBy("fp").agg(F.min(id_col).alias("least_id"), F.count("*").alias("same")))
    linked = components(link(groups.select("fp")))
    linked = stored(linked.union(linked.select("root", "root").distinct()))
    names = (
        linked.join(groups, linked["node"] == groups["fp"]).groupBy("root").agg(F.min("least_id").alias("component_id"))
        .join(linked, "root").select(F.col("node").alias("fp"), "component_id", "root")
    )
    ids = stored(groups.join(names, "fp", "left").select("fp", "same", F.coalesce("component_id", "least_id").alias("component_id"), F.coalesce("root", "fp").alias("root")))
    frequent = stored(ids.filter(F.col("same") > FREQUENT))
    others = join_light(rows, frequent.select("fp"), "fp", "left_anti").join(ids.filter(F.col("same") <= FREQUENT), "fp")
    return others.union(join_light(rows, frequent, "fp")).drop("same")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group one row stays, with the smallest ``doc_id`` if any has one.

    Rows are told apart by id and text, so texts that share an id are judged one by one.
    """
    digest = F.xxhash64("text")
    marked = stored(grouped(docs.select("doc_id", "text", digest.alias("digest")), "doc_id", "text", shingle_words, max_bits).select("doc_id", "digest", "root"))
    rows = docs.select(whole(docs), F.col("doc_id").alias("id"), digest.alias("text_digest"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")).alias("first")
    groups = stored(marked.groupBy(F.col("root").alias("group")).agg(first, F.count("*").alias("n")).filter("n > 1").select("group", "first"))
    members = join_light(marked, groups, F.col("root") == F.col("group"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    keys = stored(members.groupBy(F.col("doc_id").alias("key_id"), F.col("digest").alias("key_digest"), stays.alias("stays")).agg(F.count("*").alias("n")))
    on = F.col("id").eqNullSafe(F.col("key_id")) & (F.col("text_digest") == F.col("key_digest"))
    left = join_light(rows, stored(keys.filter("not stays")), on, "left_anti")
    repeated = stored(keys.filter("stays and n > 1"))
    if repeated.isEmpty():
        return left.select("doc.*")
    once = join_light(left, repeated, on, "left_semi").dropDuplicates(["id", "text_digest"])
    return join_light(left, repeated, on, "left_anti").union(once).select("doc.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the group of near duplicates it is in."""
    marked = near_duplicates(read(spark, source_dir, "documents"))
    return marked.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
