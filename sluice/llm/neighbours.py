"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Vectors are divided by the largest length and get one more entry that makes them
unit vectors, so the nearest ones are those with the largest inner product. A
sample is halved again and again into equal parts; the centres of the parts head
posting lists. A vector near a border goes to several lists. Centres are searched
through a graph in memory. A query reads every list whose centre is at most
``reach`` times as far as the nearest: few lists where vectors form clusters, and
many where they hardly do. It reads its nearest lists first. From the others only
rows are taken that are better than the last of those found there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import join_light, read, stored
from .vectors import common_length, matrix, usable

# Vectors that the centres are fitted on, about; vectors of a list before replication; lists that a vector goes to at most.
SAMPLE = 50_000
LIST_SIZE = 256
REPLICAS = 4
# Distances, as multiples of that to the nearest centre, up to which a vector joins and a query reads a list.
CLOSURE = 1.2
REACH = 1.12
# Lists that a query reads before the others.
FIRST = 4
# Vectors and queries of a list that meet in one task, at most.
TILE = 8_192

# Links of a centre to its nearest ones, centres where a walk starts, and the nearest ones seen that it always goes on from.
LINKS, SEEDS, WIDTH = 16, 8, 16
# Rows of a batch that a task hands back.
OUT = 10_000


class CentreGraph:
    """Unit-sphere centres, each linked to its nearest ones and a few random ones."""

    def __init__(self, centres: np.ndarray):
        self.centres, self.norms = centres, np.square(centres).sum(1)
        n = len(centres)
        near = min(LINKS, n - 1)
        links = np.empty((n, near), np.int64)
        for i in range(0, n, 1024):
            far = self.norms - 2 * centres[i : i + 1024] @ centres.T
            far[np.arange(len(far)), i + np.arange(len(far))] = np.inf
            links[i : i + 1024] = np.argpartition(far, near - 1, axis=1)[:, :near] if near else 0
        self.links = np.hstack([links, np.random.default_rng(1).integers(0, n, (n, 4))])

    def search(self, points: np.ndarray, reach: float) -> np.ndarray:
        """Squared distances from unit ``points`` to the centres found, infinite for the others.

        The walk goes on from the nearest centres seen and from all within ``reach``.
        """
        n = len(self.centres)
        far, open_ = np.full((len(points), n), np.inf), np.ones((len(points), n), bool)
        seeds = np.linspace(0, n - 1, min(SEEDS, n)).astype(int)
        far[:, seeds] = 1 + self.norms[seeds] - 2 * points @ self.centres[seeds].T
        width = min(WIDTH, n)
        while True:
            limit = np.maximum(np.partition(far, width - 1, axis=1)[:, width - 1], far.min(1) * reach**2)
            i, at = np.nonzero(open_ & (far <= limit[:, None]) & np.isfinite(far))
            if not len(i):
                return far
            open_[i, at] = False
            new = np.zeros(far.shape, bool)
            new[np.repeat(i, self.links.shape[1]), self.links[at].ravel()] = True
            i, at = np.nonzero(new & np.isinf(far))
            far[i, at] = 1 + self.norms[at] - 2 * np.einsum("ij,ij->i", points[i], self.centres[at])


def balanced_centres(sample: np.ndarray, size: int) -> np.ndarray:
    """Centres of parts of up to ``size`` sample points: each part is halved where its two means are equally far, or as near to it as halves allow."""
    rng, centres, parts = np.random.default_rng(0), [], [np.arange(len(sample))]
    while parts:
        part = parts.pop()
        points = sample[part]
        if len(part) <= size:
            centres.append(points.mean(0))
            continue
        means = points[rng.choice(len(part), 2, replace=False)]
        for _ in range(8):
            order = np.argsort(points @ (means[0] - means[1]), kind="stable")
            halves = np.array_split(order, 2)
            means = np.stack([points[h].mean(0) for h in halves])
        parts += [part[h] for h in halves]
    return np.stack(centres)


def _unit(x: np.ndarray, longest: float | None) -> np.ndarray:
    """Vectors as points on the unit sphere: rows with an entry for the length they lack, or queries, whose length does not matter."""
    x = x.astype(np.float64)
    if longest is None:
        return np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros((len(x), 1))])
    x /= longest
    return np.hstack([x, np.sqrt(np.clip(1 - np.square(x).sum(1, keepdims=True), 0, None))])


def _listed(batches: Iterator[pa.RecordBatch], graph: CentreGraph, longest: float | None, reach: float, most: int, others: bool) -> Iterator[pa.RecordBatch]:
    """A row for each list within reach of a vector or query: of its nearest ``most``, and, not marked as ``near``, of the ``others``."""
    for batch in batches:
        for start in range(0, batch.num_rows, step := max(1, 4_000_000 // len(graph.centres))):
            part = batch.slice(start, step)
            far = graph.search(_unit(matrix(part.column("vec")), longest), reach)
            last = min(most, far.shape[1]) - 1
            near = far <= np.partition(far, last, axis=1)[:, last : last + 1]
            row, at = np.nonzero((far <= far.min(1, keepdims=True) * reach**2) & (near | others))
            for i in range(0, len(row), OUT):
                r, a = row[i : i + OUT], at[i : i + OUT]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(r)) for c in part.columns), pa.array(a), pa.array(near[r, a])], [*part.schema.names, "list", "near"])


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a list for each query that reads it, without those below the query's ``floor``."""
    empty = pd.DataFrame({"query_id": [], "query": [], "id": [], "score": []})
    if not len(queries) or not len(rows):
        return empty
    x, ids = np.stack(rows["vec"]).astype(np.float64), rows["id"].to_numpy()
    found = []
    for start in range(0, len(queries), step := max(1, 4_000_000 // len(x))):
        part = queries.iloc[start : start + step]
        q, own = np.stack(part["vec"]).astype(np.float64), part["id"].to_numpy()
        score = q @ x.T
        score[own[:, None] == ids] = -np.inf
        last = np.partition(score, -k, axis=1)[:, -k] if k < len(x) else np.full(len(q), -np.inf)
        last = np.maximum(last, part["floor"].to_numpy(np.float64))
        # The product's last digits depend on a row's place. So all close calls are scored again, one like another.
        least = np.where(np.isfinite(last), last - 1e-9 * np.abs(last), np.finfo(float).min)
        i, j = np.nonzero(score >= least[:, None])
        exact = (q[i] * x[j]).sum(1)
        order = np.lexsort((ids[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < k
        i, j = i[kept], j[kept]
        found.append(pd.DataFrame({"query_id": own[i], "query": part["query"].to_numpy()[i], "id": ids[j], "score": exact[kept]}))
    return pd.concat(found)


def _tiled(rows: DataFrame, own: str, other: str, tiles: DataFrame) -> DataFrame:
    """Rows of each list dealt into its number of tiles ``own``, with a copy for each tile of the other side."""
    mine = F.pmod(F.xxhash64("id", "query"), F.col(own)).cast("int")
    return rows.join(F.broadcast(tiles), "list").withColumns({own: mine, other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))})


def nearest(
    rows: DataFrame, queries: DataFrame, id_col: str, vec_col: str, k: int, *, reach: float = REACH, list_size: int = LIST_SIZE, tile: int = TILE
) -> DataFrame:
    """For each query its ``k`` rows with the largest inner product found: ``query_id``, ``rank`` from 1, the row's id and ``score``.

    ``rows`` and ``queries`` have whole-number ids and vectors. A row with the
    query's own id is no neighbour of it. Equal scores rank by id. Vectors that are
    null or zero, hold null or non-finite entries or differ in length from most take
    no part, nor do rows without an id. A row that repeats id and vector counts once;
    queries that share an id but not a vector are answered each. Other columns are
    ignored.
    """
    spark = rows.sparkSession

    def taken(side: DataFrame) -> DataFrame:
        side = usable(side.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("vec")), "vec")
        return side.filter(F.col("id").isNotNull() & F.exists("vec", lambda x: x != 0)).withColumn("query", F.xxhash64("vec"))

    rows, queries = taken(rows), taken(queries)
    d = common_length(rows, "vec")
    # Of equal vectors only those with the smallest ids can be among the k best.
    same = F.dense_rank().over(Window.partitionBy("vec").orderBy("id"))
    rows = stored(rows.filter(F.size("vec") == d).withColumn("same", same).filter(F.col("same") <= k + 1).drop("same").dropDuplicates(["id", "query"]))
    queries = queries.filter(F.size("vec") == d).dropDuplicates(["id", "query"])
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    n, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not n:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    sample = rows.filter(F.pmod(F.xxhash64("id", "query"), F.lit(n)) < SAMPLE).select("vec").toPandas()["vec"]
    sample = _unit(np.stack(sample) if len(sample) else np.ones((1, d)), longest)
    graph = CentreGraph(balanced_centres(sample, max(4, max(list_size, 2 * k) * len(sample) // n)))
    schema = f"id long, vec {rows.schema['vec'].dataType.simpleString()}, query long, list long, near boolean"
    listed = stored(rows.mapInArrow(partial(_listed, graph=graph, longest=longest, reach=CLOSURE, most=REPLICAS, others=False), schema).drop("near"))
    asked = stored(queries.mapInArrow(partial(_listed, graph=graph, longest=None, reach=reach, most=FIRST, others=True), schema))

    def best(asked: DataFrame) -> DataFrame:
        count = lambda side, name: side.groupBy("list").agg(F.ceil(F.count("*") / tile).cast("int").alias(name))
        tiles = count(listed, "a").join(count(asked, "b"), "list")  # a row for each list
        keys = ["list", "a", "b"]
        pairs = _tiled(asked, "b", "a", tiles).groupBy(*keys).cogroup(_tiled(listed, "a", "b", tiles).groupBy(*keys))
        return pairs.applyInPandas(lambda q, x: _best(q, x, k), "query_id long, query long, id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        found = found.repartition("query_id", "query").groupBy("query_id", "query", "id").agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    none = F.lit(float("-inf"))
    first = stored(ranked(best(asked.filter("near").withColumn("floor", none))).drop("rank"))
    floors = stored(first.groupBy(F.col("query_id").alias("id"), "query").agg(F.when(F.count("*") == k, F.min("score")).alias("floor")))
    others = join_light(asked.filter("not near"), floors, ["id", "query"], "left").withColumn("floor", F.coalesce("floor", none))
    return ranked(first.union(best(others))).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = read(spark, source_dir, "embeddings")
    return nearest(rows, rows.filter("vec_id % 20 = 0"), "vec_id", "embedding", 20)
