from __future__ import annotations

import numpy as np
import pytest

from sluice.llm.neighbours import nearest, nearest_embeddings
from sluice.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")
# Null vectors, vectors with null or non-finite entries, empty ones and one of another length.
UNUSABLE = [(900, None), (901, []), (902, [1.0, None, 2.0, 0.0]), (903, [NAN, 1.0, 1.0, 1.0]), (904, [INF, 1.0, 1.0, 1.0]), (905, [1.0, 2.0])]


def frame(spark, rows, entry="double"):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], f"key long, v array<{entry}>, id string, vec string")


def by_hand(x: np.ndarray, k: int):
    centred = x - x.mean(0)
    e, q = np.linalg.eigh(centred.T @ centred / len(x))
    e, q = e[::-1][:k], q[:, ::-1][:, :k]
    return centred @ q / np.sqrt(e), e / np.square(centred).sum() * len(x)


def test_whitened_whole_numbers_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 12)) * np.linspace(900, 20, 12)).astype(int) + 100_000
    rows = whiten(frame(spark, [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [])], "long").repartition(7), "key", "v", 5)
    got = rows.toPandas().sort_values(["key", "component"])
    want, explained = by_hand(x.astype(float), 5)
    found = got["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert np.allclose(got["explained"][:5], explained) and got["identity_error"].max() < 1e-10 and set(got["n"]) == {300}
    assert [int(d) for d in got["deviation"][::5]] == ((300 * x - x.sum(0)) ** 2).sum(1).tolist()


def test_equal_deviations_are_all_found(spark):
    x = np.vstack([np.eye(6), -np.eye(6)])
    rows = whiten(frame(spark, [(i, v.tolist()) for i, v in enumerate(x)] + UNUSABLE), "key", "v", 4).toPandas()
    assert len(rows) == 48 and np.allclose(rows["explained"], 1 / 6) and rows["identity_error"].max() < 1e-10


def test_components_without_variance_are_left_out(spark):
    flat = [(i, [float(i), 2.0 * i, 5.0, 1.0]) for i in range(20)]
    assert {r["component"] for r in whiten(frame(spark, flat + UNUSABLE), "key", "v").collect()} == {1}
    assert whiten(frame(spark, [(i, [3.0, 4.0]) for i in range(9)]), "key", "v").count() == 0
    assert whiten(frame(spark, UNUSABLE[:2]), "key", "v").count() == 0


def exact(rows, queries, k):
    out = {}
    for i, q in queries:
        score = sorted(((-sum(a * b for a, b in zip(q, v)), j) for j, v in rows if j != i))
        out[i] = [j for _, j in score[:k]]
    return out


@pytest.mark.parametrize("tile", [8192, 7])
def test_near_rows_of_few_vectors_are_exact(spark, tile):
    rng = np.random.default_rng(5)
    rows = [(i, [float(a) for a in rng.integers(-9, 9, 4)]) for i in range(60)]
    rows += [(i, [7.0, 7.0, 7.0, 7.0]) for i in range(100, 160)]  # more copies than neighbours asked for
    rows = [r for r in rows if any(r[1])]
    queries = rows[::7] + [(500, [1.0, 0.0, 0.0, 0.0])]
    odd = UNUSABLE + [(906, [0.0] * 4), (None, [1.0] * 4)]
    found = nearest(frame(spark, rows + rows[:9] + odd), frame(spark, queries + odd), "key", "v", 5, tile=tile).orderBy("query_id", "rank").collect()
    got = {i: [r["key"] for r in found if r["query_id"] == i] for i in {r["query_id"] for r in found}}
    assert got == exact(rows, queries, 5)
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5] * len(queries)


def test_few_or_no_rows(spark):
    two = frame(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    assert sorted(map(tuple, nearest(two, two, "key", "v", 5).collect())) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    none = frame(spark, [(1, None)])
    assert nearest(none, two, "key", "v", 5).count() == 0 and nearest(two, none, "key", "v", 5).count() == 0


def test_recall_over_many_lists(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((30, 16))
    x = centres[rng.integers(0, 30, 4000)] + 0.4 * rng.standard_normal((4000, 16))
    rows = frame(spark, [(i, v.tolist()) for i, v in enumerate(x)])
    found = nearest(rows, rows.filter("key % 50 = 0"), "key", "v", 10, list_size=60).collect()
    hits = 0
    for i in range(0, 4000, 50):
        score = x @ x[i]
        score[i] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & {r["key"] for r in found if r["query_id"] == i})
    assert len(found) == 800 and hits >= 0.9 * 800


def test_nearest_embeddings(spark, sf001):
    found = nearest_embeddings(spark, sf001).toPandas()
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    x = np.stack(table["embedding"]).astype(float)
    hits = 0
    for i in np.nonzero(table["vec_id"].to_numpy() % 20 == 0)[0]:
        score = x @ x[i]
        score[i] = -np.inf
        hits += len(set(table["vec_id"][np.argsort(-score)[:20]]) & set(found["vec_id"][found["query_id"] == table["vec_id"][i]]))
    assert hits >= 0.9 * len(found) > 0
