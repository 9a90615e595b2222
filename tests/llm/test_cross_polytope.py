"""Nearest vectors against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regscope.llm import cross_polytope as cp


def test_hadamard_transform_keeps_lengths_and_is_its_own_inverse():
    x = np.random.default_rng(1).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(cp.hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(cp.hadamard(cp.hadamard(x)), x)


def nearest(ids, x, query, k):
    scores = [(-float((x[query] * y).sum()), i) for i, y in zip(ids, x) if i != ids[query]]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [3.0, 4.0]), (4, [5.0]), (5, [-1.0, 0.5]), (3, [3.0, 4.0]),
            (10, None), (11, []), (12, [0.0, 0.0]), (13, [float("nan"), 1.0]), (14, [None, 1.0]), (15, [float("inf"), 1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, key int, ids string")
    got = cp.nearest_vectors(table, F.col("vec_id") % 2 == 0, k=3).orderBy("query_id", "rank").collect()
    x = np.array([[1, 0], [1, 0], [1, 0], [3, 4], [5, 0], [-1, 0.5]], dtype=float)
    assert [tuple(r) for r in got] == [(q, n + 1, i, s) for q in (0, 2, 4) for n, (i, s) in enumerate(nearest(range(6), x, q, 3))]
    assert cp.nearest_vectors(table.limit(0), F.lit(True)).isEmpty()
    assert cp.nearest_vectors(table.where("vec_id = 0"), F.lit(True)).isEmpty()


@pytest.mark.parametrize("crowded", [False, True])
def test_recall_over_clusters_of_vectors_of_any_length(spark, monkeypatch, crowded):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 24))
    x = (centres[rng.integers(0, 60, 6000)] + 0.3 * rng.normal(size=(6000, 24))) * rng.uniform(0.7, 1.0, (6000, 1))
    x[:2000] = x[0]
    # Cells are small enough here for several of them, and in the second case they are split as well.
    monkeypatch.setattr(cp, "CELL", 100)
    monkeypatch.setattr(cp, "GROUP_ROWS", 200 if crowded else 2000)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(6000), "embedding": list(x)})).repartition(4)
    got: dict[int, list] = {}
    for r in cp.nearest_vectors(table, F.col("vec_id") % 50 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = {q: nearest(range(6000), x, q, 10) for q in range(0, 6000, 50)}
    assert {q: i for q, i in got.items() if q < 2000} == {q: i for q, i in want.items() if q < 2000}
    assert all(len(got[q]) == 10 for q in want)
    assert np.mean([i in dict(got[q]) for q in want for i, _ in want[q]]) >= 0.9
