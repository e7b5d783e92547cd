"""Nearest vectors against a full comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedwarden.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<double>, rank string"


def brute_force(vectors, is_query, k):
    out = []
    for q in filter(is_query, vectors):
        scores = [(-float((vectors[q] * x).sum()), v) for v, x in vectors.items() if v != q]
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(sorted(scores)[:k])]
    return out


def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 90)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 12)) * rng.uniform(0.1, 30, (300, 1))
    x[100:160] = x[7]  # copies: ties go to the smaller id
    x[160:200] = x[9] + rng.normal(size=(40, 12)) * 1e-6
    vectors = dict(enumerate(x))
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    rows += [rows[3], (400, None, ""), (420, [], ""), (440, [0.0] * 12, ""), (460, [float("inf")] * 12, ""), (480, [None] * 12, ""), (None, [1.0] * 12, "")]
    rows += [(500, [40.0], "")]
    vectors[500] = np.array([40.0] + [0.0] * 11)
    out = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 5).collect()
    assert sorted(map(tuple, out)) == sorted(brute_force(vectors, lambda i: i % 20 == 0, 5))


def test_few_candidates_and_none(spark):
    rows = [(0, [1.0, 0.0], ""), (1, [0.5, 2.0], ""), (2, [-1.0, 0.0], "")]
    out = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in out] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert neighbours.nearest(spark.createDataFrame(rows[:1], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_small_tiles_give_the_same(monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 200)
    monkeypatch.setattr(neighbours, "EXACT", 5)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 6))
    x[50:90] = x[3]
    block = neighbours.QueryBlock(np.arange(9), x[:9], 4)
    block.meet(np.arange(200), x)
    found = sorted((q, v, s) for q, v, s in zip(*(c.to_pylist() for c in block.found().columns), strict=True))
    assert found == sorted((q, v, s) for q, _, v, s in brute_force(dict(enumerate(x)), lambda i: i < 9, 4))
