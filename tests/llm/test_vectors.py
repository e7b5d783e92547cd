"""Links between vectors against a full comparison of all pairs."""

from __future__ import annotations

import numpy as np

from feedwarden.llm import vectors

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    least = np.arange(len(x))
    for _ in x:
        least = np.where(near, least, len(x)).min(1)
    return [(i, int(near[i].sum()) - 1, int(least[i]), i == least[i]) for i in range(len(x))]


def some_vectors():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 12))
    x[100:180] = x[7] + rng.normal(size=(80, 12)) * 0.3
    x[180:220] = x[9]
    return x


def test_links_across_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)
    x = some_vectors()
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    out = vectors.vector_links(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, out)) == brute_force(x)


def test_vectors_are_written_once_however_many_blocks_they_meet(spark, monkeypatch):
    written = {}

    def materialize(df, name="intermediate"):
        table = write(df, name)
        written[name] = table
        return table

    write = vectors.materialize
    monkeypatch.setattr(vectors, "materialize", materialize)
    monkeypatch.setattr(vectors, "BLOCK", 20)
    x = some_vectors()
    vectors.vector_links(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], SCHEMA))
    held = sum(len(r.ids) // 8 for r in written["vector-blocks"].select("ids").collect())
    assert held == written["distinct-vectors"].count() == 260
