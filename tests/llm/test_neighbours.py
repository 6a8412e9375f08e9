"""Neighbours found through the graphs against all inner products."""

from __future__ import annotations

import numpy as np

from newswire.llm.neighbours import nearest_neighbours


def test_finds_nearly_all_true_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    vectors = (centres[rng.integers(30, size=3000)] + 0.4 * rng.normal(size=(3000, 24))) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:180] = vectors[100]
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), shard_rows=1000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q in range(0, 3000, 20):
        want = sorted((i for i in range(3000) if i != q), key=lambda i: (-exact[q, i], i))[:20]
        assert len(got[q]) == 20 and q not in dict(got[q])
        assert all(abs(exact[q, i] - s) < 1e-9 for i, s in got[q])
        hits += len(set(want) & set(dict(got[q])))
    assert hits >= 0.95 * 150 * 20


def test_odd_vectors_and_small_tables(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]),
            (8, [float("inf"), 1.0]), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (1, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_neighbours(table, table).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 0.5), (1, 1, 0, 1.0), (1, 2, 2, 0.5), (2, 1, 0, 0.5), (2, 2, 1, 0.5)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_equal_vectors_in_repeated_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(25)] * 3 + [(100, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id = 24").limit(1)).orderBy("rank").collect()
    assert [(r["rank"], r.id, r.score) for r in found] == [(i + 1, i, 5.0) for i in range(20)]
