"""KD-tree search against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import nearest


def brute(rows, k=10):
    out = []
    for q, v in rows:
        if q is not None and q % 100 == 0 and v is not None:
            found = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i is not None and i != q and w is not None and len(w) == len(v))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found[:k])]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", 4)
    rng = np.random.default_rng(2)
    rows = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in enumerate(rng.normal(i % 5, 1, 5).astype(np.float32) for i in range(1500))]
    rows += [(2000 + i, rows[0][1]) for i in range(20)] + [(3000, [1, 2]), (3001, [3, -4]), (3002, None), (None, [1, 2])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, vector array<long>, score int")
    got = sorted(tuple(r) for r in nearest.nearest(table, F.col("vec_id") % 100 == 0).collect())
    assert got == brute(rows)


def test_small_leaves_and_large_numbers(monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    rng = np.random.default_rng(6)
    for size in (30, 1 << 30):
        vectors = rng.integers(-size, size, (400, 3)) // 7 * 7
        ids = rng.permutation(400)
        best, scores = np.full((9, 4), np.iinfo(np.int64).max), np.full((9, 4), nearest.NONE)
        for part in (slice(0, 150), slice(150, 400)):
            nearest.search(nearest.KdTree(ids[part], vectors[part]), ids[:9], vectors[:9], best, scores)
        for q in range(9):
            want = sorted((-int(sum(int(a) * int(b) for a, b in zip(vectors[q], v))), int(i)) for i, v in zip(ids, vectors) if i != ids[q])[:4]
            assert [(-int(s), int(i)) for s, i in zip(scores[q], best[q])] == want


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.001]), (100, [float("nan"), 1.0]), (200, [None, 1.0]), (300, None), (1, [1.0, float("inf")]), (2, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", nearest.scaled("embedding").alias("vector"))
    got = nearest.nearest(table, F.col("vec_id") % 100 == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 512 * 2048 - 2 * 1024)]
    assert nearest.nearest(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0
