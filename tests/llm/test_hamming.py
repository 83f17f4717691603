"""Multi-index hashing: codes within a radius exactly, neighbours with their share of the true ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hamming


def brute(ids, vectors, every, k):
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        score = vectors @ vectors[q]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[q]][:k]
        out[int(ids[q])] = [(int(ids[i]), float(score[i])) for i in order]
    return out


@pytest.mark.parametrize("radius", [0, 2, 3, 9, 14, 64])
def test_every_code_within_the_radius_is_found_once(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 8, dtype=np.uint64)
    code = np.array([b ^ np.uint64(sum(1 << int(i) for i in rng.choice(64, rng.integers(0, 16), False))) for b in base for _ in range(60)])
    index = hamming.CodeIndex(code)
    for own in (*base, code[5]):
        assert sorted(index.within(own, radius).tolist()) == np.flatnonzero(np.bitwise_count(code ^ own) <= radius).tolist()


def test_finds_nine_in_ten_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(hamming, "BLOCK_SIZE", 1000)
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(1500, 24)), rng.normal(size=(10, 24))[rng.integers(0, 10, 1500)] + rng.normal(size=(1500, 24)) / 3])
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[2000:2100] = vectors[1999]
    ids = rng.permutation(3000)
    table = spark.createDataFrame([(int(i), v.tolist(), 1.0) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, score double")
    got: dict = {}
    for r in hamming.near_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = brute(ids, vectors, 20, 20)
    assert got.keys() == want.keys() and all(len(found) == 20 for found in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9
    place = {int(i): v for i, v in zip(ids, vectors)}
    for q, found in got.items():
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(abs(score - place[q] @ place[i]) < 1e-9 for i, score in found)


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.5]), (20, [0.0, 0.0]), (40, [None, 1.0]), (60, None), (1, [1.0, float("inf")]), (2, [2.0, 1.0]), (3, [-1.0, 0.0]),
            (4, [1.0, 2.0, 3.0]), (5, [float("nan"), 1.0]), (None, [1.0, 1.0]), (6, [2.0, 1.0]), (80, []), (100, [7.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = hamming.near_neighbours(table, F.col("vec_id") % 20 == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 2, 0.5), (0, 2, 6, 0.5), (0, 3, 3, -0.5)]
    assert hamming.near_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_embeddings(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()
    want = brute(np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float), 20, 20)
    got = hamming.near_embeddings(spark, sf_dir)
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    found = {(r["query_id"], r["vec_id"]) for r in got.collect()}
    true = {(q, i) for q, own in want.items() for i, _ in own}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)
