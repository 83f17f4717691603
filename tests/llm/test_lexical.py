"""Ranked search against brute force and SQL."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
from compare import assert_same

from tessera.llm import lexical


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k=20):
    counts = [(key, Counter(words(t))) for key, t in docs if key is not None]
    docs_with = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for key, c in counts:
            m = 75 + 25 * sum(c.values()) * docs_with // total
            score = sum(math.floor(1000 * math.log((2 * docs_with + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in words(text) if c[t])
            if score > 0:
                found.append((-score, key))
        out += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical, "CELLS_PER_SHARD", 300)
    monkeypatch.setattr(lexical, "RANGES_PER_STEP", 3)
    monkeypatch.setattr(lexical, "BYTES_PER_STEP", 50)
    rng = random.Random(4)
    some = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x y", "日本", "A", "a"]
    text = lambda n: "".join(rng.choice(some) + rng.choice(" ,_-\n\x7f") for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(300)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "--"), (None, docs[3][1]), (3, "repeated key w1"), (2003, "w1 " * 5000)]
    items = [(i, text(12)) for i in range(10)] + [(50, docs[3][1]), (51, None), (52, "unseen"), (53, "w1 w1 w1 unseen"), (None, "w2 w3")]
    table = spark.createDataFrame([(k, t, 1, "clash") for k, t in docs], "doc_id long, text string, n int, term string")
    asked = spark.createDataFrame([(k, t, 2) for k, t in items], "item_id long, text string, score int")
    want = brute(docs, items)
    assert sorted((tuple(r) for r in lexical.ranked_search(table, asked).collect()), key=str) == want
    monkeypatch.setattr(lexical, "TERMS_PER_BLOCK", 40)
    assert sorted((tuple(r) for r in lexical.ranked_search(table, asked.union(asked)).collect()), key=str) == want
    assert lexical.ranked_search(table.limit(0), asked).count() == 0
    assert lexical.ranked_search(table, asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_treap_holds_the_largest_impact_of_every_quarter():
    rng = np.random.default_rng(1)
    cells = np.unique(rng.integers(0, 40, (200, 2)), axis=0)
    impact = rng.integers(1, 1000, len(cells))
    treap = lexical.K2Treap(cells[:, 0], cells[:, 1], impact)
    assert treap.top[-1].tolist() == [0, impact.max()]
    grid = np.zeros((64, 64), np.int64)
    grid[cells[:, 0], cells[:, 1]] = impact
    for row in range(40):
        nodes, columns = np.ones((1, 1), np.int64), 64
        for level in range(treap.levels, 0, -1):
            nodes = np.stack(list(treap.halves(level, nodes, np.array([row >> (level - 1) & 1]))), 1).reshape(-1, 1)
            columns, side = columns // 2, 1 << (level - 1)
            first = row // side * side
            want = [grid[first:first + side, c:c + columns].max() for c in range(0, 64, columns)]
            assert treap.top[level - 1][nodes[:, 0]].tolist() == want


def test_documents_for_benchmark_items(spark, sf_dir):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(sf_dir, name)}.parquet'")
    assert_same(lexical.benchmark_matches(spark, sf_dir), con.execute(lexical.BENCHMARK_MATCHES_SQL).df())
