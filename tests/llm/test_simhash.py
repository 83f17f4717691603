"""SimHash fingerprints, exact tiles and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tessera.llm import components, simhash


def brute_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def brute_components(fps):
    group = {k: k for k in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if group[a] > group[b] and (fps[a] ^ fps[b]).bit_count() <= 3:
                    group[a], changed = group[b], True
    return group


def texts():
    rng = random.Random(5)
    out = {}
    for i in range(40):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 5, 80, 300]))]
        for j in range(rng.choice([1, 1, 4])):
            copy = list(words)
            if j and len(copy) > 50:
                copy[rng.randrange(len(copy))] = "Changed"
            out[i * 10 + j] = " ".join(copy)
    return out | {900: "", 901: None, 902: " \n", 903: "É É é\x85x", 904: "long text " * 60_000}


def test_documents_and_components(spark):
    rows = texts()
    table = spark.createDataFrame([(k, t, "clash") for k, t in rows.items()], "doc_id long, text string, fp string")
    got = {r["doc_id"]: (r["fp"] % (1 << 64), r["component"]) for r in simhash.near_duplicates(table).collect()}
    fps = {k: brute_fingerprint(t) for k, t in rows.items()}
    want = brute_components(fps)
    assert got == {k: (fps[k], want[k]) for k in rows}
    kept = simhash.one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_tiles_find_every_link(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", (5, 7))
    monkeypatch.setattr(simhash, "LINKS_HELD", 20)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 4), False))) for b in base for _ in range(30)]
    near = np.unique(np.array(near, np.uint64))
    bits = np.bitwise_count(near)
    a, b = [], []
    for p in range(65):
        for q in range(p, min(p + 4, 65)):
            x, y = simhash.links_between(near[bits == p], near[bits == q], 3)
            a.append(x)
            b.append(y)
    node, root = components.star_links(np.concatenate(a), np.concatenate(b))
    got = {int(x): int(x) for x in near} | dict(zip(node.tolist(), root.tolist()))
    assert got == {k: v for k, v in brute_components({int(x): int(x) for x in near}).items()}


def test_long_chains_and_odd_rows(spark):
    chain = spark.range(1, 60).selectExpr("id * 37 % 61 AS a", "(id + 1) * 37 % 61 AS b")
    roots = components.component_labels(chain).collect()
    assert len(roots) == 59 and len({r["root"] for r in roots}) == 1
    rows = [(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "quite another text")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r["component"] for r in simhash.near_duplicates(table).collect()].count(7) == 4
    assert sorted(map(str, simhash.one_of_each(table).collect())) == sorted(
        map(str, spark.createDataFrame([rows[2], rows[4]], table.schema).collect()))
    assert simhash.near_duplicates(table.limit(0)).count() == 0
