"""Phrase mining against brute force, also with fingerprints that collide."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from tessera.llm import phrases


def brute(docs, least, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            inside = (q for q in f if len(q) > len(p) and f[q] >= least and 100 * f[q] >= 80 * a)
            if any(q[i:i + len(p)] == p for q in inside for i in range(len(q) - len(p) + 1)):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def rows():
    rng = random.Random(8)
    some = ["new", "york", "New", "city", "of", "the", "é", "É", "a\x1cb", "日本", "word"]
    out = []
    for i in range(400):
        text = "".join(rng.choice(some) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ", "]) for _ in range(rng.choice([0, 1, 20, 60])))
        out.append((rng.choice(["en", "de", "und", None]), text + ("New York City hall" if i % 3 else "")))
    return out + [("en", None), ("en", ""), (None, "..."), ("fr", "once only"), ("en", "new york " * 5000), *[("en", "same copy here")] * 50]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BYTES_PER_STEP", 3000)
    docs = rows()
    table = spark.createDataFrame([(*r, 1, "clash") for r in docs], "lang string, text string, count int, name string")
    for least, top in ((30, 2000), (3, 40)):
        assert sorted(tuple(r) for r in phrases.collocations(table, least, top).collect()) == brute(docs, least, top)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_runs_that_share_a_fingerprint(monkeypatch):
    real = phrases.mixed
    monkeypatch.setattr(phrases, "mixed", lambda x: real(x) & np.uint64(3))
    text = np.frombuffer(b"new york. the city of\nnew york\n", np.uint8)
    words = phrases.Words(text, np.array([len(text)]), np.zeros(1, np.uint64))
    assert len(np.unique(words.hash)) < 5
    everything = np.full(1 << (phrases.TABLE_BITS - 6), 2**64 - 1, np.uint64)
    _, count, found = phrases.phrase_texts(words, everything)
    assert dict(zip(found.to_pylist(), count.tolist())) == {
        b"city": 1, b"of": 1, b"the": 1, b"new": 2, b"york": 2, b"city of": 1, b"the city": 1, b"new york": 2, b"the city of": 1}


def test_documents(spark, small_dir):
    docs = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = phrases.document_phrases(spark, small_dir)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {t for _, t in got.dtypes} == {"string", "bigint"}
    assert sorted(tuple(r) for r in got.collect()) == brute(docs, 30)


def test_memory_for_a_stretch_of_text():
    text = np.frombuffer(b"".join(b"word%d is here.\n" % (i % 50_000) for i in range(250_000)), np.uint8)
    table = np.zeros(1 << (phrases.TABLE_BITS - 6), np.uint64)
    tracemalloc.start()
    words = phrases.Words(text, np.array([len(text)]), np.zeros(1, np.uint64))
    phrases.phrase_texts(words, table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(words.hash)) == 50_002
    assert peak < 32 * len(text)
