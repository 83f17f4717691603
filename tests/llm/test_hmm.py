"""The hidden Markov language model against sums over all state paths."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import hmm


def tiny_model():
    rng = np.random.default_rng(4)
    first, step, emit = rng.random(2), rng.random((2, 2)), rng.random((4, 2))
    return hmm.Model(first / first.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))


def paths(model, ids):
    for path in itertools.product(range(2), repeat=len(ids)):
        p = model.first[path[0]] * model.emit[ids[0], path[0]]
        for a, b, x in zip(path, path[1:], ids[1:]):
            p *= model.step[a, b] * model.emit[x, b]
        yield path, p


def test_likelihood_and_counts_equal_the_sum_over_paths():
    model = tiny_model()
    texts = [np.array(x, "<u2") for x in ([0], [1, 2, 3, 0, 2, 1], [3, 3], [2, 1, 0])]
    assert np.allclose(hmm.log_likelihoods(model, texts), [math.log10(sum(p for _, p in paths(model, x))) for x in texts])
    first, step, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for ids in texts:
        total = sum(p for _, p in paths(model, ids))
        for path, p in paths(model, ids):
            first[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                step[a, b] += p / total
            for x, s in zip(ids, path):
                emit[x, s] += p / total
    for got, want in zip(hmm.expected_counts(model, texts), (first, step, emit)):
        assert np.allclose(got, want, atol=1e-5)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(hmm, "WORDS_HELD", 30)  # so that other words' counts come from the join
    monkeypatch.setattr(hmm, "OWN_CLASSES", 20)
    texts = [f"The cat {'sat' if i % 2 else 'ran'} on word{i % 60} É" for i in range(200)]
    texts += [f"le chien {'va' if i % 2 else 'est'} sur mot{i % 60}" for i in range(200)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, None, 0), (7, "", 0), (8, "new words here\x85 cat cat", 0), (9, "cat " * 30_000, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = hmm.score_texts(table, F.col("doc_id") < 400).collect()
    train = [t for k, t, _ in rows if k is not None and k < 400]
    counts = Counter(w for t in train for w in t.encode().lower().split())
    counts["end"] = len(train)
    tokens, types = sum(counts.values()), len(counts)
    want = []
    for k, t, _ in rows:
        own = [*(t or "").encode().lower().split(), "end"]
        want.append((str(k), len(own), sum(w in counts for w in own), round(sum(math.log10((counts[w] + 1) / (tokens + types + 1)) for w in own), 5)))
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 5)) for r in got) == sorted(want)
    assert all(r["train_tokens"] == tokens and math.isfinite(r["score"]) and r["score"] < 0 for r in got)
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)
    assert hmm.score_texts(table.limit(0)).count() == 0


def test_word_odds_sum_to_one(spark):
    """All known one-word texts and one unknown word of each class exhaust the odds of a first word."""
    table = spark.createDataFrame([(i, f"w{i % 37} x{i % 11}") for i in range(90)], "doc_id long, text string")
    counts = hmm.word_counts(table)
    voc = hmm.learn_vocabulary(counts, 90)
    share = voc.class_tokens + 1
    odds = share / share.sum()
    within = np.where(voc.classes > hmm.OWN_CLASSES, (voc.counts + 1) * 10 ** voc.log_share[voc.classes], 1.0)
    unknown = odds[1 + hmm.OWN_CLASSES:] * 10 ** voc.log_share[1 + hmm.OWN_CLASSES:]
    unused = odds[1 + len(voc.words):1 + hmm.OWN_CLASSES].sum()
    assert math.isclose(odds[0] + (odds[voc.classes] * within).sum() + unknown.sum() + unused, 1)
