"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

import os

import numpy as np

from pyspark.sql import functions as F

from tessera.llm import language


def test_held_out_accuracy(spark, sf_dir):
    truth = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    rows = language.document_languages(spark, sf_dir).join(truth, "doc_id").collect()
    assert len(rows) == truth.count() and all(0 <= r["score"] <= 1 for r in rows)
    judged = [r for r in rows if r["held_out"] and r["lang"] and r["lang_pred"] != "und"]
    right = sum(r["lang"] == r["lang_pred"] for r in judged) / len(judged)
    assert len(judged) > 100 and right > 0.95, right


def test_pair_tables_equal_the_filters():
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 256, (5, language.WINDOW), dtype=np.uint8)
    net = language.train(windows, np.array([0, 1, 0, 1, 1]), ["a", "b"], epochs=1)
    n = language.WINDOW - 3
    pooled = np.concatenate([sum(t[k][windows[:, k:k + n]] for k in range(len(t))).max(1) for t in net.taps], 1)
    assert np.allclose(language.Scorer(net).odds(windows), net.odds(pooled), atol=1e-5)


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 0), (2, None, "en", 0), (3, "", None, 0), (4, "123 !?", "fr", 0), (None, "le chat et le chien " * 20_000, "fr", 0),
            (1, "the cat and the dog", "en", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = language.identify(table, language.learn_languages(table))
    assert got.columns == [*table.columns, "lang_pred", "lang_score"]
    assert sorted((r["lang_pred"] == "und") for r in got.collect()) == [False] * 3 + [True] * 3
    assert language.in_known_language(table).count() == 3
    none = table.limit(0)
    assert language.learn_languages(none) is None and language.in_known_language(none).count() == 0


def test_texts_without_any_label_are_kept(spark):
    rows = [(1, "the cat and the dog", None), (2, None, None), (3, "123 !?", None), (4, "le chat", None), (None, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.in_known_language(table)
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_a_much_repeated_text_leaves_room_for_other_languages(spark):
    copies = spark.range(5_000).select(F.lit("the same text over and over").alias("text"), F.lit("en").alias("lang"))
    others = spark.range(30).select(F.concat(F.lit("le chat numéro "), "id").alias("text"), F.lit("fr").alias("lang"))
    net = language.learn_languages(copies.union(others), texts_per_language=20)
    assert net.languages == ["en", "fr"]
