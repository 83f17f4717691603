"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline


def test_each_stage_keeps_what_it_should(spark, sf_dir):
    docs = first = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).checkpoint()
        assert docs.schema == first.schema or docs.columns == first.columns
        kept.append(docs)
    languages, single, mixed = kept
    assert languages.count() == first.filter(r"text rlike '\\p{L}'").count()
    assert 0 < single.count() < languages.count() and single.select("doc_id").distinct().count() == single.count()
    assert mixed.join(single, "doc_id", "left_anti").count() == 0
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3


def test_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.columns[:2] == ["doc_id", "start"] and packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024


def test_stages_keep_columns_of_any_name(spark):
    names = ["lang_pred", "lang_score", "found", "_found", "_key", "_same", "_of", "key", "same", "kept_key", "mix_copies", "mix_size",
             "mix_source_size", "_copy", "_whole", "_prefer", "col", "row"]
    rows = [(i, f"text number {i} about the letter {'abcdef'[i % 6] * (i + 1)}", "en", "web", *names) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", *names]
        assert [tuple(r) for r in docs.select(*names).distinct().collect()] == [tuple(names)]
