"""Paragraph fingerprints: equality, insertion, deletion, likeness and neighbours."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tessera.llm import fingerprints as fp


def of(spark, *texts):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    return [r["f"] for r in table.select("i", fp.fingerprint(F.col("t")).alias("f")).orderBy("i").collect()]


def test_order_does_not_matter_and_paragraphs_add_up(spark):
    a, b, c, moved = of(spark, "One. Two.\nthree\nthree", "three\nOne. Two.\nthree", "three\nOne.\n Two.three", "Two. One.\nthree\nthree")
    assert a == b and a != c and a != moved
    row = spark.range(1).select(*[fp.fingerprint(F.lit(t)).alias(n) for n, t in (("ab", "x. y\nz"), ("a", "x. y"), ("b", "z"))])
    sums = row.select("*", fp.insert(F.col("a"), F.col("b")).alias("sum"), fp.delete(F.col("ab"), F.col("b")).alias("rest")).first()
    assert sums["sum"] == sums["ab"] and sums["rest"] == sums["a"]


def test_likeness_follows_the_shared_part(spark):
    text = [f"sentence number {i}." for i in range(400)]
    rows = [("".join(text), "".join(text[:n] + [f"other {i}." for i in range(400 - n)])) for n in (400, 300, 200, 0)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i long, a string, b string")
    got = table.select("i", fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("x")).orderBy("i").collect()
    assert all(abs(r["x"] - want) < 0.3 for r, want in zip(got, (1, 0.75, 0.5, 0))) and got[0]["x"] == 1.0


def test_unrelated_texts_of_many_lines_are_not_alike(spark):
    pairs = [tuple("\n".join(f"{side}{k} begins {side}{i}.\n{side}{i} ends {k}!" for i in range(100)) for side in ("left", "right")) for k in range(8)]
    table = spark.createDataFrame(pairs, "a string, b string")
    got = [r["x"] for r in table.select(fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("x")).collect()]
    assert sum(got) / len(got) < 0.15, got


def test_texts_without_sentence_marks_compare_too(spark):
    def half_changed(join, word):
        return join.join(word(i) for i in range(600)), join.join(word(i if i < 300 else i + 1000) for i in range(600))

    pairs = [half_changed(" ", lambda i: f"word{i}"), half_changed("", lambda i: chr(0x4E00 + i)), half_changed("", lambda i: f"{i * i:016x}")]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
    got = [r["x"] for r in table.select(fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("x")).collect()]
    assert all(abs(x - 0.5) < 0.3 for x in got), got


def test_neighbours_and_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fp, "ROWS_PER_SLICE", 7)
    texts = {i * 3: f"Text {i}. é漢" * (i % 9) for i in range(50)} | {500: None, 501: "", 502: "long. " * 50_000}
    spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, next int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in fp.document_fingerprints(spark, str(tmp_path)).collect()}
    keys = sorted(texts)
    assert sorted(got) == keys
    for k, after in zip(keys, keys[1:] + keys[:1]):
        t, u = texts[k] or "", texts[after] or ""
        edited = t[:len(t) - len(t) // 2] + u[:len(t) // 2]
        assert got[k]["n_chars"] == len(t) and got[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[k]["near_next"] <= 1 and (t != edited or got[k]["fingerprint"] == got[k]["edited_fingerprint"])
    one = spark.createDataFrame([(None, "a"), (None, "b"), (None, "a")], "doc_id long, text string")
    assert sorted(r["n"] for r in fp.with_next(one, "doc_id", {"n": "text"}).collect()) == ["a", "a", "b"]
    assert fp.with_next(one.limit(0), "doc_id", {"n": "text"}).count() == 0
