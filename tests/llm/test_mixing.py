"""Targets and samples of the source mix."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm import mixing


def shared_targets(sizes, weights=(1, 2, 3), cap=3):
    """Share the total by weight; hand what is above a cap to the others until none is above."""
    total, full = sum(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in full]
        level = (total - sum(cap * sizes[i] for i in full)) / max(sum(weights[i % len(weights)] for i in free), 1e-9)
        above = {i for i in free if level * weights[i % len(weights)] > cap * sizes[i] + 1e-9}
        if not above:
            return [cap * s if i in full else level * weights[i % len(weights)] for i, s in enumerate(sizes)]
        full |= above


def test_targets(spark):
    for sizes in ([900, 5, 60, 0, 300, 7], [10, 10, 10], [1, 1000]):
        rows = [(f"s{i}" if i + 1 < len(sizes) else None, n) for i, n in enumerate(sizes)]
        got = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long")).collect()
        got = [r["target"] for r in sorted(got, key=lambda r: (r["source"] is None, r["source"]))]
        assert all(abs(a - b) < 1e-6 for a, b in zip(got, shared_targets(sizes)))


def documents(spark, n=4000):
    size = F.when(F.col("id") % 97 == 0, 0).otherwise(1 + F.col("id") * 31 % 60).cast("int")
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5))
    text = F.when(F.col("id") % 101 != 0, F.array_join(F.array_repeat(F.lit("wé"), size), " \n"))
    return spark.range(n).select(F.col("id").alias("doc_id"), source.alias("source"), text.alias("text"), F.lit(1).alias("target"))


def test_every_source_meets_its_target(spark):
    rows = mixing.mix_sources(documents(spark)).collect()
    again = mixing.mix_sources(documents(spark).repartition(7)).collect()
    assert sorted((r["doc_id"], r["mix_copies"]) for r in rows) == sorted((r["doc_id"], r["mix_copies"]) for r in again)
    assert len(rows) == 4000 and all(0 <= r["mix_copies"] <= 3 for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["mix_source_size"] == sum(r["mix_size"] for r in own)
        assert abs(sum(r["mix_size"] * r["mix_copies"] for r in own) - own[0]["mix_target"]) <= 30


def test_preferred_documents_are_taken_more(spark):
    rows = mixing.mix_sources(documents(spark), preference=F.when(F.col("doc_id") % 2 == 0, 4.0)).filter("mix_size > 0").collect()
    share = {k: sum(r["mix_copies"] for r in rows if r["doc_id"] % 2 == k) / sum(r["doc_id"] % 2 == k for r in rows) for k in (0, 1)}
    assert share[0] > 1.5 * share[1]


def test_copies_above_the_maximum_go_to_other_documents(spark):
    """Of ten equal documents one is preferred 1,000 to 1; it may be taken three times only."""
    table = spark.range(20).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 10, "a").otherwise("b").alias("source"), F.repeat(F.lit("w "), 10).alias("text"))
    rows = mixing.mix_sources(table, preference=F.when(F.col("doc_id") == 13, 1000.0)).filter("source = 'b'").collect()
    assert abs(sum(r["mix_size"] * r["mix_copies"] for r in rows) - rows[0]["mix_target"]) <= 5
    assert {r["doc_id"]: r["mix_copies"] for r in rows}[13] == 3


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "a", "x y"), (1, "a", "x y"), (2, None, ""), (3, "b", "z " * 50_000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(got) == 5
    assert mixing.mix_sources(documents(spark, 0)).count() == 0
