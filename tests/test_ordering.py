"""Bucketed ordering operators against plain pandas, with buckets forced small."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.operators.ordering import first_distinct, flag_first_k, running_totals
from tessera.operators.sampling import keyed_uniform


def _frame(spark, n=2000, seed=3):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "k": np.arange(n, dtype=np.int64),
        "g": rng.choice(["hot", "a", "b", None], size=n, p=[0.7, 0.1, 0.1, 0.1]),
        "v": rng.integers(0, 50, size=n).astype(float),
        "w": rng.integers(0, 3, size=n).astype(np.int64),
    })
    return pdf, spark.createDataFrame(pdf, "k long, g string, v double, w long")


def test_global_rank_and_running_sum(spark):
    pdf, df = _frame(spark)
    got = running_totals(df, [("v", False), ("k", True)], (), "rn", {"cw": F.col("w")}, rows_per_bucket=37).toPandas()
    exp = pdf.sort_values(["v", "k"], ascending=[False, True]).reset_index(drop=True)
    exp["rn"] = np.arange(1, len(exp) + 1)
    exp["cw"] = exp.w.cumsum()
    m = got.merge(exp, on="k", suffixes=("", "_e"))
    assert (m.rn == m.rn_e).all() and (m.cw == m.cw_e).all()


def test_grouped_rank_with_null_group(spark):
    pdf, df = _frame(spark)
    got = running_totals(df, [("v", True), ("k", True)], ["g"], "rn", rows_per_bucket=41).toPandas()
    exp = pdf.assign(g=pdf.g.fillna("<null>")).sort_values(["g", "v", "k"])
    exp["rn"] = exp.groupby("g").cumcount() + 1
    m = got.merge(exp[["k", "rn"]], on="k", suffixes=("", "_e"))
    assert len(m) == len(pdf) and (m.rn == m.rn_e).all()


def test_first_k_per_group(spark):
    pdf, df = _frame(spark)
    df = df.withColumn("u", keyed_uniform(9, "k"))
    quota = spark.createDataFrame([("hot", 500), ("a", 0), ("b", 10_000), (None, 7)], "g string, k long")
    got = flag_first_k(df, "u", "k", quota, by=["g"], rows_per_bucket=25).toPandas()
    for g, k in (("hot", 500), ("a", 0), ("b", 10_000), (None, 7)):
        part = got[got.g.isna()] if g is None else got[got.g == g]
        ordered = part.sort_values(["u", "k"])
        want = set(ordered.k.iloc[:k])
        assert set(part[part.selected].k) == want


def test_many_hot_groups_of_unlike_size(spark):
    rng = np.random.default_rng(5)
    sizes = {"huge": 3000, **{f"g{i}": 60 for i in range(20)}, **{f"s{i}": 3 for i in range(50)}}
    pdf = pd.DataFrame({"g": np.repeat(list(sizes), list(sizes.values()))})
    pdf["v"], pdf["k"] = rng.integers(0, 500, len(pdf)).astype(float), np.arange(len(pdf))
    got = running_totals(spark.createDataFrame(pdf), [("v", False), ("k", True)], ["g"], "rn", rows_per_bucket=30)
    exp = pdf.sort_values(["g", "v", "k"], ascending=[True, False, True])
    exp["rn"] = exp.groupby("g").cumcount() + 1
    m = got.toPandas().merge(exp[["k", "rn"]], on="k", suffixes=("", "_e"))
    assert len(m) == len(pdf) and (m.rn == m.rn_e).all()


def test_previews_pass_over_copies(spark):
    rows = [(7, "x", 1.0)] * 500 + [(9, "y", 1.0)] * 40 + [(9, "a", 2.0), (9, "b", 2.0), (3, "z", 5.0), (None, "n", 1.0)]
    df = spark.createDataFrame(rows, "t long, k string, v double")
    last = [tuple(r) for r in first_distinct(df, [("t", False), ("k", True)], 4).collect()]
    assert last == [(9, "a", 2.0), (9, "b", 2.0), (9, "y", 1.0), (7, "x", 1.0)]
    assert [r["t"] for r in first_distinct(df, [("t", True), ("k", True)], 10).collect()] == [3, 7, 9, 9, 9]
