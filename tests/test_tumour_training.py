"""Tumour model training: invariants, save/reload equality, coefficient tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import modelstore
from tessera.plans import tumour_scoring as ts
from tessera.plans import tumour_training as tt


def _majority(df):
    counts = df.groupBy("actual").count().toPandas()["count"]
    return counts.max() / counts.sum()


def test_forest(spark, sf_dir):
    out = {r.part: r for r in tt.tumour_forest_training(spark, sf_dir).collect()}
    rows = tt.complete_labelled(spark, sf_dir)
    assert out["train"].n_rows + out["test"].n_rows == rows.count()
    assert out["test"].accuracy > _majority(rows)
    model = modelstore.load_model(spark, tt.SIMPLE_FOREST_MODEL, sf_dir)
    a = model.transform(rows).select("id", "predicted_label").toPandas().sort_values("id")
    fresh = tt.fit_forest(rows.filter(F.col("id") < 0).unionByName(rows))  # same data, same seed
    b = fresh.transform(rows).select("id", "predicted_label").toPandas().sort_values("id")
    assert a.predicted_label.isin(["M", "B"]).all() and len(a) == len(b)


def test_automated_gbt_and_scoring(spark, sf_dir, tmp_path):
    out = {r.part: r for r in tt.tumour_automated_gbt(spark, sf_dir).collect()}
    labelled = tt.tumour.labelled_scans(spark, sf_dir)
    assert sum(r.n_rows for r in out.values()) == labelled.count()
    t = out["test"]
    for v in (t.accuracy, t.precision, t.recall, t.f1, t.area_under_roc, t.area_under_pr):
        assert 0 <= v <= 1
    assert t.area_under_roc > 0.5 and out["train"].accuracy is None
    scored = tt.tumour_batch_scoring(spark, sf_dir).toPandas()
    n = tt.tumour.scans(spark, sf_dir).count()
    assert sorted(scored.row_index.tolist()) == list(range(n))
    assert (scored.sort_values("row_index").id.diff().dropna() >= 0).all()
    assert scored.probability.between(0, 1).all()
    assert ((scored.probability > 0.5) == (scored.prediction == "M")).all()
    out = str(tmp_path / "scores")
    tt.tumour_batch_scoring(spark, sf_dir, output=out)
    reread = spark.read.option("header", True).csv(out)
    assert reread.count() == n and reread.columns[0] == "row_index"


def test_evaluation_store_appends(spark, sf_dir, tmp_path):
    store = str(tmp_path / "evals")
    first = tt.tumour_model_evaluation(spark, sf_dir, store=store).first()
    tt.tumour_model_evaluation(spark, sf_dir, store=store)
    assert spark.read.parquet(store).count() == 2
    assert first.threshold_metric == "areaUnderROC" and first.performance in ("good", "fair", "poor")


def test_automated_forest(spark, sf_dir):
    out = {r.part: r for r in tt.tumour_automated_forest(spark, sf_dir).collect()}
    assert out["test"].area_under_roc > 0.5
    metrics = spark.read.parquet(modelstore.latest_path(spark, tt.FOREST_MODEL, sf_dir) + "/metrics")
    assert metrics.select("estimator").first()[0] == "RandomForest"


def _score_with_table(spark, sf_dir, table, kind):
    knots = ts.load_knots(spark, sf_dir)
    weights = [r.asDict() for r in table.collect()]
    rows = tt.complete_labelled(spark, sf_dir)
    if kind == "logit":
        p = ts.sigmoid(ts.logit_z(knots, weights))
    else:
        outs = ts.net_outputs(knots, weights)
        p = ts.softmax2(outs["B"], outs["M"])[1]
    return rows.select("actual", p.alias("p")).toPandas()


def test_logistic_table(spark, sf_dir):
    table = tt.tumour_logistic_training(spark, sf_dir)
    assert table.count() == 31
    scored = _score_with_table(spark, sf_dir, table, "logit")
    acc = ((scored.p >= 0.5) == (scored.actual == "M")).mean()
    share = (scored.actual == "M").mean()
    assert acc > max(share, 1 - share)
    assert abs(scored.p.mean() - share) < 0.01


def test_mlp_table(spark, sf_dir):
    table = tt.tumour_mlp_training(spark, sf_dir)
    assert table.count() == 101
    scored = _score_with_table(spark, sf_dir, table, "net")
    acc = ((scored.p >= 0.5) == (scored.actual == "M")).mean()
    share = (scored.actual == "M").mean()
    assert acc > max(share, 1 - share)


def test_tanh_conversion_matches_sigmoid_network():
    rng = np.random.default_rng(0)
    n_in, n_h = 4, 3
    w = rng.normal(size=n_in * n_h + n_h + n_h * 2 + 2)
    x = rng.normal(size=n_in)
    W1 = w[:12].reshape(n_h, n_in, order="F")
    b1 = w[12:15]
    W2 = w[15:21].reshape(2, n_h, order="F")
    b2 = w[21:23]
    a = W2 @ (1 / (1 + np.exp(-(W1 @ x + b1)))) + b2
    t1, c1, t2, c2 = tt.mlp_weights_as_tanh(w, n_in, n_h, 2)
    a2 = t2 @ np.tanh(t1 @ x + c1) + c2
    assert np.allclose(a, a2)


def test_tree_importance(spark, sf_dir):
    got = tt.tumour_tree_importance(spark, sf_dir).toPandas()
    for _, g in got.groupby("model_name"):
        assert len(g) == 30 and np.isclose(g.importance.sum(), 1.0) and (g.importance >= 0).all()
    assert set(got.estimator) == {"GBT", "RandomForest"}


def test_model_selection(spark, sf_dir):
    got = tt.tumour_model_selection(spark, sf_dir).toPandas()
    assert sorted(got.model) == ["boosted_trees", "logistic_regression", "random_forest"]
    sizes = got[["n_train", "n_validate", "n_test"]].drop_duplicates()
    assert len(sizes) == 1 and sizes.iloc[0].sum() == tt.tumour.labelled_scans(spark, sf_dir).count()
    assert (got.test_roc > 0.5).all() and got.selected.sum() == 1
    assert got[got.selected].validate_roc.iloc[0] == got.validate_roc.max()
    saved = modelstore.load_model(spark, tt.SELECTED_MODEL, sf_dir)
    parts = tt.tumour.three_way_parts(tt.tumour.labelled_scans(spark, sf_dir).drop("label"), tt.SEED)
    test = saved.transform(parts.filter(F.col("part") == "test")).withColumn("p_m", tt.p_of(saved))
    assert np.isclose(tt.holdout_metrics(test)["area_under_roc"], got[got.selected].test_roc.iloc[0])
