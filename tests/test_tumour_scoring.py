"""Coefficient-table scoring and its evaluation against SQL and golden values."""

from __future__ import annotations

import math

import numpy as np
from compare import assert_same
from pyspark.sql import functions as F

from tessera.operators import evaluation
from tessera.plans import tumour_scoring as ts


def test_normalize(spark, sf_dir, duck):
    assert_same(ts.tumour_linear_normalize(spark, sf_dir), duck.execute(ts.LINEAR_NORMALIZE_SQL).df())


def test_logit(spark, sf_dir, duck):
    assert_same(ts.tumour_logit_scoring(spark, sf_dir), duck.execute(ts.LOGIT_SCORING_SQL).df())


def test_net(spark, sf_dir, duck):
    assert_same(ts.tumour_net_scoring(spark, sf_dir), duck.execute(ts.NET_SCORING_SQL).df())


def test_propensity(spark, sf_dir, duck):
    assert_same(ts.tumour_propensity_adjust(spark, sf_dir), duck.execute(ts.PROPENSITY_SQL).df())


def test_accuracy_confusion(spark, sf_dir, duck):
    assert_same(ts.tumour_accuracy_error(spark, sf_dir), duck.execute(ts.ACCURACY_SQL).df())
    assert_same(ts.tumour_confusion_matrix(spark, sf_dir), duck.execute(ts.CONFUSION_SQL).df())


def test_curves(spark, sf_dir, duck):
    assert_same(ts.tumour_threshold_metrics(spark, sf_dir), duck.execute(ts.THRESHOLD_METRICS_SQL).df())
    assert_same(ts.tumour_roc_curve(spark, sf_dir), duck.execute(ts.ROC_SQL).df(), ordered=False)
    assert_same(ts.tumour_pr_curve(spark, sf_dir), duck.execute(ts.PR_SQL).df(), ordered=False)
    assert_same(ts.tumour_logit_grade(spark, sf_dir), duck.execute(ts.GRADE_SQL).df())
    roc, pr = evaluation.curve_areas(ts.labelled_scores(spark, sf_dir))
    assert math.isclose(roc, duck.execute(ts.ROC_SQL).df().auc.iloc[0], rel_tol=1e-9)
    assert math.isclose(pr, duck.execute(ts.PR_SQL).df().auc.iloc[0], rel_tol=1e-9)


def _expand(spark, tp, fp, fn, tn):
    rows = [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    return spark.createDataFrame(rows, "label double, score double")


def test_golden_areas(spark):
    """Confusion matrices recovered from saved evaluation records give the saved areas."""
    golden = [((38, 8, 6, 65), 0.8770236612702367, 0.8705026857200772, 0.795403871490828),
              ((41, 2, 2, 65), 0.9618188129121832, 0.9625792811839323, 0.9404051329957225),
              ((38, 1, 4, 66), 0.9449182658137881, 0.9579090634136507, 0.9463095518141389)]
    for cells, roc, pr_start, pr_first in golden:
        df = _expand(spark, *cells)
        assert math.isclose(evaluation.area_under(evaluation.roc_curve(df)), roc, rel_tol=1e-12)
        assert math.isclose(evaluation.area_under(evaluation.pr_curve(df)), pr_start, rel_tol=1e-12)
        assert math.isclose(evaluation.area_under(evaluation.pr_curve(df, start=None)), pr_first, rel_tol=1e-12)
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(evaluation.curve_areas(df), (roc, pr_start)))
        tp, fp, fn, tn = cells
        balanced = (tp / (tp + fn) + tn / (tn + fp)) / 2
        assert math.isclose(evaluation.area_under(evaluation.roc_curve(df)), balanced, rel_tol=1e-12)


def test_grade_boundaries(spark):
    df = spark.createDataFrame([(0.7,), (0.5,), (0.3,)], "v double")
    assert [r.g for r in df.select(evaluation.grade(F.col("v")).alias("g")).collect()] == ["good", "fair", "poor"]


def test_lift_table(spark, sf_dir, duck):
    got = ts.tumour_lift_table(spark, sf_dir).toPandas()
    net = duck.execute("WITH " + ts._NET_DISTINCT + " SELECT DISTINCT id, upper(trim(diagnosis)) AS actual, p_b, p_m FROM net "
                       "WHERE upper(trim(diagnosis)) IN ('M','B') AND p_m IS NOT NULL").df()
    n = len(net)
    cuts = [math.ceil(round(0.01 + 0.05 * k, 10) * n - 1e-9) for k in range(20)] + [n]
    for c, col in (("B", "p_b"), ("M", "p_m")):
        ranked = net.sort_values([col, "id"], ascending=[False, True]).reset_index(drop=True)
        g = got[got.target == c].sort_values("bucket")
        assert g.cum_rows.tolist() == cuts
        hits = [(ranked.actual.iloc[:k] == c).sum() for k in cuts]
        assert g.cum_hits.tolist() == hits
        prev = 0
        for (_, row), k in zip(g.iterrows(), cuts):
            part = ranked[col].iloc[prev:k]
            if len(part):
                assert math.isclose(row.boundary_score, part.min()) and math.isclose(row.mean_score, part.mean())
            prev = k
    assert got[got.target == "M"].cum_hits.max() == (net.actual == "M").sum()


def test_feature_importance(spark, sf_dir, duck):
    got = ts.tumour_feature_importance(spark, sf_dir).toPandas()
    assert len(got) == 30 and math.isclose(got.importance.sum(), 1.0, rel_tol=1e-9)
    norm = duck.execute("WITH " + ts._SCANS_LONG.replace("FROM tumour_scans)", "FROM (SELECT DISTINCT * FROM tumour_scans))") + ", d AS (SELECT rid, any_value(id) id FROM s GROUP BY rid) "
                        "SELECT s.id, upper(trim(s.diagnosis)) AS dx, nl.field, nl.v FROM nl JOIN s USING (rid)").df()
    wide = norm.pivot_table(index=["id", "dx"], columns="field", values="v", aggfunc="first").reset_index()
    wide = wide[wide.dx.isin(["M", "B"])].dropna()
    coefs = duck.execute("SELECT input, weight FROM model_coefficients WHERE model_name='tumour_logit'").df()
    b = coefs[coefs.input.isna()].weight.sum()
    w = {r.input: r.weight for r in coefs.dropna().itertuples()}
    X = wide[list(ts.MEASURES)].to_numpy()
    y = (wide.dx == "M").to_numpy().astype(float)
    wv = np.array([w[m] for m in ts.MEASURES])

    def loss(M):
        z = b + M @ wv
        p = 1 / (1 + np.exp(-z))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    base = loss(X)
    raw = []
    for j in range(30):
        M = X.copy()
        M[:, j] = X[:, j].mean()
        raw.append(max(0.0, loss(M) - base))
    raw = np.array(raw)
    for j, m in enumerate(ts.MEASURES):
        row = got[got.predictor == m].iloc[0]
        assert math.isclose(row.raw_increase, raw[j], rel_tol=1e-6, abs_tol=1e-12)
