"""Fits by passes over the rows against NumPy, and the jobs that use them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.fitting import fit_logistic
from tessera.operators.sensitivity import first_order_shares
from tessera.operators.splines import PENALTIES, penalised_spline
from tessera.plans import flights
from tessera.plans import tumour_scoring as ts


def spline_by_integration(x, y):
    """The same smoother in another basis: truncated cubes, with the penalty integrated numerically."""
    u, knots = (x - x.min()) / np.ptp(x), np.linspace(0, 1, 10)

    def basis(t, order=0):
        cube = lambda a: np.maximum(t - a, 0) ** 3 if order == 0 else 6 * np.maximum(t - a, 0)
        d = lambda k: (cube(knots[k]) - cube(knots[-1])) / (knots[-1] - knots[k])
        linear = [np.ones_like(t), t] if order == 0 else [0 * t, 0 * t]
        return np.column_stack(linear + [d(k) - d(8) for k in range(8)])

    fine = (np.arange(180_000) + 0.5) / 180_000
    bend = basis(fine, 2)
    penalty, b = bend.T @ bend / len(fine), basis(u)
    best = None
    for strength in PENALTIES:
        inverse = np.linalg.inv(strength * penalty + b.T @ b)
        value, freedom = inverse @ b.T @ y, len(x) - np.trace(inverse @ b.T @ b)
        rest = ((y - b @ value) ** 2).sum()
        if best is None or rest / freedom**2 < best[0]:
            best = rest / freedom**2, value, inverse * rest / freedom
    grid = basis(np.linspace(0, 1, 80))
    fitted, error = grid @ best[1], 1.96 * np.sqrt(np.einsum("gk,kl,gl->g", grid, best[2], grid))
    return np.column_stack([fitted, fitted - error, fitted + error])


def test_spline_equals_another_basis(spark, sf_dir):
    rng = np.random.default_rng(3)
    x = rng.uniform(100, 900, 400)
    y = np.sin(x / 90) * 20 + rng.normal(0, 5, 400)
    table = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (5000.0, None)], "a double, b double")
    got = penalised_spline(table, "a", "b").toPandas()
    assert np.allclose(got.x, np.linspace(x.min(), x.max(), 80))
    assert np.allclose(got[["fitted", "lower", "upper"]], spline_by_integration(x, y), atol=1e-4)
    assert penalised_spline(table.filter("a > 880"), "a", "b").count() in (0, 80)
    assert penalised_spline(table.limit(3), "a", "b").count() == 0
    planes = flights.flight_delay_by_plane(spark, sf_dir).toPandas()
    got = flights.flight_delay_spline(spark, sf_dir).toPandas()
    assert np.allclose(got[["fitted", "lower", "upper"]], spline_by_integration(planes.dist.to_numpy(), planes.delay.to_numpy()), atol=1e-4)


def test_shares_of_variance(spark):
    values = np.column_stack([np.arange(64.0), np.arange(64.0), np.repeat([0.0, 1.0], 32), np.ones(64)])
    varies = values.var(0)
    # Inputs that add up explain all the variance; a product explains part of it together only.
    got = first_order_shares(spark, values, lambda x: 3 * x[:, 0] + x[:, 1] + 40 * x[:, 2] + x[:, 3], chunks=16)
    want = np.array([9, 1, 1600, 1]) * varies
    assert np.allclose(got, want / want.sum(), atol=0.01)
    got = first_order_shares(spark, values, lambda x: (x[:, 0] - 31.5) * (x[:, 2] + 1), chunks=16)
    assert np.allclose(got, [0.9, 0, 0, 0], atol=0.01)
    assert (first_order_shares(spark, values, lambda x: 0 * x[:, 0] + 0.3, chunks=1) == 0).all()


def test_net_importance(spark, sf_dir):
    got = ts.tumour_net_importance(spark, sf_dir).toPandas()
    assert list(got.predictor) == list(ts.MEASURES) and math.isclose(got.importance.sum(), 1) and (got.importance >= 0).all()
    function = ts.net_function(ts.load_weights(spark, sf_dir, ts.NET))
    knots = ts.load_knots(spark, sf_dir)
    rows = ts.scans(spark, sf_dir).dropna(subset=list(ts.MEASURES)).select("id", *[ts.normalised(knots, m).alias(m) for m in ts.MEASURES])
    mine = rows.toPandas().assign(p=lambda t: function(t[list(ts.MEASURES)].to_numpy())).sort_values("id")
    saved = ts.tumour_net_scoring(spark, sf_dir).toPandas().dropna().sort_values("id")
    assert np.allclose(mine.p, saved.p_m)
    # Brute force for the strongest measure: the mean verdict at each of its values over random rows of the others.
    values = mine[list(ts.MEASURES)].to_numpy()
    rng = np.random.default_rng(1)
    others = np.column_stack([rng.permutation(values[rng.integers(0, len(values), 4000), i]) for i in range(30)])
    strongest = int(got.sensitivity.argmax())
    means = []
    for value in rng.choice(values[:, strongest], 400):
        others[:, strongest] = value
        means.append(function(others).mean())
    others[:, strongest] = rng.choice(values[:, strongest], 4000)
    assert abs(np.var(means) / function(others).var() - got.sensitivity.max()) < 0.06


def test_propensity_fit(spark, sf_dir):
    got = ts.tumour_propensity_fit(spark, sf_dir)
    saved = spark.read.parquet(f"{sf_dir}/model_coefficients.parquet").filter("model_name = 'tumour_propensity'")
    layout = ["model_name", "layer", "unit", "target", "input"]
    assert sorted(map(str, got.select(layout).collect())) == sorted(map(str, saved.select(layout).collect()))
    weights = [r.asDict() for r in got.collect()]
    rows = ts.labelled_scores(spark, sf_dir).withColumn("adjusted", ts.propensity_output(F.col("score"), weights)).toPandas()
    error = ((rows.adjusted - rows.label) ** 2).mean()
    line = np.polyval(np.polyfit(rows.score, rows.label, 1), rows.score)
    assert math.isclose(error, weights[0]["adjusted_error"], rel_tol=1e-6) and weights[0]["n_rows"] == len(rows)
    assert error <= ((rows.score - rows.label) ** 2).mean() and error <= 1.001 * ((line - rows.label) ** 2).mean()


def test_no_finite_logistic_solution(spark):
    rows = [(float(i > 20), float(i), float(i % 3), 2.0) for i in range(40)]
    table = spark.createDataFrame(rows, "y double, split double, other double, constant double")
    assert fit_logistic(table, "y", ["split", "other"]) is None
    assert fit_logistic(table.withColumn("again", F.col("other") * 2), "y", ["other", "again"]) is None
    assert fit_logistic(table, "y", ["constant"]) is None and fit_logistic(table.limit(0), "y", ["other"]) is None
    assert fit_logistic(table, "y", ["other"]) is not None
