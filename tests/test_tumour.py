"""Tumour shaping, profiling, preparation and split jobs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from compare import assert_same

from tessera.plans import tumour
from tessera.plans.tumour_scoring import MEASURES


@pytest.mark.parametrize("job,sql", [
    ("tumour_malignant_flag", "MALIGNANT_FLAG_SQL"),
    ("tumour_mean_columns", "MEAN_COLUMNS_SQL"),
    ("tumour_name_normalize", "NAME_NORMALIZE_SQL"),
    ("tumour_area_histogram", "AREA_HISTOGRAM_SQL"),
    ("tumour_area_automatic_histogram", "AUTOMATIC_HISTOGRAM_SQL"),
    ("tumour_impute_missing", "IMPUTE_SQL"),
    ("tumour_scale_features", "SCALE_SQL"),
    ("tumour_auto_prepare", "AUTO_PREPARE_SQL"),
    ("tumour_exact_split", "EXACT_SPLIT_SQL"),
    ("tumour_three_way_split", "THREE_WAY_SQL"),
])
def test_against_sql(spark, sf_dir, duck, job, sql):
    assert_same(getattr(tumour, job)(spark, sf_dir), duck.execute(getattr(tumour, sql)).df())


def test_area_worst_totals(spark, sf_dir, duck):
    assert_same(tumour.tumour_area_worst_totals(spark, sf_dir), duck.execute(tumour.AREA_WORST_TOTALS_SQL).df(), ordered=True)


def test_exact_split_size(spark):
    df = spark.range(1, 570).withColumnRenamed("id", "id")
    from tessera.operators.sampling import exact_split

    parts = exact_split(df, "id", 0.35, 143).groupBy("part").count().collect()
    assert {r.part: r["count"] for r in parts} == {"test": 200, "train": 369}


def test_hash_known_value(spark):
    from pyspark.sql import functions as F

    from tessera.functions.hashing import unit_hash

    assert spark.range(1).select(unit_hash(42, F.lit(1))).first()[0] == 1494077868 / 2**32


def test_schema_profile(spark, sf_dir, duck):
    got = tumour.tumour_schema_profile(spark, sf_dir).toPandas()
    assert got.name.tolist() == duck.execute("SELECT * FROM tumour_scans LIMIT 0").df().columns.tolist()
    assert got.role.tolist()[:3] == ["identifier", "label", "feature"]
    for row in got.itertuples():
        col = row.name
        nulls = duck.execute(f"SELECT COUNT(*) - COUNT({col}) FROM tumour_scans").fetchone()[0]
        assert row.n_null == nulls
        sample = duck.execute(f"SELECT {col} FROM tumour_scans WHERE {col} IS NOT NULL ORDER BY id LIMIT 1").fetchone()[0]
        if row.type == "double":
            assert float(row.sample) == sample
        else:
            assert str(sample) == row.sample


def test_name_normalize_rules(spark):
    df = spark.createDataFrame([(1, 2.0)], "`concave points_mean` long, `a b c` double")
    assert tumour.normalize_names(df, "_").columns == ["concave_points_mean", "a_b_c"]
    assert tumour.normalize_names(df).columns == ["concave.points_mean", "a.b.c"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        tumour.normalize_names(clash, "_")


def test_pca(spark, sf_dir, duck):
    got = tumour.tumour_pca_project(spark, sf_dir).toPandas().sort_values("id")
    X = duck.execute("SELECT DISTINCT * FROM tumour_scans").df().dropna(subset=list(MEASURES)).sort_values("id")
    A = X[list(MEASURES)].to_numpy()
    C = A - A.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(C, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order][:, :10]
    for j in range(10):
        i = np.argmax(np.abs(vecs[:, j]))
        if vecs[i, j] < 0:
            vecs[:, j] *= -1
    proj = C @ vecs
    mine = np.stack(got.pcs.to_numpy())
    assert np.allclose(mine, proj, rtol=1e-6, atol=1e-6 * np.abs(proj).max())
    assert np.allclose(got.explained.iloc[0], vals[:10] / vals.sum(), rtol=1e-6)
    assert np.allclose(mine.mean(axis=0), 0, atol=1e-6 * np.abs(proj).max())


def test_discover_fields(spark, sf_dir):
    got = {r.column: r.role for r in tumour.tumour_discover_fields(spark, sf_dir).collect()}
    assert got["id"] == "excluded" and got["diagnosis"] == "label"
    assert all(got[m] == "numeric" for m in MEASURES)
