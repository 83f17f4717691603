"""Brake-history jobs: oracles for shaping and summaries, invariants for samples."""

from __future__ import annotations

import math

import numpy as np
from compare import assert_same
from pyspark.sql import functions as F

from tessera.plans import brake


def test_dimensions(spark, sf_dir, duck):
    assert_same(brake.brake_events_dimensions(spark, sf_dir), duck.execute(brake.DIMENSIONS_SQL).df())


def test_tail(spark, sf_dir, duck):
    assert_same(brake.brake_events_tail(spark, sf_dir), duck.execute(brake.TAIL_SQL).df(), ordered=True)


def test_arithmetic(spark, sf_dir, duck):
    assert_same(brake.brake_arithmetic_columns(spark, sf_dir), duck.execute(brake.ARITHMETIC_SQL).df())


def test_arithmetic_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, -0.37, 3), (2, 0.99, None), (3, None, 2)], "event_id long, brake_time_sec double, braking_score int")
    got = df.select((F.col("brake_time_sec") * 10).cast("long").alias("t"), F.col("braking_score").bitwiseXOR(F.lit(2)).alias("x")).collect()
    assert [(r.t, r.x) for r in got] == [(-3, 1), (9, None), (None, 0)]


def test_road_dummies(spark, sf_dir, duck):
    assert_same(brake.brake_road_type_dummies(spark, sf_dir), duck.execute(brake.ROAD_DUMMIES_SQL).df())


def test_overlay(spark, sf_dir, duck):
    assert_same(brake.brake_history_overlay(spark, sf_dir), duck.execute(brake.OVERLAY_SQL).df())


def test_rows_to_json_round_trip(spark, sf_dir):
    arrivals = brake.brake_arrivals(spark, sf_dir)
    enc = brake.brake_rows_to_json(spark, sf_dir)
    schema = arrivals.drop("arrival_id").schema
    dec = enc.select("arrival_id", F.from_json("record", schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("r")).select("arrival_id", "r.*")
    assert_same(dec.select(*arrivals.columns), arrivals.toPandas())
    first = enc.first()["record"]
    assert "arrival_id" not in first and '"VIN"' in first


def test_profile(spark, sf_dir, duck):
    assert_same(brake.driver_type_profile(spark, sf_dir), duck.execute(brake.PROFILE_SQL).df())


def test_stacked(spark, sf_dir, duck):
    assert_same(brake.driver_type_stacked_totals(spark, sf_dir), duck.execute(brake.STACKED_SQL).df())


def test_summary_quartiles(spark, sf_dir, duck):
    assert_same(brake.brake_summary_quartiles(spark, sf_dir), duck.execute(brake.SUMMARY_QUARTILES_SQL).df(), ordered=True)


def test_density_integrates_to_one(spark, sf_dir, duck):
    got = brake.brake_time_density(spark, sf_dir).toPandas()
    ev = duck.execute("SELECT DISTINCT * FROM brake_events").df()
    ev["t"] = ev["type"].str.strip().str.lower()
    for t, g in got.groupby("type"):
        g = g.sort_values("point")
        x = ev.loc[ev.t == t, "brake_time_sec"].to_numpy()
        n = len(x)
        s = x.std(ddof=1)
        q1, q3 = np.quantile(x, [0.25, 0.75])
        bw = 0.9 * min(s, (q3 - q1) / 1.34) * n ** -0.2
        assert math.isclose(g.bandwidth.iloc[0], bw, rel_tol=1e-9)
        assert len(g) == 512
        direct = np.exp(-0.5 * ((g.x.to_numpy()[:, None] - x) / bw) ** 2).sum(1) / (n * bw * math.sqrt(2 * math.pi))
        assert np.abs(g.density - direct).max() < 1e-10
        area = np.trapezoid(g.density, g.x)
        assert abs(area - 1) < 1e-3


def test_stratified_split(spark, sf_dir):
    got = brake.brake_stratified_split(spark, sf_dir).toPandas()
    assert got.event_id.is_unique
    for t, g in got.groupby("type"):
        assert (g.part == "train").sum() == math.ceil(0.7 * len(g) - 1e-9)
    again = brake.brake_stratified_split(spark, sf_dir).toPandas()
    assert got.sort_values("event_id").part.tolist() == again.sort_values("event_id").part.tolist()


def test_sample_fraction(spark, sf_dir, duck):
    got = brake.brake_sample_fraction(spark, sf_dir).toPandas()
    n = duck.execute("SELECT COUNT(DISTINCT event_id) FROM brake_events").fetchone()[0]
    assert len(got) == math.floor(0.33 * n + 0.5) and got.event_id.is_unique


def test_folds(spark, sf_dir):
    folds = brake.brake_assign_folds(spark, sf_dir).toPandas()
    types = brake.labelled_history(spark, sf_dir).select("event_id", "type").toPandas()
    m = folds.merge(types, on="event_id")
    assert len(folds) == 3 * len(types)
    for (_, _), g in m.groupby(["repeat", "type"]):
        sizes = g.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1 and set(sizes.index) == set(range(1, 11))
    r1 = m[m.repeat == 1].set_index("event_id").fold
    r2 = m[m.repeat == 2].set_index("event_id").fold
    assert (r1.sort_index() != r2.sort_index()).mean() > 0.5


def test_bootstrap(spark, sf_dir, duck):
    got = brake.brake_bootstrap_resample(spark, sf_dir).toPandas()
    n = duck.execute("SELECT COUNT(DISTINCT event_id) FROM brake_events").fetchone()[0]
    assert len(got) == 25 * n
    for r, g in got.groupby("replicate"):
        assert g.weight.sum() == n
        assert abs(g.out_of_bag.mean() - 0.368) < 0.02


def test_validation(spark, sf_dir):
    got = brake.brake_arrival_validation(spark, sf_dir).toPandas()
    assert got.arrival_id.is_unique
    assert (got.valid == got.violations.map(len).eq(0)).all()
    names = {v for vs in got.violations for v in vs}
    assert "missing_road_type" in names


def test_validation_rule_order(spark):
    # made-up arrivals exercising each rule
    rows = [(1, "X", -1.0, 10.0, "Highway ", 100, 0, 1, 1, 0, 2, 0, 200), (2, "Y", 1.0, 10.0, None, 100, 0, 1, 1, 0, 1, 0, 40),
            (3, "Z", 15.0, 500.0, "gravel", 300, 0, 1, 1, 0, 1, 1, 0)]
    cols = "arrival_id long, VIN string, brake_time_sec double, brake_distance_ft double, road_type string, braking_score int, " \
           "brake_pressure20pct int, brake_pressure40pct int, brake_pressure60pct int, brake_pressure80pct int, brake_pressure100pct int, abs_event int, travel_speed int"
    out = {r.arrival_id: r.violations for r in brake.validate_arrivals(spark.createDataFrame(rows, cols)).collect()}
    assert out[1] == ["out_of_range_brake_time_sec", "out_of_range_brake_pressure100pct", "out_of_range_travel_speed"]
    assert out[2] == ["missing_road_type"]
    assert out[3] == ["bad_road_type"]


def test_distance_regression(spark, sf_dir, duck):
    got = brake.brake_distance_regression(spark, sf_dir).toPandas().set_index("term")
    ev = duck.execute("SELECT DISTINCT * FROM brake_events").df().dropna(
        subset=["brake_distance_ft", "travel_speed", "brake_time_sec"])
    X = np.column_stack([np.ones(len(ev)), ev.travel_speed.to_numpy(float), ev.brake_time_sec.to_numpy(float)])
    y = ev.brake_distance_ft.to_numpy(float)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n = len(y)
    sigma2 = resid @ resid / (n - 3)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    for i, term in enumerate(["(Intercept)", "travel_speed", "brake_time_sec"]):
        row = got.loc[term]
        assert math.isclose(row.estimate, beta[i], rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(row.std_error, se[i], rel_tol=1e-6)
        assert math.isclose(row.t_value, beta[i] / se[i], rel_tol=1e-6)
        normal_p = math.erfc(abs(row.t_value) / math.sqrt(2))
        assert abs(row.p_value - normal_p) < 1e-3
        assert math.isclose(row.r_squared, r2, rel_tol=1e-9) and row.n == n


def test_bootstrap_three_levels_exact(spark):
    """Forcing many buckets and sub-buckets keeps every replicate summing to n."""
    from tessera.operators.sampling import bootstrap_weights

    ids = spark.range(5000).withColumnRenamed("id", "event_id")
    got = bootstrap_weights(ids, "event_id", replicates=5, seed=3, rows_per_bucket=40, top_buckets=8).toPandas()
    assert len(got) == 5 * 5000
    assert (got.groupby("replicate").weight.sum() == 5000).all()
    again = bootstrap_weights(ids.repartition(7), "event_id", replicates=5, seed=3, rows_per_bucket=40, top_buckets=8).toPandas()
    key = ["event_id", "replicate"]
    assert got.sort_values(key).weight.tolist() == again.sort_values(key).weight.tolist()
    share = got.groupby("replicate").out_of_bag.mean()
    assert ((share - 0.368).abs() < 0.03).all()


def test_split_sample_folds_against_sql(spark, sf_dir, duck):
    assert_same(brake.brake_stratified_split(spark, sf_dir), duck.execute(brake.STRATIFIED_SPLIT_SQL).df())
    assert_same(brake.brake_sample_fraction(spark, sf_dir), duck.execute(brake.SAMPLE_FRACTION_SQL).df())
    assert_same(brake.brake_assign_folds(spark, sf_dir), duck.execute(brake.FOLDS_SQL).df())


def test_arrival_drift(spark, sf_dir, duck):
    assert_same(brake.brake_arrival_drift(spark, sf_dir), duck.execute(brake.ARRIVAL_DRIFT_SQL).df())


def test_drift_of_equal_and_empty_tables(spark, sf_dir):
    history = brake.brake_history(spark, sf_dir)
    assert {r.drift for r in brake.column_drift(history, history).collect()} == {0.0}
    empty = brake.column_drift(history, history.limit(0)).collect()
    assert len(empty) == 11 and all(r.drift is None and r.n_arrivals == 0 and r.n_history > 0 for r in empty)
