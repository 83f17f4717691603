"""Relational jobs against DuckDB oracles: sightings, loans, flights."""

from __future__ import annotations

from compare import assert_same

from tessera.plans import flights, loans, sightings


def test_yearly_totals(spark, sf_dir, duck):
    got = sightings.sightings_yearly_totals(spark, sf_dir)
    assert_same(got, duck.execute(sightings.YEARLY_TOTALS_SQL).df(), ordered=True)


def test_yearly_totals_century_pivot(spark):
    # made-up report dates around the two-digit-year pivot
    rows = [("01/31/68", 1), ("01/31/69", 2), ("2/30/99", 5), ("13/02/05", 7), ("1/1/1999", 9), (None, 1), ("7/4/98", None)]
    df = spark.createDataFrame(rows, "Reports string, Count int")
    got = {r["year"]: r["count"] for r in sightings.yearly_totals(df).collect()}
    assert got == {2068: 1, 1969: 2}


def test_region_counts(spark, sf_dir, duck):
    assert_same(loans.loan_region_counts(spark, sf_dir), duck.execute(loans.REGION_COUNTS_SQL).df(), ordered=True)


def test_top_regions(spark, sf_dir, duck):
    assert_same(loans.loan_top_regions(spark, sf_dir), duck.execute(loans.TOP_REGIONS_SQL).df(), ordered=True)
    assert "loan_projects" in [t.name for t in spark.catalog.listTables()]


def test_projects_head(spark, sf_dir, duck):
    assert_same(loans.loan_projects_head(spark, sf_dir), duck.execute(loans.PROJECTS_HEAD_SQL).df(), ordered=True)


def test_sector_names(spark, sf_dir, duck):
    assert_same(loans.loan_sector_names(spark, sf_dir), duck.execute(loans.SECTOR_NAMES_SQL).df())


def test_leg_filter(spark, sf_dir, duck):
    assert_same(flights.flight_delay_filter(spark, sf_dir), duck.execute(flights.LEG_FILTER_SQL).df())


def test_plane_summary(spark, sf_dir, duck):
    assert_same(flights.flight_delay_by_plane(spark, sf_dir), duck.execute(flights.PLANE_SUMMARY_SQL).df())


def test_legs_in_order(spark, sf_dir, duck):
    assert_same(flights.flight_legs_in_order(spark, sf_dir), duck.execute(flights.LEGS_IN_ORDER_SQL).df(), ordered=True)


def test_legs_in_order_split_groups(spark, sf_dir, duck):
    """Forcing tiny buckets splits every plane; positions must not change."""
    from pyspark.sql import functions as F

    from tessera.operators.ordering import running_totals

    legs = flights.distinct_legs(spark, sf_dir, "tailnum", "sched_dep", "origin", "dest")
    ranked = running_totals(legs, [("sched_dep", True), ("flight_id", True)], ["tailnum"], "position", rows_per_bucket=7)
    got = ranked.select("flight_id", "tailnum", "sched_dep", "origin", "dest", F.col("position").cast("int"))
    assert_same(got, duck.execute(flights.LEGS_IN_ORDER_SQL).df())


def test_delay_trend(spark, sf_dir, duck):
    assert_same(flights.flight_delay_trend(spark, sf_dir), duck.execute(flights.DELAY_TREND_SQL).df(), rel=1e-6)


def test_approx_quartiles(spark, sf_dir, duck):
    got = flights.flight_delay_approx_quartiles(spark, sf_dir).toPandas()
    legs = duck.execute("SELECT DISTINCT * FROM flight_delays").df()
    for _, row in got.iterrows():
        vals = sorted(legs.loc[(legs.carrier == row.carrier) & legs.arr_delay.notna(), "arr_delay"])
        n = len(vals)
        assert row.n == n
        for p, q in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
            import math
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_delay_carryover(spark, sf_dir, duck):
    assert_same(flights.flight_delay_carryover(spark, sf_dir), duck.execute(flights.DELAY_CARRYOVER_SQL).df())
