"""Sector commitments of development loans against the SQL statement."""

from __future__ import annotations

from compare import assert_same

from tessera.plans import loans


def test_sector_commitments(spark, sf_dir, duck):
    got = loans.loan_sector_commitments(spark, sf_dir)
    assert_same(got, duck.execute(loans.SECTOR_COMMITMENTS_SQL).df())
    total = duck.execute("SELECT SUM(totalamt) FROM (SELECT DISTINCT id, totalamt FROM loan_projects)").fetchone()[0]
    assert abs(got.agg({"amount": "sum"}).first()[0] - total) < 1e-6 * total
