"""Physical-plan checks: no single-task stages over whole tables, no Python in
scoring plans, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.operators import ordering
from tessera.plans import brake, flights, loans, tumour, tumour_scoring, tumour_training


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def unpartitioned_windows(text: str) -> list[str]:
    """Window operators printed without a partition spec (two bracket groups instead of three)."""
    found = []
    for line in text.splitlines():
        i = line.find("Window [")
        if i < 0:
            continue
        groups, depth = 0, 0
        for ch in line[i + len("Window "):]:
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups += 1
        if groups < 3:
            found.append(line.strip())
    return found


@pytest.mark.parametrize("job", [
    flights.flight_legs_in_order,
    tumour_scoring.tumour_roc_curve,
    tumour_scoring.tumour_pr_curve,
    tumour_scoring.tumour_threshold_metrics,
    tumour_scoring.tumour_lift_table,
    tumour.tumour_exact_split,
    brake.brake_stratified_split,
    brake.brake_assign_folds,
    brake.brake_summary_quartiles,
    tumour_training.tumour_batch_scoring,
])
def test_no_unpartitioned_window_at_scale(spark, sf_dir, job, monkeypatch):
    """With buckets forced small (as on a large table), every window is partitioned."""
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 50)
    text = plan_text(job(spark, sf_dir), mode="simple")
    assert not unpartitioned_windows(text)


@pytest.mark.parametrize("job", [
    tumour_scoring.tumour_logit_scoring,
    tumour_scoring.tumour_net_scoring,
    tumour_scoring.tumour_propensity_adjust,
    brake.brake_arrival_validation,
    flights.flight_delay_trend,
])
def test_no_python_evaluation(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_pushdown_and_pruning(spark, sf_dir):
    text = plan_text(flights.flight_delay_filter(spark, sf_dir))
    assert "GreaterThanOrEqual(distance,1000.0)" in text and "IsNotNull(arr_delay)" in text
    assert "ReadSchema: struct<flight_id:bigint,tailnum:string,dep_delay:double,arr_delay:double,distance:double>" in text
    nested = plan_text(loans.loan_sector_names(spark, sf_dir))
    assert "sector:array<struct<Name:string>>" in nested and "project_abstract" not in nested


def test_detector_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(df, mode="simple"))
    parted = spark.range(10).withColumn("rn", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unpartitioned_windows(plan_text(parted, mode="simple"))
