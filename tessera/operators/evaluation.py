"""Model evaluation as DataFrames: accuracy, confusion, curves, lift, grading.

Inputs are scored tables with a 0/1 ``label`` and a ``score`` (probability
of the positive class) or hard ``prediction``.  Curves group by distinct
score first, then take running sums in descending score order with
``running_totals`` (bucketed, so no single task sees every threshold); the
trapezoid areas are sums of per-point segments, which need no ``lag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import running_totals
from tessera.session import checkpoint_root


def accuracy_error(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, accuracy (share of rows where prediction equals label) and error = 1 - accuracy."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).select(
        "n", "accuracy", (1 - F.col("accuracy")).alias("error")
    )


def confusion_long(scored: DataFrame, classes: Sequence[str], actual: str = "actual",
                   predicted: str = "predicted") -> DataFrame:
    """(actual, predicted, n) for every pair of classes, zero cells included."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], f"{actual} string, {predicted} string")
    counts = scored.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, [actual, predicted], "left").select(
        actual, predicted, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def kappa_from_confusion(cells: list[tuple[str, str, int]]) -> tuple[float, float]:
    """Accuracy and Cohen's kappa from (actual, predicted, n) cells."""
    total = sum(n for _, _, n in cells)
    if total == 0:
        return float("nan"), float("nan")
    agree = sum(n for a, p, n in cells if a == p) / total
    classes = {a for a, _, _ in cells} | {p for _, p, _ in cells}
    row = {c: sum(n for a, _, n in cells if a == c) for c in classes}
    col = {c: sum(n for _, p, n in cells if p == c) for c in classes}
    chance = sum(row[c] * col[c] for c in classes) / (total * total)
    kappa = (agree - chance) / (1 - chance) if chance < 1 else 0.0
    return agree, kappa


def threshold_counts(scored: DataFrame, score: str = "score", label: str = "label") -> tuple[DataFrame, int, int]:
    """Cumulative (tp, fp) at each distinct score, descending, with totals P and N.

    Columns: threshold, point (1-based), pos/neg at the threshold, tp, fp.
    The per-score counts are checkpointed once (they are at most as many
    rows as distinct scores), so the passes that follow never rescore.
    """
    checkpoint_root(scored.sparkSession)
    per = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.col(label)).cast("long").alias("pos"), F.count(F.lit(1)).alias("_n")
    ).withColumn("neg", F.col("_n") - F.col("pos")).drop("_n").checkpoint(eager=True)
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p_total, n_total = int(totals["P"] or 0), int(totals["N"] or 0)
    cum = running_totals(
        per, order=[("threshold", False)], row_number="point",
        sums={"tp": F.col("pos"), "fp": F.col("neg")},
    )
    return cum, p_total, n_total


def threshold_metrics(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision, recall and F1 at each distinct score, counting score >= t as positive."""
    cum, p_total, _ = threshold_counts(scored, score, label)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.col("tp") / F.lit(p_total) if p_total > 0 else F.lit(None).cast("double")
    f1 = F.when((precision + recall) == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    return cum.select(
        "threshold", F.col("tp").cast("long"), F.col("fp").cast("long"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(point, fpr, tpr, auc): (0,0), one point per distinct score descending, (1,1).

    With hard 0/1 scores the area equals balanced accuracy.
    """
    spark = scored.sparkSession
    cum, p_total, n_total = threshold_counts(scored, score, label)
    fpr = F.col("fp") / F.lit(n_total) if n_total else F.lit(None).cast("double")
    tpr = F.col("tp") / F.lit(p_total) if p_total else F.lit(None).cast("double")
    fpr0 = (F.col("fp") - F.col("neg")) / F.lit(n_total) if n_total else F.lit(None).cast("double")
    tpr0 = (F.col("tp") - F.col("pos")) / F.lit(p_total) if p_total else F.lit(None).cast("double")
    pts = cum.select("point", fpr.alias("fpr"), tpr.alias("tpr"), ((fpr - fpr0) * (tpr + tpr0) / 2).alias("_seg"))
    stats = pts.agg(F.sum("_seg").alias("auc"), F.max("point").alias("last")).first()
    last = int(stats["last"] or 0)
    ends = spark.createDataFrame([(0, 0.0, 0.0), (last + 1, 1.0, 1.0)], "point long, fpr double, tpr double")
    auc = stats["auc"]
    return pts.drop("_seg").unionByName(ends).select(
        F.col("point").cast("int"), "fpr", "tpr", F.lit(auc).cast("double").alias("auc")
    )


def pr_curve(scored: DataFrame, score: str = "score", label: str = "label",
             start: tuple[float, float] | None = (0.0, 1.0)) -> DataFrame:
    """(point, recall, precision, auc): a start point at recall 0, then one per distinct score.

    The default start (recall 0, precision 1) reproduces the areas of the
    saved evaluation records; ``start=None`` starts at the first threshold's
    precision, as Spark's ``BinaryClassificationMetrics`` does.
    """
    spark = scored.sparkSession
    cum, p_total, _ = threshold_counts(scored, score, label)
    recall = F.col("tp") / F.lit(p_total) if p_total else F.lit(None).cast("double")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_tp = F.col("tp") - F.col("pos")
    prev_all = prev_tp + F.col("fp") - F.col("neg")
    recall0 = prev_tp / F.lit(p_total) if p_total else F.lit(None).cast("double")
    first_prec = F.lit(start[1]) if start is not None else precision
    precision0 = F.when(prev_all > 0, prev_tp / prev_all).otherwise(first_prec)
    recall0 = F.when(prev_all > 0, recall0).otherwise(F.lit(0.0))
    seg = (recall - recall0) * (precision + precision0) / 2
    pts = cum.select("point", recall.alias("recall"), precision.alias("precision"), seg.alias("_seg"))
    stats = pts.agg(F.sum("_seg").alias("auc"), F.max_by("precision", F.lit(0) - F.col("point")).alias("p1")).first()
    auc = stats["auc"]
    p0 = float(start[1]) if start is not None else stats["p1"]
    first = spark.createDataFrame([(0, 0.0, p0)], "point long, recall double, precision double")
    out = pts.drop("_seg").unionByName(first)
    return out.select(F.col("point").cast("int"), "recall", "precision", F.lit(auc).cast("double").alias("auc"))


def curve_areas(scored: DataFrame, score: str = "score", label: str = "label",
                pr_start: tuple[float, float] | None = (0.0, 1.0)) -> tuple[float | None, float | None]:
    """ROC and PR trapezoid areas from one cumulative pass (same values as the curve functions)."""
    cum, p_total, n_total = threshold_counts(scored, score, label)
    if not p_total:
        return None, None
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")
    if n_total:
        roc_seg = ((fp - (fp - neg)) / n_total) * ((tp + (tp - pos)) / p_total) / 2
    else:
        roc_seg = F.lit(None).cast("double")
    prev_all = tp - pos + fp - neg
    precision = tp / (tp + fp)
    first = F.lit(pr_start[1]) if pr_start is not None else precision
    precision0 = F.when(prev_all > 0, (tp - pos) / prev_all).otherwise(first)
    recall0 = F.when(prev_all > 0, (tp - pos) / p_total).otherwise(F.lit(0.0))
    pr_seg = (tp / p_total - recall0) * (precision + precision0) / 2
    row = cum.agg(F.sum(roc_seg).alias("roc"), F.sum(pr_seg).alias("pr")).first()
    return row["roc"], row["pr"]


def area_under(curve: DataFrame) -> float | None:
    row = curve.select("auc").first()
    return None if row is None else row[0]


def grade(metric: Column, minimum: float = 0.3, middle: float = 0.7) -> Column:
    """good at or above ``middle``, poor at or below ``minimum``, otherwise fair."""
    return F.when(metric >= middle, F.lit("good")).when(metric <= minimum, F.lit("poor")).otherwise(F.lit("fair"))


def lift_cutoffs(n: int, first: float = 0.01, step: float = 0.05, buckets: int = 21) -> list[int]:
    """Cumulative row cut-offs ceil(f_k n): f = first, first + step, ..., then 1.0."""
    fracs = [round(first + step * k, 10) for k in range(buckets - 1)] + [1.0]
    from decimal import ROUND_CEILING, Decimal

    return [int((Decimal(str(f)) * n).to_integral_value(rounding=ROUND_CEILING)) for f in fracs]


def lift_table(scored: DataFrame, targets: dict[str, str], actual: str, key: str,
               cutoffs_for=lift_cutoffs) -> DataFrame:
    """Cumulative lift per target class: rows ranked by that class's score into buckets.

    ``targets`` maps a class to its score column.  For each class the rows
    are ranked by score descending (then ``key``) with ``running_totals``;
    each bucket reports cum_rows, cum_hits, its lowest and mean score.
    """
    spark = scored.sparkSession
    checkpoint_root(spark)
    n = scored.count()
    cuts = cutoffs_for(n)
    long = scored.select(
        key, actual,
        F.inline(F.array(*[F.struct(F.lit(c).alias("target"), F.col(s).cast("double").alias("p"))
                           for c, s in targets.items()])),
    ).checkpoint(eager=True)
    ranked = running_totals(long, order=[("p", False), (key, True)], by=["target"], row_number="_r")
    cut_arr = F.array(*[F.lit(c) for c in cuts])
    bucketed = ranked.withColumn("bucket", (F.size(F.filter(cut_arr, lambda c: c < F.col("_r"))) + 1).cast("int"))
    per = bucketed.groupBy("target", "bucket").agg(
        F.sum((F.col(actual) == F.col("target")).cast("long")).alias("_hits"),
        F.min("p").alias("boundary_score"),
        F.avg("p").alias("mean_score"),
    )
    grid = spark.createDataFrame(
        [(c, k + 1, cuts[k]) for c in targets for k in range(len(cuts))], "target string, bucket int, cum_rows long"
    )
    full = grid.join(per, ["target", "bucket"], "left")
    from pyspark.sql import Window

    w = Window.partitionBy("target").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(
        "target", "bucket", "cum_rows",
        F.sum(F.coalesce(F.col("_hits"), F.lit(0))).over(w).cast("long").alias("cum_hits"),
        "boundary_score", "mean_score",
    )


def log_loss_terms(z: Column, y: Column) -> Column:
    """Per-row logistic loss from the logit, stable for large |z|."""
    def softplus(x: Column) -> Column:
        return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))

    return y * softplus(-z) + (1 - y) * softplus(z)


__all__ = [
    "accuracy_error", "confusion_long", "kappa_from_confusion", "threshold_metrics", "roc_curve", "pr_curve",
    "grade", "lift_table", "lift_cutoffs", "log_loss_terms", "area_under",
]
