"""Tumour scoring from saved coefficient tables and its evaluation.

The saved models are tables, not code: ``field_knots`` holds two (orig,
norm) knots per measure, ``model_coefficients`` the weights of a logistic
model (``tumour_logit``), a 30-3-2 tanh network (``tumour_net``) and a
1-3-1 recalibration network (``tumour_propensity``).  These parameter tables
are small and fixed-size, so they are read once on the driver and turned
into literal column expressions: scoring is a single projection inside
whole-stage code generation, with no join against the parameters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cleaning
from tessera.operators import evaluation
from tessera.operators.features import linear_knots
from tessera.operators.fitting import fit_least_squares
from tessera.operators.ordering import running_totals
from tessera.operators.sensitivity import first_order_shares
from tessera.session import read_table

# The ten measures and three statistics of a scan; columns are <measure>_<stat>,
# all _mean first, then _se, then _worst.
MEASURE_NAMES = ("radius", "texture", "perimeter", "area", "smoothness", "compactness", "concavity",
                 "concave_points", "symmetry", "fractal_dimension")
STATISTICS = ("mean", "se", "worst")
MEASURES = tuple(f"{m}_{s}" for s in STATISTICS for m in MEASURE_NAMES)

LOGIT, NET, PROPENSITY = "tumour_logit", "tumour_net", "tumour_propensity"


def load_knots(spark: SparkSession, data_dir: str) -> dict[str, tuple[tuple[float, float], tuple[float, float]]]:
    """Two (orig, norm) knots per measure, from the fixed-size knots table."""
    rows = read_table(spark, data_dir, "field_knots").dropDuplicates(["field", "orig"]).collect()
    knots: dict[str, list[tuple[float, float]]] = {}
    for r in rows:
        knots.setdefault(r["field"], []).append((float(r["orig"]), float(r["norm"])))
    return {f: tuple(sorted(v)[:2]) for f, v in knots.items() if len(v) >= 2}


def load_weights(spark: SparkSession, data_dir: str, model: str) -> list[dict]:
    """Rows of one saved model from the fixed-size coefficient table."""
    rows = read_table(spark, data_dir, "model_coefficients").filter(F.col("model_name") == model).collect()
    return [r.asDict() for r in rows]


def _sum(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def sigmoid(z: Column) -> Column:
    """1/(1+exp(-z)) evaluated without overflow for large |z|."""
    e = F.exp(-F.abs(z))
    return F.when(z >= 0, 1 / (1 + e)).otherwise(e / (1 + e))


def normalised(knots, column: str) -> Column:
    return linear_knots(knots, column)


def logit_z(knots, weights: list[dict]) -> Column:
    """Intercept plus weighted knot-normalised measures (null if any used measure is null)."""
    bias = sum(w["weight"] for w in weights if w["input"] is None)
    terms = [F.lit(float(bias))] + [
        normalised(knots, w["input"]) * F.lit(float(w["weight"])) for w in weights if w["input"] is not None
    ]
    return _sum(terms)


def net_outputs(knots, weights: list[dict]) -> dict[str, Column]:
    """Output-layer activations a_c of the tanh network, one per target class."""
    hidden = {}
    for u in sorted({w["unit"] for w in weights if w["layer"] == 1}):
        rows = [w for w in weights if w["layer"] == 1 and w["unit"] == u]
        bias = sum(w["weight"] for w in rows if w["input"] is None)
        z = _sum([F.lit(float(bias))] + [normalised(knots, w["input"]) * F.lit(float(w["weight"]))
                                         for w in rows if w["input"] is not None])
        hidden[f"h{u}"] = F.tanh(z)
    outputs = {}
    for u in sorted({w["unit"] for w in weights if w["layer"] == 2}):
        rows = [w for w in weights if w["layer"] == 2 and w["unit"] == u]
        target = next(w["target"] for w in rows)
        bias = sum(w["weight"] for w in rows if w["input"] is None)
        outputs[target] = _sum([F.lit(float(bias))] + [hidden[w["input"]] * F.lit(float(w["weight"]))
                                                       for w in rows if w["input"] is not None])
    return outputs


def softmax2(a: Column, b: Column) -> tuple[Column, Column]:
    """Softmax of two activations, shifted by their maximum to avoid overflow."""
    m = F.greatest(a, b)
    ea, eb = F.exp(a - m), F.exp(b - m)
    return ea / (ea + eb), eb / (ea + eb)


def propensity_output(score: Column, weights: list[dict]) -> Column:
    """1-3-1 network: tanh hidden units over ``score``, linear output."""
    hidden = {}
    for u in sorted({w["unit"] for w in weights if w["layer"] == 1}):
        rows = [w for w in weights if w["layer"] == 1 and w["unit"] == u]
        bias = sum(w["weight"] for w in rows if w["input"] is None)
        slope = sum(w["weight"] for w in rows if w["input"] is not None)
        hidden[f"h{u}"] = F.tanh(F.lit(float(bias)) + F.lit(float(slope)) * score)
    rows = [w for w in weights if w["layer"] == 2]
    bias = sum(w["weight"] for w in rows if w["input"] is None)
    return _sum([F.lit(float(bias))] + [hidden[w["input"]] * F.lit(float(w["weight"])) for w in rows
                                        if w["input"] is not None])


# ---------------------------------------------------------------- SQL checks
# Independent formulations over the raw tables: scans are unpivoted to one
# row per (scan, measure), joined to the knots and weights, and summed.

_SCANS_LONG = """
s AS (SELECT row_number() OVER () AS rid, * FROM tumour_scans),
long AS (SELECT rid, unnest([""" + ", ".join(f"'{m}'" for m in MEASURES) + """]) AS field,
                 unnest([""" + ", ".join(f"CAST({m} AS DOUBLE)" for m in MEASURES) + """]) AS x FROM s),
k AS (SELECT field, MIN(orig) AS o1, arg_min(norm, orig) AS n1, MAX(orig) AS o2, arg_max(norm, orig) AS n2
      FROM field_knots GROUP BY field),
nl AS (SELECT rid, l.field, k.n1 + (l.x - k.o1) * (k.n2 - k.n1) / (k.o2 - k.o1) AS v FROM long l JOIN k USING (field))
"""

_LOGIT_P = _SCANS_LONG + """,
w AS (SELECT input, weight FROM model_coefficients WHERE model_name = 'tumour_logit' AND input IS NOT NULL),
b AS (SELECT SUM(weight) AS b FROM model_coefficients WHERE model_name = 'tumour_logit' AND input IS NULL),
z AS (SELECT rid, SUM(w.weight * nl.v) + (SELECT b FROM b) AS z, COUNT(nl.v) AS nv, COUNT(*) AS nw
      FROM nl JOIN w ON w.input = nl.field GROUP BY rid),
p AS (SELECT s.rid, s.id, s.diagnosis, CASE WHEN nv = nw THEN 1 / (1 + exp(-z)) END AS p FROM s JOIN z USING (rid))
"""

LINEAR_NORMALIZE_SQL = "WITH " + _SCANS_LONG + """
SELECT id, """ + ", ".join(f"MAX(CASE WHEN field = '{m}' THEN v END) AS {m}_transformed" for m in MEASURES) + """
FROM nl JOIN s USING (rid) GROUP BY rid, id
"""

LOGIT_SCORING_SQL = "WITH " + _LOGIT_P + """
SELECT id, p AS p_malignant, CASE WHEN p >= 0.5 THEN 'M' WHEN p IS NOT NULL THEN 'B' END AS prediction FROM p
"""

_LOGIT_P_DISTINCT = _LOGIT_P.replace("FROM tumour_scans)", "FROM (SELECT DISTINCT * FROM tumour_scans))", 1)

_LABELLED = _LOGIT_P_DISTINCT + """,
lab AS (SELECT DISTINCT id, upper(trim(diagnosis)) AS actual, p AS score FROM p
        WHERE upper(trim(diagnosis)) IN ('M', 'B') AND p IS NOT NULL),
sc AS (SELECT id, actual, CASE WHEN actual = 'M' THEN 1 ELSE 0 END AS y, score,
              CASE WHEN score >= 0.5 THEN 'M' ELSE 'B' END AS predicted FROM lab)
"""

ACCURACY_SQL = "WITH " + _LABELLED + """
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - AVG(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS error FROM sc
"""

CONFUSION_SQL = "WITH " + _LABELLED + """,
g AS (SELECT a.c AS actual, b.c AS predicted FROM (VALUES ('B'), ('M')) a(c), (VALUES ('B'), ('M')) b(c))
SELECT g.actual, g.predicted, CAST(COUNT(sc.id) AS BIGINT) AS n
FROM g LEFT JOIN sc ON sc.actual = g.actual AND sc.predicted = g.predicted GROUP BY 1, 2
"""

_CUM = _LABELLED + """,
t AS (SELECT score AS threshold, SUM(y) AS pos, COUNT(*) - SUM(y) AS neg FROM sc GROUP BY score),
c AS (SELECT threshold, pos, neg,
             SUM(pos) OVER (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS tp,
             SUM(neg) OVER (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS fp,
             row_number() OVER (ORDER BY threshold DESC) AS point,
             (SELECT SUM(y) FROM sc) AS P, (SELECT COUNT(*) - SUM(y) FROM sc) AS N FROM t)
"""

THRESHOLD_METRICS_SQL = "WITH " + _CUM + """
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, tp / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall,
       CASE WHEN tp = 0 THEN 0.0 ELSE 2 * (tp / (tp + fp)) * (tp / P) / ((tp / (tp + fp)) + (tp / P)) END AS f1
FROM c
"""

ROC_SQL = "WITH " + _CUM + """,
pts AS (SELECT point, fp / N AS fpr, tp / P AS tpr, (fp - neg) / N AS fpr0, (tp - pos) / P AS tpr0 FROM c),
a AS (SELECT SUM((fpr - fpr0) * (tpr + tpr0) / 2) AS auc FROM pts)
SELECT CAST(point AS INTEGER) AS point, fpr, tpr, (SELECT auc FROM a) AS auc FROM (
  SELECT 0 AS point, 0.0 AS fpr, 0.0 AS tpr UNION ALL SELECT point, fpr, tpr FROM pts
  UNION ALL SELECT (SELECT MAX(point) + 1 FROM pts), 1.0, 1.0) u
"""

PR_SQL = "WITH " + _CUM + """,
pts AS (SELECT point, tp / P AS recall, tp / (tp + fp) AS precision,
               CASE WHEN tp + fp - pos - neg > 0 THEN (tp - pos) / P ELSE 0.0 END AS recall0,
               CASE WHEN tp + fp - pos - neg > 0 THEN (tp - pos) / (tp + fp - pos - neg) ELSE 1.0 END AS precision0
        FROM c),
a AS (SELECT SUM((recall - recall0) * (precision + precision0) / 2) AS auc FROM pts)
SELECT CAST(point AS INTEGER) AS point, recall, precision, (SELECT auc FROM a) AS auc FROM (
  SELECT 0 AS point, 0.0 AS recall, 1.0 AS precision UNION ALL SELECT point, recall, precision FROM pts) u
"""

GRADE_SQL = "WITH " + _CUM + """,
pts AS (SELECT fp / N AS fpr, tp / P AS tpr, (fp - neg) / N AS fpr0, (tp - pos) / P AS tpr0 FROM c),
a AS (SELECT SUM((fpr - fpr0) * (tpr + tpr0) / 2) AS auc FROM pts)
SELECT 'areaUnderROC' AS metric, auc AS metric_value, 0.3 AS min_value, 0.7 AS mid_value,
       CASE WHEN auc >= 0.7 THEN 'good' WHEN auc <= 0.3 THEN 'poor' ELSE 'fair' END AS performance FROM a
"""

_NET = _SCANS_LONG + """,
w1 AS (SELECT unit, input, weight FROM model_coefficients WHERE model_name = 'tumour_net' AND layer = 1),
h AS (SELECT nl.rid, w1.unit, tanh(SUM(w1.weight * nl.v) + (SELECT SUM(weight) FROM w1 b WHERE b.unit = w1.unit AND b.input IS NULL)) AS h,
             COUNT(nl.v) AS nv, COUNT(*) AS nw
      FROM nl JOIN w1 ON w1.input = nl.field GROUP BY nl.rid, w1.unit),
w2 AS (SELECT target, input, weight FROM model_coefficients WHERE model_name = 'tumour_net' AND layer = 2),
a AS (SELECT h.rid, w2.target, SUM(w2.weight * h.h) + (SELECT SUM(weight) FROM w2 b WHERE b.target = w2.target AND b.input IS NULL) AS a,
             MIN(CASE WHEN nv = nw THEN 1 ELSE 0 END) AS ok
      FROM h JOIN w2 ON w2.input = 'h' || h.unit GROUP BY h.rid, w2.target),
pm AS (SELECT rid, MAX(CASE WHEN target = 'B' THEN a END) AS ab, MAX(CASE WHEN target = 'M' THEN a END) AS am, MIN(ok) AS ok
       FROM a GROUP BY rid),
net AS (SELECT s.id, s.diagnosis, CASE WHEN ok = 1 THEN 1 / (1 + exp(am - ab)) END AS p_b,
               CASE WHEN ok = 1 THEN 1 / (1 + exp(ab - am)) END AS p_m FROM s JOIN pm USING (rid))
"""

_NET_DISTINCT = _NET.replace("FROM tumour_scans)", "FROM (SELECT DISTINCT * FROM tumour_scans))", 1)

NET_SCORING_SQL = "WITH " + _NET + """
SELECT id, p_b, p_m, CASE WHEN p_m >= p_b THEN 'M' WHEN p_b IS NOT NULL THEN 'B' END AS prediction FROM net
"""

PROPENSITY_SQL = "WITH " + _LOGIT_P + """,
w1 AS (SELECT unit, SUM(CASE WHEN input IS NULL THEN weight END) AS b, SUM(CASE WHEN input IS NOT NULL THEN weight END) AS w
       FROM model_coefficients WHERE model_name = 'tumour_propensity' AND layer = 1 GROUP BY unit),
w2 AS (SELECT input, weight FROM model_coefficients WHERE model_name = 'tumour_propensity' AND layer = 2),
hh AS (SELECT p.rid, SUM(w2.weight * tanh(w1.b + w1.w * p.p)) AS s FROM p JOIN w1 ON TRUE JOIN w2 ON w2.input = 'h' || w1.unit
       GROUP BY p.rid)
SELECT p.id, p.p AS score, CASE WHEN p.p IS NOT NULL THEN hh.s + (SELECT SUM(weight) FROM w2 WHERE input IS NULL) END AS adjusted_propensity
FROM p JOIN hh USING (rid)
"""

UNDIAGNOSED_SQL = "WITH " + _LOGIT_P_DISTINCT + _NET.removeprefix(_SCANS_LONG) + """,
u AS (SELECT DISTINCT p.id, p.p AS p_logit, CASE WHEN net.p_b IS NOT NULL THEN net.p_m END AS p_net FROM p JOIN net USING (id)
      WHERE p.diagnosis IS NULL OR upper(trim(p.diagnosis)) NOT IN ('M', 'B'))
SELECT id, row_number() OVER (ORDER BY (p_logit + p_net) / 2 DESC NULLS LAST, id) AS position, p_logit, p_net,
       (p_logit >= 0.5) = (p_net >= 0.5) AS agree
FROM u
"""


# ---------------------------------------------------------------- scoring jobs

def scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tumour_scans")


def logit_probability(spark: SparkSession, data_dir: str) -> Column:
    return sigmoid(logit_z(load_knots(spark, data_dir), load_weights(spark, data_dir, LOGIT)))


def tumour_linear_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure through its two knots (line extended beyond them), every row kept."""
    knots = load_knots(spark, data_dir)
    return scans(spark, data_dir).select(
        "id", *[normalised(knots, m).alias(f"{m}_transformed") for m in MEASURES]
    )


def tumour_logit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(malignant) from the saved logistic coefficients, and the predicted class."""
    p = logit_probability(spark, data_dir)
    out = scans(spark, data_dir).select("id", p.alias("p_malignant"))
    return out.withColumn(
        "prediction", F.when(F.col("p_malignant") >= 0.5, F.lit("M")).when(F.col("p_malignant").isNotNull(), F.lit("B"))
    )


def tumour_net_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of the saved 30-3-2 tanh network and the predicted class (M on a tie)."""
    outs = net_outputs(load_knots(spark, data_dir), load_weights(spark, data_dir, NET))
    p_b, p_m = softmax2(outs["B"], outs["M"])
    out = scans(spark, data_dir).select("id", p_b.alias("p_b"), p_m.alias("p_m"))
    return out.withColumn(
        "prediction", F.when(F.col("p_m") >= F.col("p_b"), F.lit("M")).when(F.col("p_b").isNotNull(), F.lit("B"))
    )


def tumour_propensity_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic probability recalibrated through the saved 1-3-1 propensity network."""
    score = logit_probability(spark, data_dir)
    weights = load_weights(spark, data_dir, PROPENSITY)
    out = scans(spark, data_dir).select("id", score.alias("score"))
    return out.withColumn("adjusted_propensity", propensity_output(F.col("score"), weights))


# ---------------------------------------------------------------- evaluation jobs

def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled scans with the logistic score: id, actual (M/B), label (1/0), score."""
    p = logit_probability(spark, data_dir)
    rows = scans(spark, data_dir).dropDuplicates(["id"])
    out = rows.select("id", cleaning.diagnosis("diagnosis").alias("actual"), p.alias("score"))
    out = out.filter(F.col("actual").isNotNull() & F.col("score").isNotNull())
    return out.select(
        "id", "actual", (F.col("actual") == "M").cast("double").alias("label"), "score",
        F.when(F.col("score") >= 0.5, F.lit("M")).otherwise(F.lit("B")).alias("predicted"),
    )


def tumour_accuracy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error rate of the saved logistic model against diagnosis."""
    return evaluation.accuracy_error(labelled_scores(spark, data_dir), "actual", "predicted")


def tumour_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form confusion matrix over {B, M}, zero cells included."""
    return evaluation.confusion_long(labelled_scores(spark, data_dir), ["B", "M"])


def tumour_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at every distinct logistic score."""
    return evaluation.threshold_metrics(labelled_scores(spark, data_dir))


def tumour_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points padded with (0,0) and (1,1), with the trapezoid area."""
    return evaluation.roc_curve(labelled_scores(spark, data_dir))


def tumour_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points from (recall 0, precision 1), with the trapezoid area."""
    return evaluation.pr_curve(labelled_scores(spark, data_dir))


def tumour_logit_grade(spark: SparkSession, data_dir: str, minimum: float = 0.3, middle: float = 0.7) -> DataFrame:
    """Grade the logistic model by ROC area: good >= 0.7, poor <= 0.3, else fair."""
    auc = evaluation.area_under(tumour_roc_curve(spark, data_dir))
    spark_df = spark.createDataFrame([("areaUnderROC", auc, minimum, middle)],
                                     "metric string, metric_value double, min_value double, mid_value double")
    return spark_df.withColumn("performance", evaluation.grade(F.col("metric_value"), minimum, middle))


def tumour_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative lift of the network's class probabilities in 21 buckets per class."""
    outs = net_outputs(load_knots(spark, data_dir), load_weights(spark, data_dir, NET))
    p_b, p_m = softmax2(outs["B"], outs["M"])
    # A missing measure makes the score null.  Dropping those rows first keeps the network out of the filter.
    known = scans(spark, data_dir).filter(cleaning.diagnosis("diagnosis").isNotNull()).dropna(subset=list(MEASURES))
    rows = known.dropDuplicates(["id"]).select(
        "id", cleaning.diagnosis("diagnosis").alias("actual"), p_b.alias("p_b"), p_m.alias("p_m"))
    return evaluation.lift_table(rows, {"B": "p_b", "M": "p_m"}, "actual", "id")


def tumour_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss increase when each normalised measure is held at its mean, normalised to sum 1.

    Means come from one aggregate; the logit is computed once per row, and
    all 31 losses (the model's and one per measure) come from a second
    single aggregate, each a closed-form shift of it: z_f = z - w_f (x_f - mean_f).
    """
    knots = load_knots(spark, data_dir)
    weights = load_weights(spark, data_dir, LOGIT)
    w_of = {w["input"]: float(w["weight"]) for w in weights if w["input"] is not None}
    rows = scans(spark, data_dir).dropDuplicates(["id"]).withColumn("_y", cleaning.malignant_label("diagnosis"))
    rows = rows.filter(F.col("_y").isNotNull()).dropna(subset=list(MEASURES))
    normed = rows.select("_y", *[normalised(knots, m).alias(m) for m in MEASURES])
    means = normed.agg(*[F.avg(m).alias(m) for m in MEASURES]).first().asDict()
    zc = F.lit(float(sum(w["weight"] for w in weights if w["input"] is None))) + _sum(
        [F.col(m) * F.lit(w_of.get(m, 0.0)) for m in MEASURES]
    )
    normed = normed.withColumn("_z", zc)
    y, z = F.col("_y"), F.col("_z")
    losses = [F.avg(evaluation.log_loss_terms(z, y)).alias("_base")] + [
        F.avg(evaluation.log_loss_terms(z - F.lit(w_of.get(m, 0.0)) * (F.col(m) - F.lit(means[m] or 0.0)), y)).alias(m)
        for m in MEASURES
    ]
    got = normed.agg(*losses).first().asDict()
    raw = {m: max(0.0, (got[m] or 0.0) - (got["_base"] or 0.0)) for m in MEASURES}
    total = sum(raw.values())
    data = [(m, raw[m], raw[m] / total if total > 0 else 0.0) for m in MEASURES]
    return spark.createDataFrame(data, "predictor string, raw_increase double, importance double")


def tumour_undiagnosed_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans without a diagnosis, likeliest malignant first by both saved models, marked where the models agree.

    Scans with a missing measure can't be scored and come last.
    """
    outs = net_outputs(load_knots(spark, data_dir), load_weights(spark, data_dir, NET))
    rows = scans(spark, data_dir).filter(cleaning.diagnosis("diagnosis").isNull()).select("id", *MEASURES).distinct()
    rows = rows.select("id", logit_probability(spark, data_dir).alias("p_logit"), softmax2(outs["B"], outs["M"])[1].alias("p_net"))
    # Unscored scans get a number below all probabilities, so that they come last.
    ranked = running_totals(rows.withColumn("mean", F.coalesce((F.col("p_logit") + F.col("p_net")) / 2, F.lit(-1.0))),
                            order=[("mean", False), ("id", True)], row_number="position")
    agree = (F.col("p_logit") >= 0.5) == (F.col("p_net") >= 0.5)
    return ranked.select("id", F.col("position").cast("long"), "p_logit", "p_net", agree.alias("agree"))


def net_function(weights: list[dict]):
    """The saved network as a NumPy function from normalised measures to the probability of M."""
    hidden = sorted({w["unit"] for w in weights if w["layer"] == 1})
    first, second = np.zeros((len(MEASURES) + 1, len(hidden))), np.zeros(len(hidden) + 1)
    for w in weights:
        if w["layer"] == 1:
            first[len(MEASURES) if w["input"] is None else MEASURES.index(w["input"]), hidden.index(w["unit"])] += w["weight"]
        else:  # the probability depends on the difference of the two outputs
            at = len(hidden) if w["input"] is None else hidden.index(int(w["input"][1:]))
            second[at] += w["weight"] if w["target"] == "M" else -w["weight"]
    return lambda x: 1 / (1 + np.exp(-(np.tanh(x @ first[:-1] + first[-1]) @ second[:-1] + second[-1])))


def tumour_net_importance(spark: SparkSession, data_dir: str, points: int = 4096) -> DataFrame:
    """How much each measure drives the saved network's verdict, as shares of the variance that single measures explain.

    Measures vary independently, each over the values that it has in the scans;
    ``points`` quantiles over all scans stand for them.  If a measure has no
    value at all, every result is null.
    """
    knots = load_knots(spark, data_dir)
    rows = scans(spark, data_dir).select("id", *MEASURES).distinct()
    at = [(i + 0.5) / points for i in range(points)]
    found = rows.agg(*[F.percentile_approx(normalised(knots, m), at, 10_000) for m in MEASURES]).first()
    if any(values is None for values in found):
        shares = [(None, None)] * len(MEASURES)
    else:
        own = first_order_shares(spark, np.array(found, float).T, net_function(load_weights(spark, data_dir, NET)))
        shares = [(float(s), float(s / own.sum()) if own.sum() else 0.0) for s in own]
    return spark.createDataFrame([(m, *s) for m, s in zip(MEASURES, shares)], "predictor string, sensitivity double, importance double")


def _propensity_residuals(w: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Output minus label of the 1-3-1 network, and the derivatives by its weights.

    ``w`` holds the hidden units' slopes and biases, the output's weights and its bias.
    """
    score, label = rows.T
    h = np.tanh(np.outer(score, w[:3]) + w[3:6])
    inner = (1 - h * h) * w[6:9]
    return h @ w[6:9] + w[9] - label, np.column_stack([inner * score[:, None], inner, h, np.ones(len(score))])


def tumour_propensity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the network that recalibrates the logistic score to the diagnoses, as rows of the saved-weights table.

    The fit starts from the best straight line, drawn with one nearly linear
    hidden unit, and every step lowers the squared error.
    """
    rows = labelled_scores(spark, data_dir).select("score", "label").persist()
    n, raw, mean, share, slope = rows.agg(
        F.count(F.lit(1)), F.avg((F.col("score") - F.col("label")) ** 2), F.avg("score"), F.avg("label"),
        F.covar_pop("score", "label") / F.nullif(F.var_pop("score"), F.lit(0.0))).first()
    names = [(1, u, i) for i in ("score", None) for u in (1, 2, 3)] + [(2, 1, f"h{u}") for u in (1, 2, 3)] + [(2, 1, None)]
    out = []
    if n:
        flat = 0.01
        start = np.array([flat, 4.0, 4.0, -flat * mean, -1.0, -3.0, (slope or 0.0) / flat, 0.0, 0.0, share])
        weights, error = fit_least_squares(rows, _propensity_residuals, start)
        out = [(PROPENSITY, layer, unit, None, source, float(w), n, raw, error / n) for (layer, unit, source), w in zip(names, weights)]
    rows.unpersist()
    return spark.createDataFrame(out, "model_name string, layer int, unit int, target string, input string, weight double, "
                                      "n_rows long, raw_error double, adjusted_error double")
