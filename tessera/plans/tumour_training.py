"""Tumour model training, saved-model scoring and evaluation records.

Estimators are stock ``pyspark.ml`` stages, so training is distributed
(split statistics are aggregated on executors) and saved pipelines reload
with ``PipelineModel.load``.  Each saved pipeline carries its preparation
and its label decoder, so it scores raw scans.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluation, features, modelstore, sampling
from tessera.operators.ordering import running_totals
from tessera.plans import tumour
from tessera.plans.tumour_scoring import MEASURES, load_knots, normalised
from tessera.session import data_tag, run_path, work_path
from tessera.sources.text import write_csv

SEED = 42
GBT_MODEL = "tumour_automated_gbt"
FOREST_MODEL = "tumour_automated_forest"
SIMPLE_FOREST_MODEL = "tumour_forest"
SELECTED_MODEL = "tumour_selected"
#: Models to choose from, with their estimators in ``fit_automated``.
CANDIDATES = {"boosted_trees": "gbt", "logistic_regression": "logistic", "random_forest": "forest"}


def _label_indexer(train: DataFrame) -> StringIndexer:
    return StringIndexer(inputCol="actual", outputCol="label", stringOrderType="frequencyDesc").fit(train)


def _decoder(labels) -> IndexToString:
    return IndexToString(inputCol="prediction", outputCol="predicted_label", labels=list(labels))


def p_of(model: PipelineModel, cls: str = "M"):
    """Column expression: probability of ``cls`` from the pipeline's decoder labels."""
    labels = model.stages[-1].getLabels()
    return vector_to_array("probability")[labels.index(cls)]


def holdout_metrics(scored: DataFrame) -> dict:
    """Accuracy, precision/recall/F1 of predicted M and both curve areas (PR from (0, 1))."""
    s = scored.select(
        (F.col("actual") == "M").cast("double").alias("label"),
        F.col("p_m").alias("score"),
        (F.col("predicted_label") == "M").cast("double").alias("hard"),
        (F.col("predicted_label") == F.col("actual")).cast("double").alias("hit"),
    ).persist()
    c = s.agg(
        F.avg("hit").alias("accuracy"),
        F.sum(F.col("label") * F.col("hard")).alias("tp"),
        F.sum((1 - F.col("label")) * F.col("hard")).alias("fp"),
        F.sum(F.col("label") * (1 - F.col("hard"))).alias("fn"),
    ).first()
    tp, fp, fn = c["tp"] or 0.0, c["fp"] or 0.0, c["fn"] or 0.0
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    roc, pr = evaluation.curve_areas(s)
    s.unpersist()
    return {"accuracy": c["accuracy"], "precision": precision, "recall": recall, "f1": f1,
            "area_under_roc": roc, "area_under_pr": pr}


# ---------------------------------------------------------------- simple forest

def complete_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled scans with every measure present."""
    return tumour.labelled_scans(spark, data_dir).drop("label").dropna(subset=list(MEASURES))


def fit_forest(train: DataFrame, seed: int = SEED, trees: int = 20) -> PipelineModel:
    """Assemble the 30 measures, fit a 20-tree depth-5 gini forest, decode to M/B."""
    label_ix = _label_indexer(train)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=5,
                                    maxBins=32, impurity="gini", featureSubsetStrategy="auto", seed=seed)
    fitted = Pipeline(stages=[features.assembler(MEASURES, "features", "keep"), forest, _decoder(label_ix.labels)]).fit(
        label_ix.transform(train)
    )
    return fitted


def tumour_forest_training(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded ~70/30 split, random forest on the 30 measures, accuracy per part; saves the model."""
    rows = sampling.weighted_parts(complete_labelled(spark, data_dir), "id", {"train": 0.7, "test": 0.3}, seed).persist()
    model = fit_forest(rows.filter(F.col("part") == "train"), seed)
    modelstore.save_model(spark, model, SIMPLE_FOREST_MODEL, data_dir)
    scored = model.transform(rows)
    return scored.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("predicted_label") == F.col("actual")).cast("double")).alias("accuracy"),
    ).orderBy(F.col("part").desc())


# ---------------------------------------------------------------- automated models

def fit_automated(train: DataFrame, estimator: str, seed: int = SEED) -> PipelineModel:
    """Preparation fitted on ``train`` (means, deviations, label order), then the estimator and decoder."""
    label_ix = _label_indexer(train)
    prep = [s for s in tumour.preparation_stages() if not isinstance(s, StringIndexer)]
    if estimator == "gbt":
        est = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=5, stepSize=0.1,
                            lossType="logistic", subsamplingRate=1.0, maxBins=32, seed=seed)
    elif estimator == "logistic":
        est = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    else:
        est = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=5, maxBins=32,
                                     impurity="gini", featureSubsetStrategy="auto", seed=seed)
    return Pipeline(stages=[*prep, est, _decoder(label_ix.labels)]).fit(label_ix.transform(train))


def automated_model(spark: SparkSession, data_dir: str, estimator: str, name: str, seed: int = SEED) -> DataFrame:
    parts = tumour.three_way_parts(tumour.labelled_scans(spark, data_dir).drop("label"), seed).persist()
    model = fit_automated(parts.filter(F.col("part") == "train"), estimator, seed)
    path = modelstore.save_model(spark, model, name, data_dir)
    test = model.transform(parts.filter(F.col("part") == "test")).withColumn("p_m", p_of(model))
    m = holdout_metrics(test)
    sizes = {r["part"]: r["n_rows"] for r in sampling.part_sizes(parts).collect()}
    fitted_name = type(model.stages[-2]).__name__.replace("ClassificationModel", "")
    rows = [(p, int(sizes.get(p, 0)), *(m[k] if p == "test" else None for k in
             ("accuracy", "precision", "recall", "f1", "area_under_roc", "area_under_pr"))) for p in
            ("train", "validate", "test")]
    schema = ("part string, n_rows long, accuracy double, precision double, recall double, f1 double, "
              "area_under_roc double, area_under_pr double")
    out = spark.createDataFrame(rows, schema)
    out.withColumn("estimator", F.lit(fitted_name)).write.mode("errorifexists").parquet(f"{path}/metrics")
    parts.unpersist()
    return out


def tumour_automated_gbt(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Automated boosted trees: 60/20/20 split, train-only preparation, test metrics; saves model and metrics."""
    return automated_model(spark, data_dir, "gbt", GBT_MODEL, seed)


def tumour_automated_forest(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Automated random forest with the same split, preparation and metrics as the boosted model."""
    return automated_model(spark, data_dir, "forest", FOREST_MODEL, seed)


def tumour_model_selection(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Train three kinds of model on one split, choose by validation ROC area, grade all on test rows; saves the winner."""
    parts = tumour.three_way_parts(tumour.labelled_scans(spark, data_dir).drop("label"), seed).persist()
    sizes = {r["part"]: r["n_rows"] for r in sampling.part_sizes(parts).collect()}
    models, areas, rows = {}, {}, []
    for name, estimator in CANDIDATES.items():
        model = models[name] = fit_automated(parts.filter(F.col("part") == "train"), estimator, seed)
        scored = model.transform(parts).withColumn("p_m", p_of(model))
        validate, test = (holdout_metrics(scored.filter(F.col("part") == p)) for p in ("validate", "test"))
        areas[name] = validate["area_under_roc"]
        rows.append((name, *(sizes.get(p, 0) for p in ("train", "validate", "test")), areas[name], test["area_under_roc"], test["accuracy"]))
    best = min(areas, key=lambda name: (-(areas[name] or 0.0), name))
    modelstore.save_model(spark, models[best], SELECTED_MODEL, data_dir)
    parts.unpersist()
    schema = "model string, n_train long, n_validate long, n_test long, validate_roc double, test_roc double, test_accuracy double"
    return spark.createDataFrame(rows, schema).withColumns(
        {"performance": evaluation.grade(F.col("test_roc")), "selected": F.col("model") == best})


def saved_gbt(spark: SparkSession, data_dir: str) -> PipelineModel:
    return modelstore.load_or_train(spark, GBT_MODEL, data_dir, lambda: tumour_automated_gbt(spark, data_dir))


def tumour_batch_scoring(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Reload the saved boosted model, score every scan and write a CSV with a leading row index.

    Each run writes a new export folder unless ``output`` (which must not
    exist) is given.  The written file is returned, read back with its
    declared schema, so the scoring runs once.

    The index numbers rows from 0 in ascending id (repeats take consecutive
    numbers) through bucketed running totals, not a single-task window.
    """
    model = saved_gbt(spark, data_dir)
    scans = tumour.scans(spark, data_dir)
    scored = model.transform(scans).select(
        *scans.columns, F.col("predicted_label").alias("prediction"), p_of(model).alias("probability")
    )
    indexed = running_totals(scored, order=[("id", True)], row_number="row_index").select(
        (F.col("row_index") - 1).alias("row_index"), *scans.columns, "prediction", "probability"
    )
    target = output or run_path(spark, "exports", "tumour_scores", data_tag(data_dir))
    write_csv(indexed, target)
    return (spark.read.schema(indexed.schema).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))


def tumour_model_evaluation(spark: SparkSession, data_dir: str, store: str | None = None,
                            model_name: str = GBT_MODEL, model_version: str = "1") -> DataFrame:
    """Score labelled scans with the saved model, grade by ROC area and append one evaluation record."""
    start = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    model = saved_gbt(spark, data_dir) if model_name == GBT_MODEL else modelstore.load_model(
        spark, model_name, data_dir)
    rows = tumour.labelled_scans(spark, data_dir).drop("label")
    scored = model.transform(rows).withColumn("p_m", p_of(model))
    m = holdout_metrics(scored)
    record = spark.createDataFrame(
        [(m["accuracy"], m["area_under_pr"], m["area_under_roc"], "areaUnderROC", 0.3, 0.7, model_name,
          model_version, start)],
        "accuracy_score double, area_under_pr double, area_under_roc double, threshold_metric string, "
        "threshold_min_value double, threshold_mid_value double, model_name string, model_version string, "
        "start_time timestamp_ntz",
    ).withColumn("performance", evaluation.grade(F.col("area_under_roc"), 0.3, 0.7))
    record = record.select(
        "accuracy_score", "area_under_pr", "area_under_roc", "threshold_metric", "threshold_min_value",
        "threshold_mid_value", "performance", "model_name", "model_version", "start_time",
    )
    target = store or work_path(spark, "evaluations", data_tag(data_dir))
    record.write.mode("append").parquet(target)
    return record


# ---------------------------------------------------------------- coefficient tables

COEFFICIENT_SCHEMA = "model_name string, layer int, unit int, target string, input string, weight double"


def normalised_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled complete scans with knot-normalised measures and a 0/1 label (M = 1)."""
    knots = load_knots(spark, data_dir)
    rows = complete_labelled(spark, data_dir)
    return rows.select("id", (F.col("actual") == "M").cast("double").alias("label"),
                       *[normalised(knots, m).alias(m) for m in MEASURES])


def tumour_logistic_training(spark: SparkSession, data_dir: str, reg: float = 0.0) -> DataFrame:
    """Maximum-likelihood logistic regression on knot-normalised measures, as a coefficient table."""
    rows = features.assembler(MEASURES, "features", "error").transform(normalised_training_rows(spark, data_dir))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=500, tol=1e-10, family="binomial", standardization=True)
    model = lr.fit(rows)
    coefs = model.coefficients.toArray()
    data = [("tumour_logit_fitted", 1, 1, "M", None, float(model.intercept))] + [
        ("tumour_logit_fitted", 1, 1, "M", m, float(w)) for m, w in zip(MEASURES, coefs)
    ]
    return spark.createDataFrame(data, COEFFICIENT_SCHEMA)


def mlp_weights_as_tanh(weights: np.ndarray, n_in: int, n_hidden: int, n_out: int):
    """Spark's sigmoid-hidden MLP weights as an equivalent tanh network.

    sigmoid(s) = (tanh(s/2) + 1)/2, so hidden weights and biases halve, and
    each output absorbs half of its hidden weights into its bias.
    Returns (W1 [hidden x in], b1, W2 [out x hidden], b2) of the tanh form.
    """
    off = 0
    w1 = weights[off:off + n_in * n_hidden].reshape(n_hidden, n_in, order="F")
    off += n_in * n_hidden
    b1 = weights[off:off + n_hidden]
    off += n_hidden
    w2 = weights[off:off + n_hidden * n_out].reshape(n_out, n_hidden, order="F")
    off += n_hidden * n_out
    b2 = weights[off:off + n_out]
    return w1 / 2, b1 / 2, w2 / 2, b2 + w2.sum(axis=1) / 2


def tumour_mlp_training(spark: SparkSession, data_dir: str, seed: int = SEED, hidden: int = 3) -> DataFrame:
    """30-3-2 network (tanh hidden, softmax output) trained by cross-entropy, as a weight table."""
    rows = features.assembler(MEASURES, "features", "error").transform(normalised_training_rows(spark, data_dir))
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[len(MEASURES), hidden, 2],
                                         seed=seed, maxIter=400, tol=1e-8, solver="l-bfgs")
    model = mlp.fit(rows)
    w1, b1, w2, b2 = mlp_weights_as_tanh(model.weights.toArray(), len(MEASURES), hidden, 2)
    name = "tumour_net_fitted"
    data = []
    for u in range(hidden):
        data += [(name, 1, u + 1, None, m, float(w1[u, i])) for i, m in enumerate(MEASURES)]
        data.append((name, 1, u + 1, None, None, float(b1[u])))
    for o, target in enumerate(("B", "M")):
        data += [(name, 2, o + 1, target, f"h{u + 1}", float(w2[o, u])) for u in range(hidden)]
        data.append((name, 2, o + 1, target, None, float(b2[o])))
    return spark.createDataFrame(data, COEFFICIENT_SCHEMA)


def tumour_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the saved automated boosted-tree and forest models (each sums to 1).

    Importances are the trees' own impurity-gain totals, read from the fitted
    stages; the model whose metrics name it is reported alongside.
    """
    rows = []
    for name, train in ((GBT_MODEL, tumour_automated_gbt), (FOREST_MODEL, tumour_automated_forest)):
        model = modelstore.load_or_train(spark, name, data_dir, lambda t=train: t(spark, data_dir).collect())
        trees = model.stages[-2]
        weights = trees.featureImportances.toArray()
        total = float(weights.sum()) or 1.0
        rows += [(name, type(trees).__name__.replace("ClassificationModel", ""), m, float(w) / total)
                 for m, w in zip(MEASURES, weights)]
    return spark.createDataFrame(rows, "model_name string, estimator string, predictor string, importance double")
