"""Feature preparation: indexing, encoding, imputation, scaling, projection.

Fitted statistics (label lists, means, deviations, components) are small
and travel to the driver; applying them is a column expression or a stock
``pyspark.ml`` stage, so prepared data never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency_indexer(columns: Sequence[str], outputs: Sequence[str], keep_missing: bool = True) -> StringIndexer:
    """Most frequent value gets 0, ties by value; nulls/unseen get the next index."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=list(outputs),
        stringOrderType="frequencyDesc",
        handleInvalid="keep" if keep_missing else "skip",
    )


def one_hot_with_missing(indexed: Sequence[str], outputs: Sequence[str]) -> OneHotEncoder:
    """One indicator per label plus a last slot for missing/unseen values.

    The indexer (with ``keep``) already gives missing values the extra index
    k, so the encoder needs no slot of its own.
    """
    return OneHotEncoder(inputCols=list(indexed), outputCols=list(outputs), dropLast=False, handleInvalid="error")


def assembler(inputs: Sequence[str], output: str = "features", handle_invalid: str = "keep") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid=handle_invalid)


def as_array(col: str) -> Column:
    """Vector column as ARRAY<DOUBLE> for results and comparisons."""
    return vector_to_array(F.col(col)).alias(col)


def fill_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of each column's non-null, non-NaN values (one aggregate pass)."""
    aggs = [F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(c) for c in columns]
    row = df.agg(*aggs).first()
    return {c: row[c] for c in columns}


def mean_impute(df: DataFrame, columns: Sequence[str], fills: dict[str, float | None]) -> DataFrame:
    """Replace null and NaN by the fitted fill; columns without a fill stay as they are."""
    exprs = {}
    for c in columns:
        x = F.col(c).cast("double")
        clean = F.when(~F.isnan(x), x)
        exprs[c] = F.coalesce(clean, F.lit(fills[c])) if fills.get(c) is not None else clean
    return df.withColumns(exprs)


def sample_stddevs(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Sample standard deviation (n - 1) of each column's non-null values."""
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def scale_without_centring(df: DataFrame, columns: Sequence[str], sds: dict[str, float | None]) -> DataFrame:
    """x / s per column; 0.0 where s is 0 or undefined; nulls stay null."""
    exprs = {}
    for c in columns:
        s = sds.get(c)
        x = F.col(c).cast("double")
        exprs[c] = x / F.lit(s) if s not in (None, 0.0) and not np.isnan(s) else F.when(x.isNotNull(), F.lit(0.0))
    return df.withColumns(exprs)


def std_scaler(inp: str = "raw_features", out: str = "features") -> StandardScaler:
    """Divide by the sample standard deviation without centring (0 stays 0)."""
    return StandardScaler(inputCol=inp, outputCol=out, withMean=False, withStd=True)


def _merge(na: int, ma: np.ndarray, m2a: np.ndarray, nb: int, mb: np.ndarray, m2b: np.ndarray):
    """Combine (count, mean, centred cross-product) moments of two row sets."""
    if na == 0:
        return nb, mb, m2b
    n = na + nb
    delta = mb - ma
    return n, ma + delta * nb / n, m2a + m2b + np.outer(delta, delta) * na * nb / n


#: Partitions whose moments one executor task merges before the driver sees them.
PARTS_PER_GROUP = 256


class Projection:
    """Principal components fitted on centred columns, with a sign convention.

    Each component is flipped so that its largest-magnitude entry is
    positive; projections are plain column expressions.
    """

    def __init__(self, columns: Sequence[str], mean: np.ndarray, components: np.ndarray, explained: np.ndarray):
        self.columns = list(columns)
        self.mean = mean
        self.components = components
        self.explained = explained

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], k: int) -> Projection:
        """Mean and sample covariance from per-partition moments, eigenvectors on the driver.

        Each task reduces its rows to (n, mean, centred cross-products) with
        NumPy; executors, then the driver, merge the moments (Chan's pairwise
        update, numerically stable) and diagonalises the p x p matrix.
        """
        cols = list(columns)
        p = len(cols)
        schema = "part long, n long, mean array<double>, m2 array<double>"

        def moments(batches):
            n, mean, m2 = 0, np.zeros(p), np.zeros((p, p))
            for pdf in batches:
                x = pdf[cols].to_numpy(dtype=float)
                if len(x) == 0:
                    continue
                nb, mb = len(x), x.mean(axis=0)
                cb = x - mb
                n, mean, m2 = _merge(n, mean, m2, nb, mb, cb.T @ cb)
            group = TaskContext.get().partitionId() // PARTS_PER_GROUP
            yield pd.DataFrame({"part": [group], "n": [n], "mean": [mean.tolist()], "m2": [m2.ravel().tolist()]})

        def merged(parts):
            n, mean, m2 = 0, np.zeros(p), np.zeros((p, p))
            for size, m, s in zip(parts["n"], parts["mean"], parts["m2"]):
                if size:
                    n, mean, m2 = _merge(n, mean, m2, size, np.array(m), np.array(s).reshape(p, p))
            return n, mean, m2

        def merge_group(parts):
            n, mean, m2 = merged(parts)
            return pd.DataFrame({"part": parts["part"][:1], "n": [n], "mean": [mean.tolist()], "m2": [m2.ravel().tolist()]})

        parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(
            moments, schema).groupBy("part").applyInPandas(merge_group, schema).toPandas()
        n, mean, m2 = merged(parts)
        cov = m2 / (n - 1) if n > 1 else np.zeros((p, p))
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1]
        vals, vecs = vals[order], vecs[:, order]
        comps = vecs[:, :k].copy()
        for j in range(comps.shape[1]):
            i = int(np.argmax(np.abs(comps[:, j])))
            if comps[i, j] < 0:
                comps[:, j] = -comps[:, j]
        total = vals.sum()
        explained = vals[:k] / total if total > 0 else np.zeros(k)
        return cls(cols, mean, comps, explained)

    def project(self) -> list[Column]:
        """One expression per component: sum of centred value times loading."""
        out = []
        for j in range(self.components.shape[1]):
            terms = [
                (F.col(c).cast("double") - F.lit(float(self.mean[i]))) * F.lit(float(self.components[i, j]))
                for i, c in enumerate(self.columns)
            ]
            expr = terms[0]
            for t in terms[1:]:
                expr = expr + t
            out.append(expr)
        return out


def linear_knots(knots: dict[str, tuple[tuple[float, float], tuple[float, float]]], column: str) -> Column:
    """Line through two (orig, norm) knots, extended beyond them; null stays null."""
    (o1, n1), (o2, n2) = knots[column]
    slope = (n2 - n1) / (o2 - o1)
    return F.lit(n1) + (F.col(column).cast("double") - F.lit(o1)) * F.lit(slope)
