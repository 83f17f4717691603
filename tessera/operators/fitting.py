"""Models fitted by passes over the rows: each pass adds up a few sums, and the driver takes the next step.

Tasks add up their own rows with NumPy, so a pass moves only the sums, however
many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def array_sum(rows: DataFrame, add: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of ``add``, which takes a table of numbers and returns ``size`` of them."""

    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += add(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["place", "value"])

    sums = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return out


def fit_logistic(rows: DataFrame, label: str, features: Sequence[str], rounds: int = 50) -> tuple[np.ndarray, np.ndarray] | None:
    """Unpenalised logistic regression of a 0/1 label with an intercept: coefficients and standard errors per feature.

    Newton's method on standardised features.  None if there is no unique
    finite solution: a feature is constant or follows from others, or the
    features separate the labels.
    """
    rows = rows.select(F.col(label).cast("double").alias(label), *[F.col(f).cast("double").alias(f) for f in features])
    stats = rows.agg(F.count(F.lit(1)), *[F.avg(f) for f in features], *[F.stddev_pop(f) for f in features]).first()
    n, k = stats[0], len(features)
    if not n:
        return None
    mean, sd = np.array(stats[1:k + 1]), np.array(stats[k + 1:])
    if not (sd > 0).all():
        return None
    best = last = None
    at = np.zeros(k + 1)
    for _ in range(rounds):
        def add(table: np.ndarray, at=at) -> np.ndarray:
            x = np.column_stack([np.ones(len(table)), (table[:, 1:] - mean) / sd])
            z = x @ at
            p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
            likelihood = (table[:, 0] * z - np.logaddexp(0, z)).sum()
            return np.concatenate([[likelihood], x.T @ (table[:, 0] - p), ((x.T * (p * (1 - p))) @ x).ravel()])

        sums = array_sum(rows, add, 1 + (k + 1) * (k + 2))
        if best is not None and sums[0] < best - 1e-9 * abs(best):  # too long a step
            at = (at + last) / 2
            continue
        best, last = sums[0], at
        gradient, information = sums[1:k + 2], sums[k + 2:].reshape(k + 1, k + 1)
        if np.linalg.eigvalsh(information)[0] < 1e-7 * n:
            return None
        step = np.linalg.solve(information, gradient)
        at = at + step
        if gradient @ step < 1e-14 * n:
            error = np.sqrt(np.diag(np.linalg.inv(information)))
            return at[1:] / sd, error[1:] / sd
    return None


def fit_least_squares(rows: DataFrame, model: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                      start: np.ndarray, rounds: int = 25, tolerance: float = 1e-7) -> tuple[np.ndarray, float]:
    """Parameters with the least sum of squared residuals near ``start``, and that sum.

    ``model(parameters, table)`` returns every row's residual and its
    derivatives by the parameters.  Levenberg-Marquardt: each pass tries steps
    of several lengths at once and keeps the best, so the sum never grows.
    """
    k = len(start)
    damping, tried, best = 1e-2, [np.asarray(start, float)], None
    for _ in range(rounds):
        def add(table: np.ndarray, tried=tuple(tried)) -> np.ndarray:
            out = []
            for parameters in tried:
                residual, slope = model(parameters, table)
                out += [[residual @ residual], slope.T @ residual, (slope.T @ slope).ravel()]
            return np.concatenate(out)

        sums = array_sum(rows, add, len(tried) * (1 + k + k * k)).reshape(len(tried), -1)
        first = int(np.argmin(np.where(np.isfinite(sums[:, 0]), sums[:, 0], np.inf)))
        gain = np.inf if best is None else best[1] - sums[first, 0]
        if gain > 0:
            damping = damping if best is None else damping * 10.0 ** (first - 2)
            best = tried[first], sums[first, 0], sums[first, 1:k + 1], sums[first, k + 1:].reshape(k, k)
        else:
            damping *= 1e3
        if gain <= tolerance * best[1] and (gain > 0 or damping > 1e9):
            break
        at, _, gradient, square = best
        scale = np.diag(np.diag(square) + 1e-12 * np.trace(square) + 1e-300)
        tried = [at - np.linalg.solve(square + damping * 10.0**i * scale, gradient) for i in range(-2, 3)]
    return best[0], float(best[1])
