"""How much of a function's variance each of its inputs explains on its own."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from tessera.operators.fitting import array_sum

DRAWS_PER_CHUNK = 1 << 14


def first_order_shares(spark: SparkSession, values: np.ndarray, function: Callable[[np.ndarray], np.ndarray],
                       chunks: int = 64, seed: int = 0) -> np.ndarray:
    """For every input the variance of the function's expectation given that input, divided by its whole variance.

    Column i of ``values`` holds equally likely values of input i; inputs vary
    independently.  Two random tables are drawn at a time.  Exchanging one
    column between them leaves two tables with just that input in common, and
    the covariance of their results is the variance that the input explains.
    With the default of a million draws the error is about 0.001.  All shares
    are 0 if the function doesn't vary.
    """
    points, inputs = values.shape

    def add(numbers: np.ndarray) -> np.ndarray:
        total = np.zeros((4, inputs))
        for chunk in numbers[:, 0].astype(int):
            draw = np.random.default_rng([seed, chunk])
            # Each column runs through its values evenly, in random order.
            a, b = (values[((draw.permuted(np.tile(np.arange(DRAWS_PER_CHUNK), (inputs, 1)), axis=1).T + draw.random((DRAWS_PER_CHUNK, inputs)))
                            * (points / DRAWS_PER_CHUNK)).astype(int), np.arange(inputs)] for _ in range(2))
            whole = function(a), function(b)
            for i in range(inputs):
                for x, (own, other) in zip(whole, ((a, b), (b, a))):
                    kept = other[:, i].copy()
                    other[:, i] = own[:, i]
                    y = function(other)
                    other[:, i] = kept
                    total[:, i] += len(x), ((x + y) / 2).sum(), ((x * x + y * y) / 2).sum(), (x * y).sum()
        return total.ravel()

    tasks = min(chunks, 4 * spark.sparkContext.defaultParallelism)
    n, mean, square, product = array_sum(spark.range(0, chunks, 1, tasks), add, 4 * inputs).reshape(4, inputs)
    variance, shared = square / n - (mean / n) ** 2, product / n - (mean / n) ** 2
    varies = variance > 1e-12 * np.maximum(square / n, 1e-300)
    return np.where(varies, np.maximum(shared, 0) / np.where(varies, variance, 1), 0.0)
