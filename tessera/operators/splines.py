"""Penalised regression splines fitted from sums of basis products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTIES = tuple(10.0**i for i in range(-6, 4))
SCHEMA = "grid_index int, x double, fitted double, lower double, upper double"


def natural_spline(knots: int) -> tuple[np.ndarray, np.ndarray]:
    """Natural cubic splines over evenly spaced knots from 0 to 1, given by their values at the knots.

    Returns the cubic's four coefficients in each interval (in the interval's
    own 0 to 1) as linear functions of those values, and the matrix of the
    integrated squared second derivative.
    """
    h, inner = 1 / (knots - 1), knots - 2
    second = (np.eye(inner, knots) - 2 * np.eye(inner, knots, 1) + np.eye(inner, knots, 2)) / h
    curvature = np.linalg.solve((4 * np.eye(inner) + np.eye(inner, k=1) + np.eye(inner, k=-1)) * h / 6, second)
    bend = np.vstack([np.zeros(knots), curvature, np.zeros(knots)]) * h * h / 6
    value = np.eye(knots)
    cubic = np.stack([value[:-1], value[1:] - value[:-1] - 2 * bend[:-1] - bend[1:], 3 * bend[:-1], bend[1:] - bend[:-1]], 1)
    return cubic, second.T @ curvature


def penalised_spline(points: DataFrame, x: str, y: str, grid_size: int = 80, knots: int = 10) -> DataFrame:
    """``grid_index, x, fitted, lower, upper``: a smooth curve through the points with its 95% confidence band.

    The penalty on bending is the one with the least generalised
    cross-validation error.  One aggregate over the points collects the power
    sums of each interval between knots; the rest is a system of one equation
    per knot.  Points with a null are ignored, and fewer than four distinct x
    give no rows.
    """
    spark = points.sparkSession
    points = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    low, high, middle, distinct = points.agg(F.min("x"), F.max("x"), F.avg("y"), F.count_distinct("x")).first()
    if distinct < 4:
        return spark.createDataFrame([], SCHEMA)
    at = (F.col("x") - low) * ((knots - 1) / (high - low))
    piece = F.least(F.floor(at), F.lit(knots - 2))
    placed = points.select(piece.alias("piece"), (at - piece).alias("t"), (F.col("y") - middle).alias("y"))
    sums = placed.groupBy("piece").agg(
        F.count(F.lit(1)), F.sum(F.col("y") ** 2), *[F.sum(F.col("t") ** i) for i in range(7)], *[F.sum(F.col("y") * F.col("t") ** i) for i in range(4)])
    cubic, bending = natural_spline(knots)
    n, squares, products, moments = 0, 0.0, np.zeros((knots, knots)), np.zeros(knots)
    for row in sums.collect():
        own, power = cubic[row[0]], np.array(row[3:10])
        n, squares = n + row[1], squares + row[2]
        products += own.T @ power[np.add.outer(np.arange(4), np.arange(4))] @ own
        moments += own.T @ np.array(row[10:])
    fits = []
    for penalty in PENALTIES:
        inverse = np.linalg.inv(penalty * bending + products)
        value, freedom = inverse @ moments, n - np.trace(inverse @ products)
        rest = max(0.0, squares - 2 * value @ moments + value @ products @ value)
        fits.append((rest / freedom**2, penalty, value, inverse * (rest / freedom)))
    _, _, value, spread = min(fits, key=lambda fit: fit[:2])
    grid = np.linspace(0, 1, grid_size)
    piece = np.minimum((grid * (knots - 1)).astype(int), knots - 2)
    basis = np.einsum("gi,gik->gk", ((grid * (knots - 1) - piece)[:, None] ** np.arange(4)), cubic[piece])
    fitted, error = middle + basis @ value, 1.96 * np.sqrt(np.einsum("gk,kl,gl->g", basis, spread, basis))
    rows = zip(range(grid_size), (low + grid * (high - low)).tolist(), fitted.tolist(), (fitted - error).tolist(), (fitted + error).tolist())
    return spark.createDataFrame(list(rows), SCHEMA)
