"""Statistics behind charts: histograms, stacked totals, kernel densities, trends.

Nothing is drawn; each function returns the small table a chart would plot.
Every heavy step is an aggregate with map-side combining; only a handful of
scalars (ranges, bandwidths) travel to the driver.  Grid evaluations use a
band join: each point is expanded only to the grid points inside its kernel
support (``explode(sequence(lo, hi))``), never to all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.fitting import array_sum

#: Terms of the kernel's series around the middle of a cell half a bandwidth wide, and bandwidths after which a kernel is 0.
KERNEL_TERMS, KERNEL_REACH = 14, 9


def best_bin_count(df: DataFrame, value: str, most: int = 100) -> int:
    """The number of equal-width bins, up to ``most``, that shows the values' density with the least expected error.

    Of all numbers of bins it is the one with the least (2 mean - variance) /
    width^2 of its counts (Shimazaki and Shinomoto, 2007), ties going to fewer
    bins.  One pass counts the values for all of them.
    """
    rows = df.select(F.col(value).cast("double").alias("x")).filter(F.col("x").isNotNull())
    lo, hi = rows.agg(F.min("x"), F.max("x")).first()
    if lo is None or lo == hi:
        return 1
    starts = np.cumsum([0, *range(1, most + 1)])

    def count(table: np.ndarray) -> np.ndarray:
        x = table[:, 0] - lo
        return np.concatenate([
            np.bincount(np.minimum(np.floor(x / ((hi - lo) / bins)).astype(int), bins - 1), minlength=bins) for bins in range(1, most + 1)])

    counts = np.split(array_sum(rows, count, int(starts[-1])), starts[1:-1])
    return 1 + int(np.argmin([(2 * c.mean() - c.var()) * len(c) ** 2 for c in counts]))


def equal_width_histogram(df: DataFrame, value: str, by: Sequence[str] = (), bins: int | None = 20) -> DataFrame:
    """Counts per equal-width bin of ``value`` (1..bins) and per ``by`` group.

    Bin edges come from the global min and max; the maximum falls in the
    last bin, and a constant column puts every row in bin 1.  Without a number
    of bins the data decide (see ``best_bin_count``).
    """
    bins = bins or best_bin_count(df, value)
    rows = df.filter(F.col(value).isNotNull())
    lo, hi = rows.agg(F.min(value), F.max(value)).first()
    if lo is None:
        lo, hi = 0.0, 0.0
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    return (
        rows.withColumn("bin", b)
        .groupBy("bin", *by)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            *by,
            "n",
        )
    )


def stacked_totals(df: DataFrame, x: str, stack: str, value: str, stack_order: Sequence[str]) -> DataFrame:
    """Sum of ``value`` per (x, stack) with each segment's start and end on its stack.

    The running sum runs over the small grouped result (one row per segment).
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in stack_order]), F.col(stack))
    totals = df.groupBy(x, stack).agg(F.sum(value).alias("total")).withColumn("_rank", rank)
    w = Window.partitionBy(x).orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("total").over(w), F.lit(0))
    return totals.select(
        x, stack, "total", start.alias("stack_start"), (start + F.col("total")).alias("stack_end")
    )


def gaussian_kde(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    points: int = 512,
    cut: float = 3.0,
) -> DataFrame:
    """Gaussian kernel density per group on an even grid, rule-of-thumb bandwidth.

    bw = 0.9 min(s, IQR/1.34) n^-0.2 (falling back to s, |x1| or 1 when that
    is 0; x1 is the smallest value); the grid spans [min - cut bw, max + cut bw].
    Values are first counted per distinct value (checkpointed once, as every
    later step reads the counts).  Quartiles come from the exact counting
    quantiles, never from a buffer of all values.

    The densities are a fast Gauss transform: values are summed by cells half a
    bandwidth wide into the first terms of the kernel's series around the
    cell's middle, and only cells, not values, are spread over the grid.  The
    result is within 1e-10 of the direct sum.
    """
    from tessera.operators.ordering import fits_broadcast, keyed_join
    from tessera.operators.profiling import exact_quantiles
    from tessera.session import checkpoint_root

    by = list(by)
    if not by:
        one = gaussian_kde(df.withColumn("_all", F.lit(0)), value, ["_all"], points, cut)
        return one.drop("_all")
    checkpoint_root(df.sparkSession)
    x = F.col(value)
    rows = df.filter(x.isNotNull()).select(*by, x.cast("double").alias("_x"))
    counts = rows.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c")).checkpoint(eager=True)
    moments = counts.groupBy(*by).agg(
        F.sum("_c").alias("n"),
        F.sum(F.col("_c") * F.col("_x")).alias("_s1"),
        F.min("_x").alias("lo"),
        F.max("_x").alias("hi"),
    )
    few_groups = fits_broadcast(moments) if by else True
    centred = keyed_join(counts, moments.select(*by, (F.col("_s1") / F.col("n")).alias("_mean")), by, "inner",
                         broadcast=few_groups)
    spread = centred.groupBy(*by).agg(F.sum(F.col("_c") * F.pow(F.col("_x") - F.col("_mean"), 2)).alias("_ss"))
    quarts = exact_quantiles(counts, by, "_x", [0.25, 0.75], weight="_c").select(
        *by, F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    stats = keyed_join(keyed_join(moments, spread, by, "inner"), quarts, by, "inner")
    s = F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1))).otherwise(F.lit(0.0))
    iqr_s = (F.col("q3") - F.col("q1")) / 1.34
    raw = F.lit(0.9) * F.least(s, iqr_s) * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    lo_fallback = F.when(s > 0, s).when(F.abs(F.col("lo")) > 0, F.abs(F.col("lo"))).otherwise(F.lit(1.0))
    bw = F.when(raw > 0, raw).otherwise(
        F.lit(0.9) * lo_fallback * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    grid = (
        stats.withColumn("bw", bw)
        .withColumn("g0", F.col("lo") - cut * F.col("bw"))
        .withColumn("step", ((F.col("hi") + cut * F.col("bw")) - F.col("g0")) / (points - 1))
        .select(*by, "n", "bw", "g0", "step")
    )
    joined = keyed_join(counts, grid, by, "inner", broadcast=few_groups)
    at = (F.col("_x") - F.col("g0")) / F.col("bw")
    joined = joined.withColumn("_cell", F.floor(2 * at)).withColumn("_d", at - (F.col("_cell") + 0.5) / 2)
    # exp(-(t - d)^2 / 2) = exp(-t^2 / 2) * sum over k of t^k / k! * d^k exp(-d^2 / 2)
    weight = F.col("_c") * F.exp(-0.5 * F.col("_d") * F.col("_d"))
    cells = joined.groupBy(*by, "bw", "g0", "step", "_cell").agg(
        *[F.sum(weight * F.pow("_d", F.lit(k))).alias(f"_a{k}") for k in range(KERNEL_TERMS)])
    middle, per_step = (F.col("_cell") + 0.5) / 2, F.col("bw") / F.col("step")
    first = F.greatest(F.ceil((middle - KERNEL_REACH) * per_step), F.lit(0))
    last = F.least(F.floor((middle + KERNEL_REACH) * per_step), F.lit(points - 1))
    spread_out = cells.filter(first <= last).withColumn("j", F.explode(F.sequence(first, last))).withColumn("_t", F.col("j") / per_step - middle)
    series = reduce(lambda rest, k: F.col(f"_a{k}") + rest * F.col("_t") / (k + 1), range(KERNEL_TERMS - 2, -1, -1), F.col(f"_a{KERNEL_TERMS - 1}"))
    phi = F.exp(-0.5 * F.col("_t") * F.col("_t")) * series / math.sqrt(2 * math.pi)
    dens = spread_out.groupBy(*by, "j").agg(F.sum(phi).alias("_k"))
    full = grid.select(*by, "n", "bw", "g0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    out = keyed_join(full, dens, [*by, "j"], "left")
    return out.select(
        *by,
        (F.col("j") + 1).cast("int").alias("point"),
        (F.col("g0") + F.col("j") * F.col("step")).alias("x"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("n") * F.col("bw"))).alias("density"),
        F.col("bw").alias("bandwidth"),
    )


def local_linear_trend(points: DataFrame, x: str, y: str, grid_size: int = 80, span: float = 0.3) -> DataFrame:
    """Local linear regression with tricube weights evaluated on an even grid.

    Bandwidth h = span * (max x - min x).  Each point joins only the grid
    indices within h of it; weighted moment sums per grid index give the
    closed-form weighted least-squares intercept at that grid point.
    """
    spark = points.sparkSession
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    lo, hi, n = pts.agg(F.min("_x"), F.max("_x"), F.count(F.lit(1))).first()
    schema = "grid_index int, x double, fitted double, n_points long"
    if lo is None:
        return spark.createDataFrame([], schema)
    if hi == lo:
        return spark.createDataFrame([(0, float(lo), None, int(n))], schema)
    h = span * (hi - lo)
    step = (hi - lo) / (grid_size - 1)
    j_lo = F.greatest(F.floor((F.col("_x") - h - lo) / step) - 1, F.lit(0)).cast("int")
    j_hi = F.least(F.ceil((F.col("_x") + h - lo) / step) + 1, F.lit(grid_size - 1)).cast("int")
    ex = pts.select("_x", "_y", F.explode(F.sequence(j_lo, j_hi)).alias("grid_index"))
    g = F.lit(lo) + F.col("grid_index") * F.lit(step)
    d = F.col("_x") - g
    u = F.abs(d) / F.lit(h)
    w = F.pow(1 - F.pow(u, 3), 3)
    ex = ex.withColumn("_d", d).filter(F.abs(F.col("_d")) < F.lit(h)).withColumn("_w", w)
    ex = ex.filter(F.col("_w") > 0)
    m = ex.groupBy("grid_index").agg(
        F.sum("_w").alias("s0"),
        F.sum(F.col("_w") * F.col("_d")).alias("s1"),
        F.sum(F.col("_w") * F.col("_d") * F.col("_d")).alias("s2"),
        F.sum(F.col("_w") * F.col("_y")).alias("t0"),
        F.sum(F.col("_w") * F.col("_d") * F.col("_y")).alias("t1"),
        F.count(F.lit(1)).alias("n_points"),
        F.countDistinct("_x").alias("n_x"),
    )
    det = F.col("s0") * F.col("s2") - F.col("s1") * F.col("s1")
    fitted = F.when(
        (F.col("n_x") >= 2) & (det != 0), (F.col("s2") * F.col("t0") - F.col("s1") * F.col("t1")) / det
    )
    grid = spark.range(grid_size).select(F.col("id").cast("int").alias("grid_index"))
    return grid.join(m, "grid_index", "left").select(
        F.col("grid_index").cast("int"),
        (F.lit(lo) + F.col("grid_index") * F.lit(step)).alias("x"),
        fitted.alias("fitted"),
        F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points"),
    )
