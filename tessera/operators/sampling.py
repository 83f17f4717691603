"""Reproducible samples and splits keyed by a uniform hash of the row key.

Membership depends only on ``(seed, key)``, never on partitioning, row
order or retries.  Exact-size samples select the first k rows in hash order
with ``flag_first_k`` (no global sort); sizes use decimal arithmetic so
``ceil(0.35 * 569)`` is 200, not 201.
"""

from __future__ import annotations

import math
from decimal import ROUND_CEILING, ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_hash
from tessera.operators import ordering
from tessera.operators.ordering import flag_first_k, running_totals
from tessera.session import checkpoint_root


def keyed_uniform(seed: int | str | Column, key: str | Column) -> Column:
    """The keyed uniform hash of ``functions.hashing`` (seed may be a column)."""
    return unit_hash(seed, key)


def _written_once(df: DataFrame) -> DataFrame:
    """``df`` kept in the shared folder, for steps that read their input several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def decimal_ceil(p: float, n: int) -> int:
    """ceil(p * n) without binary floating-point error."""
    return int((Decimal(str(p)) * n).to_integral_value(rounding=ROUND_CEILING))


def decimal_round_half_up(p: float, n: int) -> int:
    return int((Decimal(str(p)) * n).to_integral_value(rounding=ROUND_HALF_UP))


def weighted_parts(df: DataFrame, key: str, weights: dict[str, float], seed: int, out: str = "part") -> DataFrame:
    """Assign each key to a named part with probability proportional to its weight."""
    total = float(sum(weights.values()))
    u = keyed_uniform(seed, key)
    expr = None
    acc = 0.0
    names = list(weights)
    for name in names[:-1]:
        acc += weights[name] / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(out, expr)


def exact_split(df: DataFrame, key: str, test_fraction: float, seed: int,
                parts: tuple[str, str] = ("train", "test"), out: str = "part") -> DataFrame:
    """Exactly ceil(n * test_fraction) keys go to the second part, the rest to the first."""
    df = _written_once(df)
    n = df.count()
    k = decimal_ceil(test_fraction, n)
    flagged = flag_first_k(df.withColumn("_u", keyed_uniform(seed, key)), "_u", key, k, out="_sel")
    return flagged.withColumn(out, F.when(F.col("_sel"), parts[1]).otherwise(parts[0])).drop("_u", "_sel")


def exact_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly round(n * fraction) keys (halves up), without replacement."""
    df = _written_once(df)
    n = df.count()
    k = decimal_round_half_up(fraction, n)
    flagged = flag_first_k(df.withColumn("_u", keyed_uniform(seed, key)), "_u", key, k, out="_sel")
    return flagged.filter("_sel").drop("_u", "_sel")


def stratified_split(df: DataFrame, key: str, stratum: str, train_fraction: float, seed: int,
                     parts: tuple[str, str] = ("train", "test"), out: str = "part") -> DataFrame:
    """Per stratum exactly ceil(p * n_stratum) keys to the first part, the rest to the second."""
    df = _written_once(df)
    p = Decimal(str(train_fraction))
    quota = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("n")).select(
        stratum, F.ceil(F.col("n").cast("decimal(38,0)") * F.lit(p).cast("decimal(38,18)")).alias("k")
    )
    flagged = flag_first_k(
        df.withColumn("_u", keyed_uniform(seed, key)), "_u", key, quota, by=[stratum], out="_sel"
    )
    return flagged.withColumn(out, F.when(F.col("_sel"), parts[0]).otherwise(parts[1])).drop("_u", "_sel")


def stratified_folds(df: DataFrame, key: str, stratum: str, k: int = 10, repeats: int = 3, seed: int = 1,
                     rows_per_bucket: int | None = None) -> DataFrame:
    """(key, repeat, fold) for ``repeats`` independent stratified k-fold partitions.

    Within each repeat and stratum, rows are ranked by their own hash and
    dealt round-robin to folds, so fold sizes differ by at most one.  The
    rank uses hash buckets, so no stratum is ranked by a single task.
    """
    df = _written_once(df)
    n = df.count()
    nb = max(1, min(1 << 16, math.ceil(n / (rows_per_bucket or ordering.ROWS_PER_BUCKET))))
    rep = df.select(key, stratum, F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"))
    rep = rep.withColumn("_u", keyed_uniform(F.concat(F.lit(f"{seed}:"), F.col("repeat")), key))
    ranked = running_totals(
        rep, order=[("_u", True), (key, True)], by=["repeat", stratum], row_number="_rank",
        bucket=F.least(F.floor(F.col("_u") * nb), F.lit(nb - 1)),
    )
    return ranked.select(
        key, stratum, F.col("repeat").cast("int"), (((F.col("_rank") - 1) % k) + 1).cast("int").alias("fold")
    )


def bootstrap_weights(df: DataFrame, key: str, replicates: int = 25, seed: int = 1,
                      rows_per_bucket: int = 50_000, top_buckets: int = 1024) -> DataFrame:
    """(key, replicate, weight, out_of_bag): n draws with replacement per replicate.

    An exact multinomial in three levels, each bounded:

    1. keys fall into at most ``top_buckets`` hash buckets; the driver shares
       each replicate's n draws among them (one multinomial over bucket
       sizes, replicates x top_buckets numbers);
    2. each (replicate, bucket) shares its draws among the bucket's
       sub-buckets in a small pandas task that sees only sub-bucket counts
       (skipped when buckets are small enough to have one sub-bucket);
    3. each sub-bucket, about ``rows_per_bucket`` keys, meets its draws of all
       replicates in one pandas task, which shares them among the keys; so a
       key is shuffled once, however many replicates there are.

    Weights sum to n exactly, every key is equally likely on every draw,
    and the result depends only on the seed and the keys.
    """
    spark = df.sparkSession
    df = _written_once(df)
    n = df.count()
    leaves = max(1, math.ceil(n / rows_per_bucket))
    b1 = max(1, min(top_buckets, leaves))
    b2 = max(1, math.ceil(leaves / b1))
    seed_int = int(seed)
    leaf = F.least(F.floor(keyed_uniform(seed, key) * (b1 * b2)), F.lit(b1 * b2 - 1)).cast("long")
    keyed = df.select(key).withColumn("_leaf", leaf).select(
        key, (F.col("_leaf") / b2).cast("int").alias("_b"), (F.col("_leaf") % b2).cast("int").alias("_sb"))
    leaf_counts = keyed.groupBy("_b", "_sb").agg(F.count(F.lit(1)).alias("_m"))
    sizes = {r["_b"]: r["n"] for r in leaf_counts.groupBy("_b").agg(F.sum("_m").alias("n")).collect()}
    buckets = sorted(sizes)
    probs = np.array([sizes[b] for b in buckets], dtype=float) / max(n, 1)
    top = []
    for r in range(1, replicates + 1):
        rng = np.random.default_rng([seed_int, r])
        counts = rng.multinomial(n, probs) if n else np.zeros(len(buckets), dtype=int)
        top += [(r, int(b), int(c)) for b, c in zip(buckets, counts)]
    top_df = spark.createDataFrame(top, "replicate int, _b int, _top long")

    def share_sub(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_sb", kind="mergesort")
        r, b = int(pdf["replicate"].iloc[0]), int(pdf["_b"].iloc[0])
        m = pdf["_m"].to_numpy(dtype=float)
        rng = np.random.default_rng([seed_int, r, b, 2])
        draws = rng.multinomial(int(pdf["_top"].iloc[0]), m / m.sum())
        return pd.DataFrame({"replicate": r, "_b": b, "_sb": pdf["_sb"].to_numpy(), "_draws": draws.astype("int64")})

    if b2 == 1:
        mid = top_df.select("replicate", "_b", F.lit(0).alias("_sb"), F.col("_top").alias("_draws"))
    else:
        mid = leaf_counts.join(F.broadcast(top_df), "_b").groupBy("replicate", "_b").applyInPandas(
            share_sub, "replicate int, _b int, _sb int, _draws long")
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, replicate int, weight int, out_of_bag boolean"

    def share(keys: pd.DataFrame, draws: pd.DataFrame) -> pd.DataFrame:
        names = keys[key].sort_values(kind="mergesort").to_numpy()
        draws = draws.sort_values("replicate")
        each = np.full(len(names), 1.0 / max(1, len(names)))
        weights = np.concatenate([
            np.random.default_rng([seed_int, r, b, sb, 1]).multinomial(n_draws, each).astype("int32")
            for r, b, sb, n_draws in draws[["replicate", "_b", "_sb", "_draws"]].itertuples(index=False)])
        return pd.DataFrame({key: np.tile(names, len(draws)), "replicate": np.repeat(draws["replicate"].to_numpy(), len(names)),
                             "weight": weights, "out_of_bag": weights == 0})

    leaf_key = ["_b", "_sb"]
    return keyed.groupBy(*leaf_key).cogroup(mid.groupBy(*leaf_key)).applyInPandas(share, schema)


def part_sizes(df: DataFrame, part: str = "part") -> DataFrame:
    return df.groupBy(part).agg(F.count(F.lit(1)).alias("n_rows"))


__all__ = [
    "keyed_uniform", "decimal_ceil", "weighted_parts", "exact_split", "exact_sample",
    "stratified_split", "stratified_folds", "bootstrap_weights", "part_sizes",
]
