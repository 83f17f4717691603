"""Column profiles: describe, exact quartiles, schema profiles.

All statistics for all columns come from one aggregate and are reshaped
into one row per column afterwards.  Exact quantiles avoid collecting a
column into one buffer: values are counted per distinct value first, then a
bucketed running count finds the order statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import fits_broadcast, keyed_join, running_totals
from tessera.session import checkpoint_root


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min, max per column as typed numbers (one pass)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__n").cast("long").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ])
    return wide.select(F.inline(rows))


def to_long(df: DataFrame, columns: Sequence[str], name: str = "column", value: str = "value",
            keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` (cast to double) into (keep..., name, value) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(*keep, F.inline(pairs))


def exact_quantiles(long: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    weight: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles (position 1 + (n-1)p) per group, exactly.

    Distinct values are counted per group (ties collapse, so a 0/1 flag is
    two rows), a bucketed running count gives each distinct value its rank
    range, and the needed order statistics are picked by range.  The count
    table is checkpointed once, as several steps read it.  ``weight`` names
    a column of counts when the input is already one row per distinct value.
    Output: by columns, ``n`` and ``q0, q1, ...`` in the order of ``probs``.
    """
    by = list(by)
    if not by:
        one = exact_quantiles(long.withColumn("_all", F.lit(0)), ["_all"], value, probs, weight)
        return one.drop("_all")
    checkpoint_root(long.sparkSession)
    vals = long.filter(F.col(value).isNotNull())
    if weight is None:
        counts = vals.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    else:
        counts = vals.select(*by, value, F.col(weight).cast("long").alias("_c"))
    counts = counts.checkpoint(eager=True)
    cum = running_totals(counts, order=[(value, True)], by=by, row_number=None, sums={"_cum": F.col("_c")})
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("n"))
    pos = F.lit(1.0) + (F.col("n") - 1) * F.col("p")
    targets = sizes.select(*by, "n", F.explode(F.arrays_zip(
        F.array(*[F.lit(i) for i in range(len(probs))]).alias("qi"),
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
    )).alias("_t")).select(*by, "n", F.col("_t.qi").alias("qi"), F.col("_t.p").alias("p"))
    targets = targets.withColumn("_pos", pos).withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    ranks = (
        targets.select(*by, "qi", F.col("_lo").alias("_r"))
        .union(targets.select(*by, "qi", F.col("_hi").alias("_r")))
        .distinct()
    )
    picked = keyed_join(cum, ranks, by, "inner", broadcast=fits_broadcast(ranks)).filter(
        (F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum"))
    ).select(*by, "qi", "_r", F.col(value).alias("_v"))
    lo = picked.withColumnRenamed("_r", "_lo").withColumnRenamed("_v", "_vlo")
    hi = picked.withColumnRenamed("_r", "_hi").withColumnRenamed("_v", "_vhi")
    res = keyed_join(targets, lo, [*by, "qi", "_lo"], "left")
    res = keyed_join(res, hi, [*by, "qi", "_hi"], "left")
    q = F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    res = res.select(*by, "n", "qi", q.alias("q"))
    wide = res.groupBy(*by, "n").pivot("qi", list(range(len(probs)))).agg(F.first("q"))
    return wide.select(*by, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])


def quartile_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """min, q1, median, q3, max, mean and null count per column, in column order."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"),
                 F.count(F.when(x.isNull(), 1)).alias(f"{c}__nn")]
    basic = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__nn").cast("long").alias("n_null"))
        for i, c in enumerate(columns)
    ])))
    quarts = exact_quantiles(to_long(df, columns), ["column"], "value", [0.25, 0.5, 0.75])
    out = basic.join(quarts, "column", "left")
    return out.orderBy("_pos").select(
        "column", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"),
        "max", "mean", "n_null",
    )


def schema_profile(df: DataFrame, order_key: str, roles: dict[str, str], default_role: str = "feature") -> DataFrame:
    """Position, name, type, role, a sample value and the null count per column.

    The sample is the column's non-null value on the row with the smallest
    ``order_key`` that has one (``min_by``), rendered as text; one aggregate
    pass covers every column.
    """
    aggs = []
    for c in df.columns:
        aggs.append(F.min_by(F.col(c).cast("string"), F.when(F.col(c).isNotNull(), F.col(order_key))).alias(f"{c}__s"))
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nn"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("name"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.lit(roles.get(f.name, default_role)).alias("role"),
            F.col(f"{f.name}__s").alias("sample"),
            F.col(f"{f.name}__nn").cast("long").alias("n_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ])))
