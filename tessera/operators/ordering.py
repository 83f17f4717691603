"""Ordered operations that never put a whole group into one task.

A window ``partitionBy(g).orderBy(k)`` sends every row of a group to one
task; an unpartitioned window sends the whole table there.  The operators
here split each large group into buckets that are contiguous in the sort
order, work inside each bucket in parallel, and add per-bucket offsets that
come from a small aggregate:

* ``running_totals`` -- row numbers and running sums in a total order
  (global rank, per-group position, cumulative counts for curves).
* ``flag_first_k``   -- exact "first k rows per group" by a uniform hash,
  the basis of exact, stratified and fractional samples; it ranks only the
  single bucket that holds the cut.

Bucket boundaries only balance the work; results are exact whatever they are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_root

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 1 << 16
BROADCAST_ROWS = 200_000


def _as_sort(df: DataFrame, name: str, ascending: bool) -> Column:
    c = F.col(name)
    return c.asc_nulls_first() if ascending else c.desc_nulls_last()


def _numeric_key(df: DataFrame, name: str) -> Column:
    """A double that is monotone non-decreasing in the column's sort order."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.StringType):
        raise TypeError(f"bucketed ordering needs a numeric first key, got string column {name}")
    return c.cast("double")


def keyed_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
               broadcast: bool = False) -> DataFrame:
    """Join on ``keys`` where null equals null (a null group is still a group).

    At least one key is required, so this can never turn into a cross join.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("keyed_join needs at least one key")
    r = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    if broadcast:
        r = F.broadcast(r)
    cond = [left[k].eqNullSafe(r[f"_rk_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def count_below(bounds: Column, x: Column, max_len: int) -> Column:
    """Number of elements of the sorted array ``bounds`` that are < ``x`` (binary search).

    A lower-bound search written as an ``aggregate`` over ceil(log2) steps,
    so assigning a row to one of many buckets costs O(log buckets) inside
    generated code instead of a scan of every boundary.
    """
    steps = max(1, math.ceil(math.log2(max_len + 1)) + 1)
    start = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        below = F.element_at(bounds, mid + 1) < x
        return F.when(
            acc["lo"] < acc["hi"],
            F.when(below, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi")))
            .otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi"))),
        ).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return int(min(MAX_BUCKETS, max(1, math.ceil(n / max(1, rows_per_bucket)))))


def order_buckets(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    by: Sequence[str] = (),
    rows_per_bucket: int | None = None,
    bucket_col: str = "_bucket",
) -> tuple[DataFrame, bool]:
    """Add ``bucket_col``: contiguous slices of each group's sort order.

    Groups above ``rows_per_bucket`` rows are cut at approximate quantiles of
    the first order key (computed only over those groups, then checkpointed so
    every later use sees the same cuts); smaller groups form one bucket.  A
    group has as many cuts as its size asks for, so all groups together have no
    more than about MAX_BUCKETS.  That bounds the table of cuts, which is sent
    to all tasks: a group is spread over its buckets without ever being
    shuffled by its own key.  Returns the frame and whether any group was cut.
    """
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    key_name, ascending = order[0]
    key = _numeric_key(df, key_name)
    if not ascending:
        key = -key
    by = list(by)
    if by:
        sized = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        largest, total = sized.agg(F.coalesce(F.max("_n"), F.lit(0)), F.coalesce(F.sum("_n"), F.lit(0))).first()
    else:
        largest = total = df.count()
    rows_per_bucket = max(rows_per_bucket, math.ceil(total / MAX_BUCKETS))
    nb = _bucket_count(largest, rows_per_bucket)
    if nb <= 1:
        return df.withColumn(bucket_col, F.lit(0)), False
    probs = [i / nb for i in range(1, nb)]
    accuracy = max(10_000, 4 * nb)
    keyed = df.withColumn("_okey", key)
    if not by:
        bounds = sorted(set(keyed.agg(F.percentile_approx("_okey", probs, accuracy).alias("b")).first()["b"]))
        # One text that the optimiser turns into one array value, instead of a literal for every bound.
        lit_bounds = F.split(F.lit(" ".join(map(repr, bounds))), " ").cast("array<double>")
        return keyed.withColumn(
            bucket_col, count_below(lit_bounds, F.col("_okey"), len(bounds))
        ).drop("_okey"), True
    hot = sized.filter(F.col("_n") > rows_per_bucket)
    hot_rows = keyed_join(keyed, hot, by, "inner", broadcast=True)
    checkpoint_root(df.sparkSession)
    every = F.floor(nb / F.ceil(F.col("_n") / rows_per_bucket))
    bounds_df = (
        hot_rows.groupBy(*by, "_n")
        .agg(F.percentile_approx("_okey", probs, accuracy).alias("_cuts"))
        .select(*by, F.filter("_cuts", lambda _, i: (i + 1) % every == 0).alias("_bounds"))
        .checkpoint(eager=True)
    )
    return (
        keyed_join(keyed, bounds_df, by, "left", broadcast=True)
        .withColumn(
            bucket_col,
            F.coalesce(count_below(F.col("_bounds"), F.col("_okey"), nb), F.lit(0)),
        )
        .drop("_okey", "_bounds")
    ), True


def first_distinct(df: DataFrame, order: Sequence[tuple[str, bool]], n: int) -> DataFrame:
    """The first ``n`` rows with distinct values in the ``order`` columns, one copy of each, in that order.

    Each pass sorts only a few rows out of every task.  If copies leave fewer
    than ``n`` values among them, the next pass starts behind the last value
    seen, so a row delivered a million times costs one pass and enlarges no
    sort.  For previews: the rows travel to the driver.  Order columns with a
    null are passed over.
    """
    names = [name for name, _ in order]
    some, found, rest = max(4 * n, 16), {}, df.dropna(subset=names)
    left = rest
    while len(found) < n:
        rows = left.orderBy(*[F.col(name).asc() if up else F.col(name).desc() for name, up in order]).limit(some).collect()
        for row in rows:
            found.setdefault(tuple(row[name] for name in names), row)
        if len(rows) < some:
            break
        behind = same = None
        for name, up in order:
            value = F.lit(rows[-1][name]).cast(df.schema[name].dataType)
            further = F.col(name) > value if up else F.col(name) < value
            behind = further if behind is None else behind | (same & further)
            same = F.col(name) == value if same is None else same & (F.col(name) == value)
        left = rest.filter(behind)
    return df.sparkSession.createDataFrame(list(found.values())[:n], df.schema)


def running_totals(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    by: Sequence[str] = (),
    row_number: str | None = "row_number",
    sums: dict[str, Column] | None = None,
    bucket: Column | None = None,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Row numbers and running sums within ``by`` groups in ``order``.

    ``order`` is a list of ``(column, ascending)`` pairs forming a total order
    (end it with a unique key); its first column must be numeric, date or
    timestamp, and non-null.  ``sums`` maps output names to expressions whose
    running total (current row included) is wanted.  ``bucket`` may supply an
    integer expression already monotone in the order (for example
    ``floor(u * B)`` of a uniform hash), which skips the quantile pass.
    """
    by = list(by)
    sums = dict(sums or {})
    if bucket is not None:
        d = df.withColumn("_bucket", bucket)
    else:
        d, split = order_buckets(df, order, by, rows_per_bucket)
        if not split:
            # No group exceeds rows_per_bucket: one plain window per group is bounded.
            w = (
                Window.partitionBy(*by)
                .orderBy(*[_as_sort(df, n, a) for n, a in order])
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            out = d.drop("_bucket")
            if row_number:
                out = out.withColumn(row_number, F.row_number().over(w).cast("long"))
            for name, expr in sums.items():
                out = out.withColumn(name, F.sum(expr).over(w))
            return out
    value_cols = {f"_v{i}": expr for i, expr in enumerate(sums.values())}
    d = d.withColumns(value_cols) if value_cols else d
    aggs = [F.count(F.lit(1)).alias("_cnt")] + [F.sum(c).alias(f"_s{c}") for c in value_cols]
    per_bucket = d.groupBy(*by, "_bucket").agg(*aggs)
    if by:
        before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_bucket.select(
            *by,
            "_bucket",
            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_cnt"),
            *[F.coalesce(F.sum(f"_s{c}").over(before), F.lit(0)).alias(f"_off{c}") for c in value_cols],
        )
        joined = keyed_join(d, offsets, [*by, "_bucket"], "inner", broadcast=_small(per_bucket))
    else:
        joined = d.join(F.broadcast(_prefix_offsets(per_bucket, list(value_cols))), "_bucket", "inner")
    w = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*[_as_sort(df, n, a) for n, a in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined
    if row_number:
        out = out.withColumn(row_number, (F.row_number().over(w) + F.col("_off_cnt")).cast("long"))
    for (name, _), c in zip(sums.items(), value_cols):
        out = out.withColumn(name, F.sum(c).over(w) + F.col(f"_off{c}"))
    return out.drop("_bucket", "_off_cnt", *value_cols, *[f"_off{c}" for c in value_cols])


def _prefix_offsets(per_bucket: DataFrame, value_cols: list[str]) -> DataFrame:
    """Offsets of each bucket of one ordered table, summed on the driver.

    There is one row per bucket (at most MAX_BUCKETS), so the prefix sums
    are computed from the collected counts instead of a window that would
    run in a single task.
    """
    rows = sorted(per_bucket.collect(), key=lambda r: r["_bucket"])
    sum_cols = [f"_s{c}" for c in value_cols]
    totals = {"_cnt": 0, **{c: 0 for c in sum_cols}}
    out = []
    for r in rows:
        out.append((int(r["_bucket"]), totals["_cnt"], *[totals[c] for c in sum_cols]))
        totals["_cnt"] += r["_cnt"]
        for c in sum_cols:
            totals[c] += r[c] or 0
    types = {f.name: f.dataType.simpleString() for f in per_bucket.schema.fields}
    schema = ", ".join(["_bucket int", "_off_cnt long", *[f"_off{c} {types[f'_s{c}']}" for c in value_cols]])
    spark = per_bucket.sparkSession
    return spark.createDataFrame(out, schema)


def fits_broadcast(table: DataFrame, max_rows: int | None = None) -> bool:
    """Size check before broadcasting a side table: at most ``max_rows`` rows."""
    limit = BROADCAST_ROWS if max_rows is None else max_rows
    return table.limit(limit + 1).count() <= limit


_small = fits_broadcast


def flag_first_k(
    df: DataFrame,
    u: str,
    tie: str,
    k: int | DataFrame,
    by: Sequence[str] = (),
    out: str = "selected",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Flag exactly the first ``k`` rows of each group in ``(u, tie)`` order.

    ``u`` is a column of uniform values in [0, 1) (see ``unit_hash``) and
    ``tie`` a unique key.  ``k`` is a number (no groups) or a DataFrame of
    ``by`` columns plus an integer column ``k``.  Rows are counted per hash
    bucket, the bucket holding each group's cut is ranked on its own, and the
    resulting threshold ``(u, tie)`` is compared row by row: no shuffle of
    the full table and no large window.
    """
    by = list(by)
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    total = df.count()
    if isinstance(k, int):
        if by:
            raise ValueError("a single k needs by=()")
        quota = None
    else:
        quota = k.select(*by, F.col("k").cast("long").alias("_k"))
    nb = max(16, _bucket_count(total, rows_per_bucket))
    d = df.withColumn("_b", F.least(F.floor(F.col(u) * nb), F.lit(nb - 1)).cast("int"))
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_before", F.col("_cum") - F.col("_n"))
    quota_small = fits_broadcast(quota) if by else True
    qj = keyed_join(cum, quota, by, "inner", broadcast=quota_small) if by else cum.withColumn("_k", F.lit(int(k)))
    cut = qj.filter((F.col("_before") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        *by, "_b", (F.col("_k") - F.col("_before")).alias("_r")
    )
    candidates = keyed_join(d, cut, [*by, "_b"], "inner", broadcast=quota_small)
    wr = Window.partitionBy(*by).orderBy(F.col(u), F.col(tie))
    thr = (
        candidates.withColumn("_rn", F.row_number().over(wr))
        .filter(F.col("_rn") == F.col("_r"))
        .select(*by, F.col(u).alias("_tu"), F.col(tie).alias("_tt"))
    )
    at_or_before = (F.col(u) < F.col("_tu")) | ((F.col(u) == F.col("_tu")) & (F.col(tie) <= F.col("_tt")))
    if not by:
        row = thr.first()
        if int(k) <= 0:
            return df.withColumn(out, F.lit(False))
        if row is None:
            return df.withColumn(out, F.lit(True))
        cond = (F.col(u) < F.lit(row["_tu"])) | (
            (F.col(u) == F.lit(row["_tu"])) & (F.col(tie) <= F.lit(row["_tt"]))
        )
        return df.withColumn(out, cond)
    limits = keyed_join(quota, thr, by, "left")
    flagged = keyed_join(df, limits, by, "left", broadcast=_small(quota)).withColumn(
        out,
        F.when(F.col("_k").isNull() | (F.col("_k") <= 0), F.lit(False))
        .when(F.col("_tu").isNull(), F.lit(True))
        .otherwise(at_or_before),
    )
    return flagged.drop("_k", "_tu", "_tt")
