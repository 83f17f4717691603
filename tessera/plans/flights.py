"""Flight-leg jobs: predicate filters, per-plane summaries, ordered legs, trends, quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.charts import local_linear_trend
from tessera.operators.ordering import running_totals
from tessera.operators.splines import penalised_spline
from tessera.session import checkpoint_root, read_table

LEG_FILTER_SQL = """
SELECT flight_id, tailnum, dep_delay, arr_delay, distance
FROM flight_delays
WHERE distance >= 1000 AND arr_delay > dep_delay AND arr_delay IS NOT NULL
"""

PLANE_SUMMARY_SQL = """
WITH legs AS (SELECT DISTINCT * FROM flight_delays)
SELECT tailnum, COUNT(*) AS count, AVG(distance) AS dist, AVG(arr_delay) AS delay
FROM legs GROUP BY tailnum
HAVING COUNT(*) > 20 AND AVG(distance) < 2000 AND AVG(arr_delay) IS NOT NULL
"""

LEGS_IN_ORDER_SQL = """
WITH legs AS (SELECT DISTINCT * FROM flight_delays)
SELECT flight_id, tailnum, sched_dep, origin, dest,
       CAST(row_number() OVER (PARTITION BY tailnum ORDER BY sched_dep, flight_id) AS INTEGER) AS position
FROM legs
ORDER BY tailnum ASC NULLS LAST, position
"""

DELAY_TREND_SQL = """
WITH legs AS (SELECT DISTINCT * FROM flight_delays),
pts AS (
  SELECT AVG(distance) AS x, AVG(arr_delay) AS y FROM legs GROUP BY tailnum
  HAVING COUNT(*) > 20 AND AVG(distance) < 2000 AND AVG(arr_delay) IS NOT NULL),
rng AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM pts),
grid AS (
  SELECT CAST(j AS INTEGER) AS grid_index, lo + j * (hi - lo) / 79.0 AS g, 0.3 * (hi - lo) AS h
  FROM rng, range(80) t(j)),
w AS (
  SELECT grid_index, g, x, y, x - g AS d, pow(1 - pow(abs(x - g) / h, 3), 3) AS wt
  FROM grid, pts WHERE abs(x - g) < h),
m AS (
  SELECT grid_index, SUM(wt) s0, SUM(wt * d) s1, SUM(wt * d * d) s2, SUM(wt * y) t0, SUM(wt * d * y) t1,
         COUNT(*) AS n_points, COUNT(DISTINCT x) AS n_x
  FROM w WHERE wt > 0 GROUP BY grid_index)
SELECT grid.grid_index, grid.g AS x,
       CASE WHEN n_x >= 2 AND s0 * s2 - s1 * s1 <> 0 THEN (s2 * t0 - s1 * t1) / (s0 * s2 - s1 * s1) END AS fitted,
       CAST(COALESCE(n_points, 0) AS BIGINT) AS n_points
FROM grid LEFT JOIN m USING (grid_index)
"""

DELAY_CARRYOVER_SQL = """
WITH legs AS (SELECT DISTINCT * FROM flight_delays WHERE tailnum IS NOT NULL),
pairs AS (
  SELECT carrier, dep_delay, lag(arr_delay) OVER (
    PARTITION BY tailnum, CAST(sched_dep AS DATE) ORDER BY sched_dep, flight_id) AS before
  FROM legs)
SELECT carrier, COUNT(*) FILTER (before > 0) AS legs_after_late, COUNT(*) FILTER (before <= 0) AS legs_after_on_time,
       AVG(dep_delay) FILTER (before > 0) AS delay_after_late, AVG(dep_delay) FILTER (before <= 0) AS delay_after_on_time
FROM pairs WHERE before IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY carrier
"""


def distinct_legs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Flight legs with redelivered copies collapsed (copies share ``flight_id``)."""
    legs = read_table(spark, data_dir, "flight_delays")
    cols = list(dict.fromkeys(["flight_id", *columns]))
    return legs.select(*cols).distinct()


def flight_delay_filter(spark: SparkSession, data_dir: str, min_distance: float = 1000.0) -> DataFrame:
    """Long legs that arrived later than they left, with a known arrival delay.

    All predicates are ANDed in one filter; the null check and the distance
    bound are pushed into the Parquet scan.
    """
    legs = read_table(spark, data_dir, "flight_delays")
    return legs.filter(
        (F.col("distance") >= min_distance)
        & (F.col("arr_delay") > F.col("dep_delay"))
        & F.col("arr_delay").isNotNull()
    ).select("flight_id", "tailnum", "dep_delay", "arr_delay", "distance")


def plane_summary(legs: DataFrame, min_legs: int = 20, max_dist: float = 2000.0) -> DataFrame:
    """Legs, mean distance and mean arrival delay per plane, filtered like a HAVING.

    Partial aggregation combines each plane's legs inside every task before
    the shuffle, so a plane that flies a large share of legs costs no more
    than any other.
    """
    return (
        legs.groupBy("tailnum")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("distance").alias("dist"),
            F.avg("arr_delay").alias("delay"),
        )
        .filter((F.col("count") > min_legs) & (F.col("dist") < max_dist) & F.col("delay").isNotNull())
    )


def flight_delay_by_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plane: legs, mean distance, mean arrival delay; planes with > 20 legs, < 2000 miles."""
    return plane_summary(distinct_legs(spark, data_dir, "tailnum", "distance", "arr_delay"))


def flight_delay_trend(spark: SparkSession, data_dir: str, grid_size: int = 80, span: float = 0.3) -> DataFrame:
    """Local linear (tricube) trend of mean delay against mean distance across planes."""
    planes = flight_delay_by_plane(spark, data_dir)
    return local_linear_trend(planes, "dist", "delay", grid_size, span)


def flight_delay_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised spline of mean delay against mean distance across planes, as smooth as the data ask, with a 95% band."""
    checkpoint_root(spark)
    planes = flight_delay_by_plane(spark, data_dir).select("dist", "delay").checkpoint()
    return penalised_spline(planes, "dist", "delay")


def flight_legs_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each plane's legs by departure, sorted by plane then position.

    Positions come from ``running_totals``, which splits a plane with very
    many legs into departure-time slices ranked in parallel.
    """
    legs = distinct_legs(spark, data_dir, "tailnum", "sched_dep", "origin", "dest")
    ranked = running_totals(
        legs, order=[("sched_dep", True), ("flight_id", True)], by=["tailnum"], row_number="position"
    )
    return ranked.select(
        "flight_id", "tailnum", "sched_dep", "origin", "dest", F.col("position").cast("int")
    ).orderBy(F.col("tailnum").asc_nulls_last(), F.col("position"))


def flight_delay_approx_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of arrival delay per carrier (rank error about n/accuracy).

    ``percentile_approx`` keeps a mergeable quantile sketch per carrier, so
    the aggregate combines map-side and never sorts a carrier's delays.
    """
    legs = distinct_legs(spark, data_dir, "carrier", "arr_delay")
    q = F.percentile_approx("arr_delay", [0.25, 0.5, 0.75], accuracy)
    return (
        legs.groupBy("carrier")
        .agg(F.count("arr_delay").alias("n"), q.alias("_q"))
        .select(
            "carrier",
            "n",
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
        )
    )


def flight_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, departure delays after the plane's previous leg of the day was late, and after it was on time.

    The previous leg counts whichever carrier flew it.  Legs are ordered
    within one plane's day, so a plane with very many legs is spread over as
    many tasks as it has days.
    """
    legs = distinct_legs(spark, data_dir, "tailnum", "carrier", "sched_dep", "dep_delay", "arr_delay")
    day = Window.partitionBy("tailnum", F.to_date("sched_dep")).orderBy("sched_dep", "flight_id")
    pairs = (
        legs.filter(F.col("tailnum").isNotNull())
        .withColumn("before", F.lag("arr_delay").over(day))
        .filter(F.col("before").isNotNull() & F.col("dep_delay").isNotNull())
    )
    late = F.col("before") > 0
    return pairs.groupBy("carrier").agg(
        F.count_if(late).alias("legs_after_late"),
        F.count_if(~late).alias("legs_after_on_time"),
        F.avg(F.when(late, F.col("dep_delay"))).alias("delay_after_late"),
        F.avg(F.when(~late, F.col("dep_delay"))).alias("delay_after_on_time"),
    )
