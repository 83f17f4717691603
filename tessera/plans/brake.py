"""Brake telematics jobs: profiles, shaping, samples, splits and input checks.

``brake_events`` is the labelled history, ``brake_arrivals`` the new,
unlabelled events.  Redelivered copies share ``event_id`` / ``arrival_id``
and are collapsed first.  One test vehicle holds a large share of rows, so
nothing here groups or orders by VIN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import cleaning
from tessera.functions.hashing import unit_hash_sql
from tessera.operators import sampling
from tessera.operators.charts import gaussian_kde, stacked_totals
from tessera.operators.ordering import first_distinct, running_totals
from tessera.operators.profiling import quartile_summary
from tessera.session import checkpoint_root, data_tag, read_table, run_path

# The ten measurement columns of a brake event, in table order.
MEASURES = (
    "brake_time_sec", "brake_distance_ft", "braking_score", "brake_pressure20pct", "brake_pressure40pct",
    "brake_pressure60pct", "brake_pressure80pct", "brake_pressure100pct", "abs_event", "travel_speed",
)

# Accepted ranges of the scoring form: (column, low, low inclusive, high, high inclusive).
FORM_RANGES = (
    ("brake_time_sec", 0, False, 15, True),
    ("brake_distance_ft", 0, False, 500, True),
    ("braking_score", 0, True, 300, True),
    ("brake_pressure20pct", 0, True, 1, True),
    ("brake_pressure40pct", 0, True, 1, True),
    ("brake_pressure60pct", 0, True, 1, True),
    ("brake_pressure80pct", 0, True, 1, True),
    ("brake_pressure100pct", 0, True, 1, True),
    ("abs_event", 0, True, 1, True),
    ("travel_speed", 0, True, 150, True),
)
FLAG_COLUMNS = {"brake_pressure20pct", "brake_pressure40pct", "brake_pressure60pct",
                "brake_pressure80pct", "brake_pressure100pct", "abs_event"}

DEFAULT_SEED = 42


def brake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled brake history, one row per event_id."""
    return read_table(spark, data_dir, "brake_events").dropDuplicates(["event_id"])


def brake_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """New brake events, one row per arrival_id."""
    return read_table(spark, data_dir, "brake_arrivals").dropDuplicates(["arrival_id"])


def labelled_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``event_id, type`` and the given columns of history rows with a valid driver type, cleaned.

    Rows with one event_id are copies, so filtering first and comparing only
    the needed columns leaves one row of each.
    """
    rows = read_table(spark, data_dir, "brake_events").select("event_id", cleaning.driver_type("type").alias("type"), *columns)
    return rows.filter(F.col("type").isNotNull()).distinct()


# ---------------------------------------------------------------- counts, shaping

DIMENSIONS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS n_distinct_events,
       CAST(15 AS INTEGER) AS n_columns
FROM brake_events
"""


def brake_events_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, distinct events and column count of the brake history."""
    events = read_table(spark, data_dir, "brake_events")
    return events.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("event_id").alias("n_distinct_events"),
    ).select("n_rows", "n_distinct_events", F.lit(len(events.columns)).cast("int").alias("n_columns"))


TAIL_SQL = """
WITH ev AS (SELECT DISTINCT * FROM brake_events),
last AS (SELECT * FROM ev ORDER BY event_ts DESC, event_id DESC LIMIT 6)
SELECT CAST(row_number() OVER (ORDER BY event_ts, event_id) AS INTEGER) AS position, *
FROM last ORDER BY position
"""


def brake_events_tail(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The last n events by time (then id), returned in time order with positions."""
    events = read_table(spark, data_dir, "brake_events")
    last = first_distinct(events, [("event_ts", False), ("event_id", False)], n)
    w = Window.orderBy("event_ts", "event_id")
    return last.select(F.row_number().over(w).cast("int").alias("position"), *events.columns).orderBy("position")


ARITHMETIC_SQL = """
SELECT event_id, CAST(trunc(brake_time_sec * 10) AS BIGINT) AS time_x10, CAST(xor(braking_score, 2) AS INTEGER) AS score_xor2
FROM brake_events
"""


def brake_arithmetic_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brake time x10 truncated toward zero, and braking score XOR 2 (not a square)."""
    events = read_table(spark, data_dir, "brake_events")
    return events.select(
        "event_id",
        (F.col("brake_time_sec") * 10).cast("long").alias("time_x10"),
        F.col("braking_score").bitwiseXOR(F.lit(2)).cast("int").alias("score_xor2"),
    )


ROAD_DUMMIES_SQL = """
WITH ev AS (SELECT DISTINCT event_id, road_type FROM brake_events),
c AS (SELECT event_id, replace(lower(trim(road_type)), '_', ' ') AS r FROM ev)
SELECT event_id,
       CASE WHEN r IN ('residential', 'main road', 'highway') THEN CAST(r = 'main road' AS DOUBLE) END AS road_main_road,
       CASE WHEN r IN ('residential', 'main road', 'highway') THEN CAST(r = 'residential' AS DOUBLE) END AS road_residential
FROM c
"""

# Factor levels of road type; the first is the baseline and gets no indicator.
ROAD_LEVELS = ("highway", "main road", "residential")


def factor_dummies(cleaned, levels, prefix: str) -> list:
    """k-1 indicator columns for a fixed level list (first level is the baseline)."""
    return [
        F.when(cleaned.isNotNull(), (cleaned == F.lit(level)).cast("double")).alias(
            f"{prefix}{level.replace(' ', '_')}"
        )
        for level in levels[1:]
    ]


def brake_road_type_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road type as a factor with levels highway, main road, residential (baseline highway)."""
    events = brake_history(spark, data_dir).select("event_id", "road_type")
    road = cleaning.road_type("road_type")
    return events.select("event_id", *factor_dummies(road, ROAD_LEVELS, "road_"))


def records_as_json(df: DataFrame, key: str) -> DataFrame:
    """One JSON object per row (every column but ``key``), nulls omitted, ISO timestamps."""
    cols = [c for c in df.columns if c != key]
    opts = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return df.select(key, F.to_json(F.struct(*cols), opts).alias("record"))


def brake_rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct new arrival as one JSON record of its columns."""
    return records_as_json(brake_arrivals(spark, data_dir), "arrival_id")


OVERLAY_SQL = """
SELECT 'history' AS origin, event_id AS record_id, VIN, brake_distance_ft, braking_score,
       lower(trim(type)) AS type
FROM (SELECT DISTINCT * FROM brake_events)
UNION ALL
SELECT 'new', arrival_id, VIN, brake_distance_ft, braking_score, CAST(NULL AS VARCHAR)
FROM (SELECT DISTINCT * FROM brake_arrivals)
"""


def brake_history_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and new arrivals on the same axes (distance vs score), tagged by origin."""
    hist = brake_history(spark, data_dir).select(
        F.lit("history").alias("origin"), F.col("event_id").alias("record_id"), "VIN",
        "brake_distance_ft", "braking_score", F.lower(F.trim("type")).alias("type"),
    )
    new = brake_arrivals(spark, data_dir).select(
        F.lit("new").alias("origin"), F.col("arrival_id").alias("record_id"), "VIN",
        "brake_distance_ft", "braking_score",
    )
    return hist.unionByName(new, allowMissingColumns=True)


# ---------------------------------------------------------------- summaries

PROFILE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM brake_events),
c AS (
  SELECT lower(trim(type)) AS type,
         CASE WHEN road_type IS NULL THEN NULL
              WHEN replace(lower(trim(road_type)), '_', ' ') IN ('residential', 'main road', 'highway')
                THEN replace(lower(trim(road_type)), '_', ' ')
              ELSE 'invalid' END AS road,
         brake_time_sec, brake_distance_ft, braking_score, abs_event
  FROM ev WHERE lower(trim(type)) IN ('aggressive', 'distracted', 'quality'))
SELECT type, CASE WHEN GROUPING(road) = 1 THEN 'all' ELSE road END AS road_type,
       CAST(COUNT(*) AS BIGINT) AS n_events, AVG(brake_time_sec) AS avg_brake_time,
       AVG(brake_distance_ft) AS avg_brake_distance, AVG(braking_score) AS avg_braking_score,
       CAST(SUM(abs_event) AS BIGINT) AS abs_events
FROM c GROUP BY GROUPING SETS ((type, road), (type))
"""


def driver_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and ABS totals per driver type, and per driver type and road type.

    One grouping-sets aggregate (``rollup``) produces both levels in a single
    pass; the per-type totals are labelled road_type 'all'.
    """
    raw = cleaning.road_type_text("road_type")
    road = F.when(F.col("road_type").isNull(), F.lit(None)).when(
        raw.isin(*cleaning.ROAD_TYPES), raw
    ).otherwise(F.lit("invalid"))
    events = labelled_history(
        spark, data_dir, "road_type", "brake_time_sec", "brake_distance_ft", "braking_score", "abs_event").withColumn("road", road)
    agg = events.rollup("type", "road").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg("brake_time_sec").alias("avg_brake_time"),
        F.avg("brake_distance_ft").alias("avg_brake_distance"),
        F.avg("braking_score").alias("avg_braking_score"),
        F.sum("abs_event").cast("long").alias("abs_events"),
        F.grouping("type").alias("_gt"),
        F.grouping("road").alias("_gr"),
    )
    return agg.filter(F.col("_gt") == 0).select(
        "type",
        F.when(F.col("_gr") == 1, F.lit("all")).otherwise(F.col("road")).alias("road_type"),
        "n_events", "avg_brake_time", "avg_brake_distance", "avg_braking_score", "abs_events",
    )


STACKED_SQL = """
WITH ev AS (SELECT DISTINCT * FROM brake_events),
c AS (SELECT replace(lower(trim(road_type)), '_', ' ') AS road_type, lower(trim(type)) AS type, abs_event FROM ev),
t AS (SELECT road_type, type, CAST(SUM(abs_event) AS BIGINT) AS abs_events FROM c
      WHERE type IN ('aggressive', 'distracted', 'quality') AND road_type IN ('residential', 'main road', 'highway')
      GROUP BY 1, 2)
SELECT road_type, type, abs_events,
       CAST(COALESCE(SUM(abs_events) OVER (PARTITION BY road_type ORDER BY type ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS stack_start,
       CAST(SUM(abs_events) OVER (PARTITION BY road_type ORDER BY type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stack_end
FROM t
"""


def driver_type_stacked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABS events per road type stacked by driver type, with segment start and end."""
    events = labelled_history(spark, data_dir, "road_type", "abs_event").withColumn("road_type", cleaning.road_type("road_type")).filter(
        F.col("road_type").isNotNull()
    )
    st = stacked_totals(events, "road_type", "type", "abs_event", cleaning.DRIVER_TYPES)
    return st.select(
        "road_type", "type", F.col("total").cast("long").alias("abs_events"),
        F.col("stack_start").cast("long"), F.col("stack_end").cast("long"),
    )


SUMMARY_QUARTILES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM brake_events),
long AS (
  SELECT pos, col AS "column", v FROM ev,
  LATERAL (VALUES (0, 'brake_time_sec', CAST(brake_time_sec AS DOUBLE)), (1, 'brake_distance_ft', CAST(brake_distance_ft AS DOUBLE)),
                  (2, 'braking_score', CAST(braking_score AS DOUBLE)), (3, 'brake_pressure20pct', CAST(brake_pressure20pct AS DOUBLE)),
                  (4, 'brake_pressure40pct', CAST(brake_pressure40pct AS DOUBLE)), (5, 'brake_pressure60pct', CAST(brake_pressure60pct AS DOUBLE)),
                  (6, 'brake_pressure80pct', CAST(brake_pressure80pct AS DOUBLE)), (7, 'brake_pressure100pct', CAST(brake_pressure100pct AS DOUBLE)),
                  (8, 'abs_event', CAST(abs_event AS DOUBLE)), (9, 'travel_speed', CAST(travel_speed AS DOUBLE))) t(pos, col, v))
SELECT "column", MIN(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, MAX(v) AS max, AVG(v) AS mean,
       CAST(COUNT(*) - COUNT(v) AS BIGINT) AS n_null
FROM long GROUP BY pos, "column" ORDER BY pos
"""


def brake_summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, interpolated quartiles, mean, max and null count of each brake measurement."""
    return quartile_summary(brake_history(spark, data_dir), MEASURES)


def brake_time_density(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of brake time per driver type on 512 grid points."""
    events = labelled_history(spark, data_dir, "brake_time_sec").select("type", "brake_time_sec")
    return gaussian_kde(events, "brake_time_sec", ["type"], points)


# ---------------------------------------------------------------- samples and splits

_VALID_TYPES = "lower(trim(type)) IN ('aggressive', 'distracted', 'quality')"

STRATIFIED_SPLIT_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, lower(trim(type)) AS type FROM brake_events WHERE {_VALID_TYPES}),
h AS (SELECT *, {unit_hash_sql(DEFAULT_SEED, 'event_id')} AS u FROM ev),
r AS (SELECT event_id, type, row_number() OVER (PARTITION BY type ORDER BY u, event_id) AS rn,
             COUNT(*) OVER (PARTITION BY type) AS n FROM h)
SELECT event_id, type,
       CASE WHEN rn <= CEIL(CAST(n AS DECIMAL(38, 0)) * CAST(0.7 AS DECIMAL(38, 18))) THEN 'train' ELSE 'test' END AS part
FROM r
"""

SAMPLE_FRACTION_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, VIN, type, brake_distance_ft, braking_score FROM brake_events),
h AS (SELECT *, {unit_hash_sql(DEFAULT_SEED, 'event_id')} AS u FROM ev),
r AS (SELECT *, row_number() OVER (ORDER BY u, event_id) AS rn, COUNT(*) OVER () AS n FROM h)
SELECT event_id, VIN, type, brake_distance_ft, braking_score FROM r
WHERE rn <= FLOOR(CAST(n AS DECIMAL(38, 0)) * CAST(0.33 AS DECIMAL(38, 18)) + 0.5)
"""

FOLDS_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, lower(trim(type)) AS type FROM brake_events WHERE {_VALID_TYPES}),
rep AS (SELECT event_id, type, r.rep AS repeat FROM ev, range(1, 4) r(rep)),
h AS (SELECT *, ('0x' || substr(md5('{DEFAULT_SEED}:' || CAST(repeat AS VARCHAR) || ':' || CAST(event_id AS VARCHAR)), 1, 8))::BIGINT
                / 4294967296.0 AS u FROM rep)
SELECT event_id, CAST(repeat AS INTEGER) AS repeat,
       CAST((row_number() OVER (PARTITION BY repeat, type ORDER BY u, event_id) - 1) % 10 + 1 AS INTEGER) AS fold
FROM h
"""

def brake_stratified_split(spark: SparkSession, data_dir: str, p: float = 0.7, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per driver type exactly ceil(p n_type) events to train, the rest to test."""
    events = labelled_history(spark, data_dir)
    return sampling.stratified_split(events, "event_id", "type", p, seed).select("event_id", "type", "part")


def brake_sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.33, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly round(f n) distinct events, without replacement, reproducible by seed."""
    events = brake_history(spark, data_dir).select("event_id", "VIN", "type", "brake_distance_ft", "braking_score")
    return sampling.exact_sample(events, "event_id", fraction, seed)


def brake_assign_folds(spark: SparkSession, data_dir: str, k: int = 10, repeats: int = 3,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """10 stratified folds per driver type, repeated 3 times with independent shuffles."""
    events = labelled_history(spark, data_dir)
    return sampling.stratified_folds(events, "event_id", "type", k, repeats, seed).select("event_id", "repeat", "fold")


def brake_bootstrap_resample(spark: SparkSession, data_dir: str, replicates: int = 25,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """25 bootstrap resamples (n draws with replacement each); weight 0 is out of bag."""
    events = brake_history(spark, data_dir).select("event_id")
    return sampling.bootstrap_weights(events, "event_id", replicates, seed)


# ---------------------------------------------------------------- input checks

def form_violations(df: DataFrame) -> F.Column:
    """Array of rule names an event breaks, in rule order (empty when valid)."""
    present = [c for c in df.columns if c in MEASURES or c == "road_type"]
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in present]
    cleaned = cleaning.road_type_text("road_type")
    checks.append(F.when(F.col("road_type").isNotNull() & ~cleaned.isin(*cleaning.ROAD_TYPES), F.lit("bad_road_type")))
    ranges = {r[0]: r for r in FORM_RANGES}
    for c in [c for c in df.columns if c in ranges]:
        _, lo, lo_inc, hi, hi_inc = ranges[c]
        x = F.col(c)
        if c in FLAG_COLUMNS:
            ok = x.isin(0, 1)
        else:
            ok = (x >= lo if lo_inc else x > lo) & (x <= hi if hi_inc else x < hi)
        checks.append(F.when(x.isNotNull() & ~ok, F.lit(f"out_of_range_{c}")))
    return F.array_compact(F.array(*checks))


def validate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add ``violations`` (rule names) and ``valid`` to each arrival."""
    return arrivals.withColumn("violations", form_violations(arrivals)).withColumn(
        "valid", F.size("violations") == 0
    )


def brake_arrival_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each arrival against the form's rules; quarantine the invalid ones.

    Invalid rows are written with their violations to a new quarantine
    folder under the shared work folder on each run; the returned table
    lists every arrival with its verdict.
    """
    checked = validate_arrivals(brake_arrivals(spark, data_dir))
    quarantine = run_path(spark, "quarantine", "brake_arrivals", data_tag(data_dir))
    checked.filter(~F.col("valid")).write.mode("errorifexists").parquet(quarantine)
    return checked.select("arrival_id", "valid", "violations")


# ---------------------------------------------------------------- drift

ARRIVAL_DRIFT_SQL = f"""
WITH ev AS (
  SELECT DISTINCT 1 AS h, event_id AS id, road_type, {", ".join(MEASURES)} FROM brake_events
  UNION ALL SELECT DISTINCT 0, arrival_id, road_type, {", ".join(MEASURES)} FROM brake_arrivals),
vals AS (
  SELECT h, name, x FROM ev,
  LATERAL (VALUES {", ".join(f"('{c}', CAST({c} AS DOUBLE))" for c in MEASURES)}) t(name, x)
  WHERE x IS NOT NULL AND NOT isnan(x)),
counts AS (SELECT name, x, SUM(h) AS nh, SUM(1 - h) AS na FROM vals GROUP BY name, x),
cum AS (
  SELECT *, SUM(nh) OVER upto AS ch, SUM(na) OVER upto AS ca, SUM(nh) OVER every AS th, SUM(na) OVER every AS ta
  FROM counts WINDOW upto AS (PARTITION BY name ORDER BY x), every AS (PARTITION BY name)),
roads AS (
  SELECT SUM(h) AS nh, SUM(1 - h) AS na FROM ev WHERE road_type IS NOT NULL GROUP BY replace(lower(trim(road_type)), '_', ' ')),
shares AS (SELECT *, SUM(nh) OVER () AS th, SUM(na) OVER () AS ta FROM roads)
SELECT name AS column_name, CAST(SUM(nh) AS BIGINT) AS n_history, CAST(SUM(na) AS BIGINT) AS n_arrivals,
       SUM(x * nh) / SUM(nh) AS mean_history, SUM(x * na) / SUM(na) AS mean_arrivals, MAX(abs(ch / th - ca / ta)) AS drift
FROM cum GROUP BY name
UNION ALL
SELECT 'road_type', CAST(SUM(nh) AS BIGINT), CAST(SUM(na) AS BIGINT), NULL, NULL, SUM(abs(nh / th - na / ta)) / 2 FROM shares
"""


def column_drift(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How far each measurement and the road type of ``arrivals`` have moved from ``history``.

    For measurements ``drift`` is the largest gap between the two cumulative
    distributions, for the road type half the sum of the gaps between shares.
    It is null where either table has no value.  Rows are first counted by
    distinct value, so frequent values cost no more than rare ones.
    """
    spark = history.sparkSession
    checkpoint_root(spark)
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")

    def entry(name: str, number, text):
        return F.struct(F.lit(name).alias("column_name"), number.alias("value"), text.alias("text"))

    numbers = [entry(c, F.nanvl(F.col(c).cast("double"), no_number), no_text) for c in MEASURES]
    entries = F.inline(F.array(*numbers, entry("road_type", no_number, cleaning.road_type_text("road_type"))))
    both = history.select(F.lit(1).alias("old"), entries).unionAll(arrivals.select(F.lit(0).alias("old"), entries))
    counts = (
        both.filter(F.col("value").isNotNull() | F.col("text").isNotNull()).groupBy("column_name", "value", "text")
        .agg(F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new")).checkpoint()
    )

    def mean(n: str):
        return F.try_divide(F.sum(F.when(F.col(n) > 0, F.col("value") * F.col(n))), F.sum(n))

    totals = counts.groupBy("column_name").agg(
        F.sum("old").alias("n_history"), F.sum("new").alias("n_arrivals"), mean("old").alias("mean_history"), mean("new").alias("mean_arrivals"))

    def gap(old: str, new: str):
        return F.abs(F.try_divide(old, "n_history") - F.try_divide(new, "n_arrivals"))

    # One row per column: small by construction.
    below = running_totals(counts.filter("value IS NOT NULL"), [("value", True)], ["column_name"], row_number=None,
                           sums={"old_below": F.col("old"), "new_below": F.col("new")})
    moved = below.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.max(gap("old_below", "new_below")).alias("drift"))
    mixed = counts.filter("text IS NOT NULL").join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        (F.sum(gap("old", "new")) / 2).alias("drift"))
    names = spark.createDataFrame([(c,) for c in (*MEASURES, "road_type")], "column_name string")
    return names.join(totals, "column_name", "left").join(moved.unionAll(mixed), "column_name", "left").select(
        "column_name", F.coalesce("n_history", F.lit(0)).alias("n_history"), F.coalesce("n_arrivals", F.lit(0)).alias("n_arrivals"),
        "mean_history", "mean_arrivals", "drift")


def brake_arrival_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far new arrivals have drifted, column by column, from the history that the driver-type model learned from."""
    columns = ["road_type", *MEASURES]
    return column_drift(read_table(spark, data_dir, "brake_events").select("event_id", *columns).distinct(),
                        read_table(spark, data_dir, "brake_arrivals").select("arrival_id", *columns).distinct())


# ---------------------------------------------------------------- regression

def brake_distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of brake distance on travel speed and brake time, with intercept and fit statistics.

    ``LinearRegression(solver='normal')`` builds the normal equations with
    one distributed aggregate and solves the small system on the driver; its
    summary gives standard errors, t values and two-sided p-values on
    n - 3 degrees of freedom.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    predictors = ["travel_speed", "brake_time_sec"]
    rows = brake_history(spark, data_dir).dropna(subset=["brake_distance_ft", *predictors])
    data = VectorAssembler(inputCols=predictors, outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="brake_distance_ft", solver="normal",
                             regParam=0.0, fitIntercept=True, standardization=False).fit(data)
    s = model.summary
    estimates = [model.intercept, *model.coefficients.toArray().tolist()]
    # the summary lists the intercept last
    errors = [s.coefficientStandardErrors[-1], *s.coefficientStandardErrors[:-1]]
    tvalues = [s.tValues[-1], *s.tValues[:-1]]
    pvalues = [s.pValues[-1], *s.pValues[:-1]]
    terms = ["(Intercept)", *predictors]
    out = [(t, float(e), float(se), float(tv), float(pv), float(s.r2), int(s.numInstances))
           for t, e, se, tv, pv in zip(terms, estimates, errors, tvalues, pvalues)]
    return spark.createDataFrame(
        out, "term string, estimate double, std_error double, t_value double, p_value double, "
             "r_squared double, n long")
