"""Tumour-scan jobs: shaping, profiling, chart tables, preparation and splits."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cleaning
from tessera.functions.hashing import unit_hash_sql
from tessera.operators import features, sampling
from tessera.operators.charts import equal_width_histogram
from tessera.operators.profiling import schema_profile
from tessera.plans.tumour_scoring import MEASURES
from tessera.session import read_table

EXACT_SPLIT_SEED = 143
SPLIT_SEED = 42


def scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tumour_scans")


def distinct_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scan id (exact repeats collapsed)."""
    return scans(spark, data_dir).dropDuplicates(["id"])


def labelled_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scans whose diagnosis reads M or B, with ``actual`` and a 0/1 ``label``."""
    rows = distinct_scans(spark, data_dir).withColumn("actual", cleaning.diagnosis("diagnosis"))
    return rows.filter(F.col("actual").isNotNull()).withColumn("label", (F.col("actual") == "M").cast("double"))


# ---------------------------------------------------------------- shaping

MALIGNANT_FLAG_SQL = """
SELECT id, diagnosis, CASE WHEN diagnosis IS NOT NULL THEN upper(trim(diagnosis)) = 'M' END AS is_malignant,
       CASE WHEN diagnosis IS NOT NULL THEN CAST(upper(trim(diagnosis)) = 'M' AS DOUBLE) END AS label
FROM tumour_scans
"""


def tumour_malignant_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean malignancy flag and 0/1 label derived from the diagnosis text."""
    flag = F.when(F.col("diagnosis").isNotNull(), F.upper(F.trim("diagnosis")) == "M")
    return scans(spark, data_dir).select("id", "diagnosis", flag.alias("is_malignant"),
                                         flag.cast("double").alias("label"))


def select_range(df: DataFrame, first: str | int, last: str | int) -> list[str]:
    """Contiguous columns from ``first`` to ``last`` inclusive, by name or 0-based position."""
    cols = df.columns
    i = cols.index(first) if isinstance(first, str) else int(first)
    j = cols.index(last) if isinstance(last, str) else int(last)
    if i > j:
        raise ValueError(f"column range {first}..{last} is empty")
    return cols[i:j + 1]


MEAN_COLUMNS_SQL = "SELECT id, " + ", ".join(MEASURES[:10]) + " FROM tumour_scans"


def tumour_mean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and the contiguous block radius_mean .. fractal_dimension_mean."""
    df = scans(spark, data_dir)
    return df.select("id", *select_range(df, "radius_mean", "fractal_dimension_mean"))


def normalize_names(df: DataFrame, replacement: str = ".") -> DataFrame:
    """Replace spaces in every column name; refuse names that would collide."""
    names = [c.replace(" ", replacement) for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"renaming would create duplicate columns: {dupes}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename where the old name exists; column order is kept."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


NAME_NORMALIZE_SQL = "SELECT * FROM tumour_scans"


def tumour_name_normalize(spark: SparkSession, data_dir: str, replacement: str = ".") -> DataFrame:
    """Spaces in column names become ``replacement`` (dot by default)."""
    return normalize_names(scans(spark, data_dir), replacement)


def tumour_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type, role, sample value and null count of every column."""
    return schema_profile(scans(spark, data_dir), "id", {"id": "identifier", "diagnosis": "label"})


# ---------------------------------------------------------------- chart tables

AREA_HISTOGRAM_SQL = """
WITH l AS (SELECT DISTINCT id, upper(trim(diagnosis)) AS diagnosis, area_mean FROM tumour_scans
           WHERE upper(trim(diagnosis)) IN ('M', 'B') AND area_mean IS NOT NULL),
r AS (SELECT MIN(area_mean) AS lo, MAX(area_mean) AS hi FROM l),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE LEAST(FLOOR((area_mean - lo) / ((hi - lo) / 20)) + 1, 20) END AS INTEGER) AS bin,
             diagnosis, lo, (hi - lo) / 20 AS width FROM l, r)
SELECT bin, lo + (bin - 1) * width AS lower, lo + bin * width AS upper, diagnosis, CAST(COUNT(*) AS BIGINT) AS n
FROM b GROUP BY bin, diagnosis, lo, width
"""


def tumour_area_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of mean area, counted per diagnosis."""
    rows = labelled_scans(spark, data_dir).select(F.col("actual").alias("diagnosis"), "area_mean")
    return equal_width_histogram(rows, "area_mean", ["diagnosis"], bins)


AUTOMATIC_HISTOGRAM_SQL = """
WITH rows AS (SELECT DISTINCT id, upper(trim(diagnosis)) AS diagnosis, area_mean AS x FROM tumour_scans
              WHERE upper(trim(diagnosis)) IN ('M', 'B') AND area_mean IS NOT NULL),
edge AS (SELECT min(x) AS lo, max(x) AS hi FROM rows),
sizes AS (SELECT b::INTEGER AS bins, lo, (hi - lo) / b AS width FROM edge, range(1, 101) t(b)),
placed AS (SELECT bins, lo, width, diagnosis, CASE WHEN width > 0 THEN least(floor((x - lo) / width) + 1, bins) ELSE 1 END::INTEGER AS bin FROM rows, sizes),
counts AS (SELECT bins, bin, count(*) AS k FROM placed GROUP BY ALL),
cost AS (SELECT bins, (2 * sum(k) / bins - (sum(k * k) / bins - (sum(k) / bins) ** 2)) * bins * bins AS cost FROM counts GROUP BY bins)
SELECT bin, lo + (bin - 1) * width AS lower, lo + bin * width AS upper, diagnosis, count(*) AS n
FROM placed WHERE bins = (SELECT bins FROM cost ORDER BY cost, bins LIMIT 1) GROUP BY ALL
"""


def tumour_area_automatic_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of mean area per diagnosis, with as many bins as the data support."""
    rows = labelled_scans(spark, data_dir).select(F.col("actual").alias("diagnosis"), "area_mean")
    return equal_width_histogram(rows, "area_mean", ["diagnosis"], None)


AREA_WORST_TOTALS_SQL = """
SELECT upper(trim(diagnosis)) AS diagnosis, CAST(COUNT(*) AS BIGINT) AS n_rows, SUM(area_worst) AS total_area_worst
FROM (SELECT DISTINCT * FROM tumour_scans) WHERE upper(trim(diagnosis)) IN ('M', 'B')
GROUP BY 1 ORDER BY n_rows DESC, diagnosis
"""


def tumour_area_worst_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans and total worst-case area per diagnosis, most scans first."""
    rows = labelled_scans(spark, data_dir)
    return (
        rows.groupBy(F.col("actual").alias("diagnosis"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("area_worst").alias("total_area_worst"))
        .orderBy(F.col("n_rows").desc(), "diagnosis")
    )


# ---------------------------------------------------------------- preparation

IMPUTE_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM tumour_scans), m AS (SELECT "
    + ", ".join(f"AVG({c}) AS {c}" for c in MEASURES)
    + " FROM d) SELECT d.id, d.diagnosis, "
    + ", ".join(f"COALESCE(d.{c}, m.{c}) AS {c}" for c in MEASURES)
    + " FROM d, m"
)


def tumour_impute_missing(spark: SparkSession, data_dir: str, training: DataFrame | None = None) -> DataFrame:
    """Missing measures (null or NaN) become their mean over the training rows (all rows by default)."""
    rows = distinct_scans(spark, data_dir)
    fills = features.fill_values(training if training is not None else rows, MEASURES)
    return features.mean_impute(rows, MEASURES, fills).select("id", "diagnosis", *MEASURES)


SCALE_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM tumour_scans), s AS (SELECT "
    + ", ".join(f"STDDEV_SAMP({c}) AS {c}" for c in MEASURES)
    + " FROM d) SELECT d.id, "
    + ", ".join(f"CASE WHEN d.{c} IS NULL THEN NULL WHEN s.{c} IS NULL OR s.{c} = 0 THEN 0.0 ELSE d.{c} / s.{c} END AS {c}"
                for c in MEASURES)
    + " FROM d, s"
)


def tumour_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure divided by its sample standard deviation, not centred."""
    rows = distinct_scans(spark, data_dir)
    return features.scale_without_centring(rows, MEASURES, features.sample_stddevs(rows, MEASURES)).select(
        "id", *MEASURES
    )


def preparation_stages(label_in: str = "actual") -> list:
    """Automatic preparation: mean imputation, label encoding, assembly, scaling (no centring)."""
    imputed = [f"{c}_imp" for c in MEASURES]
    return [
        Imputer(inputCols=list(MEASURES), outputCols=imputed, strategy="mean"),
        StringIndexer(inputCol=label_in, outputCol="label", stringOrderType="frequencyDesc", handleInvalid="skip"),
        features.assembler(imputed, "raw_features", "keep"),
        features.std_scaler("raw_features", "features"),
    ]


AUTO_PREPARE_SQL = (
    "WITH d AS (SELECT *, upper(trim(diagnosis)) AS actual FROM (SELECT DISTINCT * FROM tumour_scans) "
    "WHERE upper(trim(diagnosis)) IN ('M', 'B')), "
    "m AS (SELECT " + ", ".join(f"AVG({c}) AS {c}" for c in MEASURES) + " FROM d), "
    "i AS (SELECT d.id, d.actual, " + ", ".join(f"COALESCE(d.{c}, m.{c}) AS {c}" for c in MEASURES) + " FROM d, m), "
    "s AS (SELECT " + ", ".join(f"STDDEV_SAMP({c}) AS {c}" for c in MEASURES) + " FROM i), "
    "c AS (SELECT actual, COUNT(*) AS n FROM i GROUP BY actual), "
    "z AS (SELECT actual FROM c ORDER BY n DESC, actual LIMIT 1) "
    "SELECT i.id, [" + ", ".join(f"CASE WHEN s.{c} = 0 OR s.{c} IS NULL THEN 0.0 ELSE i.{c} / s.{c} END" for c in MEASURES)
    + "] AS features, CASE WHEN i.actual = (SELECT actual FROM z) THEN 0.0 ELSE 1.0 END AS label FROM i, s"
)


def tumour_auto_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute with means, encode the label (majority class 0), scale by deviation into one vector."""
    rows = labelled_scans(spark, data_dir).drop("label")
    model = Pipeline(stages=preparation_stages()).fit(rows)
    return model.transform(rows).select("id", features.as_array("features"), "label")


def tumour_pca_project(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Projections of centred measures on the first k principal components, and explained shares."""
    rows = distinct_scans(spark, data_dir).dropna(subset=list(MEASURES))
    proj = features.Projection.fit(rows, MEASURES, k)
    explained = F.array(*[F.lit(float(v)) for v in proj.explained])
    return rows.select("id", F.array(*proj.project()).alias("pcs"), explained.alias("explained"))


# ---------------------------------------------------------------- splits

EXACT_SPLIT_SQL = f"""
WITH d AS (SELECT DISTINCT id FROM tumour_scans),
r AS (SELECT id, row_number() OVER (ORDER BY {unit_hash_sql(EXACT_SPLIT_SEED, 'id')}, id) AS rn,
             COUNT(*) OVER () AS n FROM d)
SELECT id, CASE WHEN rn <= CEIL(CAST(n AS DECIMAL(38, 0)) * CAST(0.35 AS DECIMAL(38, 18))) THEN 'test' ELSE 'train' END AS part
FROM r
"""


def tumour_exact_split(spark: SparkSession, data_dir: str, test_size: float = 0.35,
                       seed: int = EXACT_SPLIT_SEED) -> DataFrame:
    """Exactly ceil(n * 0.35) distinct ids to test, the rest to train."""
    ids = distinct_scans(spark, data_dir).select("id")
    return sampling.exact_split(ids, "id", test_size, seed)


THREE_WAY_SQL = f"""
WITH d AS (SELECT DISTINCT id FROM tumour_scans),
p AS (SELECT CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validate' ELSE 'test' END AS part
      FROM (SELECT {unit_hash_sql(SPLIT_SEED, 'id')} AS u FROM d))
SELECT part, CAST(COUNT(*) AS BIGINT) AS n_rows FROM p GROUP BY part
"""


def three_way_parts(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return sampling.weighted_parts(df, "id", {"train": 0.6, "validate": 0.2, "test": 0.2}, seed)


def tumour_three_way_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Per-row 60/20/20 train/validate/test assignment and the part sizes."""
    parts = three_way_parts(distinct_scans(spark, data_dir).select("id"), seed)
    return sampling.part_sizes(parts)


# ---------------------------------------------------------------- field discovery

def discover_fields(df: DataFrame, label: str | None, sample_size: int = 1000, max_categories: int = 100,
                    excluded: tuple[str, ...] = (), numeric_categorical: tuple[str, ...] = (),
                    key: str | None = None, seed: int = SPLIT_SEED) -> DataFrame:
    """Role of each column from its type and its cardinality in a keyed sample.

    About ``sample_size`` rows are drawn by keyed hash (no scan-order bias);
    one aggregate counts distinct values per column in the sample.  Text
    columns and listed numeric columns with few values are categorical,
    other numbers numeric; the key, explicitly excluded columns and
    high-cardinality text are excluded; ``label`` is the label.
    """
    total = df.count()
    frac = min(1.0, sample_size / max(total, 1))
    sample = df.filter(sampling.keyed_uniform(seed, key or df.columns[0]) < F.lit(frac)) if frac < 1 else df
    counts = sample.agg(*[F.countDistinct(F.col(c)).alias(c) for c in df.columns], F.count(F.lit(1)).alias("_n")).first()
    rows = []
    for i, f in enumerate(df.schema.fields):
        t = f.dataType.simpleString()
        distinct = int(counts[f.name])
        numeric = t in ("double", "float", "int", "bigint", "smallint", "tinyint") or t.startswith("decimal")
        if f.name == label:
            role = "label"
        elif f.name == key or f.name in excluded:
            role = "excluded"
        elif numeric and (f.name not in numeric_categorical or distinct > max_categories):
            role = "numeric"
        elif distinct <= max_categories:
            role = "categorical"
        else:
            role = "excluded"
        rows.append((i + 1, f.name, t, distinct, role))
    return df.sparkSession.createDataFrame(
        rows, "position int, column string, type string, distinct_in_sample long, role string"
    ).withColumn("sampled_rows", F.lit(int(counts["_n"])).cast("long"))


def tumour_discover_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling role of every tumour column: id excluded, diagnosis label, measures numeric."""
    return discover_fields(distinct_scans(spark, data_dir), label="diagnosis", key="id")
