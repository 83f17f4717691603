"""Sighting-report jobs: yearly totals from month/day/two-digit-year text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_short_date, short_date_iso
from tessera.session import read_table
from tessera.sources.text import read_csv_with_bom

YEARLY_TOTALS_SQL = r"""
WITH parsed AS (
  SELECT "Count" AS cnt,
         CASE WHEN regexp_matches(Reports, '^\d{1,2}/\d{1,2}/\d{2}$') THEN
           TRY_CAST(printf('%04d-%02d-%02d',
             CAST(regexp_extract(Reports, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INT)
               + CASE WHEN CAST(regexp_extract(Reports, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INT) >= 69
                      THEN 1900 ELSE 2000 END,
             CAST(regexp_extract(Reports, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INT),
             CAST(regexp_extract(Reports, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INT)) AS DATE)
         END AS d
  FROM sighting_reports)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(SUM(cnt) AS BIGINT) AS count
FROM parsed
WHERE d IS NOT NULL AND cnt IS NOT NULL AND year(d) > 1950
GROUP BY 1
ORDER BY 1
"""


def yearly_totals(reports: DataFrame, after_year: int = 1950, pivot: int = 69) -> DataFrame:
    """Sum of ``Count`` per calendar year of ``Reports`` (m/d/yy), years > ``after_year``.

    The year comes from a column expression (not a row lambda), so the filter
    and projection stay inside whole-stage code generation.
    """
    year = F.year(parse_short_date("Reports", pivot)).alias("year")
    return (
        reports.select(year, F.col("Count"))
        .filter(F.col("year").isNotNull() & F.col("Count").isNotNull() & (F.col("year") > after_year))
        .groupBy("year")
        .agg(F.sum("Count").cast("long").alias("count"))
        .orderBy("year")
    )


def sightings_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sighting counts per year after 1950 (years 69-99 are 19xx)."""
    return yearly_totals(read_table(spark, data_dir, "sighting_reports"))


def sightings_iso_dates(raw: DataFrame, pivot: int = 69) -> DataFrame:
    """Keep every row; ``Reports`` becomes ISO ``yyyy-mm-dd`` text or null."""
    return raw.select(
        short_date_iso("Reports", pivot).alias("Reports"),
        F.col("Count").try_cast("int").alias("Count"),
        F.col("shape").cast("string").alias("shape"),
    )


def sightings_csv_dates(spark: SparkSession, csv_path: str, pivot: int = 69) -> DataFrame:
    """Read a sightings CSV that starts with a byte-order mark and ISO-format its dates."""
    return sightings_iso_dates(read_csv_with_bom(spark, csv_path), pivot)
