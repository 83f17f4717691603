"""Development-loan project jobs: nested JSON, views, grouped counts, nested fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import first_distinct
from tessera.session import read_table
from tessera.sources.text import read_json_lines

# Declared schema of the projects export (nested sector array and theme struct).
LOAN_PROJECTS_SCHEMA = (
    "id STRING, project_name STRING, borrower STRING, countryname STRING, regionname STRING, "
    "approvalfy INT, boardapprovaldate TIMESTAMP_NTZ, totalamt BIGINT, "
    "sector ARRAY<STRUCT<Name: STRING, Percent: INT>>, theme1 STRUCT<Name: STRING, Percent: INT>, "
    "project_abstract STRING"
)

PROJECTS_VIEW = "loan_projects"

REGION_COUNTS_SQL = """
SELECT regionname, COUNT(DISTINCT id) AS project_count
FROM loan_projects
GROUP BY regionname
ORDER BY project_count DESC, regionname ASC NULLS LAST
"""

TOP_REGIONS_SQL = """
SELECT * FROM (
  SELECT regionname, COUNT(DISTINCT id) AS project_count
  FROM loan_projects GROUP BY regionname) t
ORDER BY project_count DESC, regionname ASC NULLS LAST
LIMIT 2
"""

PROJECTS_HEAD_SQL = """
SELECT id, any_value(borrower) AS borrower
FROM loan_projects GROUP BY id ORDER BY id LIMIT 2
"""

SECTOR_NAMES_SQL = """
SELECT id, any_value(borrower) AS borrower,
       any_value(CASE WHEN sector IS NULL THEN NULL ELSE list_transform(sector, lambda s: s.Name) END) AS sector_names,
       any_value(theme1.Name) AS theme_name
FROM loan_projects GROUP BY id
"""


def load_projects_json(spark: SparkSession, path: str, schema: str | None = LOAN_PROJECTS_SCHEMA) -> DataFrame:
    """Projects from gzipped JSON lines, nesting kept (sector array, theme struct)."""
    return read_json_lines(spark, path, schema)


def register_projects(spark: SparkSession, data_dir: str, view: str = PROJECTS_VIEW) -> str:
    """Register the projects table as a session view and return its name."""
    read_table(spark, data_dir, "loan_projects").createOrReplaceTempView(view)
    return view


def region_counts(projects: DataFrame) -> DataFrame:
    """Distinct projects per region as stored (null region is a group), most first.

    ``count(DISTINCT id)`` is planned as a two-level aggregate keyed by
    (region, id) first, so a dominant region is spread over many tasks.
    """
    return (
        projects.groupBy("regionname")
        .agg(F.countDistinct("id").alias("project_count"))
        .orderBy(F.col("project_count").desc(), F.col("regionname").asc_nulls_last())
    )


def loan_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count development-loan projects per region, most projects first."""
    return region_counts(read_table(spark, data_dir, "loan_projects").select("regionname", "id"))


def loan_top_regions(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k regions with the most projects, through a grouped subquery over a view."""
    view = register_projects(spark, data_dir)
    return spark.sql(
        f"""
        SELECT * FROM (
          SELECT regionname, COUNT(DISTINCT id) AS project_count
          FROM {view} GROUP BY regionname) t
        ORDER BY project_count DESC, regionname ASC NULLS LAST
        LIMIT {int(k)}
        """
    )


def loan_projects_head(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Bounded preview: the first n projects by id (id, borrower), via SQL over a view.

    Only a few rows of each task are sorted, however often a project repeats.
    """
    view = register_projects(spark, data_dir)
    return first_distinct(spark.sql(f"SELECT id, borrower FROM {view}"), [("id", True)], n)


def sector_names(projects: DataFrame) -> DataFrame:
    """Each project's sector names as one array (no explode), plus its theme name."""
    return projects.select(
        "id",
        "borrower",
        F.col("sector.Name").alias("sector_names"),
        F.col("theme1.Name").alias("theme_name"),
    ).dropDuplicates(["id"])


def loan_sector_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each project's sector names from the nested sector array."""
    return sector_names(read_table(spark, data_dir, "loan_projects"))


SECTOR_COMMITMENTS_SQL = """
WITH projects AS (SELECT DISTINCT id, regionname, totalamt, sector FROM loan_projects),
parts AS (SELECT id, regionname, totalamt, unnest(sector) AS s FROM projects),
sums AS (
  SELECT regionname, s.Name AS sector_name, COUNT(DISTINCT id) AS project_count,
         SUM(totalamt * COALESCE(s.Percent, 0) / 100.0) AS amount
  FROM parts WHERE s IS NOT NULL GROUP BY ALL)
SELECT regionname, sector_name, project_count, CAST(amount AS DOUBLE) AS amount,
       CAST(amount / NULLIF(SUM(amount) OVER (PARTITION BY regionname), 0) AS DOUBLE) AS region_share
FROM sums
"""


def loan_sector_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's amount divided among its sectors by percent, totalled per region and sector.

    A sector listed twice in one project counts once as a project and with
    both its amounts.
    """
    projects = read_table(spark, data_dir, "loan_projects").select("id", "regionname", "totalamt", "sector").distinct()
    part = F.col("totalamt") * F.coalesce(F.col("s.Percent"), F.lit(0)) / F.lit(100.0)
    parts = projects.withColumn("s", F.explode("sector")).filter(F.col("s").isNotNull())
    totals = (
        parts.groupBy("id", "regionname", F.col("s.Name").alias("sector_name")).agg(F.sum(part).alias("amount"))
        .groupBy("regionname", "sector_name").agg(F.count(F.lit(1)).alias("project_count"), F.sum("amount").alias("amount"))
    )
    # One row per region and sector name is left, so a region's rows are few.
    region = F.sum("amount").over(Window.partitionBy("regionname"))
    return totals.withColumn("region_share", F.try_divide("amount", region))
