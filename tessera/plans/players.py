"""Player jobs: batting careers season by season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import read_table

CAREER_SEASONS_SQL = """
WITH stints AS (SELECT playerID, yearID, stint, any_value(G) AS G, any_value(AB) AS AB, any_value(H) AS H FROM player_seasons GROUP BY ALL),
seasons AS (SELECT playerID, yearID, SUM(G)::BIGINT AS games, SUM(AB)::BIGINT AS at_bats, SUM(H)::BIGINT AS hits FROM stints GROUP BY ALL)
SELECT playerID, yearID, (SELECT count(*) FROM seasons o WHERE o.playerID = s.playerID AND o.yearID <= s.yearID)::INTEGER AS season,
       games, at_bats, hits, CASE WHEN at_bats <> 0 THEN hits / at_bats END AS batting_average,
       (SELECT COALESCE(SUM(hits), 0) FROM seasons o WHERE o.playerID = s.playerID AND o.yearID <= s.yearID)::BIGINT AS career_hits,
       hits - (SELECT arg_max(struct_pack(h := hits), yearID) FROM seasons o WHERE o.playerID = s.playerID AND o.yearID < s.yearID).h AS hits_change,
       CASE WHEN hits IS NOT NULL THEN 1 + (SELECT count(*) FROM seasons o WHERE o.playerID = s.playerID AND o.hits > s.hits) END::INTEGER AS hits_rank
FROM seasons s
"""


def player_career_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's seasons in order: totals over clubs, hits so far, change from the season before, rank among the player's own.

    Windows are per player, and a career has few seasons.
    """
    stints = read_table(spark, data_dir, "player_seasons").select("playerID", "yearID", "stint", "G", "AB", "H").distinct()
    seasons = stints.groupBy("playerID", "yearID").agg(F.sum("G").alias("games"), F.sum("AB").alias("at_bats"), F.sum("H").alias("hits"))
    career = Window.partitionBy("playerID").orderBy("yearID")
    by_hits = Window.partitionBy("playerID").orderBy(F.col("hits").desc_nulls_last())
    return seasons.select(
        "playerID", "yearID", F.row_number().over(career).alias("season"), "games", "at_bats", "hits",
        F.when(F.col("at_bats") != 0, F.col("hits") / F.col("at_bats")).alias("batting_average"),
        F.coalesce(F.sum("hits").over(career), F.lit(0)).cast("long").alias("career_hits"),
        (F.col("hits") - F.lag("hits").over(career)).alias("hits_change"),
        F.when(F.col("hits").isNotNull(), F.rank().over(by_hits)).alias("hits_rank"))
