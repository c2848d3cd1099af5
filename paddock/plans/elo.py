"""Elo-style driver ratings from head-to-head finishing order, race by race.

Each race is a set of head-to-head meetings: an entrant's score is the
share of rivals it finished ahead of (a shared place counts half), and its
expected score is the Elo expectation against the mean rating of the rest
of the field.  A race moves the rating by ``K * (score - expected)``.

Ratings carry over the whole history.  Within a season every expectation
uses the season-start ratings, so all races of a season are rated in one
distributed step (windows per race and per driver); only the season
boundaries are sequential, one Spark job per season, with lineage cut by
checkpoints.  Ratings after each race are the season-start rating plus the
running sum of that season's moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.base import raw, stored_results_raw
from paddock.session import shared_root

START_RATING = 1500.0
K_FACTOR = 32.0
SCALE = 400.0


def head_to_head(entries: DataFrame) -> DataFrame:
    """Per entry, the parts of its result that do not depend on ratings:
    rivals in the race and the share of them it finished ahead of (ties half)."""
    race = Window.partitionBy("raceId")
    ahead = F.rank().over(race.orderBy("positionOrder")) - 1
    behind = F.rank().over(race.orderBy(F.col("positionOrder").desc())) - 1
    rivals = F.count(F.lit(1)).over(race) - 1
    return entries.select(
        "race_year", "race_day", "raceId", "driverId", rivals.alias("rivals"),
        F.when(rivals > 0, (behind + (rivals - ahead - behind) * 0.5) / rivals).alias("score"))


def rating_moves(rows: DataFrame) -> DataFrame:
    """Per entry (with its season-start ``rating``), the rating move its race gives."""
    field_mean = (F.sum("rating").over(Window.partitionBy("raceId")) - F.col("rating")) / F.col("rivals")
    expected = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (field_mean - F.col("rating")) / SCALE))
    return rows.select(
        "race_year", "race_day", "raceId", "driverId", "rating",
        F.when(F.col("rivals") > 0, F.lit(K_FACTOR) * (F.col("score") - expected))
        .otherwise(F.lit(0.0)).alias("move"))


def driver_elo_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rating of every driver before and after each race entered, over the whole history."""
    shared_root(spark)
    races = raw(spark, raw_dir, "races").select(
        "raceId", F.col("year").alias("race_year"), F.col("date").alias("race_day"))
    entries = (stored_results_raw(spark, raw_dir).where(F.col("positionOrder").isNotNull())
               .join(races, "raceId").where(F.col("race_year").isNotNull())
               .select("race_year", "race_day", "raceId", "driverId", "positionOrder"))
    # Rating-free parts once, clustered by race so each season's per-race sums need no shuffle.
    entries = head_to_head(entries).repartition("raceId").checkpoint()
    seasons = [r[0] for r in entries.select("race_year").distinct().orderBy("race_year").collect()]
    ratings = spark.createDataFrame([], "driverId long, rating double")
    starts = []
    for i, season in enumerate(seasons):
        season_entries = entries.where(F.col("race_year") == season).join(ratings, "driverId", "left")
        moves = rating_moves(season_entries.withColumn("rating", F.coalesce("rating", F.lit(START_RATING))))
        season_rows = moves.groupBy("driverId").agg(
            F.first("rating").alias("rating"), F.sum("move").alias("season_move")).withColumn(
            "race_year", F.lit(season)).checkpoint()
        starts.append(season_rows.select("race_year", "driverId", "rating"))
        ratings = ratings.join(season_rows, "driverId", "left_anti").unionByName(
            season_rows.select("driverId", (F.col("rating") + F.col("season_move")).alias("rating")))
        if i % 10 == 9:
            ratings = ratings.checkpoint()
    if not starts:
        return spark.createDataFrame(
            [], "race_id long, driver_id long, race_year int, rating_before double, rating_after double")
    season_start = reduce(DataFrame.unionByName, starts)
    moves = rating_moves(entries.join(season_start, ["race_year", "driverId"]))
    so_far = Window.partitionBy("driverId", "race_year").orderBy("race_day", "raceId").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    after = F.col("rating") + F.sum("move").over(so_far)
    return moves.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "race_year",
        (after - F.col("move")).alias("rating_before"), after.alias("rating_after"))
