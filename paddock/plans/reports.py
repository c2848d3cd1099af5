"""Dominance reports over scored finishes.

The leaderboard ranks driver (or team) names by mean score per top-ten
finish among names with at least fifty such finishes; the trend gives the
season-by-season totals of the names ranked ten or better.  Names are
grouped exactly as stored, so namesakes pool; the by-id board separates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.leaderboard import leaderboard, leaders_by_period, period_trend, rank_desc, window_totals
from paddock.plans.presentation import scored_from_raw

MIN_FINISHES = 50
TOP_K = 10


def driver_board(scored: DataFrame, min_count: int = MIN_FINISHES) -> DataFrame:
    board = leaderboard(scored, "driver_name", min_count=min_count, rank_col="driver_rank")
    return board.select("driver_name", "total_races", "total_points", "avg_points", "driver_rank")


def driver_trend(scored: DataFrame, board: DataFrame, k: int = TOP_K) -> DataFrame:
    return period_trend(scored, board, "driver_name", "race_year", "driver_rank", k=k)


def dominant_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver-name leaderboard, ordered by mean score descending."""
    return driver_board(scored_from_raw(spark, raw_dir)).orderBy(F.col("avg_points").desc())


def dominant_driver_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season, totals of the names ranked ten or better; by season, then mean descending."""
    return leaders_by_period(scored_from_raw(spark, raw_dir), "driver_name", "race_year", min_count=MIN_FINISHES, k=TOP_K) \
        .orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


def dominant_drivers_by_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The leaderboard keyed by driver id, so namesakes are ranked separately."""
    scored = scored_from_raw(spark, raw_dir)
    board = leaderboard(scored, ["driver_id", "driver_name"], rank_col="driver_rank")
    return board.select("driver_id", "driver_name", "total_races", "total_points",
                        "avg_points", "driver_rank")


def team_board(scored: DataFrame, min_count: int = MIN_FINISHES) -> DataFrame:
    board = leaderboard(scored, "team_name", min_count=min_count, rank_col="team_rank")
    return board.select("team_name", "total_races", "total_points", "avg_points", "team_rank")


def dominant_teams(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Team-name leaderboard by mean score per top-ten finish."""
    return team_board(scored_from_raw(spark, raw_dir)).orderBy(F.col("avg_points").desc())


def dominant_team_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season, totals of the team names ranked ten or better."""
    return leaders_by_period(scored_from_raw(spark, raw_dir), "team_name", "race_year", min_count=MIN_FINISHES, k=TOP_K) \
        .orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


def driver_board_by_window(scored: DataFrame, seasons: int = 10, min_count: int = MIN_FINISHES) -> DataFrame:
    """The driver-name leaderboard of every window of ``seasons`` calendar years that ends in a season with scored rows."""
    totals = window_totals(scored, "driver_name", "race_year", seasons).where(F.col("total_races") >= min_count)
    return rank_desc(totals, "avg_points", "driver_rank", ["window_end"]).select(
        (F.col("window_end") - (seasons - 1)).alias("window_start"), "window_end", "driver_name",
        "total_races", "total_points", "avg_points", "driver_rank")


def dominant_drivers_by_season_window(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Leaderboards over moving windows of ten years, so that eras can be compared."""
    return driver_board_by_window(scored_from_raw(spark, raw_dir))
