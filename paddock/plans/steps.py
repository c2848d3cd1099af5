"""Single load and report steps, each run on its own over the whole feeds.

The loads and reports are chains of small, generic steps: reading a feed
against its schema, projecting, dropping, renaming, tagging, filtering,
joining, grouping, ranking, sorting and writing.  Each function here runs
one such step over the racing feeds and returns its result, so every step
can be inspected and checked by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.racing import full_name, position_score, start_timestamp, truncate_points
from paddock.operators.columns import at_most, move_column_last, rename_columns, stamp_ingestion, tag_source
from paddock.operators.dedup import keep_lowest
from paddock.operators.leaderboard import group_totals, leaders, rank_desc, top_k_with_ties
from paddock.plans.base import processed, stored_results
from paddock.plans.loads import CONSTRUCTORS, RACES, RESULTS, SPECS
from paddock.plans.presentation import scored_from_raw
from paddock.plans.reports import MIN_FINISHES, TOP_K, driver_board
from paddock.plans.store import run_load, table_for
from paddock.session import new_work_dir
from paddock.sources.raw import read_raw

# camelCase feed names of the results feed and their stored snake_case names.
RESULT_RENAMES = {
    "resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
    "constructorId": "constructor_id", "positionText": "position_text",
    "positionOrder": "position_order", "fastestLap": "fastest_lap",
    "fastestLaptime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed",
}


def select_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Circuits projected and aliased to their stored names (url left out)."""
    c = read_raw(spark, raw_dir, "circuits")
    return c.select(
        c.circuitId.alias("circuit_id"), c.circuitRef.alias("circuit_ref"), "name", "location", "country",
        c.lat.alias("latitude"), c.lng.alias("longtitude"), c.alt.alias("altitude"))


def drop_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The results feed without its status column."""
    return read_raw(spark, raw_dir, "results").drop("statusId")


def rename_result_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The results feed with snake_case names (an unknown name in the map is an error)."""
    return rename_columns(read_raw(spark, raw_dir, "results").drop("statusId"), RESULT_RENAMES)


def tag_constructors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The constructors feed with the default data-source label."""
    return tag_source(read_raw(spark, raw_dir, "constructors").drop("url"), "ergast")


def stamp_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The drivers feed with one load time for the whole run."""
    return stamp_ingestion(read_raw(spark, raw_dir, "drivers").drop("url"))


def race_partition_last(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Prepared results with the partition column moved to the end."""
    return move_column_last(processed(spark, raw_dir, "results"), "race_id").drop("ingestion_date")


def top_ten_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored results at or under tenth place (NULL places drop, place 0 stays)."""
    return at_most(stored_results(read_raw(spark, raw_dir, "results")), "position", 10)


def leader_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scored rows of the names ranked ten or better (a left-semi join; NULL never matches)."""
    scored = scored_from_raw(spark, raw_dir)
    top = leaders(scored, "driver_name", min_count=MIN_FINISHES, k=TOP_K)
    return scored.join(top, "driver_name", "left_semi").select(*scored.columns)


def name_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, total and mean score per driver name, every name."""
    return group_totals(scored_from_raw(spark, raw_dir), "driver_name", "calculated_points")


def name_totals_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, total and mean score per season and driver name."""
    return group_totals(scored_from_raw(spark, raw_dir), ["race_year", "driver_name"], "calculated_points")


def names_with_min_finishes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Name totals of the names with at least fifty scored finishes."""
    return group_totals(scored_from_raw(spark, raw_dir), "driver_name", "calculated_points").where(
        F.col("total_races") >= MIN_FINISHES)


def kept_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One raw results row per (race, driver), NULL as a value: the lowest result id."""
    return keep_lowest(read_raw(spark, raw_dir, "results"), ["raceId", "driverId"], "resultId")


def names_ranked_by_finishes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every name ranked by its number of scored finishes; ties share a rank, the next skips."""
    return rank_desc(name_totals(spark, raw_dir), "total_races", "finish_rank")


def names_by_total_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Name totals sorted by total score, highest first (NULLs last)."""
    return name_totals(spark, raw_dir).orderBy(F.col("total_points").desc_nulls_last())


def top_names_by_finishes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Names ranked ten or better by scored finishes, all ties at the cut kept."""
    return top_k_with_ties(name_totals(spark, raw_dir), "total_races", "finish_rank", TOP_K)


def driver_full_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each driver's full name: forename, a space, surname; NULL if a part is NULL."""
    return read_raw(spark, raw_dir, "drivers").select(
        F.col("driverId").alias("driver_id"), full_name("forename", "surname").alias("name"))


def race_start_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each race's start as a timestamp (NULL when date or time cannot be read)."""
    return read_raw(spark, raw_dir, "races").select(
        F.col("raceId").alias("race_id"), start_timestamp("date", "time").alias("race_timestamp"))


def result_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each stored result with a place and its score, 11 - place."""
    kept = stored_results(read_raw(spark, raw_dir, "results")).where(F.col("position").isNotNull())
    return kept.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       "position", position_score("position").alias("calculated_points"))


def stored_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scored rows with points as the presentation table stores them (truncated integers)."""
    scored = scored_from_raw(spark, raw_dir)
    return scored.select("race_id", "driver_id", "points", truncate_points("points").alias("stored_points"))


def races_table_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The processed races table read back by path with its declared schema."""
    root = new_work_dir(spark, "scan")
    run_load(spark, RACES, raw_dir, root)
    return table_for(spark, root, RACES).read(spark).drop("ingestion_date")


def constructors_overwritten(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The constructors table written twice with different labels: only the second remains."""
    root = new_work_dir(spark, "overwrite")
    run_load(spark, CONSTRUCTORS, raw_dir, root, tag="first")
    run_load(spark, CONSTRUCTORS, raw_dir, root, tag="ergast")
    return table_for(spark, root, CONSTRUCTORS).read(spark).drop("ingestion_date")


def races_overwritten_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The season-partitioned races table replaced by the races since 2000: earlier seasons vanish."""
    root = new_work_dir(spark, "overwrite-seasons")
    table = run_load(spark, RACES, raw_dir, root, tag="first")
    table.overwrite(processed(spark, raw_dir, "races").where("race_year >= 2000"))
    return table.read(spark).drop("ingestion_date")


def results_create_if_absent(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create-if-absent on an existing results table leaves its rows alone."""
    root = new_work_dir(spark, "create")
    table = run_load(spark, RESULTS, raw_dir, root)
    table.create_if_absent(spark)
    return table.read(spark).drop("ingestion_date")


def lap_times_first_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A first load creates the race-partitioned lap table from the batch, storing every row."""
    root = new_work_dir(spark, "first-load")
    return run_load(spark, SPECS["lap_times"], raw_dir, root).read(spark).drop("ingestion_date")


def leaderboard_from_view(spark: SparkSession, raw_dir: str, view: str = "scored_finishes") -> DataFrame:
    """The leaderboard over a session view of the scored rows, opened by its name."""
    scored_from_raw(spark, raw_dir).createOrReplaceTempView(view)
    return driver_board(spark.table(view)).orderBy(F.col("avg_points").desc())
