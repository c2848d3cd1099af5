"""Pit-stop analytics: per-race summaries, team stop times and stints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.racing import stop_number
from paddock.operators.dedup import keep_lowest
from paddock.plans.base import race_years, stored_results_raw
from paddock.sources.raw import read_raw

# Rows of the pit feed that are equal in these columns are copies.
STOP_KEY = ["raceId", "driverId", "stop"]


def pit_stop_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per (race, driver): stops, total and longest stop time, lap of the first stop.

    The stop text is read as an integer, so '1' and '01' are one stop; of
    several rows for one stop, the one with the smallest time counts.
    """
    pits = read_raw(spark, raw_dir, "pit_stops").withColumn("stop_no", stop_number(F.col("stop")))
    one_per_stop = keep_lowest(pits, ["raceId", "driverId", "stop_no"], ["milliseconds", "lap"], tie_breakers=False)
    return one_per_stop.groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count("stop_no").alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.min("lap").alias("first_stop_lap"),
    )


def team_pit_stop_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per (season, team): timed stops, fastest stop and exact median stop time.

    The median aggregate keeps a count per distinct time value and merges
    map-side, so even a team holding a large share of stops stays bounded.
    """
    pits = read_raw(spark, raw_dir, "pit_stops").dropDuplicates(STOP_KEY).where(
        F.col("milliseconds").isNotNull()).select("raceId", "driverId", "milliseconds")
    teams = stored_results_raw(spark, raw_dir).select("raceId", "driverId", "constructorId")
    rows = pits.join(teams, ["raceId", "driverId"]).join(race_years(spark, raw_dir), "raceId")
    return rows.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.min("milliseconds").alias("fastest_ms"),
        F.median("milliseconds").cast("double").alias("median_ms"),
    )


def pit_stints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stints between pit stops: lap 1 to the first stop lap, ..., last stop lap + 1 to the final lap."""
    entries = stored_results_raw(spark, raw_dir).where(F.col("laps") >= 1).select(
        "raceId", "driverId", "laps")
    stop_laps = read_raw(spark, raw_dir, "pit_stops").select("raceId", "driverId", "lap").where(
        F.col("lap").isNotNull()).distinct()
    stints_end = (
        stop_laps.join(entries.select("raceId", "driverId"), ["raceId", "driverId"])
        .select("raceId", "driverId", F.col("lap").alias("end_lap"), F.lit(0).alias("is_final"))
        .unionByName(entries.select("raceId", "driverId", F.col("laps").alias("end_lap"),
                                    F.lit(1).alias("is_final")))
    )
    order = Window.partitionBy("raceId", "driverId").orderBy("is_final", "end_lap")
    bounded = stints_end.withColumn(
        "start_lap", F.coalesce(F.lag("end_lap").over(order), F.lit(0)) + 1
    ).where(F.col("start_lap") <= F.col("end_lap"))
    return bounded.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.row_number().over(order).cast("int").alias("stint"),
        F.col("start_lap").cast("int").alias("start_lap"), F.col("end_lap").cast("int").alias("end_lap"),
        (F.col("end_lap") - F.col("start_lap") + 1).cast("int").alias("laps"),
    )
