"""Approximate counts where an exact answer would cost a full per-key count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.base import race_years
from paddock.sources.raw import read_raw

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_drivers_per_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct drivers entered per season (HyperLogLog++, merged map-side)."""
    entries = read_raw(spark, raw_dir, "results").where(F.col("driverId").isNotNull()).select(
        "raceId", "driverId")
    return entries.join(race_years(spark, raw_dir), "raceId").groupBy("race_year").agg(
        F.approx_count_distinct("driverId", DISTINCT_RSD).alias("drivers"))


def approx_top_lap_drivers(spark: SparkSession, raw_dir: str, share: float = 0.0075,
                           tracked: int = 10_000) -> DataFrame:
    """Drivers holding the largest shares of the lap feed, with approximate lap counts.

    A frequent-items sketch tracks up to ``tracked`` drivers, which keeps its
    error far below 0.1% of all rows.  Drivers whose estimate reaches ``share``
    of the rows are reported (133 at most, by default), so every driver above 1% is in and none
    below 0.5% is.
    """
    laps = read_raw(spark, raw_dir, "lap_times").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(driverId, 200, {tracked})").alias("top"))
    return laps.select("n", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= share * F.col("n"))) \
        .select(F.col("item").alias("driver_id"), F.col("count").alias("laps_estimate"))
