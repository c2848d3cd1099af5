"""Graph views of the results: dominance by finishing order, and teammate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.graph import finishing_order_rank, group_components
from paddock.plans.base import stored_results_raw


def driver_dominance_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stationary score of the graph of who finished behind whom (damping 0.85, tolerance 1e-12)."""
    entries = stored_results_raw(spark, raw_dir).where(F.col("position").isNotNull())
    scores = finishing_order_rank(entries, "raceId", "driverId", "position")
    return scores.select(F.col("driverId").alias("driver_id"), "score")


def teammate_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Groups of drivers linked, directly or through others, by sharing a team in a race."""
    members = stored_results_raw(spark, raw_dir).select("raceId", "constructorId", "driverId")
    comps = group_components(members.where(F.col("constructorId").isNotNull()),
                             ["raceId", "constructorId"], "driverId")
    everyone = members.select("driverId").distinct()
    return everyone.join(comps, "driverId", "left").select(
        F.col("driverId").alias("driver_id"),
        F.coalesce("component", "driverId").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).cast("bigint").alias("component_size"))


def constructor_dominance_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The finishing-order rank for teams: in each race a team counts once, at its best place."""
    entries = (stored_results_raw(spark, raw_dir)
               .where(F.col("position").isNotNull() & F.col("constructorId").isNotNull())
               .groupBy("raceId", "constructorId").agg(F.min("position").alias("position")))
    scores = finishing_order_rank(entries, "raceId", "constructorId", "position")
    return scores.select(F.col("constructorId").alias("constructor_id"), "score")
