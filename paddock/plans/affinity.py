"""Which circuits suit which drivers, from a few hidden traits of both."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.base import stored_results_raw
from paddock.session import shared_root
from paddock.sources.raw import read_raw

TRAITS = 4
PENALTY = 10.0


def circuit_affinity(entries: DataFrame, traits: int = TRAITS, penalty: float = PENALTY, rounds: int = 30) -> DataFrame:
    """``(driver_id, circuit_id, entries, affinity)`` for every driver and circuit of ``entries(driver_id, circuit_id, surplus)``.

    Affinity is the product of a driver's and a circuit's traits.  They are
    fitted to the surpluses by least squares, with ``penalty`` times their squares added, in turn: all
    drivers at once on the executors, then the circuits from sums over the drivers.
    Only the circuits' traits, a few numbers for each, are held by the Spark driver.
    """
    shared_root(entries.sparkSession)
    entries = entries.groupBy("driver_id", "circuit_id").agg(F.count("*").cast("double").alias("n"), F.sum("surplus").alias("surplus")).checkpoint()
    ids = [row.circuit_id for row in entries.select("circuit_id").distinct().collect()]
    drivers = entries.withColumn("at", F.array_position(F.lit(ids), F.col("circuit_id")).cast("int") - 1).groupBy("driver_id") \
        .agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"), F.collect_list("surplus").alias("surplus")).checkpoint()
    circuits = np.random.default_rng(7).normal(size=(len(ids), traits))
    sums = [f"s{at}" for at in range(traits * traits + traits)]

    def fitted(frame: pd.DataFrame) -> Iterator[tuple]:
        """The traits of each driver that fit best, given those of the circuits."""
        for driver, at, n, surplus in zip(frame["driver_id"], frame["at"], frame["n"], frame["surplus"]):
            own = circuits[at]
            yield driver, at, n, surplus, np.linalg.solve((own * n[:, None]).T @ own + penalty * np.eye(traits), own.T @ surplus)

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(ids), len(sums)))
        for frame in frames:
            for _, at, n, surplus, own in fitted(frame):
                total[at] += np.hstack([np.outer(n, np.outer(own, own)), np.outer(surplus, own)])
        yield pd.DataFrame(total, columns=sums).assign(at=range(len(ids)))

    for _ in range(rounds if ids else 0):
        parts = drivers.mapInPandas(add_up, ", ".join(f"{name} double" for name in sums) + ", at int")
        total = parts.groupBy("at").agg(*(F.sum(name).alias(name) for name in sums)).toPandas().sort_values("at")[sums].to_numpy()
        squares = total[:, :traits * traits].reshape(-1, traits, traits) + penalty * np.eye(traits)
        circuits = np.linalg.solve(squares, total[:, traits * traits:, None])[..., 0]

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for driver, at, n, _, own in fitted(frame):
                entered = np.zeros(len(ids), int)
                entered[at] = n
                yield pd.DataFrame({"driver_id": driver, "circuit_id": ids, "entries": entered, "affinity": circuits @ own})

    return drivers.mapInPandas(answer, "driver_id bigint, circuit_id bigint, entries bigint, affinity double")


def driver_circuit_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much better or worse than usual each driver does at each circuit, also where the driver never raced."""
    score = F.when(F.col("position") <= 10, 11 - F.col("position")).otherwise(0)
    scored = stored_results_raw(spark, raw_dir).join(read_raw(spark, raw_dir, "races").select("raceId", "circuitId"), "raceId") \
        .select(F.col("driverId").alias("driver_id"), F.col("circuitId").alias("circuit_id"), score.alias("score"))
    usual = scored.groupBy("driver_id").agg(F.avg("score").alias("usual"))
    return circuit_affinity(scored.join(usual, "driver_id").select("driver_id", "circuit_id", (F.col("score") - F.col("usual")).alias("surplus")))
