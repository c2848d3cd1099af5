"""Frames most racing jobs start from.

*Stored results* are the rows the results load keeps: one per (race, driver)
pair, the lowest result id.  Reports that need only those rows compute them
straight from the raw feed with the same rule, so they do not depend on a
previous load having run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.dedup import keep_lowest
from paddock.plans.loads import DEFAULT_SOURCE, SPECS, prepare
from paddock.sources.raw import read_raw


def raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return read_raw(spark, raw_dir, table)


def processed(spark: SparkSession, raw_dir: str, table: str, tag: str = DEFAULT_SOURCE,
              now: dt.datetime | None = None) -> DataFrame:
    """The rows a load would store for ``table``, computed without writing."""
    spec = SPECS[table]
    return prepare(spec, read_raw(spark, raw_dir, spec.raw), tag, now)


def stored_results(results: DataFrame) -> DataFrame:
    """Raw results with both ids set, one row per (raceId, driverId), lowest resultId.

    Rows of the feed with the same resultId are copies.
    """
    known = results.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
    return keep_lowest(known, ["raceId", "driverId"], "resultId", tie_breakers=False)


def stored_results_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stored_results(read_raw(spark, raw_dir, "results"))


def race_years(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "races").select("raceId", F.col("year").alias("race_year"))
