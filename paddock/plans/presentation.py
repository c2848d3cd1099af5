"""The scored presentation table.

Every top-ten finish gets its season, team name and driver name attached,
and a score of eleven minus the finishing place.  Inner joins drop results
whose driver, team or race is unknown; a NULL place drops, place 0 stays
(and scores 11).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.racing import position_score, truncate_points
from paddock.operators.merge import MergeConflict, src
from paddock.plans.base import processed
from paddock.plans.loads import RESULT_UPDATES, RESULTS
from paddock.plans.store import run_load, upsert
from paddock.session import new_work_dir
from paddock.sources.tables import StoredTable

log = logging.getLogger(__name__)

# Stored schema of the presentation table, in column order.
PRESENTATION_SCHEMA = T.StructType([
    T.StructField("race_year", T.IntegerType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver_name", T.StringType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("calculated_points", T.IntegerType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
])

SCORED_COLUMNS = ["race_year", "team_name", "driver_id", "driver_name", "race_id",
                  "position", "points", "calculated_points"]


def score_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                  races: DataFrame, cutoff: int = 10) -> DataFrame:
    """Join processed results to three dimensions and score finishes at or under ``cutoff``.

    Inputs are processed tables (snake_case).  The place filter runs before
    the joins and reaches the Parquet scan as a pushed filter.
    """
    kept = results.where(F.col("position") <= cutoff).select(
        "race_id", "driver_id", "constructor_id", "position", "points")
    return (
        kept.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
        .select(*SCORED_COLUMNS[:-1], position_score("position", cutoff).alias("calculated_points"))
    )


def scored_from_raw(spark: SparkSession, raw_dir: str, results_table: str = "results") -> DataFrame:
    return score_results(
        processed(spark, raw_dir, results_table),
        processed(spark, raw_dir, "drivers"),
        processed(spark, raw_dir, "constructors"),
        processed(spark, raw_dir, "races"),
    )


def scored_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scored top-ten finishes from the raw feeds (the rows the presentation merge uses)."""
    return scored_from_raw(spark, raw_dir)


def as_presentation_rows(scored: DataFrame, created) -> DataFrame:
    """Scored rows in the stored presentation schema: points truncated, audit columns set."""
    return scored.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"), "calculated_points",
        created.cast("timestamp").alias("created_date"),
        F.lit(None).cast("timestamp").alias("updated_date"),
    )


PRESENTATION_TABLE = "calculated_race_results"
MERGE_KEYS = ("driver_id", "race_id")


def presentation_table(root: str) -> StoredTable:
    """Handle of the presentation table under a presentation store folder, partitioned by season."""
    return StoredTable(f"{root.rstrip('/')}/{PRESENTATION_TABLE}", PRESENTATION_SCHEMA, "race_year")


def scored_merge(stamp: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    """What a merge of scored rows updates and inserts at the time ``stamp``."""
    points = truncate_points(src("points"))
    update = {"position": src("position"), "points": points, "calculated_points": src("calculated_points"), "updated_date": stamp}
    insert = {c: src(c) for c in SCORED_COLUMNS}
    return update, insert | {"points": points, "created_date": stamp, "updated_date": F.lit(None).cast("timestamp")}


def merge_scored(table: StoredTable, scored: DataFrame, now: dt.datetime | None = None,
                 run_id: str | None = None) -> None:
    """Merge scored rows into the presentation table, keyed by driver and race.

    A new (driver, race) is inserted with ``created_date`` = now and no
    ``updated_date``; an existing one gets the new place, points (truncated
    to an integer), score and ``updated_date`` = now, while season, names
    and ``created_date`` keep their first values.  Nothing is deleted, so a
    finish that leaves the top ten keeps its old row.  Two source rows for
    one stored (driver, race) fail the merge before anything is written.
    """
    now = now or dt.datetime.now()
    spark = scored.sparkSession
    table.create_if_absent(spark)
    update, insert = scored_merge(F.lit(now).cast("timestamp"))
    upsert(table, scored, MERGE_KEYS, update=update, insert=insert, run_id=run_id)


def rebuild_presentation(table: StoredTable, scored: DataFrame, now: dt.datetime | None = None) -> None:
    """Replace the presentation table by exactly the current scored rows."""
    now = now or dt.datetime.now()
    table.overwrite(as_presentation_rows(scored, F.lit(now)))


def _dimensions(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (processed(spark, raw_dir, "drivers"), processed(spark, raw_dir, "constructors"),
            processed(spark, raw_dir, "races"))


def scored_results_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create the presentation table, merge the scored rows twice; return the table after run 2."""
    table = presentation_table(new_work_dir(spark, "presentation"))
    scored = scored_from_raw(spark, raw_dir)
    merge_scored(table, scored)
    merge_scored(table, scored)
    return table.read(spark)


def scored_results_after_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge scored rows, apply the later results delivery, rescore and merge again.

    If the second merge finds two scored rows for one stored (driver, race)
    (a pair re-issued under a new result id), it fails without writing: the
    offending keys are logged and the table stays as the first run left it.
    """
    root = new_work_dir(spark, "presentation-updates")
    results = run_load(spark, RESULTS, raw_dir, f"{root}/processed")
    table = presentation_table(f"{root}/presentation")
    drivers, constructors, races = _dimensions(spark, raw_dir)
    merge_scored(table, score_results(results.read(spark), drivers, constructors, races))
    run_load(spark, RESULT_UPDATES, raw_dir, f"{root}/processed")
    rescored = score_results(results.read(spark), drivers, constructors, races)
    try:
        merge_scored(table, rescored)
    except MergeConflict as err:
        log.warning("presentation merge refused: %s", err)
    return table.read(spark)


def scored_results_rebuild(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the presentation table from all stored results after the later delivery."""
    root = new_work_dir(spark, "presentation-rebuild")
    results = run_load(spark, RESULTS, raw_dir, f"{root}/processed")
    run_load(spark, RESULT_UPDATES, raw_dir, f"{root}/processed")
    drivers, constructors, races = _dimensions(spark, raw_dir)
    table = presentation_table(f"{root}/presentation")
    rebuild_presentation(table, score_results(results.read(spark), drivers, constructors, races))
    return table.read(spark)
