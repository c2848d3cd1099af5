"""Plans read no more than they need and rewrite no more than they must."""

import os
import re

from pyspark.sql import functions as F

from paddock.plans import presentation, steps
from paddock.plans.quality import result_update_changes


def columns_read(df, column):
    """Columns of each scan that reads ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", scan)) for scan in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if column + "#" in scan]


def test_scored_rows_read_six_columns_of_results(spark, small_dir):
    for df in (presentation.scored_results(spark, small_dir), steps.name_totals(spark, small_dir)):
        scans = columns_read(df, "resultId")
        assert scans and all(len(names) <= 6 for names in scans), scans
    assert min(map(len, columns_read(result_update_changes(spark, small_dir), "resultId"))) <= 6


def test_small_batches_rewrite_only_their_seasons(spark, small_dir, scratch_dir):
    table = presentation.presentation_table(scratch_dir)
    scored = presentation.scored_results(spark, small_dir).checkpoint()
    presentation.merge_scored(table, scored)
    seasons = [row.race_year for row in scored.select("race_year").distinct().orderBy("race_year").collect()]

    def files():
        return {season: set(os.listdir(f"{table.path}/race_year={season}")) for season in seasons}

    before = files()
    # The rows of one season come again, one of them under another season.
    batch = scored.where(F.col("race_year") == seasons[1])
    moved = batch.limit(1).withColumn("race_year", F.lit(seasons[2]))
    moved = batch.join(moved, ["driver_id", "race_id"], "left_anti").select(*batch.columns).union(moved.select(*batch.columns))
    presentation.merge_scored(table, moved.checkpoint())
    after = files()
    assert {season for season in seasons if before[season] != after[season]} == {seasons[1], seasons[2]}
    stored = table.read(spark)
    assert stored.count() == scored.count() and stored.where("updated_date IS NOT NULL").count() == batch.count()
    assert stored.where("updated_date IS NOT NULL").select("race_year").distinct().count() == 1
