"""Erase drivers from every stored table, as a deletion request demands."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.loads import DRIVERS, LAP_TIMES, PIT_STOPS, QUALIFYING, RESULTS
from paddock.plans.presentation import PRESENTATION_TABLE, presentation_table
from paddock.plans.refresh import full_refresh, store_reports
from paddock.plans.store import table_for
from paddock.session import new_work_dir
from paddock.sources.tables import StoredTable

ERASED = (DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)


def erase_from(table: StoredTable, spark: SparkSession, drivers: Sequence[int]) -> None:
    """Rewrite the folders of ``table`` that hold one of ``drivers``, without their rows; others keep their files."""
    table = table.as_written(spark)
    rows, part = table.read_folders(spark), table.folder_column
    erased = F.coalesce(F.col("driver_id").isin(*drivers), F.lit(False))
    if rows.where(erased).isEmpty():
        return
    if part is None:
        table.overwrite(rows.where(~erased))
        return
    touched = rows.where(erased).select(F.col(part).alias("__part")).distinct()
    left = rows.join(touched, F.col(part).eqNullSafe(F.col("__part")), "left_semi").where(~erased)
    table.overwrite_folders(left, named=touched)


def erase_drivers(spark: SparkSession, drivers: Sequence[int], processed_root: str, presentation_root: str, reports_root: str,
                  request: str) -> DataFrame:
    """Remove every row of ``drivers`` from the store, and compute the stored reports anew from what is left.

    Returns the rows of each table before, and how many of them went.  These counts
    are stored under ``request`` before anything is removed, so that a request that was
    stopped anywhere can be started again and reports the same.  Rows without a
    driver id stay, and no place is renumbered.
    """
    tables = {spec.table: table_for(spark, processed_root, spec) for spec in ERASED}
    tables[PRESENTATION_TABLE] = presentation_table(presentation_root)
    counts = reduce(DataFrame.unionByName, (table.read(spark).agg(
        F.count("*").alias("rows_before"), F.count_if(F.col("driver_id").isin(*drivers)).alias("rows_removed"))
        .select(F.lit(name).alias("table_name"), "rows_before", "rows_removed") for name, table in tables.items()))
    report = StoredTable(f"{reports_root.rstrip('/')}/erasures/{request}", counts.schema)
    if not report.exists(spark):
        report.overwrite(counts)
    for table in tables.values():
        erase_from(table, spark, drivers)
    store_reports(tables[PRESENTATION_TABLE].read(spark), reports_root)
    return report.read(spark)


def driver_erasure_run(spark: SparkSession, raw_dir: str, drivers: Sequence[int] = (1, 2)) -> DataFrame:
    """Fill a store from the raw feeds, erase two drivers from it, and report what was removed from where."""
    root = new_work_dir(spark, "erasure")
    folders = f"{root}/processed", f"{root}/presentation", f"{root}/reports"
    full_refresh(spark, raw_dir, *folders)
    return erase_drivers(spark, drivers, *folders, uuid.uuid4().hex)
