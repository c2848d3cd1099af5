"""The whole job, from raw feeds to the yearly trend report, and restarts after a stop.

``full_refresh`` runs, in order: a check of the raw feed schemas, the eight
loads, the presentation merge, and the leaderboard and trend reports, each
written as a table.  A failing step raises :class:`StepFailed` naming it.

Loads are restartable.  Every whole-table write is staged and published by
one rename, together with a marker holding the run id; partition writes are
staged likewise.  Started again with the same run id, the job skips every load
and merge whose table already carries that marker, and one that was cut off
before its rename left nothing visible, so it simply runs again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.loads import DEFAULT_SOURCE, LOADS
from paddock.plans.presentation import merge_scored, presentation_table, score_results
from paddock.plans.quality import assert_raw_schemas, enforce_limits, results_quality_report
from paddock.plans.reports import driver_board, driver_trend
from paddock.plans.store import run_load, table_for
from paddock.session import new_work_dir
from paddock.sources.tables import StoredTable


class StepFailed(RuntimeError):
    """A step of the job failed; ``step`` names it and the cause is chained."""

    def __init__(self, step: str, cause: BaseException):
        self.step = step
        super().__init__(f"step {step!r} failed: {cause}")


def _step(name: str, action: Callable[[], object]):
    try:
        return action()
    except StepFailed:
        raise
    except Exception as err:
        raise StepFailed(name, err) from err


def run_loads(
    spark: SparkSession,
    raw_dir: str,
    processed_root: str,
    tag: str = DEFAULT_SOURCE,
    run_id: str | None = None,
    before_publish: Callable[[str], None] | None = None,
    file_format: str = "parquet",
) -> dict[str, StoredTable]:
    """Run the eight loads; with a ``run_id``, skip loads that run already published."""
    run_id = run_id or uuid.uuid4().hex
    now = dt.datetime.now()
    tables = {}
    for spec in LOADS:
        table = table_for(spark, processed_root, spec)
        tables[spec.table] = table
        if table.exists(spark) and table.published_by(spark) == run_id:
            continue
        hook = (lambda name=spec.table: before_publish(name)) if before_publish else None
        _step(f"ingest_{spec.table}", lambda spec=spec, hook=hook: run_load(
            spark, spec, raw_dir, processed_root, tag, now, run_id=run_id, before_publish=hook,
            file_format=file_format))
    return tables


def _report_table(root: str, name: str, df: DataFrame) -> StoredTable:
    return StoredTable(f"{root.rstrip('/')}/{name}", df.schema)


def store_reports(scored: DataFrame, reports_root: str) -> tuple[StoredTable, StoredTable]:
    """Compute the leaderboard and the trend from the stored presentation rows, and store both."""
    board = driver_board(scored)
    board_table = _report_table(reports_root, "dominant_drivers", board)
    _step("dominant_drivers", lambda: board_table.overwrite(board))
    trend = driver_trend(scored, board_table.read(scored.sparkSession))
    trend_table = _report_table(reports_root, "dominant_driver_trend", trend)
    _step("dominant_driver_trend", lambda: trend_table.overwrite(trend))
    return board_table, trend_table


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    processed_root: str,
    presentation_root: str,
    reports_root: str,
    tag: str = DEFAULT_SOURCE,
    run_id: str | None = None,
    quality_limits: Mapping[str, int] | None = None,
    on_excess: str = "fail",
    file_format: str = "parquet",
) -> DataFrame:
    """Raw feeds to the yearly trend report; returns the stored trend report.

    With ``quality_limits`` (check name to the most failing rows allowed),
    the results feed's defect counts are checked before any load; a count
    over its limit fails the run (``on_excess="fail"``) or is logged
    (``"warn"``).  ``file_format`` is that of the raw feeds: parquet or csv.
    """
    _step("raw_schema_check", lambda: assert_raw_schemas(spark, raw_dir, file_format))
    if quality_limits:
        _step("results_quality_report", lambda: enforce_limits(
            results_quality_report(spark, raw_dir, file_format), quality_limits, on_excess))
    tables = run_loads(spark, raw_dir, processed_root, tag, run_id, file_format=file_format)
    presentation = presentation_table(presentation_root)

    def merge() -> None:
        if run_id and presentation.exists(spark) and presentation.published_by(spark) == run_id:
            return
        scored = score_results(*(tables[t].read(spark) for t in ("results", "drivers", "constructors", "races")))
        merge_scored(presentation, scored, run_id=run_id)

    _step("scored_results_upsert", merge)
    _, trend_table = store_reports(presentation.read(spark), reports_root)
    return trend_table.read(spark).orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


def full_refresh_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole job into a fresh set of stores; returns the yearly trend report."""
    root = new_work_dir(spark, "refresh")
    return full_refresh(spark, raw_dir, f"{root}/processed", f"{root}/presentation", f"{root}/reports")


class LoadsStopped(RuntimeError):
    """Raised by the stop drill to cut a run short."""


def row_counts(spark: SparkSession, tables: dict[str, StoredTable]) -> DataFrame:
    """One row per stored table with its row count."""
    counts = [t.read(spark).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def resume_loads_after_stop(spark: SparkSession, raw_dir: str, stop_at: str = "results") -> DataFrame:
    """Stop the eight loads in the middle of one table write, restart them, and
    return each processed table's row count.

    The stop comes after ``stop_at``'s rows are fully staged and before they
    are published, the latest point at which a crash can interrupt a write.
    The restart reuses the run id, so finished loads are skipped and the cut
    load runs again from the start.
    """
    root = new_work_dir(spark, "resume")
    run_id = uuid.uuid4().hex

    def stop(table: str) -> None:
        if table == stop_at:
            raise LoadsStopped(f"stopped while publishing {table}")

    try:
        run_loads(spark, raw_dir, root, run_id=run_id, before_publish=stop)
    except StepFailed as err:
        if not isinstance(err.__cause__, LoadsStopped):
            raise
    tables = run_loads(spark, raw_dir, root, run_id=run_id)
    return row_counts(spark, tables)
