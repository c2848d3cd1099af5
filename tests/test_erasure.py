"""Erased drivers are gone from every table and report, and a delivery reaches the leaderboard."""

import os

import pytest

from paddock.plans import erasure, refresh, reports
from paddock.plans.presentation import presentation_table
from paddock.plans.store import table_for
from tests.sqlcheck import spark_rows


def test_erasure_survives_a_stop(spark, small_dir, scratch_dir, monkeypatch):
    folders = [f"{scratch_dir}/{name}" for name in ("processed", "presentation", "reports")]
    refresh.full_refresh(spark, small_dir, *folders)
    tables = [table_for(spark, folders[0], spec) for spec in erasure.ERASED] + [presentation_table(folders[1])]
    before = [spark_rows(table.read(spark)) for table in tables]
    at = [table.columns.index("driver_id") for table in tables]
    real, calls = erasure.erase_from, []

    def stopping(table, *args):
        calls.append(table)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        real(table, *args)

    monkeypatch.setattr(erasure, "erase_from", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_drivers(spark, [1, 2, 10**9], *folders, "request")
    report = {r.table_name: (r.rows_before, r.rows_removed) for r in erasure.erase_drivers(spark, [1, 2, 10**9], *folders, "request").collect()}
    for table, rows, column in zip(tables, before, at):
        left = [row for row in rows if row[column] not in (1, 2)]
        assert spark_rows(table.read(spark)) == left
        assert report[os.path.basename(table.path)] == (len(rows), len(rows) - len(left))
    assert len(report) == 6 and report["lap_times"][1] > 0
