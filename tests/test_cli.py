"""The command line writes a report and runs the whole refresh."""

import os

from paddock.__main__ import main
from paddock.plans import standings
from tests.sqlcheck import spark_rows


def test_report_command_writes_rows(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "champions")
    main(["report", "standings.season_champions", small_dir, out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(standings.season_champions(spark, small_dir))


def test_refresh_command_writes_reports(spark, small_dir, scratch_dir):
    roots = [os.path.join(scratch_dir, n) for n in ("processed", "presentation", "reports")]
    main(["refresh", small_dir, *roots])
    assert os.path.isdir(os.path.join(roots[2], "dominant_driver_trend"))
    assert os.path.isdir(os.path.join(roots[0], "results"))
