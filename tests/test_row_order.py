"""Reports that promise an order return their rows in it."""

import datetime as dt

import pytest

from paddock.operators.columns import stamp_ingestion
from paddock.plans import reports, standings, steps

# The columns that each report is sorted by; True for descending.
ORDERS = {
    reports.dominant_drivers: [("avg_points", True)],
    reports.dominant_driver_trend: [("race_year", False), ("avg_points", True)],
    steps.names_by_total_points: [("total_points", True)],
    standings.season_calendar: [("race_date", False), ("race_id", False)],
    standings.race_classification: [("race_id", False), ("position_order", False)],
}


@pytest.mark.parametrize("report", ORDERS, ids=lambda report: report.__name__)
def test_rows_come_in_order(spark, raw_dir, report):
    rows = report(spark, raw_dir).collect()
    assert len(rows) > 1
    for earlier, later in zip(rows, rows[1:]):
        for column, descending in ORDERS[report]:
            a, b = earlier[column], later[column]
            if a != b:
                # NULLs come first in ascending and last in descending order.
                assert (b is None or a is not None and a > b) if descending else (a is None or b is not None and a < b)
                break


def test_every_row_gets_the_same_load_time(spark):
    now = dt.datetime(2020, 1, 2, 3, 4, 5)
    stamped = stamp_ingestion(spark.range(5), now)
    assert stamped.columns == ["id", "ingestion_date"]
    assert stamped.selectExpr("date_format(ingestion_date, 'yyyy-MM-dd HH:mm:ss') t").distinct().count() == 1
    assert stamped.dtypes[1][1] == "timestamp" and stamp_ingestion(spark.range(5)).where("ingestion_date is null").count() == 0
