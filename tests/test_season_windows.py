"""Leaderboards over moving windows of seasons."""

from paddock.plans import reports
from paddock.plans.presentation import scored_from_raw
from tests.sqlcheck import spark_rows


def test_a_window_over_all_seasons_is_the_whole_leaderboard(spark, raw_dir):
    scored = scored_from_raw(spark, raw_dir)
    windows = reports.driver_board_by_window(scored, seasons=500, min_count=5)
    last = windows.where(windows.window_end == scored.agg({"race_year": "max"}).first()[0])
    whole = spark_rows(reports.driver_board(scored, min_count=5))
    assert whole and spark_rows(last.drop("window_start", "window_end")) == whole


def test_each_window_holds_its_own_years(spark):
    # Invented scores: one driver stops as the other starts.
    rows = [(2000, "a", 10), (2001, "a", 4), (2003, "b", 4), (2003, None, 7)]
    scored = spark.createDataFrame(rows, "race_year int, driver_name string, calculated_points int")
    got = {(r.window_start, r.window_end, r.driver_name): (r.total_races, r.total_points, r.driver_rank)
           for r in reports.driver_board_by_window(scored, seasons=3, min_count=1).collect()}
    assert got == {(1998, 2000, "a"): (1, 10, 1), (1999, 2001, "a"): (2, 14, 1), (2001, 2003, None): (1, 7, 1),
                   (2001, 2003, "a"): (1, 4, 2), (2001, 2003, "b"): (1, 4, 2)}
