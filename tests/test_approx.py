"""Approximate jobs checked against exact counts within their promised error."""

import os

import pytest

from paddock.plans import approx
from tests.sqlcheck import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_drivers_per_season_within_five_percent(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    exact = dict(duck(raw_dir).execute("""
        SELECT r.year, count(DISTINCT s.driverId) FROM results s JOIN races r ON s.raceId = r.raceId
        WHERE s.driverId IS NOT NULL GROUP BY r.year""").fetchall())
    got = {r.race_year: r.drivers for r in approx.approx_drivers_per_season(spark, raw_dir).collect()}
    assert set(got) == set(exact)
    for year, count in exact.items():
        assert abs(got[year] - count) <= 0.05 * count


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_top_lap_drivers_rules(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    exact = dict(duck(raw_dir).execute(
        "SELECT driverId, count(*) FROM lap_times WHERE driverId IS NOT NULL GROUP BY driverId").fetchall())
    n = duck(raw_dir).execute("SELECT count(*) FROM lap_times").fetchone()[0]
    got = {r.driver_id: r.laps_estimate for r in approx.approx_top_lap_drivers(spark, raw_dir).collect()}
    for driver, count in exact.items():
        if count > 0.01 * n:
            assert driver in got
        if count < 0.005 * n:
            assert driver not in got
    for driver, estimate in got.items():
        assert abs(estimate - exact[driver]) <= 0.001 * n
