"""Championship clinch race against a plain-Python replay of every season."""

import os

import pytest

from paddock.plans import standings
from tests.sqlcheck import duck

STORED = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1"""


def replay(rows):
    seasons = {}
    for year, race, date, driver, points in rows:
        seasons.setdefault(year, {}).setdefault((date, race), []).append((driver, points or 0.0))
    out = {}
    for year, races in seasons.items():
        order = sorted(races)
        totals = {}
        for key in order:
            for d, p in races[key]:
                totals[d] = totals.get(d, 0.0) + p
        top = max(totals.values())
        champs = [d for d, t in totals.items() if t == top]
        for champ in champs:
            out[(year, champ)] = None
            if len(champs) > 1:
                continue
            running = {}
            maxes = [max(p for _, p in races[k]) for k in order]
            for i, key in enumerate(order):
                for d, p in races[key]:
                    running[d] = running.get(d, 0.0) + p
                rival = max([t for d, t in running.items() if d != champ], default=0.0)
                if running.get(champ, 0.0) > rival + sum(maxes[i + 1:]):
                    out[(year, champ)] = key[1]
                    break
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clinch_matches_replay(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    rows = duck(raw_dir).execute(f"""
        SELECT r.year, s.raceId, r.date, s.driverId, s.points FROM ({STORED}) s
        JOIN races r ON s.raceId = r.raceId""").fetchall()
    want = replay(rows)
    got = {(r.race_year, r.driver_id): r.clinch_race_id
           for r in standings.championship_clinch_race(spark, raw_dir).collect()}
    assert got == want
