"""Elo ratings against a plain-Python replay of the same rule."""

import os

import pytest

from paddock.plans import elo
from tests.sqlcheck import duck

STORED = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1"""


def replay(rows):
    seasons = {}
    for year, day, race, driver, order in rows:
        seasons.setdefault(year, {}).setdefault(race, {"day": day, "rows": []})["rows"].append((driver, order))
    rating = {}
    out = {}
    for year in sorted(seasons):
        start = {}
        moves = {}
        for race, info in seasons[year].items():
            for d, _ in info["rows"]:
                start[d] = rating.get(d, 1500.0)
        for race, info in seasons[year].items():
            rows_ = info["rows"]
            n = len(rows_)
            for d, o in rows_:
                if n < 2:
                    moves[(race, d)] = 0.0
                    continue
                behind = sum(1 for _, x in rows_ if x > o)
                ties = sum(1 for _, x in rows_ if x == o) - 1
                score = (behind + 0.5 * ties) / (n - 1)
                mean = (sum(start[x] for x, _ in rows_) - start[d]) / (n - 1)
                expected = 1 / (1 + 10 ** ((mean - start[d]) / 400))
                moves[(race, d)] = 32 * (score - expected)
        order = sorted(((info["day"], race) for race, info in seasons[year].items()))
        running = dict(start)
        for _, race in order:
            for d, _ in seasons[year][race]["rows"]:
                before = running[d]
                running[d] = before + moves[(race, d)]
                out[(race, d)] = (before, running[d])
        rating.update(running)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_elo_matches_replay(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    rows = duck(raw_dir).execute(f"""
        SELECT r.year, r.date, s.raceId, s.driverId, s.positionOrder FROM ({STORED}) s
        JOIN races r ON s.raceId = r.raceId WHERE s.positionOrder IS NOT NULL AND r.year IS NOT NULL""").fetchall()
    want = replay(rows)
    got = {(r.race_id, r.driver_id): (r.rating_before, r.rating_after)
           for r in elo.driver_elo_ratings(spark, raw_dir).collect()}
    assert set(got) == set(want)
    for key, (before, after) in want.items():
        assert abs(got[key][0] - before) < 1e-6 and abs(got[key][1] - after) < 1e-6
