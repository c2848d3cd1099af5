"""Graph jobs against brute-force versions computed in plain Python on the same rows."""

import os

import numpy as np
import pytest

from paddock.plans import graphs
from tests.sqlcheck import duck

STORED = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
    WHERE rn = 1"""


def brute_force_rank(entries):
    """Dense power iteration over explicit pair weights (fine for a few hundred drivers)."""
    races = {}
    for race, driver, pos in entries:
        races.setdefault(race, []).append((driver, pos))
    weights = {}
    for rows in races.values():
        for u, pu in rows:
            for v, pv in rows:
                if pv < pu:
                    weights[(u, v)] = weights.get((u, v), 0) + 1
    nodes = sorted({u for u, _ in weights} | {v for _, v in weights})
    index = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (u, v), w in weights.items():
        m[index[v], index[u]] += w
        out[index[u]] += w
    m = m / np.where(out == 0, 1, out)
    s = np.full(n, 1.0 / n)
    while True:
        d = s[out == 0].sum()
        nxt = 0.15 / n + 0.85 * (m @ s + d / n)
        change = np.abs(nxt - s).sum()
        s = nxt
        if change < 1e-12:
            return dict(zip(nodes, s))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dominance_rank_matches_power_iteration(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    entries = duck(raw_dir).execute(
        f"SELECT raceId, driverId, position FROM ({STORED}) WHERE position IS NOT NULL").fetchall()
    want = brute_force_rank(entries)
    got = {r.driver_id: r.score for r in graphs.driver_dominance_rank(spark, raw_dir).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for driver, score in want.items():
        assert abs(got[driver] - score) < 1e-9


def brute_force_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, _, d in rows:
        parent.setdefault(d, d)
    groups = {}
    for race, team, d in rows:
        if team is not None:
            groups.setdefault((race, team), []).append(d)
    for members in groups.values():
        for d in members[1:]:
            a, b = find(members[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {d: find(d) for d in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    low = {}
    for d, c in comp.items():
        low[c] = min(low.get(c, d), d)
    return {d: (low[c], sizes[c]) for d, c in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    rows = duck(raw_dir).execute(f"SELECT raceId, constructorId, driverId FROM ({STORED})").fetchall()
    want = brute_force_components(rows)
    got = {r.driver_id: (r.component_id, r.component_size)
           for r in graphs.teammate_components(spark, raw_dir).collect()}
    assert got == want


def test_constructor_rank_matches_power_iteration(spark, small_dir):
    entries = duck(small_dir).execute(f"""
        SELECT raceId, constructorId, min(position) FROM ({STORED})
        WHERE position IS NOT NULL AND constructorId IS NOT NULL GROUP BY raceId, constructorId""").fetchall()
    want = brute_force_rank(entries)
    got = {r.constructor_id: r.score for r in graphs.constructor_dominance_rank(spark, small_dir).collect()}
    assert set(got) == set(want)
    for team, score in want.items():
        assert abs(got[team] - score) < 1e-9
