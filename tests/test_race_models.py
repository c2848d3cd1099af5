"""Jobs whose results SQL does not state: pace changes, similar races, affinities, shifted columns."""

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from paddock.operators.running import running_totals
from paddock.plans import pace
from paddock.plans.affinity import circuit_affinity, driver_circuit_affinity
from paddock.plans.quality import delivery_shift, distribution_gaps, one_mistake_apart
from tests.sqlcheck import duck


def every_cut(values, shortest, cost):
    """The best cut by trying all of them."""
    def spread(run):
        return np.abs(run - np.median(run)).sum()

    n, best = len(values), None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n // shortest)):
        runs = np.split(values, cuts)
        if min(map(len, runs)) >= shortest:
            key = (sum(map(spread, runs)) + cost * len(runs), len(runs), cuts)
            best = key if best is None or key < best else best
    return [0, *best[2]] if best else [0]


@pytest.mark.parametrize("seed", range(30))
def test_runs_are_cut_where_the_total_is_least(seed):
    rng = np.random.default_rng(seed)
    values = (rng.integers(0, 4, 14) + np.repeat(rng.integers(0, 6, 7), 2)).astype(float)[:rng.integers(1, 15)]
    assert pace.best_runs(values, 3, 4.0) == every_cut(values, 3, 4.0)


def test_many_series_are_cut_at_once():
    rng = np.random.default_rng(5)
    series = [rng.integers(-4, 5, n).astype(float) for n in (9, 0, 14, 2, 3, 12, 1, 14)]
    assert pace.best_runs_of_each(series, 3, 4.0) == [every_cut(values, 3, 4.0) for values in series]


def test_pace_changes_follow_from_the_field(spark, small_dir):
    with duck(small_dir) as con:
        laps = con.execute("""SELECT *, milliseconds - median(milliseconds) OVER (PARTITION BY raceId, lap) AS delta
                              FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE milliseconds IS NOT NULL)
                              ORDER BY raceId, driverId, lap""").df()
    expected = set()
    for (race, driver), own in laps.groupby(["raceId", "driverId"]):
        delta = own["delta"].to_numpy()
        cuts = [*pace.best_runs(delta), len(delta)]
        for a, b, c in zip(cuts, cuts[1:], cuts[2:]):
            expected.add((race, driver, own["lap"].iat[b], np.median(delta[a:b]), np.median(delta[b:c])))
    assert {tuple(row) for row in pace.race_pace_changes(spark, small_dir).collect()} == expected and expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_similar_races_are_nearly_the_nearest(spark, data_root, folder):
    profiles = pace.race_profiles(spark, os.path.join(data_root, folder)).checkpoint()
    rows = {row.race_id: np.array(row.profile) for row in profiles.collect()}
    ids, points = list(rows), np.stack(list(rows.values()))
    found = pace.similar_profiles(profiles).toPandas()
    each = min(5, len(ids) - 1)
    assert (found.groupby("race_id").size() == each).all() and found["race_id"].nunique() == len(ids)
    assert not found.duplicated(["race_id", "similar_race_id"]).any() and (found["race_id"] != found["similar_race_id"]).all()
    fifth = {race: np.sort(np.linalg.norm(points - rows[race], axis=1))[each] for race in ids}
    assert np.mean([d <= fifth[race] + 1e-12 for race, d in zip(found["race_id"], found["distance"])]) >= 0.95
    row = found.iloc[0]
    assert row["distance"] == pytest.approx(np.linalg.norm(rows[row["race_id"]] - rows[row["similar_race_id"]]))


def test_profiles_take_medians_of_each_part(spark, small_dir):
    with duck(small_dir) as con:
        parts = con.execute("""
            WITH laps AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE milliseconds IS NOT NULL AND lap >= 1),
            race AS (SELECT raceId, median(milliseconds) AS usual, max(lap) AS laps FROM laps GROUP BY raceId),
            levels AS (SELECT raceId, lap, median(milliseconds) AS level FROM laps GROUP BY raceId, lap)
            SELECT raceId, floor(20 * (lap - 1) / laps) AS part, median(level / usual) FROM levels JOIN race USING (raceId) GROUP BY 1, 2""").fetchall()
    expected = {}
    for race, part, level in parts:
        expected.setdefault(race, [1.0] * 20)[int(part)] = level
    found = {row.race_id: row.profile for row in pace.race_profiles(spark, small_dir).collect()}
    assert found.keys() == expected.keys() and all(found[race] == pytest.approx(expected[race]) for race in found)


def test_traits_explain_what_they_can(spark, raw_dir):
    rng = np.random.default_rng(1)
    true = rng.normal(size=(30, 2)) @ rng.normal(size=(2, 8)) * 3
    rows = [(int(d), int(c), float(true[d, c])) for d in range(30) for c in range(8) if rng.random() < 0.7 for _ in range(4)]
    made = circuit_affinity(spark.createDataFrame(rows, "driver_id bigint, circuit_id bigint, surplus double"), penalty=0.1).toPandas()
    guess = made.pivot(index="driver_id", columns="circuit_id", values="affinity").to_numpy()
    seen = np.zeros_like(true, bool)
    seen[[r[0] for r in rows], [r[1] for r in rows]] = True
    assert np.abs(guess - true)[seen].mean() < 0.1
    assert made["entries"].sum() == len(rows) and len(made) == 240
    assert circuit_affinity(spark.createDataFrame([], "driver_id bigint, circuit_id bigint, surplus double")).count() == 0
    assert driver_circuit_affinity(spark, raw_dir).where("affinity is null").count() == 0


def test_shifted_columns(spark, small_dir):
    found = {row.column_name: row for row in delivery_shift(spark, small_dir).collect()}
    with duck(small_dir) as con:
        sides = [con.execute(f"SELECT DISTINCT * FROM {name}").fetchall() for name in ("results", "result_updates")]
        names = [column[0] for column in con.execute("SELECT * FROM results LIMIT 0").description]
    assert found.keys() == set(names) - {"resultId", "raceId"}
    n, m = map(len, sides)
    for name, row in found.items():
        at = names.index(name)
        values = [sorted(((r[at] is not None, r[at]) if r[at] is not None else (False,)) for r in side) for side in sides]
        gap = max(abs(sum(v <= cut for v in values[0]) / n - sum(v <= cut for v in values[1]) / m) for cut in {*values[0], *values[1]})
        assert row.max_gap == pytest.approx(gap) and row.shifted == (gap > 1.628 * math.sqrt((n + m) / (n * m)))


def test_odd_distributions(spark):
    some = spark.createDataFrame([(float("nan"), "é"), (None, "z"), (1.0, None)], "a double, b string")
    other = spark.createDataFrame([(2.0, "z"), (2.0, "Z")], "a double, b string")
    gaps = {row.column_name: row.max_gap for row in distribution_gaps(some, other, ["a", "b"]).collect()}
    assert gaps == {"a": pytest.approx(2 / 3), "b": pytest.approx(1 / 3)}
    assert {row.max_gap for row in distribution_gaps(some, other.limit(0), ["a", "b"]).collect()} == {None}


def test_running_totals(spark):
    rows = pd.DataFrame({"k": np.random.default_rng(0).permutation(500), "x": range(500)})
    out = running_totals(spark.createDataFrame(rows), ["k"], ["x"]).toPandas().sort_values("k")
    assert out["x"].tolist() == rows.sort_values("k")["x"].cumsum().tolist()


def test_typing_mistakes(spark):
    # Names made up for the test.
    names = ["ana", "anna", "naa", "an", "ona", "", "a", "b", "zoé", "zoe", "anan", "aann"]
    df = spark.createDataFrame([(kind, name, [at]) for kind in "xy" for at, name in enumerate(names)], "kind string, name string, ids array<bigint>")

    def once_wrong(a):
        cut = {a[:i] + a[i + 1:] for i in range(len(a))}
        swap = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
        return cut | swap | {b for b in names if a in {b[:i] + b[i + 1:] for i in range(len(b))}} \
            | {b for b in names if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1}

    expected = {(kind, a, b) for kind in "xy" for a in names for b in names if a < b and b in once_wrong(a)}
    found = one_mistake_apart(df).collect()
    assert {tuple(row)[:3] for row in found} == expected and len(found) == len(expected)
