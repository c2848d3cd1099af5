"""How lap times developed over a race: lasting changes of pace, and races that ran alike."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.laps import race_partitioned_laps
from paddock.session import shared_root

SHORTEST_RUN = 5
#: What one more run must save, in milliseconds of absolute difference.
RUN_COST = 3000
#: Pairs of a run's start and end that are compared at once.
CELLS = 400_000
PARTS = 20


def _spreads(values: np.ndarray) -> np.ndarray:
    """``[row, start, end]``: how far the values of a row from ``start`` up to ``end`` are from their median, summed.

    The values from every start are chained in order of size.  They leave their chain from the last one on, so
    the middle moves by one link at most, and a value adds its distance from the middle of those before it.
    """
    rows, n = values.shape
    order = np.argsort(values, axis=1, kind="stable")
    place = np.empty((rows, n), np.int64)
    np.put_along_axis(place, order, np.arange(1, n + 1)[None], axis=1)
    ranked = np.zeros((rows, n + 2))
    ranked[:, 1:-1] = np.take_along_axis(values, order, axis=1)
    after = np.empty((rows, n, n + 2), np.int64)
    before = np.empty((rows, n, n + 2), np.int64)
    after[:, 0], before[:, 0] = np.arange(1, n + 3), np.arange(-1, n + 1)
    # The lower of the two middle values, or the one in the middle.
    middle = np.empty((rows, n), np.int64)
    middle[:, 0] = (n - 1) // 2 + 1
    every = np.arange(rows)

    def without(gone, at, odd, following, previous):
        return np.where(odd, np.where(gone >= at, previous, at), np.where(gone <= at, following, at))

    for start in range(1, n):
        gone, at = place[:, start - 1], middle[:, start - 1]
        after[:, start], before[:, start] = after[:, start - 1], before[:, start - 1]
        middle[:, start] = without(gone, at, (n - start + 1) % 2 == 1, after[every, start, at], before[every, start, at])
        following, previous = after[every, start, gone], before[every, start, gone]
        after[every, start, previous], before[every, start, following] = following, previous
    spread = np.zeros((rows, n, n + 1))
    after, before, ranked = after.ravel(), before.ravel(), ranked.ravel()
    chains = (np.arange(rows)[:, None] * n + np.arange(n)) * (n + 2)
    row = np.arange(rows)[:, None] * (n + 2)
    for end in range(n, 0, -1):
        chain, at, gone = chains[:, :end], middle[:, :end], place[:, end - 1:end]
        odd = (end - np.arange(end)) % 2 == 1
        following = after.take(chain + at)
        if end < n:
            new = values[:, end:end + 1]
            low, high = ranked.take(row + at), ranked.take(row + np.where(odd, at, following))
            spread[:, :end, end + 1] = np.maximum(np.maximum(low - new, new - high), 0)
        middle[:, :end] = without(gone, at, odd, following, before.take(chain + at))
        link = chain + gone
        following, previous = after.take(link), before.take(link)
        after[chain + previous], before[chain + following] = following, previous
    return np.cumsum(spread, axis=2, out=spread)


def _cut(series: list[np.ndarray], shortest: int, cost: float) -> list[list[int]]:
    """``best_runs`` of series that fit into memory together, none shorter than ``shortest``."""
    lengths = np.array([len(values) for values in series])
    n = lengths.max()
    # Shorter series are filled up at the end, where no run reaches.
    filled = np.zeros((len(series), n))
    for at, values in enumerate(series):
        filled[at, :len(values)] = values
    spread = _spreads(filled)
    total, runs = np.full((len(series), n + 1), np.inf), np.zeros((len(series), n + 1), int)
    following, every = np.zeros((len(series), n + 1), int), np.arange(len(series))
    total[every, lengths] = 0
    for start in range(n - shortest, -1, -1):
        whole = spread[:, start, start + shortest:] + cost + total[:, start + shortest:]
        least = whole.min(axis=1)
        fewest = np.where(whole == least[:, None], runs[:, start + shortest:], n + 1)
        end = fewest.argmin(axis=1)
        here = start <= lengths - shortest
        total[here, start], runs[here, start] = least[here], fewest[every, end][here] + 1
        following[:, start] = end + start + shortest
    found = []
    for at, length in enumerate(lengths):
        cuts = [0]
        while following[at, cuts[-1]] < length:
            cuts.append(int(following[at, cuts[-1]]))
        found.append(cuts)
    return found


def best_runs(values: np.ndarray, shortest: int = SHORTEST_RUN, cost: float = RUN_COST) -> list[int]:
    """Where to cut ``values`` into runs so that they differ least from their run's median, ``cost`` being added per run.

    Returns the first place of every run, 0 included.  Of equally good cuts the one with fewest runs counts,
    then the one whose first change is earliest, then the second, and so on.
    """
    return best_runs_of_each([values], shortest, cost)[0]


def best_runs_of_each(series: Sequence[np.ndarray], shortest: int = SHORTEST_RUN, cost: float = RUN_COST) -> list[list[int]]:
    """``best_runs`` of every series; many are cut at once, which takes far less time than one by one."""
    found: list[list[int]] = [[0]] * len(series)
    longest_first = sorted((at for at in range(len(series)) if len(series[at]) >= shortest), key=lambda at: -len(series[at]))
    while longest_first:
        together = max(1, CELLS // len(series[longest_first[0]]) ** 2)
        part, longest_first = longest_first[:together], longest_first[together:]
        for at, cuts in zip(part, _cut([series[at] for at in part], shortest, cost)):
            found[at] = cuts
    return found


def _median(run: np.ndarray) -> float:
    run = np.sort(run)
    return (run[(len(run) - 1) // 2] + run[len(run) // 2]) / 2


def _changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, runs = [], best_runs_of_each(batch["delta"].tolist())
        for race, driver, lap, delta, cuts in zip(*(batch[name] for name in ("race_id", "driver_id", "lap", "delta")), runs):
            if len(cuts) > 1:
                medians = [_median(delta[a:b]) for a, b in zip(cuts, [*cuts[1:], len(delta)])]
                rows += [(race, driver, lap[cut], before, after) for cut, before, after in zip(cuts[1:], medians, medians[1:])]
        yield pd.DataFrame(rows, columns=["race_id", "driver_id", "lap", "before_ms", "after_ms"])


def race_pace_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Laps from which a driver's pace against the field changed for good, with the median difference before and after.

    The field's pace is the median time of all drivers on the same lap.  Each driver's
    laps of a race become one row, and many such rows are cut into runs at once.
    """
    field = F.median("milliseconds").over(Window.partitionBy("raceId", "lap"))
    delta = race_partitioned_laps(spark, raw_dir, timed_only=True).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", (F.col("milliseconds") - field).alias("delta"))
    driven = delta.where("driver_id is not null").groupBy("race_id", "driver_id").agg(F.sort_array(F.collect_list(F.struct("lap", "delta"))).alias("laps"))
    return driven.select("race_id", "driver_id", "laps.lap", "laps.delta").mapInPandas(
        _changes, "race_id bigint, driver_id bigint, lap int, before_ms double, after_ms double")


def race_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``(race_id, profile)``: the median lap time in each twentieth of a race, over the race's median lap time."""
    laps = race_partitioned_laps(spark, raw_dir, timed_only=True).where("lap >= 1")
    race = laps.groupBy("raceId").agg(F.median("milliseconds").alias("usual"), F.max("lap").alias("laps")).where("usual <> 0")
    levels = laps.groupBy("raceId", "lap").agg(F.median("milliseconds").alias("level")).join(race, "raceId") \
        .withColumn("part", F.floor(PARTS * (F.col("lap") - 1) / F.col("laps")).cast("int"))
    parts = levels.groupBy("raceId", "part").agg(F.median(F.col("level") / F.col("usual")).alias("level"))
    known = parts.groupBy(F.col("raceId").alias("race_id")).agg(F.map_from_entries(F.collect_list(F.struct("part", "level"))).alias("known"))
    return known.select("race_id", F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.coalesce(
        F.try_element_at("known", part), F.lit(1.0))).alias("profile"))


def _nearest(k: int):
    """For one cell, the ``k`` nearest of its members to every profile that asks."""
    def search(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(members):
            points, ids = np.stack(members["profile"]), members["race_id"].to_numpy()
            for at in range(0, len(asking), 256):
                part = asking.iloc[at:at + 256]
                own = part["race_id"].to_numpy()
                distance = np.sqrt(((np.stack(part["profile"])[:, None] - points) ** 2).sum(axis=2))
                distance[own[:, None] == ids] = np.inf
                best = np.argsort(distance, axis=1, kind="stable")[:, :k]
                found.append(pd.DataFrame({"race_id": np.repeat(own, best.shape[1]), "similar_race_id": ids[best].ravel(),
                                           "distance": np.take_along_axis(distance, best, 1).ravel()}))
        whole = pd.concat(found) if found else pd.DataFrame(columns=["race_id", "similar_race_id", "distance"])
        return whole[whole["distance"] < np.inf]
    return search


def similar_profiles(profiles: DataFrame, k: int = 5, cells: int | None = None, probes: int = 8) -> DataFrame:
    """For every row of ``profiles(race_id, profile)`` the ``k`` others that are nearest, or nearly so.

    The profiles are dealt into cells around k-means centres, about the square root of
    their number; each is compared with those in the ``probes`` cells nearest to it, and
    in more if these hold few.
    """
    shared_root(profiles.sparkSession)
    profiles = profiles.checkpoint()
    cells = cells or max(1, int(profiles.count() ** 0.5))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    if cells > 1:
        model = KMeans(k=cells, seed=7, maxIter=10).fit(vectors)
        centres, sizes = np.array(model.clusterCenters()), np.array(model.summary.clusterSizes)
    else:
        centres, sizes = np.zeros((1, PARTS)), np.array([0])

    @F.pandas_udf("array<int>")
    def nearest_cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            near = np.argsort([((centres - profile) ** 2).sum(axis=1) for profile in batch], axis=1, kind="stable") if len(batch) else []
            yield pd.Series([cells[:max(probes, 1 + np.searchsorted(np.cumsum(sizes[cells]), 4 * k))] for cells in near], dtype=object)

    placed = profiles.withColumn("near", nearest_cells("profile"))
    members = placed.select(F.get("near", F.lit(0)).alias("cell"), "race_id", "profile")
    asking = placed.select(F.explode("near").alias("cell"), "race_id", "profile")
    found = asking.groupBy("cell").cogroup(members.groupBy("cell")).applyInPandas(
        _nearest(k), "race_id bigint, similar_race_id bigint, distance double")
    best = F.row_number().over(Window.partitionBy("race_id").orderBy("distance", "similar_race_id"))
    return found.withColumn("__at", best).where(F.col("__at") <= k).drop("__at")


def similar_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five races whose lap times ran most alike, for every race."""
    return similar_profiles(race_profiles(spark, raw_dir))
