"""Leaderboards: count, total and mean of a score per entity, ranked with ties.

The report shape is "among entities with at least N scored rows,
rank by mean score, highest first; equal means share a rank and the next
rank skips (1, 2, 2, 4)", and a per-period breakdown of the entities ranked
k or better.  Both are generic here: the entity, the period and the score
column are arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import shared_root


def group_totals(df: DataFrame, keys: Sequence[str] | str, measure: str) -> DataFrame:
    """Row count, sum and mean of ``measure`` per key (partial aggregation before the shuffle)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(measure).alias("total_points"),
        F.avg(measure).alias("avg_points"),
    )


def rank_desc(df: DataFrame, measure: str, rank_col: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``rank()`` by ``measure`` descending: ties share a rank, the next rank skips.

    With ``partition_by`` this is a window per partition (a season, say).
    Without it the rank is global and is computed by :func:`global_rank_desc`,
    so no single task ever holds all the rows.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc())
        return df.withColumn(rank_col, F.rank().over(w))
    return global_rank_desc(df, measure, rank_col)


# Number of value ranges a global rank is split into.
RANK_BUCKETS = 1000


def global_rank_desc(df: DataFrame, measure: str, rank_col: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Global ``rank()`` by ``measure`` descending (NULLs last), without a single-partition sort.

    rank(v) = 1 + number of rows with a larger value.  Rows are first
    collapsed to distinct values with their counts (so a value held by a
    third of the rows is one row), the values are split into ranges at
    approximate quantiles, and each value's rank is the count of rows in
    higher ranges (a running sum over at most ``buckets`` range totals)
    plus the count of larger values in its own range (a window per range).
    The ranks are exact; only the range boundaries are approximate.  The
    input is checkpointed once, since the boundaries need one pass over it
    before the ranks are joined back.
    """
    shared_root(df.sparkSession)
    df = df.checkpoint()
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("__n"))
    known = values.where(F.col(measure).isNotNull()).withColumn("__v", F.col(measure).cast("double"))
    summary = known.agg(F.percentile_approx("__v", [i / buckets for i in range(1, buckets)], 10000),
                        F.sum("__n")).first()
    cuts, counted = summary[0], summary[1] or 0
    inner = sorted({float(c) for c in (cuts or [])}) or [0.0]
    splits = [float("-inf"), *inner, float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="__v", outputCol="__range").transform(known)
    totals = ranged.groupBy("__range").agg(F.sum("__n").alias("__range_n"))
    higher = Window.orderBy(F.col("__range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = totals.select("__range", F.coalesce(F.sum("__range_n").over(higher), F.lit(0)).alias("__above"))
    larger = Window.partitionBy("__range").orderBy(F.col(measure).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = ranged.join(above, "__range").select(
        measure, (F.lit(1) + F.col("__above") + F.coalesce(F.sum("__n").over(larger), F.lit(0)))
        .cast("int").alias(rank_col))
    null_rank = values.where(F.col(measure).isNull()).select(
        measure, F.lit(counted + 1).cast("int").alias(rank_col))
    ranks = ranked.unionByName(null_rank)
    return df.join(ranks, df[measure].eqNullSafe(ranks[measure]), "left").select(df["*"], ranks[rank_col])


def leaderboard(
    scored: DataFrame,
    entity: Sequence[str] | str,
    measure: str = "calculated_points",
    min_count: int = 50,
    rank_col: str = "driver_rank",
) -> DataFrame:
    """Entities with at least ``min_count`` rows, ranked by unrounded mean ``measure``."""
    entity = [entity] if isinstance(entity, str) else list(entity)
    kept = group_totals(scored, entity, measure).where(F.col("total_races") >= min_count)
    return rank_desc(kept, "avg_points", rank_col)


def top_k_with_ties(df: DataFrame, measure: str, rank_col: str, k: int = 10) -> DataFrame:
    """Rows ranked ``k`` or better by ``measure`` descending, every tie at the cut kept.

    A rank window followed by ``rank <= k``: Spark plans it with a group
    limit in every partition before the single ordered partition, so at
    most k rows (plus ties) per partition ever reach that one task.
    """
    ranked = df.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(measure).desc())))
    return ranked.where(F.col(rank_col) <= k)


def top_entities(board: DataFrame, entity: str, rank_col: str, k: int = 10) -> DataFrame:
    """Entities ranked ``k`` or better; ties at rank ``k`` are all kept (no row cap)."""
    return board.where(F.col(rank_col) <= k).select(entity)


def leaders(scored: DataFrame, entity: str, measure: str = "calculated_points",
            min_count: int = 50, k: int = 10) -> DataFrame:
    """Entities ranked ``k`` or better on the leaderboard, without ranking all of them."""
    kept = group_totals(scored, entity, measure).where(F.col("total_races") >= min_count)
    return top_k_with_ties(kept, "avg_points", "__rank", k).select(entity)


def _sum_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals of :func:`group_totals` added up over fewer keys."""
    return totals.groupBy(*keys).agg(
        F.sum("total_races").alias("total_races"), F.sum("total_points").alias("total_points")) \
        .withColumn("avg_points", F.col("total_points") / F.col("total_races"))


def leaders_by_period(scored: DataFrame, entity: str, period: str, measure: str = "calculated_points",
                      min_count: int = 50, k: int = 10) -> DataFrame:
    """Per period, totals of the entities ranked ``k`` or better over all periods.

    The scored rows are read once: their totals per period are kept, and added up for the ranking.
    """
    shared_root(scored.sparkSession)
    totals = group_totals(scored, [period, entity], measure).checkpoint()
    overall = _sum_totals(totals, [entity]).where(F.col("total_races") >= min_count)
    top = top_k_with_ties(overall, "avg_points", "__rank", k).select(entity)
    return totals.join(top, entity, "left_semi").select(period, entity, "total_races", "total_points", "avg_points")


def window_totals(scored: DataFrame, entity: str, period: str, length: int,
                  measure: str = "calculated_points") -> DataFrame:
    """Totals per entity and window of ``length`` periods; ``window_end`` is each period that has rows.

    Totals per period are made first, so that only these are copied into the windows that hold them.
    """
    shared_root(scored.sparkSession)
    totals = group_totals(scored, [period, entity], measure).checkpoint()
    ends = totals.select(F.col(period).alias("window_end")).distinct()
    spread = totals.withColumn("window_end", F.explode(F.sequence(F.col(period), F.col(period) + (length - 1))))
    return _sum_totals(spread.join(ends, "window_end", "left_semi"), ["window_end", entity])


def period_trend(
    scored: DataFrame,
    board: DataFrame,
    entity: str,
    period: str,
    rank_col: str,
    measure: str = "calculated_points",
    k: int = 10,
) -> DataFrame:
    """Per period, totals of the entities ranked ``k`` or better on ``board``.

    ``board`` is a ranked leaderboard (``rank_col`` names its rank column).  Its
    leaders are applied as a left-semi join on plain equality, so a NULL entity
    never qualifies.  There is no per-period minimum.
    """
    kept = scored.join(top_entities(board, entity, rank_col, k), on=entity, how="left_semi")
    return group_totals(kept, [period, entity], measure).select(
        period, entity, "total_races", "total_points", "avg_points"
    )
