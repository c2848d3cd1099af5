"""Iterative graph operators: finishing-order rank and connected components.

Both run as a driver-side loop of Spark jobs, one per round, with lineage
cut by ``DataFrame.checkpoint()`` into the shared checkpoint folder, so a
lost executor costs one round and the plan never grows.  Only convergence
numbers (a sum, a count) come back to the driver each round.

Neither builds an edge per pair of entrants in a group.  The finishing
order graph (an edge from every entrant to every entrant ahead of it in the
same race) is applied implicitly: the flow into a driver from one race is a
suffix sum over the drivers who finished behind, a window over the race's
entries.  Components link every member of a group to the group's smallest
node (a star), which keeps connectivity with one edge per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import shared_root


class NotConverged(RuntimeError):
    pass


def finishing_order_rank(
    entries: DataFrame,
    group: str,
    node: str,
    order: str,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 10_000,
) -> DataFrame:
    """Stationary score of the "finished behind" graph (PageRank with uniform teleport).

    ``entries`` has one row per (group, node) with a non-NULL ``order``
    (smaller is better).  In each group every node has an edge to each node
    with a smaller order; an edge's weight counts the groups that give it.
    Scores start at 1/N and follow
    ``s'(v) = (1-d)/N + d * (sum_u s(u) w(u,v) / W(u) + D/N)``, where ``W(u)``
    is u's out-weight and ``D`` the total score of nodes without out-edges,
    until the summed absolute change is below ``tolerance``.
    Returns ``(node, score)``; the scores sum to 1.
    """
    spark = entries.sparkSession
    shared_root(spark)
    rows = entries.select(group, node, order).where(F.col(order).isNotNull())
    by_order = Window.partitionBy(group).orderBy(order)
    by_order_desc = Window.partitionBy(group).orderBy(F.col(order).desc())
    # Out-weight: entrants strictly ahead; in-degree: entrants strictly behind.
    rows = rows.select(
        group, node, order,
        (F.rank().over(by_order) - 1).alias("ahead"),
        (F.rank().over(by_order_desc) - 1).alias("behind"),
    ).checkpoint()
    nodes = rows.groupBy(node).agg(F.sum("ahead").alias("out_weight"), F.sum("behind").alias("in_weight")) \
        .where((F.col("out_weight") > 0) | (F.col("in_weight") > 0)) \
        .select(node, "out_weight").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(node, F.lit(0.0).alias("score")).limit(0)
    dangling_nodes = nodes.where(F.col("out_weight") == 0).count()
    scores = nodes.select(node, F.lit(1.0 / n).alias("score")).checkpoint()
    dangling = dangling_nodes / n
    behind = Window.partitionBy(group).orderBy(order).rangeBetween(1, Window.unboundedFollowing)
    for _ in range(max_rounds):
        share = scores.join(nodes, node).where(F.col("out_weight") > 0).select(
            node, (F.col("score") / F.col("out_weight")).alias("share"))
        inflow = (rows.join(share, node, "left")
                  .select(node, F.sum(F.coalesce("share", F.lit(0.0))).over(behind).alias("flow"))
                  .groupBy(node).agg(F.sum(F.coalesce("flow", F.lit(0.0))).alias("inflow")))
        updated = nodes.join(inflow, node, "left").select(
            node, "out_weight",
            (F.lit((1.0 - damping) / n)
             + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("score"),
        ).checkpoint()
        stats = updated.join(scores.withColumnRenamed("score", "previous"), node).agg(
            F.sum(F.abs(F.col("score") - F.col("previous"))).alias("change"),
            F.sum(F.when(F.col("out_weight") == 0, F.col("score")).otherwise(0.0)).alias("dangling"),
        ).first()
        scores = updated.select(node, "score")
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            return scores
    raise NotConverged(f"finishing-order rank did not converge in {max_rounds} rounds")


def group_components(members: DataFrame, group: list[str], node: str, max_rounds: int = 10_000) -> DataFrame:
    """Connected components of nodes linked by sharing a group.

    Returns ``(node, component, component_size)`` where ``component`` is the
    smallest node of the component.  Every node of ``members`` appears,
    a node that shares no group being alone.  Each round takes the smallest
    label among a node and its neighbours, then jumps each label to its
    own label (pointer jumping), so long chains close in few rounds.
    """
    spark = members.sparkSession
    shared_root(spark)
    pairs = members.select(*group, node).where(F.col(node).isNotNull()).distinct()
    hub = pairs.groupBy(*group).agg(F.min(node).alias("hub"))
    star = pairs.join(hub, group).select(F.col(node).alias("a"), F.col("hub").alias("b")) \
        .where(F.col("a") != F.col("b"))
    edges = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = pairs.select(F.col(node).alias("v")).distinct().withColumn("label", F.col("v")).checkpoint()
    for _ in range(max_rounds):
        offered = edges.join(labels.withColumnRenamed("v", "b"), "b").select(
            F.col("a").alias("v"), "label")
        best = labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label"))
        jumped = best.join(best.select(F.col("v").alias("label"), F.col("label").alias("hop")), "label", "left") \
            .select("v", F.least("label", F.coalesce("hop", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v") \
            .where(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
            return labels.join(sizes, "label").select(
                F.col("v").alias(node), F.col("label").alias("component"), "component_size")
    raise NotConverged(f"components did not settle in {max_rounds} rounds")
